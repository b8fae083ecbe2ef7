"""MRR growth metrics: movements, attribution and breakdowns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.analytics.accounts import get_account_countries
from revspine.functions.dates import month_start
from revspine.functions.money import MRR_OPERAND, MRR_TOTAL, safe_divide, sum_or_zero
from revspine.functions.vocabulary import MRR_CHANGE_CATEGORIES, PLAN_NAMES
from revspine.models.monthly import get_month_intervals
from revspine.operators.intervals import (
    explode_months,
    compute_deltas,
    sum_over_intervals,
)

_GAIN_CATEGORIES = ("new", "reactivated", "expansion")
_LOSS_CATEGORIES = ("contraction", "churned")


def compute_mrr_bridge(steps: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Compute the monthly waterfall from opening to closing MRR and the quick ratio (gains / losses).

    ``other_mrr`` captures changes for accounts with negative total MRR, so the waterfall reconciles.
    """
    category_col = F.col("mrr_movement_category")
    movements = {
        f"{category}_mrr": sum_or_zero(
            "mrr_change", MRR_OPERAND, where=category_col == category
        )
        for category in (*_GAIN_CATEGORIES, *_LOSS_CATEGORIES)
    }
    movements["other_mrr"] = sum_or_zero(
        "mrr_change", MRR_OPERAND, where=~category_col.isin(*MRR_CHANGE_CATEGORIES)
    )
    monthly_totals = _aggregate_by_month(
        steps, date_spine, **movements, net=sum_or_zero("mrr_change", MRR_OPERAND)
    )

    closing_mrr = F.sum("net").over(Window.orderBy("month_start")).cast(MRR_OPERAND)
    gained_mrr, lost_mrr = (
        sum(F.col(f"{category}_mrr").cast("double") for category in categories)
        for categories in (_GAIN_CATEGORIES, _LOSS_CATEGORIES)
    )
    return monthly_totals.select(
        "month_start",
        (closing_mrr - F.col("net")).cast(MRR_TOTAL).alias("opening_mrr"),
        *(F.col(name).cast(MRR_TOTAL) for name in movements),
        closing_mrr.cast(MRR_TOTAL).alias("closing_mrr"),
        safe_divide(gained_mrr, F.abs(lost_mrr)).alias("quick_ratio"),
    )


def compute_account_counts(steps: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Count paying, gained and lost accounts per month, with logo churn and average MRR per account."""
    current_mrr = F.col("current_mrr")
    previous_mrr = F.col("previous_mrr")
    monthly_totals = _aggregate_by_month(
        steps,
        date_spine,
        gained_accounts=F.count_if((current_mrr > 0) & (previous_mrr <= 0)),
        lost_accounts=F.count_if((current_mrr <= 0) & (previous_mrr > 0)),
        paid_change=F.sum(
            F.greatest(current_mrr, F.lit(0)) - F.greatest(previous_mrr, F.lit(0))
        ),
    )
    cumulative_window = Window.orderBy("month_start")
    net_new_accounts = F.col("gained_accounts") - F.col("lost_accounts")
    paying_accounts = F.sum(net_new_accounts).over(cumulative_window)
    return monthly_totals.select(
        "month_start",
        paying_accounts.alias("paying_accounts"),
        "gained_accounts",
        "lost_accounts",
        safe_divide("lost_accounts", paying_accounts - net_new_accounts).alias(
            "logo_churn_rate"
        ),
        safe_divide(
            F.sum("paid_change").over(cumulative_window), paying_accounts
        ).alias("average_mrr"),
    )


def attribute_mrr_changes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate monthly expansion and contraction by cause, using the first match for each account.

    Causes in priority order: subscription count, tier, billing interval, price.
    """
    indicators = {tier: (F.col("plan_name") == tier).cast("int") for tier in PLAN_NAMES}
    indicators["annual"] = (F.col("plan_interval") == "annual").cast("int")
    deltas = compute_deltas(
        get_month_intervals(subscriptions),
        ["account_id"],
        mrr=F.col("mrr_amount"),
        records=F.lit(1),
        **indicators,
    )
    mrr_change = F.col("mrr")
    current_mrr = F.col("current_mrr")
    cause = (
        F.when(F.col("records") != 0, "subscription_count")
        .when(F.greatest(*map(F.abs, PLAN_NAMES)) != 0, "tier")
        .when(F.col("annual") != 0, "billing_interval")
        .otherwise("price")
    )
    return (
        deltas.filter(F.col("valid_from") <= as_of)
        .withColumn(
            "current_mrr",
            F.sum(mrr_change).over(
                Window.partitionBy("account_id").orderBy("valid_from")
            ),
        )
        .filter((mrr_change != 0) & (current_mrr > 0) & (current_mrr > mrr_change))
        .groupBy(
            F.col("valid_from").alias("month_start"),
            F.when(mrr_change > 0, "expansion")
            .otherwise("contraction")
            .alias("mrr_movement_category"),
            cause.alias("cause"),
        )
        .agg(
            F.count("*").alias("account_count"),
            sum_or_zero(mrr_change, MRR_TOTAL).alias("mrr_change"),
        )
    )


def committed_mrr(
    subscriptions: DataFrame, as_of: date, horizon_months: int = 12
) -> DataFrame:
    """Project month-end MRR per plan from the ``as_of`` month onward, using only recorded start and end dates."""
    mrr = F.col("mrr_amount")
    measures = {
        "committed_mrr": mrr,
        "under_notice_mrr": F.when(F.isnotnull("cancelled_at"), mrr),
    }
    per_plan = sum_over_intervals(
        get_month_intervals(subscriptions),
        ["plan_name"],
        subscription_count=F.lit(1),
        **measures,
    )
    return explode_months(
        per_plan.filter("subscription_count > 0"),
        month_start(as_of, horizon_months - 1),
        since=as_of,
    ).select(
        "month_start",
        "plan_name",
        "subscription_count",
        *(F.col(name).cast(MRR_TOTAL) for name in measures),
    )


def get_top_movers(steps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest MRR gains and losses per month. Each task keeps only its local top rows."""
    rank_window = Window.partitionBy("month_start", "direction").orderBy(
        F.abs("mrr_change").desc(), "account_id"
    )
    return (
        steps.filter(F.col("mrr_change") != 0)
        .withColumnRenamed("valid_from", "month_start")
        .withColumn(
            "direction", F.when(F.col("mrr_change") > 0, "gain").otherwise("loss")
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "month_start",
            "direction",
            "rank",
            "account_id",
            "mrr_change",
            "current_mrr",
        )
    )


def daily_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute daily MRR and active subscriptions per plan, including those that never span a month end."""
    intervals = subscriptions.withColumnsRenamed(
        {"start_date": "valid_from", "end_date": "valid_to"}
    )
    deltas = compute_deltas(
        intervals, ["plan_name"], count_change=F.lit(1), mrr_change=F.col("mrr_amount")
    )
    plan_date_spine = (
        subscriptions.select("plan_name")
        .distinct()
        .withColumn("first_day", subscriptions.agg(F.min("start_date")).scalar())
        .filter(F.col("first_day") <= as_of)
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.datediff(F.lit(as_of), "first_day"))),
        )
        .select("plan_name", F.date_add("first_day", F.col("age")).alias("valid_from"))
    )
    cumulative_window = Window.partitionBy("plan_name").orderBy("day")
    return (
        plan_date_spine.unionByName(
            deltas.filter(F.col("valid_from") <= as_of), allowMissingColumns=True
        )
        .groupBy(F.col("valid_from").alias("day"), "plan_name")
        .agg(
            sum_or_zero("count_change", "long").alias("count_change"),
            sum_or_zero("mrr_change", MRR_TOTAL).alias("mrr_change"),
        )
        .select(
            "day",
            "plan_name",
            F.sum("count_change").over(cumulative_window).alias("subscription_count"),
            F.sum("mrr_change").over(cumulative_window).alias("mrr"),
            "mrr_change",
        )
    )


def mrr_by_country_and_plan(
    subscriptions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Compute month-end MRR and distinct accounts by country and plan, with all subtotals.

    An account can be on several plans at once, so it is aggregated both per plan and across
    plans. Each account has only one country, so counts are additive across countries.
    """
    scoped_intervals = (
        get_month_intervals(subscriptions)
        .withColumn("by_plan", F.explode(F.lit([True, False])))
        .withColumn("plan_name", F.when(F.col("by_plan"), F.col("plan_name")))
    )
    plan_keys = ["by_plan", "plan_name"]
    per_account = sum_over_intervals(
        scoped_intervals,
        ["account_id", *plan_keys],
        mrr=F.col("mrr_amount"),
        running=F.lit(1),
    )
    with_country = per_account.filter(F.col("running") > 0).join(
        get_account_countries(accounts), "account_id", "left"
    )
    per_country = sum_over_intervals(
        with_country,
        ["country_code", *plan_keys],
        mrr=F.col("mrr"),
        account_count=F.lit(1),
    )

    subtotal_keys = ["month_start", *plan_keys]
    country_keys = [*subtotal_keys, "country_code"]
    level = F.when(
        F.grouping("country_code") == 0,
        F.when(F.col("by_plan"), "country_plan").otherwise("country"),
    ).otherwise(F.when(F.col("by_plan"), "plan").otherwise("total"))
    return (
        explode_months(per_country.filter(F.col("account_count") > 0), as_of)
        .groupingSets([country_keys, subtotal_keys], *country_keys)
        .agg(
            level.alias("level"),
            sum_or_zero("mrr", MRR_TOTAL).alias("mrr"),
            F.sum("account_count").alias("account_count"),
        )
        .select(
            "month_start", "level", "country_code", "plan_name", "mrr", "account_count"
        )
    )


def _aggregate_by_month(
    steps: DataFrame, date_spine: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate ``steps`` by start month, filling months that have no rows with 0."""
    monthly_totals = steps.groupBy(F.col("valid_from").alias("month_start")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return date_spine.join(monthly_totals, "month_start", "left").select(
        "month_start", *(F.coalesce(name, F.lit(0)).alias(name) for name in aggregates)
    )
