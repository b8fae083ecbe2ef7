"""Retention, churn and reactivation metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import (
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from revspine.functions.money import (
    ACCOUNT_MRR,
    MRR_OPERAND,
    MRR_TOTAL,
    safe_divide,
    sum_or_zero,
)
from revspine.models.monthly import get_month_intervals
from revspine.operators.frames import union_all
from revspine.operators.intervals import (
    explode_months,
    fill_missing_months,
    sum_over_intervals,
    shift_intervals,
)
from revspine.reports.standard import FAILURE_LOOKBACK_MONTHS


def compute_cohort_arr(steps: DataFrame, as_of: date) -> DataFrame:
    """Compute ARR and paying accounts by cohort and cohort age. Cohorts are defined by first paid month."""
    cohort_steps = steps.withColumnRenamed("first_paid_month", "cohort_month").filter(
        F.col("cohort_month").isNotNull()
    )
    cohorts = sum_over_intervals(
        cohort_steps,
        ["cohort_month"],
        cohort_size=F.lit(1),
        paying_accounts=(F.col("current_mrr") > 0).cast("int"),
        mrr=F.col("current_mrr"),
    )
    initial_mrr = F.first("mrr").over(
        Window.partitionBy("cohort_month").orderBy("valid_from")
    )
    return explode_months(
        cohorts.withColumn("arr_retention", safe_divide("mrr", initial_mrr)), as_of
    ).select(
        "cohort_month",
        calendar_months_between("month_start", "cohort_month").alias("months_since"),
        "cohort_size",
        "paying_accounts",
        (F.col("mrr").cast(MRR_OPERAND) * 12).cast(MRR_TOTAL).alias("arr"),
        "arr_retention",
    )


def compute_annual_retention(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each month's net and gross revenue retention for accounts that were paying a year earlier.

    Net retention includes expansion; gross retention caps each account at its prior-year MRR.
    """
    current_mrr = F.greatest("mrr", F.lit(0))
    prior_year_mrr = F.col("earlier_mrr")
    per_account = sum_over_intervals(
        _union_current_and_lagged_mrr(subscriptions, 12),
        ["account_id"],
        mrr=F.col("mrr"),
        earlier_mrr=prior_year_mrr,
    )
    retention_totals = sum_over_intervals(
        per_account.filter(prior_year_mrr > 0),
        [],
        base_accounts=F.lit(1),
        base_mrr=prior_year_mrr,
        net_retained_mrr=current_mrr,
        gross_retained_mrr=F.least(current_mrr, prior_year_mrr),
    )
    return explode_months(
        retention_totals.filter(F.col("base_accounts") > 0), as_of
    ).select(
        "month_start",
        "base_accounts",
        *(
            F.col(name).cast(MRR_TOTAL)
            for name in ("base_mrr", "net_retained_mrr", "gross_retained_mrr")
        ),
        safe_divide("net_retained_mrr", "base_mrr").alias("net_retention"),
        safe_divide("gross_retained_mrr", "base_mrr").alias("gross_retention"),
    )


def compute_churn_by_payment_failure(
    subscriptions: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly churn for accounts with and without a failed invoice in the previous three months."""
    failure_month = truncate_to_month("invoice_date")
    post_failure_intervals = invoices.filter(
        (F.col("invoice_status") == "failed") & F.col("account_id").isNotNull()
    ).select(
        "account_id",
        F.add_months(failure_month, 1).alias("valid_from"),
        F.add_months(failure_month, 1 + FAILURE_LOOKBACK_MONTHS).alias("valid_to"),
        F.lit(1).alias("failures"),
    )
    per_account = sum_over_intervals(
        union_all(
            [_union_current_and_lagged_mrr(subscriptions, 1), post_failure_intervals]
        ),
        ["account_id"],
        **{name: F.col(name) for name in ("mrr", "earlier_mrr", "failures")},
    )
    is_churned = F.col("mrr") == 0
    churn_totals = sum_over_intervals(
        per_account.filter(F.col("earlier_mrr") > 0).withColumn(
            "had_failed_invoice", F.col("failures") > 0
        ),
        ["had_failed_invoice"],
        account_count=F.lit(1),
        churned_count=is_churned.cast("int"),
        churned_mrr=F.when(is_churned, F.col("earlier_mrr")),
    )
    return explode_months(
        churn_totals.filter(F.col("account_count") > 0), as_of
    ).select(
        "month_start",
        "had_failed_invoice",
        "account_count",
        "churned_count",
        F.col("churned_mrr").cast(MRR_TOTAL),
        safe_divide("churned_count", "account_count").alias("churn_rate"),
    )


def compute_tier_churn(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly churn per plan. An ended subscription counts as replaced if its account has another active one."""
    intervals = get_month_intervals(subscriptions)
    start_event = F.struct(
        F.col("valid_from").alias("month_start"), F.lit(False).alias("ends")
    )
    end_event = F.struct(
        F.col("valid_to").alias("month_start"), F.lit(True).alias("ends")
    )
    is_end_event = F.col("ends")
    per_account = (
        intervals.select(
            "account_id",
            "plan_name",
            "mrr_amount",
            F.inline(F.array(start_event, end_event)),
        )
        .filter(F.col("month_start") <= as_of)
        .groupBy("account_id", "plan_name", "month_start")
        .agg(
            F.sum(F.when(is_end_event, -1).otherwise(1)).alias("change"),
            F.count_if(is_end_event).alias("ended"),
            F.sum(F.when(is_end_event, F.col("mrr_amount"))).alias("ended_mrr"),
        )
        .withColumn(
            "stays",
            F.sum("change").over(
                Window.partitionBy("account_id").orderBy("month_start")
            )
            > 0,
        )
    )
    is_retained = F.col("stays")
    per_plan = per_account.groupBy("plan_name", "month_start").agg(
        F.sum("change").alias("change"),
        sum_or_zero("ended", "long", where=is_retained).alias("replaced_count"),
        sum_or_zero("ended", "long", where=~is_retained).alias("lost_count"),
        sum_or_zero("ended_mrr", MRR_TOTAL, where=~is_retained).alias("lost_mrr"),
    )
    closing_count = F.sum("change").over(
        Window.partitionBy("plan_name").orderBy("month_start")
    )
    return (
        fill_missing_months(per_plan, as_of, ["plan_name"])
        .withColumn("opening_count", closing_count - F.col("change"))
        .filter(F.col("opening_count") > 0)
        .select(
            "month_start",
            "plan_name",
            "opening_count",
            "replaced_count",
            "lost_count",
            "lost_mrr",
        )
        .withColumn("churn_rate", safe_divide("lost_count", "opening_count"))
    )


def paying_spells(steps: DataFrame, as_of: date) -> DataFrame:
    """Find each account's periods of consecutive months with positive MRR, and the gap before each period."""
    is_period_start = (F.col("previous_mrr") <= 0).cast("int")
    periods = (
        steps.filter(F.col("current_mrr") > 0)
        .withColumn(
            "spell_no",
            F.sum(is_period_start).over(
                Window.partitionBy("account_id").orderBy("valid_from")
            ),
        )
        .groupBy("account_id", "spell_no")
        .agg(
            F.min("valid_from").alias("first_month"),
            F.max(
                F.coalesce(F.add_months("valid_to", -1), F.lit(month_start(as_of)))
            ).alias("last_month"),
            F.min_by("current_mrr", "valid_from").alias("first_mrr"),
            F.max_by("current_mrr", "valid_from").alias("last_mrr"),
            F.max("current_mrr").alias("peak_mrr"),
        )
    )
    previous_end = F.lag("last_month").over(
        Window.partitionBy("account_id").orderBy("spell_no")
    )
    return periods.select(
        "account_id",
        F.col("spell_no").cast("int"),
        "first_month",
        "last_month",
        (calendar_months_between("last_month", "first_month") + 1).alias("month_count"),
        *(
            F.col(name).cast(ACCOUNT_MRR)
            for name in ("first_mrr", "last_mrr", "peak_mrr")
        ),
        (calendar_months_between("first_month", previous_end) - 1).alias(
            "pause_months"
        ),
        (F.col("last_month") == month_start(as_of)).alias("is_open"),
    )


def _union_current_and_lagged_mrr(
    subscriptions: DataFrame, lag_months: int
) -> DataFrame:
    """Emit each interval twice: unshifted as ``mrr``, and shifted forward by ``lag_months`` as ``earlier_mrr``."""
    lag = F.col("lag")
    return shift_intervals(
        get_month_intervals(subscriptions).withColumn(
            "lag", F.explode(F.lit([0, lag_months]))
        ),
        lag,
    ).select(
        "account_id",
        "valid_from",
        "valid_to",
        F.when(lag == 0, F.col("mrr_amount")).alias("mrr"),
        F.when(lag > 0, F.col("mrr_amount")).alias("earlier_mrr"),
    )
