"""Invoice audits: duplicate charges, reconciliation with subscriptions, rate coverage and sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revspine.finance.currency import get_valid_rates
from revspine.functions.dates import (
    last_closed_month,
    month_end,
    truncate_to_month,
    calendar_months_between,
    is_active_on,
)
from revspine.functions.money import AMOUNT_TOTAL, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import BASE_CURRENCY, PLAN_INTERVALS
from revspine.operators.duplicates import split_duplicate_candidates
from revspine.operators.joins import skew_join

SAMPLE_SIZE = 25


def find_rate_gaps(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Find date ranges with no valid exchange rate between each currency's first and last invoice."""
    daily_invoice_counts = (
        invoices.filter(
            (F.col("currency") != BASE_CURRENCY) & F.col("invoice_date").isNotNull()
        )
        .groupBy("currency", F.col("invoice_date").alias("day"))
        .agg(F.count("*").alias("invoices"))
    )
    rate_dates = get_valid_rates(rates).select(
        "currency", F.col("rate_date").alias("day"), "rate_date"
    )
    currency_window = Window.partitionBy("currency")
    invoice_day = F.when(F.col("invoices").isNotNull(), F.col("day"))
    # Derive gaps from consecutive rate dates to avoid generating a date spine.
    rate_intervals = (
        daily_invoice_counts.join(rate_dates, ["currency", "day"], "full")
        .withColumns(
            {
                "last_covered": F.max("rate_date").over(currency_window.orderBy("day")),
                "first_invoice": F.min(invoice_day).over(currency_window),
                "last_invoice": F.max(invoice_day).over(currency_window),
            }
        )
        .filter(F.col("first_invoice").isNotNull())
        .groupBy("currency", "first_invoice", "last_invoice", "last_covered")
        .agg(
            sum_or_zero("invoices", "long", where=F.col("rate_date").isNull()).alias(
                "invoice_row_count"
            )
        )
    )
    next_rate_date = F.lead("last_covered").over(
        currency_window.orderBy("last_covered")
    )
    return (
        rate_intervals.withColumn(
            "gap_start", F.greatest(F.date_add("last_covered", 1), "first_invoice")
        )
        .withColumn("gap_end", F.least(F.date_sub(next_rate_date, 1), "last_invoice"))
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
        .select("currency", "gap_start", "gap_end", "gap_days", "invoice_row_count")
    )


def find_duplicate_charges(invoices: DataFrame) -> DataFrame:
    """Find charges billed under multiple invoice IDs, with the refund due if more than one was paid."""
    charge_keys = ["subscription_id", "invoice_date", "currency", "amount"]
    _, duplicate_candidates = split_duplicate_candidates(
        invoices.filter(
            all_not_null(*charge_keys, "invoice_id") & (F.col("amount") > 0)
        ),
        charge_keys,
    )
    overpayment_count = F.greatest(F.col("paid_count") - 1, F.lit(0)).cast(
        DecimalType(19, 0)
    )
    return (
        duplicate_candidates.groupBy(*charge_keys, "invoice_id")
        .agg(F.bool_or(F.col("invoice_status") == "paid").alias("is_paid"))
        .groupBy(*charge_keys)
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("invoice_id").alias("first_invoice_id"),
            F.count_if("is_paid").alias("paid_count"),
        )
        .filter(F.col("invoice_count") >= 2)
        .withColumn(
            "refund_due", (F.col("amount") * overpayment_count).cast(AMOUNT_TOTAL)
        )
    )


def find_invoices_outside_subscription(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find invoices for known subscriptions that have the wrong account or fall outside the service period.

    Subscription rows with the same start date are deduplicated to the longest period. This bounds
    the join fan-out by the number of distinct start dates, however often an ID is repeated.
    """
    join_keys = ["subscription_id", "account_id"]
    latest_end_date = F.when(F.bool_and(all_not_null("end_date")), F.max("end_date"))
    periods = subscriptions.groupBy(*join_keys, "start_date").agg(
        latest_end_date.alias("end_date")
    )
    eligible_invoices = invoices.filter(
        all_not_null(*join_keys, "invoice_date")
    ).select("invoice_id", "account_id", "subscription_id", "invoice_date")
    unmatched_invoices = skew_join(
        eligible_invoices,
        periods,
        join_keys,
        "left_anti",
        where=is_active_on(F.col("invoice_date")),
    )

    flagged_invoices = skew_join(
        unmatched_invoices,
        subscriptions.select("subscription_id").distinct(),
        ["subscription_id"],
        "left_semi",
    )
    subscription_accounts = (
        subscriptions.select(*join_keys)
        .distinct()
        .withColumn("problem", F.lit("outside_period"))
    )
    return skew_join(flagged_invoices, subscription_accounts, join_keys).fillna(
        {"problem": "wrong_account"}
    )


def find_unbilled_periods(
    subscriptions: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Find billing dates in closed months where the subscription has no invoice for that month.

    The join is on subscription and year, with billed months encoded as a bitmask. Rows are
    exploded into due dates only after the join.
    """
    billed_month_masks = invoices.groupBy(
        "subscription_id", F.year("invoice_date").alias("year")
    ).agg(F.expr("bit_or(shiftleft(1, month(invoice_date)))").alias("billed_months"))
    cutoff_date = F.least(
        F.date_sub("end_date", 1), F.lit(month_end(last_closed_month(as_of)))
    )
    subscription_years = subscriptions.filter(
        all_not_null("subscription_id")
        & F.col("plan_interval").isin(*PLAN_INTERVALS)
        & (F.col("plan_price") > 0)
        & (F.col("start_date") <= cutoff_date)
    ).withColumn(
        "year", F.explode(F.sequence(F.year("start_date"), F.year(cutoff_date)))
    )
    months_since_start = calendar_months_between(
        F.make_date("year", "month", F.lit(1)), "start_date"
    )
    return (
        skew_join(subscription_years, billed_month_masks, ["subscription_id", "year"])
        .withColumn(
            "month",
            F.expr(
                "explode(IF(plan_interval = 'annual', array(month(start_date)), sequence(1, 12)))"
            ),
        )
        .filter("bit_get(coalesce(billed_months, 0), month) = 0")
        .withColumn("due_date", F.add_months("start_date", months_since_start))
        .filter(F.col("due_date").between(F.col("start_date"), cutoff_date))
        .groupBy("subscription_id", "due_date")
        .agg(F.max("plan_price").alias("unbilled_usd"))
    )


def stratified_sample(
    invoices: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` invoice IDs per month and status, with their sampling weights.

    Selecting the IDs with the smallest hashes gives a uniform sample that is independent of
    row order, and lets each task emit only its top ``size`` candidates per stratum.
    """
    stratum_keys = ["month_start", "invoice_status"]
    population = (
        invoices.filter(all_not_null("invoice_id", "invoice_date"))
        .select(
            truncate_to_month("invoice_date").alias("month_start"),
            "invoice_status",
            "invoice_id",
        )
        .distinct()
    )
    sampling_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *stratum_keys, "invoice_id"), "invoice_id"
    )
    sample = population.withColumn(
        "draw_no", F.row_number().over(sampling_window)
    ).filter(F.col("draw_no") <= size)
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        skew_join(sample, stratum_sizes, stratum_keys, match_nulls=True)
        .select(*stratum_keys, "draw_no", "invoice_id", "stratum_size")
        .withColumn(
            "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(size))
        )
    )
