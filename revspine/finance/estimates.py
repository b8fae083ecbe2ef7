"""Approximate distinct account counts using HyperLogLog (HLL) sketches to avoid shuffling account IDs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.dates import month_end, truncate_to_month
from revspine.functions.nulls import all_not_null
from revspine.functions.sketches import estimate_distinct_count, build_hll_sketch
from revspine.operators.intervals import explode_months, fill_missing_months

TRAILING_WINDOWS = (1, 3, 12)

# Aggregation level names for the month and currency cube, indexed by Spark's grouping ID.
_GROUPING_LEVELS = ("month_currency", "month", "currency", "total")


def billed_accounts(invoices: DataFrame) -> DataFrame:
    """Count invoices and estimate distinct accounts per month and currency, merging sketches for subtotals."""
    base_aggregates = (
        invoices.filter(all_not_null("account_id", "invoice_date"))
        .groupBy(truncate_to_month("invoice_date").alias("month_start"), "currency")
        .agg(
            F.count("*").alias("invoices"),
            build_hll_sketch("account_id").alias("accounts"),
        )
    )
    return (
        base_aggregates.cube("month_start", "currency")
        .agg(
            F.get(F.lit(list(_GROUPING_LEVELS)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("invoices").alias("invoice_count"),
            estimate_distinct_count("accounts").alias("account_estimate"),
        )
        .select("level", "month_start", "currency", "invoice_count", "account_estimate")
    )


def summarize_monthly_payments(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return the payment count and an HLL sketch of paying accounts for each payment month."""
    paid_date = F.col("paid_at").cast("date")
    return (
        invoices.filter(
            (F.col("invoice_status") == "paid") & (paid_date <= month_end(as_of))
        )
        .filter(all_not_null("account_id"))
        .groupBy(truncate_to_month(paid_date).alias("month_start"))
        .agg(
            F.count("*").alias("payments"),
            build_hll_sketch("account_id").alias("accounts"),
        )
    )


def estimate_trailing_paid_accounts(
    summaries: DataFrame, as_of: date, window_sizes: Sequence[int] = TRAILING_WINDOWS
) -> DataFrame:
    """Count payments and estimate distinct paying accounts over trailing windows, using only monthly summaries."""
    summary_intervals = (
        summaries.withColumnRenamed("month_start", "valid_from")
        .withColumn("window_months", F.explode(F.lit(list(window_sizes))))
        .withColumn("valid_to", F.add_months("valid_from", F.col("window_months")))
    )
    trailing_totals = (
        explode_months(summary_intervals, as_of)
        .groupBy("month_start", "window_months")
        .agg(
            F.sum("payments").alias("payment_count"),
            estimate_distinct_count("accounts").alias("account_estimate"),
        )
    )
    return fill_missing_months(trailing_totals, as_of, ["window_months"]).select(
        *trailing_totals.columns
    )
