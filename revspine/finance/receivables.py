"""Accounts receivable and payment behavior metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import last_closed_month, month_end, truncate_to_month
from revspine.functions.money import USD_TOTAL, safe_divide, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.functions.sketches import histogram_percentile
from revspine.functions.vocabulary import INVOICE_STATUSES
from revspine.operators.intervals import fill_missing_months
from revspine.operators.joins import skew_join
from revspine.workspace import materialize

_PERCENTILES = (50, 90, 99)


def compute_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each account's pending and failed invoices in USD by aging bucket."""
    age_days = F.datediff(F.lit(as_of), "invoice_date")
    aging_buckets = {
        "usd_0_30": age_days <= 30,
        "usd_31_60": age_days.between(31, 60),
        "usd_61_90": age_days.between(61, 90),
        "usd_over_90": age_days > 90,
    }
    return (
        invoices.filter(
            F.col("invoice_status").isin("pending", "failed")
            & (F.col("invoice_date") <= as_of)
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("open_count"),
            F.count_if(F.col("amount_usd").isNull()).alias("unconverted_count"),
            F.max(age_days).alias("oldest_age_days"),
            *(
                sum_or_zero("amount_usd", USD_TOTAL, where=condition).alias(name)
                for name, condition in aging_buckets.items()
            ),
            sum_or_zero("amount_usd", USD_TOTAL).alias("total_usd"),
        )
    )


def days_sales_outstanding(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute receivables at the end of each closed month, and DSO based on that month's billings."""
    last_month = last_closed_month(as_of)
    invoice_month = truncate_to_month("invoice_date")
    # Paid invoices with no payment timestamp, or paid in advance, settle in the invoice month.
    settlement_month = F.when(
        F.col("invoice_status") == "paid",
        F.greatest(invoice_month, truncate_to_month(F.col("paid_at").cast("date"))),
    )
    cohorts = (
        invoices.filter(
            F.col("invoice_status").isin(*INVOICE_STATUSES)
            & all_not_null("amount_usd")
            & (F.col("invoice_date") <= month_end(last_month))
        )
        .groupBy(invoice_month.alias("raised"), settlement_month.alias("settled"))
        .agg(F.count("*").alias("invoices"), F.sum("amount_usd").alias("usd"))
    )
    is_billing_event = F.col("event") == "raised"
    monthly_changes = (
        cohorts.unpivot(
            ["invoices", "usd"], ["raised", "settled"], "event", "month_start"
        )
        .filter(all_not_null("month_start"))
        .groupBy("month_start")
        .agg(
            sum_or_zero("usd", USD_TOTAL, where=is_billing_event).alias("billed_usd"),
            *(
                F.sum(
                    F.when(is_billing_event, F.col(name)).otherwise(-F.col(name))
                ).alias(name)
                for name in ("invoices", "usd")
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    dso_days = safe_divide("open_usd", "billed_usd") * F.day(F.last_day("month_start"))
    return (
        fill_missing_months(monthly_changes, last_month)
        .select(
            "month_start",
            "billed_usd",
            F.sum("invoices").over(cumulative_window).alias("open_count"),
            F.sum("usd").over(cumulative_window).cast(USD_TOTAL).alias("open_usd"),
        )
        .withColumn("dso_days", F.when(F.col("billed_usd") > 0, dso_days))
    )


def find_failure_streaks(invoices: DataFrame) -> DataFrame:
    """Find streaks of two or more failed billing dates per subscription, with the next paid billing date."""
    attempted_invoices = invoices.filter(
        all_not_null("invoice_date") & F.col("invoice_status").isin("paid", "failed")
    )
    # Few subscriptions fail more than once, so filter to those before the window sort.
    repeat_failures = (
        attempted_invoices.filter("invoice_status = 'failed'")
        .groupBy("subscription_id")
        .count()
        .filter("count > 1")
    )
    billing_dates = (
        skew_join(
            attempted_invoices,
            materialize(repeat_failures, "troubled-subscriptions"),
            ["subscription_id"],
            "left_semi",
        )
        .groupBy("subscription_id", "invoice_date")
        .agg(F.bool_or(F.col("invoice_status") == "paid").alias("is_paid"))
    )
    # Failed dates belong to the same streak exactly when they share the next paid date.
    latest_first_window = Window.partitionBy("subscription_id").orderBy(
        F.desc("invoice_date")
    )
    next_paid_date = F.min(F.when(F.col("is_paid"), F.col("invoice_date"))).over(
        latest_first_window
    )
    return (
        billing_dates.withColumn("recovered_date", next_paid_date)
        .filter(~F.col("is_paid"))
        .groupBy("subscription_id", "recovered_date")
        .agg(
            F.min("invoice_date").alias("first_failed_date"),
            F.max("invoice_date").alias("last_failed_date"),
            F.count("*").alias("failed_count"),
        )
        .filter(F.col("failed_count") >= 2)
        .select(
            "subscription_id",
            "first_failed_date",
            "last_failed_date",
            "failed_count",
            "recovered_date",
        )
    )


def compute_days_to_pay_quantiles(invoices: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 days from invoice to payment, per month and currency.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_keys = ["month_start", "currency"]
    histogram = (
        invoices.filter(F.col("invoice_status") == "paid")
        .filter(all_not_null("invoice_date", "paid_at"))
        .groupBy(
            truncate_to_month("invoice_date").alias("month_start"),
            "currency",
            F.datediff(F.col("paid_at").cast("date"), "invoice_date").alias("delay"),
        )
        .count()
    )
    cumulative_histogram = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(
                Window.partitionBy(*group_keys).orderBy("delay")
            ),
            "invoice_count": F.sum("count").over(Window.partitionBy(*group_keys)),
        }
    )
    return cumulative_histogram.groupBy(*group_keys, "invoice_count").agg(
        *(
            histogram_percentile(
                "delay", F.col("at_or_below"), "invoice_count", percentile
            ).alias(f"p{percentile}_days")
            for percentile in _PERCENTILES
        )
    )
