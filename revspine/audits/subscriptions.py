"""Audits of the subscription fact table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import month_end, is_active_on
from revspine.functions.money import ACCOUNT_MRR, MRR_TOTAL, coalesce_zero, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import ACCOUNT_STATUSES
from revspine.operators.intervals import sum_over_intervals, merge_intervals


def find_overlapping_subscriptions(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Find accounts that had two or more distinct subscriptions active on the same day."""
    intervals = subscriptions.filter(
        all_not_null("account_id", "subscription_id")
    ).withColumns(
        {
            "valid_from": F.col("start_date"),
            "valid_to": F.least("end_date", F.lit(as_of + timedelta(days=1))),
        }
    )
    active_count = F.col("running")
    return (
        sum_over_intervals(
            merge_intervals(intervals, ["account_id", "subscription_id"]),
            ["account_id"],
            running=F.lit(1),
        )
        .filter(active_count >= 2)
        .withColumn(
            "peak_subscriptions",
            F.max(active_count).over(Window.partitionBy("account_id")),
        )
        .groupBy("account_id", "peak_subscriptions")
        .agg(
            F.min(
                F.when(active_count == F.col("peak_subscriptions"), F.col("valid_from"))
            ).alias("first_peak_date"),
            F.min("valid_from").alias("first_overlap_date"),
            F.sum(F.datediff("valid_to", "valid_from")).alias("overlap_days"),
        )
    )


def summarize_end_states(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count rows and end-date anomalies, grouped by whether ``end_date`` and ``cancelled_at`` are set."""
    start = F.col("start_date")
    end = F.col("end_date")
    return subscriptions.groupBy(
        end.isNotNull().alias("has_end_date"),
        F.col("cancelled_at").isNotNull().alias("has_cancelled_at"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(end > as_of).alias("future_end_count"),
        F.count_if(end < start).alias("end_before_start_count"),
        F.count_if(end <= F.last_day(start)).alias("never_at_month_end_count"),
        F.count_if(F.col("cancelled_at").cast("date") > end).alias("late_notice_count"),
    )


def compare_active_definitions(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Sum MRR per plan, split by whether a row is active by its flag, by its dates at month end, or both."""
    is_active = F.col("is_active")
    in_snapshot = F.col("account_id").isNotNull() & is_active_on(month_end(as_of))
    bucket = (
        F.when(is_active & in_snapshot, "both")
        .when(is_active, "active_only")
        .when(in_snapshot & F.col("end_date").isNotNull(), "ends_later")
        .when(in_snapshot, "cancelled_without_end")
    )
    return (
        subscriptions.filter(is_active | in_snapshot)
        .groupBy(bucket.alias("bucket"), "plan_name")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("mrr_amount", MRR_TOTAL).alias("mrr"),
        )
    )


def find_status_mismatches(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Find active accounts without an active subscription, and cancelled or trial accounts with one."""
    account_statuses = (
        accounts.filter(
            F.col("account_id").isNotNull()
            & F.col("account_status").isin(*ACCOUNT_STATUSES)
        )
        .select("account_id", "account_status")
        .distinct()
    )
    active_totals = (
        subscriptions.filter("is_active")
        .groupBy("account_id")
        .agg(F.count("*").alias("subscriptions"), F.sum("mrr_amount").alias("mrr"))
    )
    return (
        account_statuses.join(active_totals, "account_id", "left")
        .filter(
            (F.col("account_status") == "active") == F.col("subscriptions").isNull()
        )
        .select(
            "account_id",
            "account_status",
            coalesce_zero("subscriptions", "long").alias("active_subscription_count"),
            coalesce_zero("mrr", ACCOUNT_MRR).alias("current_mrr"),
        )
    )
