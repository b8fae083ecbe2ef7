"""Dunning analyses: recoveries and cancellations after failed payments.

Each analysis has two functions: one selects its events from the raw feeds, and one computes the
result from the full event history of a set of keys. Both work on micro-batches and full tables.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import to_epoch_hour, timestamp_ntz_literal
from revspine.functions.nulls import all_not_null
from revspine.operators.frames import union_all
from revspine.operators.joins import skew_join
from revspine.operators.running import with_running_aggregates
from revspine.streaming.invoices import filter_by_status

GRACE_PERIOD = "INTERVAL 14 DAYS"

# The lookback exceeds one day, so same-day failures can be merged into a single interval.
LOOKBACK_DAYS = 30


def get_payment_attempts(invoice_changes: DataFrame) -> DataFrame:
    """Select the events for :func:`compute_recoveries`. All payments are kept, as one may arrive before its failure."""
    attempts = filter_by_status(invoice_changes, "paid", "failed")
    return attempts.select("change_id", "changed_at", "invoice_id", "invoice_status")


def has_failed(attempt: Column) -> Column:
    """Return whether a payment attempt struct is a failure. Only invoices with a failure can be recovered."""
    return attempt["invoice_status"] == "failed"


def compute_recoveries(attempts: DataFrame, now: datetime) -> DataFrame:
    """Return each failed invoice's first failure time, failure count and first payment within the grace period."""
    failed_invoices = (
        attempts.filter("invoice_status = 'failed'")
        .groupBy("invoice_id")
        .agg(
            F.min("changed_at").alias("first_failed_at"),
            F.count_distinct("change_id").alias("failure_count"),
        )
    )
    first_failed_at = F.col("first_failed_at")
    changed_at = F.col("changed_at")
    is_recovery = (F.col("invoice_status") == "paid") & changed_at.between(
        first_failed_at, first_failed_at + F.expr(GRACE_PERIOD)
    )
    invoices = (
        skew_join(attempts, failed_invoices, ["invoice_id"], "inner")
        .groupBy(*failed_invoices.columns)
        .agg(F.min(F.when(is_recovery, changed_at)).alias("recovered_at"))
    )
    return with_outcome(invoices, now)


def with_outcome(invoices: DataFrame, now: datetime) -> DataFrame:
    """Set each failed invoice's ``outcome`` as of ``now``. An invoice can become overdue without new events."""
    has_expired = F.col("first_failed_at") + F.expr(
        GRACE_PERIOD
    ) < timestamp_ntz_literal(now)
    outcome = (
        F.when(all_not_null("recovered_at"), "recovered")
        .when(has_expired, "overdue")
        .otherwise("waiting")
    )
    return invoices.withColumn("outcome", outcome)


def union_cancellations_and_failures(
    subscription_changes: DataFrame, invoice_changes: DataFrame
) -> DataFrame:
    """Union both feeds' events for :func:`count_failures_before_cancellations`, so either may arrive first."""
    failures = filter_by_status(invoice_changes, "failed").selectExpr(
        "subscription_id",
        "changed_at AS moment",
        "true AS is_failure",
        "change_id",
        "invoice_id",
    )
    cancellations = subscription_changes.filter("NOT is_deleted").selectExpr(
        "subscription_id", "cancelled_at AS moment", "false AS is_failure"
    )
    return union_all([failures, cancellations]).filter(
        all_not_null("subscription_id", "moment")
    )


def with_lookback_period(events: DataFrame) -> DataFrame:
    """Assign each event to a ``period`` bucket of ``LOOKBACK_DAYS`` days.

    Failures are replicated into the next bucket, so a cancellation's bucket holds every failure in its lookback.
    """
    event_period = F.floor(F.unix_date(F.to_date("moment")) / LOOKBACK_DAYS)
    return events.withColumn(
        "period",
        F.explode(
            F.sequence(event_period, event_period + F.col("is_failure").cast("int"))
        ),
    )


def count_failures_before_cancellations(events: DataFrame) -> DataFrame:
    """Count the failures in each cancellation's lookback window without a range join.

    Each failure defines an interval from its event time until the lookback expires. Running sums
    over interval starts (+1) and ends (-1) give the counts at each cancellation time.
    """
    expiry_offset = F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS + INTERVAL 1 MICROSECOND")
    failures = events.filter("is_failure")
    attempt_intervals = failures.distinct().withColumns(
        {"opens": F.col("moment"), "closes": F.col("moment") + expiry_offset}
    )

    # Trim each daily interval's overlap with the previous one so that no invoice is double counted.
    previous_end = F.lag("closes").over(
        Window.partitionBy("subscription_id", "invoice_id").orderBy("closes")
    )
    invoice_intervals = (
        failures.groupBy("subscription_id", "invoice_id", F.to_date("moment"))
        .agg(
            F.min("moment").alias("opens"),
            (F.max("moment") + expiry_offset).alias("closes"),
        )
        .withColumn("opens", F.greatest("opens", previous_end))
    )
    timeline_events = [
        attempt_intervals.selectExpr(
            "subscription_id",
            "stack(2, opens, 1, opens, closes, -1, NULL) AS (moment, failures, failed_at)",
        ),
        invoice_intervals.selectExpr(
            "subscription_id", "stack(2, opens, 1, closes, -1) AS (moment, invoices)"
        ),
        events.filter("NOT is_failure").selectExpr(
            "subscription_id", "moment", "true AS is_cancellation"
        ),
    ]
    timeline = (
        union_all(timeline_events)
        .groupBy("subscription_id", "moment")
        .agg(
            *(F.sum(name).alias(name) for name in ("failures", "invoices")),
            *(F.max(name).alias(name) for name in ("failed_at", "is_cancellation")),
        )
    )
    running_totals = with_running_aggregates(
        timeline,
        ["subscription_id"],
        order=["moment"],
        block=to_epoch_hour("moment"),
        sums={"failure_count": "failures", "invoice_count": "invoices"},
        maxima={"last_failed_at": "failed_at"},
    )
    return running_totals.filter("is_cancellation AND failure_count > 0").selectExpr(
        "subscription_id",
        "moment AS cancelled_at",
        "failure_count",
        "invoice_count",
        "last_failed_at",
    )
