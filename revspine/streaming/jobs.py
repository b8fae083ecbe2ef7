"""Streaming jobs.

Each job processes the available data in its feeds in about ``batch_count`` micro-batches and
returns its stored result. Rerunning with the same ``output_dir`` resumes from the checkpoint.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import FEEDS_AS_OF, LOAD_COUNT
from revspine.models.billing import Billing
from revspine.streaming import dunning
from revspine.streaming.bursts import FailureBursts
from revspine.streaming.feeds import (
    process_available_batches,
    read_feed,
    read_initial_snapshot,
)
from revspine.streaming.invoices import FailureRate, LoadChecks, convert_changes_to_usd
from revspine.streaming.mrr import DailyMrrMovement, LiveMrrByPlan
from revspine.streaming.state import (
    DeduplicatedChanges,
    RevisionLog,
    process_record_histories,
)
from revspine.workspace import job_folder


def stream_invoice_usd(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Convert invoice changes to USD as they arrive, and append each to a table exactly once."""
    folder = job_folder(spark, output_dir, "streams/invoice_usd")
    feed = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    sink = DeduplicatedChanges(spark, f"{folder}/invoices")
    process_available_batches(
        convert_changes_to_usd(
            feed, Billing.read(spark, source_dir)["stg_raw_exchange_rates"]
        ),
        folder,
        sink.admit,
    )
    return sink.read()


def stream_current_mrr_by_plan(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Keep current MRR by plan up to date as subscription changes arrive."""
    folder = job_folder(spark, output_dir, "streams/current_mrr_by_plan")
    return _process_subscription_changes(
        spark, LiveMrrByPlan(spark, folder), source_dir, folder, batch_count
    )


def stream_daily_mrr_movement(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Track daily gains and losses in active MRR, correcting them for late-arriving changes."""
    folder = job_folder(spark, output_dir, "streams/daily_mrr_movement")
    return _process_subscription_changes(
        spark, DailyMrrMovement(spark, folder), source_dir, folder, batch_count
    )


def stream_payment_failure_rate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Compute the payment failure rate per currency over sliding seven-day windows."""
    folder = job_folder(spark, output_dir, "streams/payment_failure_rate")
    feed = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    failure_rate = FailureRate(spark, folder)
    process_available_batches(failure_rate.events(feed), folder, failure_rate.apply)
    return failure_rate.read()


def stream_failed_payment_bursts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Group each account's failed payments into bursts, so that it gets one alert per burst."""
    folder = job_folder(spark, output_dir, "streams/failed_payment_bursts")
    feed = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    bursts = FailureBursts(spark, folder)
    process_record_histories(bursts.events(feed), bursts.RECORD, folder, bursts.apply)
    return bursts.read()


def stream_payment_recovery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
    as_of: date = FEEDS_AS_OF,
) -> DataFrame:
    """Track each failed invoice until it is paid or its 14-day grace period expires."""
    folder = job_folder(spark, output_dir, "streams/payment_recovery")
    feed = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    now = datetime.combine(as_of + timedelta(days=1), time.min)
    recoveries = RevisionLog(spark, f"{folder}/results", ["invoice_id"])

    def upsert_recoveries(attempts: DataFrame, label: str) -> None:
        recoveries.revise(dunning.compute_recoveries(attempts, now), label)

    process_record_histories(
        dunning.get_payment_attempts(feed),
        ["invoice_id"],
        folder,
        upsert_recoveries,
        having=dunning.has_failed,
    )
    return dunning.with_outcome(recoveries.current(), now)


def stream_cancellations_after_failure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Correlate the subscription and invoice feeds to flag cancellations within 30 days after a failed payment."""
    folder = job_folder(spark, output_dir, "streams/cancellations_after_failure")
    subscriptions = read_feed(
        spark, source_dir, "subscription_changes", folder, batch_count
    )
    invoices = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    matches = RevisionLog(
        spark, f"{folder}/results", ["subscription_id", "cancelled_at"]
    )

    def upsert_matches(events: DataFrame, label: str) -> None:
        matches.revise(
            dunning.count_failures_before_cancellations(
                events.drop("period", "is_new")
            ),
            label,
        )

    combined_events = dunning.with_lookback_period(
        dunning.union_cancellations_and_failures(subscriptions, invoices)
    )
    process_record_histories(
        combined_events, ["subscription_id", "period"], folder, upsert_matches
    )
    return matches.current()


def stream_load_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_count: int = LOAD_COUNT,
) -> DataFrame:
    """Validate each incoming invoice load, keeping daily counts of invalid, late and duplicate rows."""
    folder = job_folder(spark, output_dir, "streams/load_checks")
    feed = read_feed(spark, source_dir, "invoice_changes", folder, batch_count)
    checks = LoadChecks(spark, folder)
    process_available_batches(checks.events(feed), folder, checks.apply)
    return checks.read()


def _process_subscription_changes(
    spark: SparkSession,
    figures: LiveMrrByPlan | DailyMrrMovement,
    source_dir: str,
    folder: str,
    batch_count: int,
) -> DataFrame:
    initial_snapshot = read_initial_snapshot(
        figures.opening(Billing.read(spark, source_dir)["fct_subscription"]), folder
    )
    events = figures.events(
        read_feed(spark, source_dir, "subscription_changes", folder, batch_count)
    )
    process_record_histories(
        initial_snapshot.unionByName(events), ["subscription_id"], folder, figures.apply
    )
    return figures.read()
