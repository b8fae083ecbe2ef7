"""Consumers of the invoice feed: currency conversion, data quality checks and the payment failure rate."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.finance.currency import deduplicate_rates
from revspine.functions.money import safe_divide
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import INVOICE_STATUSES
from revspine.models import bronze, silver
from revspine.operators.frames import union_all
from revspine.sources.schemas import CHANGE_HEADER
from revspine.streaming.state import DeduplicatedChanges, RunningTotals

logger = logging.getLogger(__name__)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
FAILURE_WINDOW = "7 days"
FAILURE_WINDOW_SLIDE = "1 day"

_HEADER_COLUMNS = tuple(CHANGE_HEADER.names)
_VIOLATION_COUNT_COLUMNS = (
    "missing_value_count",
    "bad_status_count",
    "bad_amount_count",
)


def stage_changes(changes: DataFrame) -> DataFrame:
    """Apply the bronze column names and case normalization to invoice changes."""
    return bronze.INVOICES.over(changes, keep=_HEADER_COLUMNS)


def filter_by_status(changes: DataFrame, *statuses: str) -> DataFrame:
    """Return the staged changes whose invoice status is in ``statuses``, excluding deletes."""
    return stage_changes(changes).filter(
        ~F.col("is_deleted") & F.col("invoice_status").isin(*statuses)
    )


def convert_changes_to_usd(changes: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert changes to USD, excluding deletes. Daily rates are deduplicated to avoid join fan-out."""
    records = stage_changes(changes).filter(~F.col("is_deleted"))
    return silver.USD_INVOICES.over(
        records, deduplicate_rates(rates), keep=_HEADER_COLUMNS
    ).select(
        "change_id",
        "changed_at",
        "invoice_id",
        "invoice_date",
        "amount",
        "currency",
        "invoice_status",
        "amount_usd",
        "is_missing_fx_rate",
    )


class FailureRate:
    """Paid and failed payment attempts per currency in sliding event-time windows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = DeduplicatedChanges(spark, f"{folder}/outcomes")
        self._windows = RunningTotals(
            spark, f"{folder}/windows", ["window_start", "window_end", "currency"]
        )

    @staticmethod
    def events(changes: DataFrame) -> DataFrame:
        """Select the paid and failed attempts from the raw feed for :meth:`apply`."""
        attempts = filter_by_status(changes, "paid", "failed")
        return attempts.select("change_id", "changed_at", "currency", "invoice_status")

    def apply(self, events: DataFrame, label: str) -> None:
        """Add a batch's events to their windows, no matter how late they arrive."""
        status = F.col("invoice_status")
        # Windows are aligned to midnight, so counts can be pre-aggregated by day before windowing.
        daily_counts = (
            self._log.admit(events, label)
            .groupBy(
                F.col("changed_at").cast("date").cast("timestamp_ntz").alias("day"),
                "currency",
            )
            .agg(
                F.count_if(status == "paid").alias("paid_count"),
                F.count_if(status == "failed").alias("failed_count"),
            )
        )
        windowed_counts = daily_counts.withColumn(
            "window", F.window("day", FAILURE_WINDOW, FAILURE_WINDOW_SLIDE)
        ).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "currency",
            "paid_count",
            "failed_count",
        )
        self._windows.add(windowed_counts, label)

    def read(self) -> DataFrame:
        """Return all windows with their failure rates."""
        attempt_count = F.col("paid_count") + F.col("failed_count")
        return self._windows.read().withColumn(
            "failure_rate", safe_divide("failed_count", attempt_count)
        )


class LoadChecks:
    """Counts of duplicate, late and invalid invoice changes per load date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = DeduplicatedChanges(spark, f"{folder}/verdicts")
        self._days = RunningTotals(spark, f"{folder}/days", ["load_date"])

    @staticmethod
    def events(changes: DataFrame) -> DataFrame:
        """Map each raw change to a row of 0/1 data quality flags."""
        is_upsert = ~F.col("is_deleted")
        is_complete = all_not_null(
            "account_id",
            "subscription_id",
            "currency",
            "invoice_status",
            "invoice_date",
        )
        flags = {
            "change_count": F.lit(True),
            "late_count": F.col("loaded_at")
            > F.col("changed_at") + F.expr(LATENESS_THRESHOLD),
            "deleted_count": ~is_upsert,
            "missing_value_count": is_upsert & ~is_complete,
            "bad_status_count": is_upsert
            & ~F.col("invoice_status").isin(*INVOICE_STATUSES),
            "bad_amount_count": is_upsert & (F.col("amount") <= 0),
        }
        return stage_changes(changes).select(
            "change_id",
            F.to_date("loaded_at").alias("load_date"),
            *(
                condition.eqNullSafe(True).cast("long").alias(name)
                for name, condition in flags.items()
            ),
        )

    def apply(self, events: DataFrame, label: str) -> None:
        """Add a batch to the daily counts. Invalid rows log a warning and never fail the stream."""
        new_events = self._log.admit(events, label).drop("change_id")
        deliveries = events.select(
            "load_date", F.lit(1).cast("long").alias("delivered_count")
        )
        self._days.add(union_all([deliveries, new_events]), label)
        violation_counts = new_events.agg(
            *(F.sum(name).alias(name) for name in _VIOLATION_COUNT_COLUMNS)
        ).first()
        if any(violation_counts):
            logger.warning(
                "Faulty invoice changes in %s: %s", label, violation_counts.asDict()
            )

    def read(self) -> DataFrame:
        """Return the counts for all load dates."""
        return self._days.read()
