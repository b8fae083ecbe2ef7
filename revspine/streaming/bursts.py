"""Sessionize each account's failed payments into bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.functions.nulls import all_not_null
from revspine.operators.joins import skew_join
from revspine.streaming.invoices import filter_by_status
from revspine.streaming.state import RevisionLog, build_before_after_images

# The gap exceeds one day, so an account's failures on the same day always belong to one burst.
BURST_GAP = "INTERVAL 72 HOURS"

_BURST_COLUMNS = "account_id", "first_failed_at", "last_failed_at"


class FailureBursts:
    """Persisted failure bursts. Each batch is merged into recent bursts without rescanning their failures.

    This matters for large accounts, whose bursts never close. Failure counts are additive, but
    distinct invoice counts are not, so each burst also stores its invoice counts by previous
    failure date. If the burst later extends back to one of those dates, the matching count is
    dropped to avoid double counting those invoices.
    """

    RECORD = ("account_id", "invoice_id")

    def __init__(self, spark: SparkSession, folder: str):
        # Spark supports Parquet data skipping on dates, but not on TIMESTAMP_NTZ columns.
        self._bursts = RevisionLog(
            spark,
            f"{folder}/results",
            ["account_id", "last_failed_at", "last_failed_on"],
        )

    @staticmethod
    def events(invoice_changes: DataFrame) -> DataFrame:
        """Return the failed payment attempts with a non-null ``account_id``."""
        failures = filter_by_status(invoice_changes, "failed").filter(
            all_not_null("account_id")
        )
        return failures.select("change_id", "changed_at", "account_id", "invoice_id")

    def apply(self, histories: DataFrame, label: str) -> None:
        """Update the bursts from the full failure history of each invoice in a batch."""
        partial_bursts = self._differences(histories)
        affected_bursts = None
        if self._bursts.exists():
            # A new failure only affects later ones, so no partial burst starts before the earliest new failure.
            cutoff_date = (
                histories.filter("is_new")
                .agg(F.to_date(F.min("changed_at") - F.expr(BURST_GAP)))
                .first()[0]
            )
            recent_bursts = self._bursts.current().filter(
                F.col("last_failed_on") >= cutoff_date
            )
            affected_bursts = skew_join(
                recent_bursts,
                histories.select("account_id").distinct(),
                ["account_id"],
                "left_semi",
            )
            stored_partials = affected_bursts.select(
                "*", F.posexplode("invoices").alias("place", "entry")
            )
            stored_partials = stored_partials.selectExpr(
                *_BURST_COLUMNS,
                "IF(place = 0, failure_count, 0) AS failure_count",
                "entry.*",
            )
            partial_bursts = partial_bursts.unionByName(stored_partials)
        self._bursts.revise(
            _merge_bursts(partial_bursts), label, withdrawn=affected_bursts
        )

    def read(self) -> DataFrame:
        """Return all bursts, including those still open."""
        invoice_count = F.aggregate(
            "invoices.invoice_count",
            F.lit(0).cast("long"),
            lambda total, count: total + count,
        )
        return (
            self._bursts.current()
            .withColumn("invoice_count", invoice_count)
            .drop("invoices", "last_failed_on")
        )

    def _differences(self, histories: DataFrame) -> DataFrame:
        """Return deltas that add new failures, and retract and re-add those whose previous failure date changed."""
        invoice_window = Window.partitionBy(*self.RECORD).orderBy(
            "changed_at", "change_id"
        )
        preceding_window = invoice_window.rowsBetween(Window.unboundedPreceding, -1)
        failure_date = F.to_date("changed_at")
        previous_date_aggs = {
            "before_now": F.max(failure_date),
            "before_then": F.max(F.when(~F.col("is_new"), failure_date)),
        }
        with_previous_dates = histories.withColumns(
            {
                name: agg.over(preceding_window)
                for name, agg in previous_date_aggs.items()
            }
        )
        time_bounds = F.min("changed_at").alias("first_failed_at"), F.max(
            "changed_at"
        ).alias("last_failed_at")
        return (
            build_before_after_images(
                with_previous_dates.filter("is_new OR NOT before_now <=> before_then")
            )
            .withColumn(
                "failed_before_on", F.expr("IF(sign > 0, before_now, before_then)")
            )
            .groupBy("account_id", failure_date, "failed_before_on")
            .agg(*time_bounds, F.sum("sign").alias("count"))
            .selectExpr(
                *_BURST_COLUMNS,
                "count AS failure_count",
                "failed_before_on",
                "count AS invoice_count",
            )
        )


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial bursts at most ``BURST_GAP`` apart. Daily aggregation bounds the rows per account."""
    account_window = Window.partitionBy("account_id").orderBy("first_failed_at")
    previous_expiry = F.max("last_failed_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(BURST_GAP)
    is_burst_start = previous_expiry.isNull() | (
        F.col("first_failed_at") > previous_expiry
    )
    is_first_in_burst = F.isnull("failed_before_on") | (
        F.col("failed_before_on") < F.to_date("first_failed_at")
    )
    invoice_entry = F.when(
        is_first_in_burst & (F.col("invoice_count") != 0),
        F.struct("failed_before_on", "invoice_count"),
    )
    burst_aggs = F.max("last_failed_at").alias("last_failed_at"), F.sum(
        "failure_count"
    ).alias("failure_count")
    return (
        partial_bursts.withColumn(
            "opened_at", F.when(is_burst_start, F.col("first_failed_at"))
        )
        .withColumn("first_failed_at", F.max("opened_at").over(account_window))
        .groupBy("account_id", "first_failed_at", "failed_before_on")
        .agg(*burst_aggs, F.sum("invoice_count").alias("invoice_count"))
        .groupBy("account_id", "first_failed_at")
        .agg(*burst_aggs, F.collect_list(invoice_entry).alias("invoices"))
        .withColumn("last_failed_on", F.to_date("last_failed_at"))
    )
