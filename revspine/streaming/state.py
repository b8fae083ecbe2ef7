"""State that streaming jobs persist across micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators.frames import union_all
from revspine.session import with_settings
from revspine.sinks.tables import AppendTable, SnapshotTable
from revspine.streaming.feeds import process_available_batches
from revspine.workspace import Scratch

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def process_record_histories(
    events: DataFrame,
    record_key: Sequence[str],
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    having: Callable[[Column], Column] | None = None,
) -> None:
    """Like ``process_available_batches``, but pass ``process_batch`` the full history of each record in a batch.

    Events are deduplicated, and ``is_new`` marks those first seen in the current batch. Each record's
    history is a single entry in Spark's state store, so other records' histories are not read. ``record_key``
    must identify an entity with a short history, such as an invoice, and never a whole account.

    If ``having`` is given, a record is held in state but not emitted until one of its events matches the predicate.
    """
    # In a stream, current_timestamp() is the batch timestamp, even on replay. It is only used to identify the batch.
    batch_timestamp = F.current_timestamp()
    event = F.struct(
        *(name for name in events.columns if name not in record_key),
        batch_timestamp.alias("batch")
    )
    histories = (
        events.withColumn("event", event)
        .groupBy(*record_key)
        .agg(F.collect_set("event").alias("events"))
    )
    if having is not None:
        histories = histories.filter(F.exists("events", having))
    history_events = histories.select(*record_key, F.inline("events")).withColumn(
        "is_new", F.col("batch") == batch_timestamp
    )

    # Spark disables adaptive query execution (AQE) in stateful streams, whose partitioning must stay fixed. The
    # per-batch work is stateless and needs AQE to coalesce small partitions and split skewed ones.
    aqe_conf = {_AQE_ENABLED_KEY: events.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def materialize_and_process(batch_df: DataFrame, label: str) -> None:
        """Materialize the batch first: reading it commits the state, so it must be read in full, ideally once."""
        with with_settings(batch_df.sparkSession, aqe_conf), Scratch(
            batch_df.sparkSession, "batch"
        ) as scratch:
            process_batch(
                scratch.store(
                    batch_df.groupBy(*events.columns).agg(
                        F.bool_and("is_new").alias("is_new")
                    )
                ),
                label,
            )

    process_available_batches(history_events, folder, materialize_and_process)


def build_before_after_images(histories: DataFrame) -> DataFrame:
    """Return the event histories before a batch (``sign`` -1) and after it (``sign`` 1)."""
    return histories.withColumn(
        "sign", F.expr("explode(IF(is_new, array(1), array(-1, 1)))")
    ).drop("is_new")


class DeduplicatedChanges(AppendTable):
    """An append-only table that deduplicates redelivered changes."""

    def admit(self, changes: DataFrame, label: str) -> DataFrame:
        """Append and return previously unseen changes. Replaying a label returns the same rows.

        The duplicate lookup is limited to the batch's ``change_id`` range. IDs increase over time, so
        Parquet statistics let the scan skip all but the most recent files.
        """
        new_changes = changes.distinct()
        if self.exists():
            min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
            existing_ids = (
                self.read()
                .select("change_id")
                .filter(F.col("change_id").between(min_id, max_id))
            )
            new_changes = new_changes.join(existing_ids, "change_id", "left_anti")
        self.append(new_changes, label)
        return self.appended(label)


class RunningTotals(SnapshotTable):
    """A small snapshot table of per-key sums, updated incrementally by each batch."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = key

    def add(self, amounts: DataFrame, label: str) -> None:
        """Add the non-key columns of ``amounts`` to the totals, unless ``label`` was already applied."""
        sums = [
            F.sum(name).alias(name) for name in amounts.columns if name not in self.key
        ]
        if self.exists():
            amounts = amounts.unionByName(self.read())
        self.replace(amounts.groupBy(*self.key).agg(*sums), label)


class RevisionLog(AppendTable):
    """A merge-on-read table: each batch appends its changed rows, and the latest revision per key wins.

    Writes do not read existing rows, and filters on the key are pushed down to the file scan.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = key

    def revise(
        self, upserts: DataFrame, label: str, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert rows and write tombstones for the ``withdrawn`` keys. If a key is in both, the upsert wins."""
        revision = 2 * self._next_number()
        change_dfs = [
            upserts.withColumns({"_revision": F.lit(revision), "_holds": F.lit(True)})
        ]
        if withdrawn is not None:
            change_dfs.append(
                withdrawn.withColumns(
                    {"_revision": F.lit(revision - 1), "_holds": F.lit(False)}
                )
            )
        self.append(union_all(change_dfs), label)

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        log_df = self.read()
        columns = log_df.drop("_revision", "_holds").columns
        latest_revision = F.max(
            F.struct(
                "_revision",
                "_holds",
                *(name for name in columns if name not in self.key)
            )
        )
        latest_df = (
            log_df.groupBy(*self.key)
            .agg(latest_revision.alias("last"))
            .select(*self.key, "last.*")
        )
        return latest_df.filter("_holds").select(*columns)
