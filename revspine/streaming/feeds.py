"""Read change feeds as streams and process all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revspine import filesystem
from revspine.incremental.inbox import Inbox
from revspine.operators.frames import from_rows
from revspine.session import shuffle_partitions, with_settings
from revspine.sinks.tables import SnapshotTable

# State is unbounded without a watermark, so keep it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, source_dir: str, name: str, folder: str, batch_count: int
) -> DataFrame:
    """Stream a feed's new changes in about ``batch_count`` micro-batches, ordered by arrival time."""
    return Inbox(spark, folder, name).receive(source_dir, batch_count).stream()


def read_initial_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Stream the initial state as a single batch. Only the first run under ``folder`` evaluates ``df``."""
    snapshot = SnapshotTable(df.sparkSession, f"{folder}/opening")
    if not snapshot.exists():
        snapshot.replace(df)
    return df.sparkSession.readStream.schema(df.schema).parquet(snapshot.latest().path)


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch(batch_df, label)`` for each new micro-batch, checkpointing under ``folder``.

    If a feed has never received a file, ``process_batch`` gets one empty batch so that its tables are created.
    """
    checkpoint_dir = f"{folder}/progress"
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
    ).outputMode("update")
    with with_settings(
        spark,
        {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        },
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not filesystem.children(spark, f"{checkpoint_dir}/commits"):
        process_batch(from_rows(spark, [], stream.schema.toDDL()), "empty")
