"""Exactly-once ingestion of a change feed, including late-arriving and rewritten files."""

import math
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revspine import filesystem
from revspine.functions.dates import timestamp_ntz_literal
from revspine.operators.frames import from_rows
from revspine.sinks.tables import Version, VersionedFolder
from revspine.sources.inputs import read_source, resolve_source_path
from revspine.sources.schemas import FEED_SCHEMAS

_FILE_LISTING_SCHEMA = "path string, size long, modified long"

# By default Spark ignores a file whose timestamp is a week older than the newest one seen.
_MAX_FILE_AGE = "36500d"

# Upper limit on files per micro-batch, regardless of backlog size.
_MAX_FILES_PER_BATCH = 1000


class ChangeBatch(NamedTuple):
    """Changes from one arrival period. A label always identifies the same changes."""

    label: str
    changes: DataFrame


class Inbox(VersionedFolder):
    """A job's staging area for a change feed: one version per ingestion run, partitioned by arrival period.

    Progress is tracked by file rather than by ``loaded_at``, so a file is ingested regardless of
    the age of its rows. A file overwritten at the same path contributes only its new rows.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        super().__init__(spark, f"{folder}/inbox/{feed}")
        self._feed = feed
        self._files_per_batch = _MAX_FILES_PER_BATCH

    def receive(self, source_dir: str, period_count: int) -> "Inbox":
        """Stage new changes from the feed (a file or a directory) as up to ``period_count`` batches."""
        listing = self.spark.read.format("binaryFile").load(
            resolve_source_path(self.spark, source_dir, self._feed)
        )
        files = listing.select(
            "_metadata.file_path", "length", F.unix_micros("modificationTime")
        )
        pending_files = self._unseen(files.toDF("path", "size", "modified")).collect()
        if not pending_files:
            return self

        feed = read_source(self.spark, source_dir, self._feed)
        changes = feed.select(
            *FEED_SCHEMAS[self._feed].names, F.col("_metadata.file_path").alias("file")
        )
        changes = changes.filter(
            F.col("file").isin([file.path for file in pending_files])
        )
        if rewritten_paths := [
            file.path for file in pending_files if file.is_rewritten
        ]:
            ingested = self._read(
                self.versions, f"{FEED_SCHEMAS[self._feed].toDDL()}, file string"
            )
            changes = changes.exceptAll(
                ingested.filter(F.col("file").isin(rewritten_paths))
            )
        period = _assign_arrival_period(
            *changes.agg(F.min("loaded_at"), F.max("loaded_at")).first(), period_count
        )

        def write_version(path: str) -> None:
            changes.withColumn("period", period).write.parquet(
                f"{path}/changes", partitionBy="period"
            )
            from_rows(self.spark, pending_files, _FILE_LISTING_SCHEMA).coalesce(
                1
            ).write.parquet(f"{path}/files")

        self.save(write_version)
        file_count = len(
            self._read([self.latest()], FEED_SCHEMAS[self._feed]).inputFiles()
        )
        self._files_per_batch = min(
            max(math.ceil(file_count / period_count), 1), _MAX_FILES_PER_BATCH
        )
        return self

    def loads_after(self, label: str) -> list[ChangeBatch]:
        """Return the batches after ``label`` in arrival order, or all batches if it is not a batch label."""
        run_id, _, period = label.partition("_")
        last_offset = (int(run_id), int(period)) if run_id.isdigit() else (0, 0)
        reader = self.spark.read.schema(FEED_SCHEMAS[self._feed])
        paths = {}
        for version in (
            version for version in self.versions if version.number >= last_offset[0]
        ):
            for name in filesystem.children(
                self.spark, f"{version.path}/changes", "period=*"
            ):
                paths[version.number, int(name.removeprefix("period="))] = (
                    f"{version.path}/changes/{name}"
                )
        pending = sorted(offset for offset in paths if offset > last_offset)
        return [
            ChangeBatch(f"{run_id}_{period}", reader.parquet(paths[run_id, period]))
            for run_id, period in pending
        ]

    def stream(self) -> DataFrame:
        """Stream all staged changes, reading the latest version in about one micro-batch per period."""
        changes = (
            self.spark.readStream.schema(FEED_SCHEMAS[self._feed])
            .options(
                maxFilesPerTrigger=self._files_per_batch,
                maxFileAge=_MAX_FILE_AGE,
                recursiveFileLookup=True,
            )
            .parquet(f"{self.path}/*/changes")
        )
        run_id = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-data/changes/[^/]+/[^/]+$", 1
        ).cast("int")
        aborted_run_ids = [version.number for version in self.stopped()]
        return (
            changes.filter(~run_id.isin(aborted_run_ids))
            if aborted_run_ids
            else changes
        )

    def _unseen(self, files: DataFrame) -> DataFrame:
        """Return new or modified files, flagging previously ingested paths with ``is_rewritten``."""
        if not self.exists():
            return files.withColumn("is_rewritten", F.lit(False))
        known_files = self.spark.read.schema(_FILE_LISTING_SCHEMA).parquet(
            *(f"{version.path}/files" for version in self.versions)
        )
        known_paths = (
            known_files.select("path")
            .distinct()
            .withColumn("is_rewritten", F.lit(True))
        )
        return files.subtract(known_files).join(known_paths, "path", "left")

    def _read(self, versions: Sequence[Version], schema: StructType | str) -> DataFrame:
        paths = (f"{version.path}/changes" for version in versions)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _assign_arrival_period(
    start: datetime | None, end: datetime | None, period_count: int
) -> Column:
    """Bucket ``loaded_at`` into ``period_count`` equal periods between ``start`` and ``end``."""
    bounds = (
        [start + (end - start) * i // period_count for i in range(1, period_count)]
        if start
        else []
    )
    return sum(
        (
            (F.col("loaded_at") > timestamp_ntz_literal(bound)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
