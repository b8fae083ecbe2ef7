"""Versioned Parquet tables in which an interrupted job cannot expose partial or duplicate writes.

Every write goes to a new numbered directory and is committed only once it has its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so readers always see complete versions. A write
may have a label, such as a batch number; reusing a committed label is a no-op, which makes retries
idempotent. Each table must have only one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revspine import filesystem

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-(.+)")
_SUCCESS_MARKER = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Label suffix for a compacted version, which supersedes the individual appends before it.
_COMPACTED_SUFFIX = ".pack"


class Version(NamedTuple):
    """One write to a table."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A directory of numbered versions.

    ``versions`` lists, oldest first, the versions already committed when this instance was created,
    plus those committed through it since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, filesystem.children(spark, path)),
        )
        self._attempts = [
            Version(int(match[1]), match[2], f"{path}/{match[0]}") for match in matches
        ]
        committed_paths = {
            f"{path}/{name}"
            for name in filesystem.children(spark, path, f"*/{_SUCCESS_MARKER}")
        }
        self.versions = [
            version for version in self._attempts if version.path in committed_paths
        ]
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions)

    def has(self, label: str | None) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.versions)

    def stopped(self) -> set[Version]:
        """Return the versions that were started but never committed."""
        return {*self._attempts} - {*self.versions}

    def latest(self) -> Version:
        """Return the latest committed version."""
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self.versions[-1]

    def save(self, write: Callable[[str], None], label: str | None = None) -> None:
        """Call ``write`` with the next version's path and commit it, unless ``label`` is already committed."""
        if self.has(label):
            return
        number = self._next_number()
        label = label or "data"
        version = Version(number, label, f"{self.path}/{number:08d}-{label}")
        self._attempts.append(version)
        write(version.path)
        filesystem.touch(self.spark, f"{version.path}/{_SUCCESS_MARKER}")
        self.versions.append(version)

    def _next_number(self) -> int:
        """Return the next version number. Numbers of uncommitted writes are never reused."""
        return self._attempts[-1].number + 1 if self._attempts else 1

    def _write_parquet(
        self, df: DataFrame, label: str | None, partition_by: str | None = None
    ) -> None:
        def write(path: str) -> None:
            df.write.parquet(path, partitionBy=partition_by)
            if partition_by and not filesystem.children(
                self.spark, path, f"{partition_by}=*"
            ):
                # An empty DataFrame produces no partitions, so write an empty file for schema inference.
                df.drop(partition_by).limit(0).write.parquet(
                    f"{path}/{partition_by}={_NULL_PARTITION}"
                )

        self._schema = df.schema
        self.save(write, label)

    def _read_parquet(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(version.path for version in versions))


class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on each write. Only the latest committed version is read."""

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._write_parquet(df, label, partition_by)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read_parquet([self.latest()])


class AppendTable(VersionedFolder):
    """An append-only table. Small appends are periodically compacted, rewriting each row at most once."""

    def __init__(self, spark: SparkSession, path: str, appends_per_pack: int = 100):
        super().__init__(spark, path)
        self.appends_per_pack = appends_per_pack

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically."""
        _, uncompacted = _split_by_compaction(self.versions)
        if len(uncompacted) >= self.appends_per_pack and not self.has(label):
            self._write_parquet(
                self._read_parquet(uncompacted),
                f"{uncompacted[-1].number}{_COMPACTED_SUFFIX}",
            )
        self._write_parquet(df, label)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read_once(self.versions)

    def appended(self, label: str) -> DataFrame:
        """Read the rows appended with ``label``."""
        return self._read_parquet([self.versions[self._place_of(label)]])

    def before(self, label: str) -> DataFrame:
        """Read the rows committed before the version with ``label``."""
        prior_versions = self.versions[: self._place_of(label)]
        return (
            self._read_once(prior_versions)
            if prior_versions
            else self.appended(label).limit(0)
        )

    def _place_of(self, label: str) -> int:
        return [version.label for version in self.versions].index(label)

    def _read_once(self, versions: Sequence[Version]) -> DataFrame:
        compacted, uncompacted = _split_by_compaction(versions)
        return self._read_parquet(compacted + uncompacted)


def _split_by_compaction(
    versions: Sequence[Version],
) -> tuple[list[Version], list[Version]]:
    compacted = [
        version for version in versions if version.label.endswith(_COMPACTED_SUFFIX)
    ]
    return compacted, [
        version
        for version in versions
        if not compacted or version.number > compacted[-1].number
    ]
