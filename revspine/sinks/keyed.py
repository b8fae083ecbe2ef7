"""A merge-on-read Parquet table that supports upserts by key without a full rewrite.

Changed keys are spread across all files of a large table, so rewriting the affected files would
rewrite everything on each load. An update therefore writes only a delta, and reads filter out
older rows with the same keys. Deltas are periodically compacted into a full snapshot.
Snapshots are bucketed by key, so reads shuffle only the changed keys, never the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators.frames import union_all
from revspine.operators.joins import skew_join
from revspine.sinks.bucketed import read_bucketed, write_bucketed
from revspine.sinks.tables import Version, VersionedFolder

# Label suffix that marks a version as a full snapshot.
_FULL_SUFFIX = ".full"

# Stored with every delta row: its version number, whether it adds data, and whether it supersedes older rows.
_METADATA_COLUMNS = ("_version", "_adds", "_retires")


class KeyedTable(VersionedFolder):
    """A table that allows multiple rows per key and treats null as a regular key value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order_by: Sequence[str] = (),
        updates_per_compaction: int = 20,
    ):
        """Open the table. Snapshots are sorted by ``order_by`` to enable Parquet data skipping on those columns."""
        super().__init__(spark, path)
        self.key = key
        self.order_by = order_by
        self.updates_per_compaction = updates_per_compaction
        self._copies: dict[Version, tuple[DataFrame, DataFrame]] = {}

    def position(self) -> str:
        """Return the label of the latest committed version, without the snapshot suffix."""
        return self.latest().label.removesuffix(_FULL_SUFFIX)

    def has(self, label: str) -> bool:
        """Return whether a delta or full snapshot with this label has been committed."""
        return super().has(label) or super().has(label + _FULL_SUFFIX)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with a full snapshot of ``df``."""
        self.save(
            lambda path: write_bucketed(df, path, self.key, self.order_by),
            label + _FULL_SUFFIX,
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert ``df``, replacing all existing rows with matching keys."""
        self._commit(_with_change_flags(df, adds=True, retires=True), label)

    def amend(self, delete_keys: DataFrame, inserts: DataFrame, label: str) -> None:
        """Delete existing rows matching ``delete_keys`` and add ``inserts``, whatever their keys, in one commit."""
        tombstones = _with_change_flags(
            delete_keys.select(self.key), adds=False, retires=True
        )
        self._commit(
            union_all(
                [_with_change_flags(inserts, adds=True, retires=False), tombstones]
            ),
            label,
        )

    def compact(self) -> None:
        """Compact the deltas into a full snapshot, so reads become a plain scan again."""
        self.replace(self.read(), self.position())

    def read(self, without: DataFrame | None = None) -> DataFrame:
        """Return the current rows, excluding those whose keys are in ``without``."""
        return self._visible(_get_versions_since_snapshot(self.versions), without)

    def read_with_replaced(self) -> DataFrame:
        """Return the current rows plus some superseded ones. Avoids a join when stale rows are acceptable."""
        base_version, *_ = versions = _get_versions_since_snapshot(self.versions)
        dfs = list(self._copy(base_version)) if _is_full_snapshot(base_version) else []
        if deltas := _get_delta_versions(versions):
            dfs.append(
                self._read_parquet(deltas).filter("_adds").drop(*_METADATA_COLUMNS)
            )
        return union_all(dfs)

    def changes_since(self, version_number: int) -> DataFrame:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) by deltas after ``version_number``."""
        prior_versions = [
            version for version in self.versions if version.number <= version_number
        ]
        deltas = _get_delta_versions(self.versions[len(prior_versions) :])
        added = self._visible(deltas) if deltas else self.read().limit(0)
        changes = [added.withColumn("sign", F.lit(1))]
        if prior_versions and deltas:
            removed = self._visible(
                _get_versions_since_snapshot(prior_versions),
                self._retiring(deltas),
                "left_semi",
            )
            changes.append(removed.withColumn("sign", F.lit(-1)))
        return union_all(changes)

    def _commit(self, df: DataFrame, label: str) -> None:
        self._write_parquet(
            df.withColumn("_version", F.lit(self._next_number())), label
        )
        if (
            len(_get_delta_versions(_get_versions_since_snapshot(self.versions)))
            >= self.updates_per_compaction
        ):
            self.compact()

    def _copy(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """Return the bucketed rows and the null-key rows of a full snapshot."""
        if version not in self._copies:
            self._copies[version] = read_bucketed(self.spark, version.path, self.key)
        return self._copies[version]

    def _retiring(self, deltas: Sequence[Version]) -> DataFrame:
        return self._read_parquet(deltas).filter("_retires")

    def _visible(
        self,
        versions: Sequence[Version],
        keys: DataFrame | None = None,
        how: str = "left_anti",
    ) -> DataFrame:
        """Merge ``versions`` and filter by any ``keys`` with a ``how`` join. Only the first may be a full snapshot."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        deltas, dfs = _get_delta_versions(versions), []
        key_filters = [] if keys is None else [(keys.select(self.key), how)]
        if deltas:
            latest_deletes = (
                self._retiring(deltas)
                .groupBy(self.key)
                .agg(F.max("_version").alias("_retired_by"))
            )
            df = skew_join(
                self._read_parquet(deltas).filter("_adds"),
                latest_deletes,
                [self.key],
                match_nulls=True,
            )
            df = df.filter("_retired_by IS NULL OR _retired_by <= _version").drop(
                "_retired_by", *_METADATA_COLUMNS
            )
            dfs.append(
                df
                if keys is None
                else skew_join(df, keys.select(self.key), [self.key], how, True)
            )
            key_filters.append((self._retiring(deltas).select(self.key), "left_anti"))
        if _is_full_snapshot(versions[0]):
            bucketed_df, null_key_df = self._copy(versions[0])
            for filter_keys, join_type in key_filters:
                # A null-safe join cannot use the buckets, so null keys are matched separately.
                bucketed_df = bucketed_df.join(
                    filter_keys.distinct(), self.key, join_type
                ).select(*bucketed_df.columns)
                has_null_key = (
                    filter_keys.filter(F.isnull(self.key))
                    .agg(F.count("*") > 0)
                    .scalar()
                )
                null_key_df = null_key_df.filter(
                    has_null_key == (join_type == "left_semi")
                )
            dfs = [bucketed_df, null_key_df, *dfs]
        return union_all(dfs)


def _with_change_flags(df: DataFrame, adds: bool, retires: bool) -> DataFrame:
    return df.withColumns({"_adds": F.lit(adds), "_retires": F.lit(retires)})


def _is_full_snapshot(version: Version) -> bool:
    return version.label.endswith(_FULL_SUFFIX)


def _get_delta_versions(versions: Sequence[Version]) -> list[Version]:
    return [version for version in versions if not _is_full_snapshot(version)]


def _get_versions_since_snapshot(versions: Sequence[Version]) -> Sequence[Version]:
    return versions[
        max(
            (
                index
                for index, version in enumerate(versions)
                if _is_full_snapshot(version)
            ),
            default=0,
        ) :
    ]
