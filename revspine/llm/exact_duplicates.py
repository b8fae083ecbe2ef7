"""Exact deduplication by Grace hashing.

Records are hash-partitioned by content into buckets that should fit in memory. A task loads each
bucket into an open-addressing hash table that compares full contents, so hash collisions never
produce false duplicates. Records that do not fit are spilled to shared storage and repartitioned
with a different hash seed, until every bucket fits.

Before the first shuffle, each task runs a map-side partial aggregation with the same kind of table.
A text that makes up a third of the corpus is therefore shuffled about once per task, not once per copy.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revspine.llm.buckets import BUCKET_KEYS, group_by_bucket
from revspine.llm.corpus import select_texts_with_ids
from revspine.operators.frames import union_all
from revspine.session import shuffle_partitions
from revspine.workspace import Scratch

# A record is one task's partial aggregate for a text. Its content is set to null after final aggregation.
_RECORD_FIELDS = [
    ("record", pa.int64()),
    ("content", pa.binary()),
    ("group_size", pa.int64()),
    ("keep_id", pa.int64()),
]
_PARTIAL_AGG_SCHEMA = pa.schema([*_RECORD_FIELDS, ("doc_id", pa.int64())])
_FINAL_AGG_SCHEMA = pa.schema([*_RECORD_FIELDS, ("text_sha256", pa.string())])

# Hash table memory per group, excluding its content.
_GROUP_OVERHEAD_BYTES = 256


@dataclass
class DuplicateGroup:
    """The running aggregate for records with identical content, identified by the first record added."""

    record: int
    content: bytes
    group_size: int
    keep_id: int


class ContentHashTable:
    """An open-addressing hash table with linear probing that maps full contents to their groups.

    It accepts new keys until it holds ``capacity`` bytes, so a text of any size fits in an empty table.
    """

    def __init__(self, capacity: int):
        self.groups: list[DuplicateGroup] = []
        self._room = capacity
        self._slots: list[DuplicateGroup | None] = [None] * (
            2 * (capacity // _GROUP_OVERHEAD_BYTES + 1)
        )

    def add(
        self, record: int, content: bytes, group_size: int, keep_id: int
    ) -> DuplicateGroup | None:
        """Merge a record into its group and return the group, or None if the content is new and the table is full."""
        slot = hash(content) % len(self._slots)
        while (group := self._slots[slot]) and group.content != content:
            slot = (slot + 1) % len(self._slots)
        if group:
            group.group_size += group_size
            group.keep_id = max(group.keep_id, keep_id)
        elif self._room > 0:
            group = self._slots[slot] = DuplicateGroup(
                record, content, group_size, keep_id
            )
            self.groups.append(group)
            self._room -= len(content) + _GROUP_OVERHEAD_BYTES
        return group


def group_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_case: bool = True,
    table_bytes: int = 32 << 20,
) -> DataFrame:
    """Group identical texts and flag the row with the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (a group key that is stable
    across runs) for every row. ``ignore_case`` lowercases ASCII letters only. Null text is treated as an
    empty string. Rows with a null id are dropped. Duplicate rows are each counted and returned.
    ``table_bytes`` limits the content a task holds in memory, and may be exceeded by one text.
    """
    texts_df = select_texts_with_ids(docs, id_column, text_column).withColumn(
        "record", F.monotonically_increasing_id()
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _aggregate_partial(batches, ignore_case, table_bytes)

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_final(batches, table_bytes)

    num_partitions = shuffle_partitions(docs.sparkSession)
    size_column = {"weight": F.length("content").cast("long") + _GROUP_OVERHEAD_BYTES}
    with Scratch(docs.sparkSession, "exact-duplicates") as scratch:
        current_df = partial_df = scratch.store(
            texts_df.mapInArrow(
                aggregate_partition, from_arrow_schema(_PARTIAL_AGG_SCHEMA)
            ).withColumns(size_column)
        )
        final_dfs = []
        for level in count():
            pending_bytes = current_df.agg(F.sum("weight")).first()[0] or 0
            if final_dfs and not pending_bytes:
                break
            # Size buckets to fill half a hash table, with the same number of buckets in every partition.
            num_buckets = num_partitions * (
                2 * pending_bytes // (table_bytes * num_partitions) + 1
            )
            bucket = F.pmod(
                F.xxhash64(F.lit(level), "content"), F.lit(num_buckets)
            ).alias("bucket")
            pending_df = current_df.where(F.col("content").isNotNull()).select(
                *dict(_RECORD_FIELDS), bucket
            )
            aggregated_df = group_by_bucket(pending_df, num_partitions).applyInArrow(
                aggregate_bucket, from_arrow_schema(_FINAL_AGG_SCHEMA)
            )
            current_df = scratch.store(aggregated_df.withColumns(size_column))
            final_dfs.append(current_df.where(F.col("content").isNull()))

        members_df = partial_df.where(F.col("doc_id").isNotNull()).select(
            "doc_id", "record"
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        joined_df = members_df.join(union_all(final_dfs), "record")
        return scratch.result(
            joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def _aggregate_partial(
    batches: Iterator[pa.RecordBatch], ignore_case: bool, table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one record per distinct text on each table flush, plus a row mapping each document to its record."""
    table = ContentHashTable(table_bytes)
    for batch in batches:
        members = []
        for doc_id, text, record in zip(*batch.to_pydict().values()):
            entry = record, text.lower() if ignore_case else text, 1, doc_id
            if not (group := table.add(*entry)):
                yield _to_record_batch(table)
                table = ContentHashTable(table_bytes)
                group = table.add(*entry)
            members.append({"doc_id": doc_id, "record": group.record})
        yield pa.RecordBatch.from_pylist(members, _PARTIAL_AGG_SCHEMA)
    yield _to_record_batch(table)


def _to_record_batch(table: ContentHashTable) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        list(map(vars, table.groups)), _PARTIAL_AGG_SCHEMA
    )


def _aggregate_final(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each record in a bucket with its group's final aggregates, or spill it unchanged.

    A full table never accepts new keys, so the records of a group are either all aggregated or all spilled.
    """
    table = ContentHashTable(table_bytes)
    record_groups = []
    for batch in batches:
        spilled = []
        for row in batch.drop_columns(BUCKET_KEYS).to_pylist():
            if group := table.add(**row):
                record_groups.append((row["record"], group))
            else:
                spilled.append(row)
        if spilled:
            yield pa.RecordBatch.from_pylist(spilled, _FINAL_AGG_SCHEMA)
    digests = {
        group.record: hashlib.sha256(group.content).hexdigest()
        for group in table.groups
    }
    rows = [
        {
            **vars(group),
            "record": record,
            "content": None,
            "text_sha256": digests[group.record],
        }
        for record, group in record_groups
    ]
    yield pa.RecordBatch.from_pylist(rows, _FINAL_AGG_SCHEMA)
