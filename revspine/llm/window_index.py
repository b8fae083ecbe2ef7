"""An index mapping each word window in a corpus to the block where it first occurs.

A window's hash determines its bucket and a 32-bit fingerprint. Entries are packed into arrays, one
row per bucket and text chunk, which costs about nine shuffle bytes per window. The bucket count
scales with the corpus size, so a bucket always fits in a task.

Only a window's first occurrence in each chunk goes to the shared bucket. Its duplicates are matched
against it in a chunk-local bucket, so very frequent passages do not cause bucket skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.llm.arrays import rebatch_by_size, to_list_array, mix64, find_run_offsets
from revspine.llm.buckets import BUCKET_KEYS, group_by_bucket
from revspine.llm.words import split_words, hash_windows
from revspine.session import shuffle_partitions

_ENTRIES_SCHEMA = (
    "bucket long, fingerprint array<int>, doc_id array<long>, start array<int>"
)
_MATCHES_SCHEMA = "bucket long, doc_id array<long>, start array<int>, source_id array<long>, source_start array<int>"
_MATCH_SPANS_SCHEMA = (
    "doc_id long, first_word int, n_windows int, source_id long, source_start int"
)

_CHUNK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20

# The session's shuffle partitions are sized for compressed text, and the index is about twice as large.
_TASKS_PER_PARTITION = 2


def repeated_stretches(
    texts: DataFrame, window: int, block_words: int, fingerprint_bits: int = 32
) -> DataFrame:
    """Find spans of consecutive windows whose fingerprints first occur earlier, all in the same source block.

    ``texts`` has ``doc_id`` and binary ``text``. A span covers ``n_windows`` (at most ``block_words``) starting
    at ``first_word`` of ``doc_id``. Its source block starts at ``source_start`` of ``source_id``.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // _TEXT_BYTES_PER_BUCKET + 1, num_partitions)
    num_tasks = min(num_buckets, _TASKS_PER_PARTITION * num_partitions)

    # Sorting also keeps chunk boundaries deterministic across task retries.
    sorted_df = texts.sortWithinPartitions("doc_id")
    entries_df = sorted_df.mapInArrow(
        lambda batches: _build_index_entries(
            batches, window, num_buckets, fingerprint_bits
        ),
        _ENTRIES_SCHEMA,
    )
    matches_df = group_by_bucket(entries_df, num_tasks).applyInArrow(
        lambda table: _find_matches(table, num_buckets, block_words), _MATCHES_SCHEMA
    )
    return group_by_bucket(matches_df, num_partitions).applyInArrow(
        lambda table: _merge_matches_into_spans(table, block_words), _MATCH_SPANS_SCHEMA
    )


def _build_index_entries(
    batches: Iterator[pa.RecordBatch],
    window: int,
    num_buckets: int,
    fingerprint_bits: int,
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(
        rebatch_by_size(batches, "text", _CHUNK_BYTES), start=1
    ):
        hashes, text_idx, start = hash_windows(split_words(chunk["text"]), window)
        positions = {
            "doc_id": chunk["doc_id"].to_numpy()[text_idx],
            "start": start.astype(np.int32),
        }
        duplicate_idx, offsets = _find_duplicate_key_runs(hashes)
        first_idx = np.repeat(
            np.minimum.reduceat(duplicate_idx, offsets[:-1]), np.diff(offsets)
        )

        bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
            np.min_scalar_type(num_buckets)
        )
        fingerprint = (hashes & (2**fingerprint_bits - 1)).astype(np.int32)
        distinct_idx = np.delete(
            np.arange(len(hashes)), duplicate_idx[duplicate_idx != first_idx]
        )
        yield _pack_by_bucket(
            bucket_ids[distinct_idx],
            {"fingerprint": fingerprint, **positions},
            distinct_idx,
        )

        local_bucket_id = -(TaskContext.get().partitionId() << 32 | chunk_id)
        fingerprint[duplicate_idx] = first_idx
        yield _pack_by_bucket(
            np.full(len(duplicate_idx), local_bucket_id),
            {"fingerprint": fingerprint, **positions},
            np.sort(duplicate_idx),
        )


def _find_matches(entries: pa.Table, num_buckets: int, block_words: int) -> pa.Table:
    """Match each duplicate window to the block where its fingerprint first occurs, bucketed by the duplicate's block."""
    fingerprint, doc_id, start = _flatten_list_columns(entries)
    duplicate_idx, offsets = _find_duplicate_key_runs(fingerprint)
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (start[duplicate_idx], doc_id[duplicate_idx], fingerprint[duplicate_idx])
        )
    ]
    doc_id = doc_id[duplicate_idx]
    start = start[duplicate_idx]
    first_idx = np.repeat(offsets[:-1], np.diff(offsets))

    match_idx = np.flatnonzero(
        (doc_id != doc_id[first_idx]) | (start != start[first_idx])
    )
    match_idx = match_idx[np.lexsort((start[match_idx], doc_id[match_idx]))]
    block_start = start - start % block_words
    bucket_ids = (
        mix64(
            mix64(doc_id[match_idx].astype(np.uint64))
            + block_start[match_idx].astype(np.uint64)
        )
        % num_buckets
    )
    matches = {
        "doc_id": doc_id,
        "start": start,
        "source_id": doc_id[first_idx],
        "source_start": block_start[first_idx],
    }
    return pa.table(_pack_by_bucket(bucket_ids, matches, match_idx))


def _merge_matches_into_spans(matches: pa.Table, block_words: int) -> pa.Table:
    columns = _flatten_list_columns(matches)
    order = np.lexsort(columns[1::-1])
    distinct_idx = order[find_run_offsets(columns[0][order], columns[1][order])[:-1]]
    doc_id, start, source_id, source_start = (
        column[distinct_idx] for column in columns
    )

    offsets = find_run_offsets(
        doc_id,
        start // block_words,
        start - np.arange(len(start)),
        source_id,
        source_start,
    )
    first_idx = offsets[:-1]
    spans = {
        "doc_id": doc_id[first_idx],
        "first_word": start[first_idx],
        "n_windows": np.diff(offsets).astype(np.int32),
    }
    return pa.table(
        {
            **spans,
            "source_id": source_id[first_idx],
            "source_start": source_start[first_idx],
        }
    )


def _find_duplicate_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur more than once, sorted by key, and the offsets of each key's run."""
    order = np.argsort(keys)
    run_lengths = np.diff(find_run_offsets(keys[order]))
    duplicate_idx = order[np.repeat(run_lengths > 1, run_lengths)]
    return duplicate_idx, find_run_offsets(keys[duplicate_idx])


def _pack_by_bucket(
    bucket_ids: np.ndarray, columns: dict[str, np.ndarray], indices: np.ndarray
) -> pa.RecordBatch:
    """Pack the column values at ``indices`` into one row of lists per bucket; ``bucket_ids`` aligns with ``indices``."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets, indices = find_run_offsets(bucket_ids[order]), indices[order]
    list_columns = {
        name: to_list_array(offsets, column[indices])
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def _flatten_list_columns(table: pa.Table) -> list[np.ndarray]:
    """Flatten each list column of a bucket into a single NumPy array."""
    return [
        column.combine_chunks().flatten().to_numpy()
        for column in table.drop_columns(BUCKET_KEYS).columns
    ]
