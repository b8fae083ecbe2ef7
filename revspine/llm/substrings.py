"""Substring deduplication using relative Lempel-Ziv parsing.

The corpus itself is the reference text: documents are split into blocks, and a passage can match
any block that contains it at an earlier position, ordered by document ID and then word offset.

1. Index every window of every block (see ``window_index``). The index maps each document segment
   to the source block to parse it against. No other block can contribute additional long factors.
2. Join each segment to its source block and factorize it greedily, comparing the actual words.
3. Report factors at least one window long as duplicate spans. After a factor, parsing resumes at
   the first window that extends past its end, so duplicates that cross a boundary are also found.

If the index reports a window that the source block does not contain, its fingerprint had a hash
collision. All its occurrences then map to the same wrong block, so they are compared with each other.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revspine.llm.arrays import rebatch_by_size
from revspine.llm.corpus import select_texts_with_ids
from revspine.llm.window_index import repeated_stretches
from revspine.llm.words import WORD_PATTERN
from revspine.operators.joins import skew_join
from revspine.workspace import Scratch

_SPAN_FIELDS = [("first_word", pa.int32()), ("n_words", pa.int32())]
_PARSED_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *_SPAN_FIELDS, ("unmatched", pa.binary())]
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)
_CHUNK_BYTES = 4 << 20


def deduplicate_substrings(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 20,
    block_words: int = 512,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts at an earlier position in the corpus.

    Returns ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (the disjoint removed spans) for each row. Words are split on ASCII
    whitespace and compared without normalization. Windows are matched against the original input.
    Null text is treated as empty, and rows with a null ID are dropped. Rows with the same ID are
    treated as one document, and its spans are removed from each of them.
    """
    spans_df = duplicate_spans(docs_df, id_column, text_column, window, block_words)
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*dict(_SPAN_FIELDS)))).alias("spans")
    )
    joined_df = select_texts_with_ids(docs_df, id_column, text_column).join(
        doc_spans_df, "doc_id", "left"
    )
    return joined_df.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_CLEANED_SCHEMA)
    ).withColumn("text", F.col("text").cast("string"))


def duplicate_spans(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 20,
    block_words: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``first_word`` (0-based) and ``n_words`` for each span :func:`deduplicate_substrings` removes.

    Spans may overlap. ``block_words`` limits how much text is parsed at once and does not affect which words are covered.
    """
    texts_df = select_texts_with_ids(docs_df, id_column, text_column)
    with Scratch(docs_df.sparkSession, "duplicate-spans") as scratch:
        segments_df = scratch.store(repeated_stretches(texts_df, window, block_words))
        excerpts_df = scratch.store(
            _extract_excerpts(texts_df, segments_df, window, block_words)
        )

        is_block = F.col("source_id").isNull()
        blocks_df = excerpts_df.where(is_block).select("doc_id", "first_word", "words")
        blocks_df = blocks_df.toDF("source_id", "source_start", "block")
        joined_df = skew_join(
            excerpts_df.where(~is_block),
            blocks_df,
            ["source_id", "source_start"],
            "inner",
        )
        parsed_df = scratch.store(
            joined_df.mapInArrow(
                partial(_factorize_batches, window=window),
                from_arrow_schema(_PARSED_SCHEMA),
            )
        )

        occurrence_rank = F.rank().over(
            Window.partitionBy("unmatched").orderBy("doc_id", "first_word")
        )
        collisions_df = parsed_df.where(F.col("unmatched").isNotNull()).withColumn(
            "occurrence", occurrence_rank
        )
        duplicates_df = collisions_df.where(F.col("occurrence") > 1).drop("occurrence")
        return scratch.result(
            parsed_df.where(F.col("unmatched").isNull())
            .union(duplicates_df)
            .drop("unmatched")
        )


def factorize(
    words: list[bytes], block: bytes, window: int, lead: float
) -> Iterator[tuple[int, int]]:
    """Greedily parse ``words`` against a space-delimited block, yielding ``(start, length)`` factors.

    A factor's word offset in the block minus its offset in ``words`` must be less than ``lead``. If fewer
    than ``window`` words match, the length is 0 and parsing advances by one word.
    """
    block, start = b" %s " % block, 0

    def is_unmatched(length: int) -> bool:
        match_offset = block.find(b" %s " % b" ".join(words[start : start + length]))
        return match_offset < 0 or block.count(b" ", 0, match_offset) - start >= lead

    while (remaining := len(words) - start) >= window:
        match_length = (
            bisect_left(range(remaining), True, lo=window, key=is_unmatched) - 1
            if is_unmatched(remaining)
            else remaining
        )
        yield start, match_length if match_length >= window else 0
        start += max(match_length - window + 1, 1)


def _extract_excerpts(
    texts_df: DataFrame, segments_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract the ``words`` of each segment and its source block in a single pass over the texts."""
    blocks_df = segments_df.select(
        "source_id", "source_start", F.lit(block_words)
    ).distinct()
    ranges_df = segments_df.unionByName(
        blocks_df.toDF("doc_id", "first_word", "n_windows"), allowMissingColumns=True
    )
    doc_ranges_df = ranges_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*ranges_df.columns[1:])).alias("wanted")
    )
    all_words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(WORD_PATTERN), 0
    )
    excerpt = F.slice(
        "all_words", F.col("first_word") + 1, F.col("n_windows") + (window - 1)
    )
    return (
        texts_df.join(doc_ranges_df, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("all_words", all_words)
        .select("doc_id", "all_words", F.inline("wanted"))
        .withColumn("words", F.array_join(excerpt, " ").cast("binary"))
        .drop("all_words", "n_windows")
    )


def _factorize_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's long factors, plus the span and text of any window not found in its source block."""
    for chunk in rebatch_by_size(batches, "block", _CHUNK_BYTES):
        spans = []
        for row in chunk.to_pylist():
            words = row["words"].split()
            lead = (
                row["first_word"] - row["source_start"]
                if row["doc_id"] == row["source_id"]
                else float("inf")
            )
            for start, length in factorize(words, row["block"], window, lead):
                span = {
                    "doc_id": row["doc_id"],
                    "first_word": row["first_word"] + start,
                    "n_words": length or window,
                }
                spans.append(
                    span
                    if length
                    else {**span, "unmatched": b" ".join(words[start : start + window])}
                )
        yield pa.RecordBatch.from_pylist(spans, _PARSED_SCHEMA)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        yield pa.RecordBatch.from_pylist(
            [_remove_spans(**row) for row in chunk.to_pylist()], _CLEANED_SCHEMA
        )


def _remove_spans(doc_id: int, text: bytes, spans: list[dict] | None) -> dict:
    words = text.split()
    retained_words = []
    removed_spans = []
    cursor = 0
    for span in spans or ():
        if span["first_word"] > cursor or not removed_spans:
            retained_words += words[cursor : span["first_word"]]
            removed_spans.append(span)
        cursor = max(cursor, span["first_word"] + span["n_words"])
        removed_spans[-1]["n_words"] = cursor - removed_spans[-1]["first_word"]
    retained_words += words[cursor:]
    counts = {"n_words": len(words), "n_removed": len(words) - len(retained_words)}
    return {
        "doc_id": doc_id,
        "text": b" ".join(retained_words),
        **counts,
        "removed": removed_spans,
    }
