"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The mix has one slot per block. Slot ``j`` maps to the point
``j`` times the golden ratio, modulo 1, and is assigned to the source whose cumulative weight interval
contains that point. A source's n-th slot holds its n-th block. Golden-ratio points are evenly
distributed, so any contiguous range of the mix closely matches the target proportions.

Only the sources table, which has one row per source, is processed in a single task.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.llm.offsets import with_offset
from revspine.llm.words import WORD_PATTERN
from revspine.operators.joins import skew_join
from revspine.workspace import materialize

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Bin size, in points, used to turn the range join between points and sources into an equi-join.
_CELL_POINTS = 64


def compute_document_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized so that the text is scanned only once.

    Null text has size 0, and a null source is treated as a regular source. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the largest.
    """
    size = F.coalesce(
        F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    metadata = F.struct(
        size.alias("size"), F.col(source_column).cast("string").alias("source")
    )
    sizes = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), metadata.alias("document")
    )
    deduplicated = (
        sizes.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("document").alias("document"))
    )
    return materialize(
        deduplicated.select("doc_id", "document.source", "document.size"), "sizes"
    )


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum the word counts from :func:`compute_document_sizes` into a ``source_size`` per ``source``."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``, and materialize the result.

    A ``fraction`` of the total word count is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the others by weight.
    A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)

    # Water-filling: sources saturate in order of cap / weight. For each source, assume all earlier ones are capped
    # and allocate the rest. Each estimate is a lower bound on the words per unit weight, and one of them is exact.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "source")
    global_window = Window.partitionBy()
    preceding_caps = (
        F.sum(cap).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    preceding_weight = (
        F.sum(weight).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
    estimate = F.try_divide(
        F.sum("source_size").over(global_window) * fraction - preceding_caps,
        F.sum(weight).over(global_window) - preceding_weight,
    )
    words_per_weight = F.coalesce(F.max("_guess").over(global_window), F.lit(0.0))
    targets = sources.withColumn("_guess", estimate).withColumn(
        "target", F.least(cap, weight * words_per_weight)
    )
    return materialize(
        targets.select("source", "source_size", "weight", "target"), "targets"
    )


def mix_sources(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Mix the documents from :func:`compute_document_sizes` according to the targets from :func:`with_targets`.

    Returns one row per document segment in a block: ``slot`` (the block's zero-based, consecutive index
    in the mix), ``slot_offset``, ``source``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    Each source contributes its target, rounded to whole words, so only its last block may be partial and only its
    last document truncated. No document is repeated until its source is exhausted. Documents without words
    and sources without a target are omitted. The result is deterministic for a given input and seed.
    """
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.filter((F.col("quota") > 0) & (F.col("source_size") > 0))
    slots = _build_schedule(
        quotas.select("source", _parts("quota", F.lit(block_words)).alias("blocks"))
    )
    segments = skew_join(
        _split_into_blocks(sizes, quotas, block_words, seed),
        slots,
        ["source", "block"],
        "inner",
        match_nulls=True,
    )
    return segments.select(
        "slot", "slot_offset", "source", "doc_id", "epoch", "first_word", "n_words"
    )


def select_mixed_documents(
    docs: DataFrame, segments: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the untruncated rows of ``docs`` in mix order, once for each epoch that samples any of their words.

    All rows that share an id are returned, so deduplicate first.
    """
    occurrences = segments.groupBy("doc_id", "epoch").agg(
        F.min(F.struct("slot", "slot_offset")).alias("place")
    )
    packed = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    return (
        packed.join(occurrences, "doc_id")
        .orderBy("place.slot", "place.slot_offset")
        .select("row.*")
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, which is the slot's rank within that source.

    With ``n`` slots, points are quantized to multiples of ``1 / n`` and the golden ratio is rounded
    to a stride coprime with ``n``. Every point is then visited exactly once, so each source
    gets exactly as many slots as it has blocks.
    """
    slot_count = sources.agg(F.sum("blocks")).first()[0] or 0
    stride = next(
        step
        for step in count(round(slot_count / _GOLDEN_RATIO))
        if math.gcd(step, slot_count) == 1
    )
    point = (F.col("id").cast("decimal(19,0)") * stride % max(slot_count, 1)).cast(
        "long"
    )
    points = sources.sparkSession.range(slot_count).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    running_total = F.sum("blocks").over(
        Window.orderBy("source").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    intervals = sources.select(
        "source",
        (running_total - F.col("blocks")).alias("low"),
        (running_total - 1).alias("high"),
    )
    bins = intervals.withColumn(
        "cell",
        F.explode(
            F.sequence(_int_div("low", _CELL_POINTS), _int_div("high", _CELL_POINTS))
        ),
    )
    assignments = points.withColumn("cell", _int_div("point", _CELL_POINTS)).join(
        bins, "cell"
    )
    assignments = assignments.filter(
        F.col("point").between(F.col("low"), F.col("high"))
    ).select("slot", "source")
    return with_offset(assignments, ["source"], ["slot"], slot_count, F.lit(1), "block")


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch, split them at block boundaries and truncate at the quota."""
    occurrences = (
        skew_join(
            sizes.filter(F.col("size") > 0),
            quotas,
            ["source"],
            "inner",
            match_nulls=True,
        )
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), _parts("quota", F.col("source_size")).cast("int") - 1
                )
            ),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    segments = (
        with_offset(
            occurrences,
            ["source", "epoch"],
            ["draw", "doc_id"],
            2**64,
            F.col("size"),
            "in_epoch",
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("in_epoch"))
        .withColumn("last", F.least(F.col("start") + F.col("size"), "quota") - 1)
        .filter(F.col("start") < F.col("quota"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _int_div("start", block_words), _int_div("last", block_words)
                )
            ),
        )
    )
    block_start = F.col("block") * block_words
    first = F.greatest("start", block_start)
    last = F.least("last", block_start + block_words - 1)
    return segments.withColumns(
        {
            "slot_offset": first - block_start,
            "first_word": first - F.col("start"),
            "n_words": last - first + 1,
        }
    )


def _int_div(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))


def _parts(column: str, divisor: Column) -> Column:
    """Return the ceiling division of ``column`` by ``divisor``. Values must be positive."""
    return F.call_function("div", F.col(column) - 1, divisor) + 1
