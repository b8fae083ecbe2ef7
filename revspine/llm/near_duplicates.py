"""Near-duplicate detection using LSH banding over HyperMinHash sketches, with exact verification.

Exact duplicates are first collapsed to one representative. Representatives with a matching band of
registers share a bucket. Bucket size is unbounded, so instead of enumerating all pairs there are two passes:

1. Compare every member with its bucket's pivot (smallest id). This takes linear time and connects a
   cluster of near duplicates of any size.
2. If a bucket still spans multiple components, compare the members outside its largest component
   with all of its members. Every pair in a bucket is then either checked or already connected.

Both passes partition their comparisons into tiles of bounded size. Sketches filter out most pairs
in a tile, and text is fetched only for the remaining documents.

Boilerplate shared by many documents produces large buckets of dissimilar members. Before the
second pass, members with too many unique shingles to reach the threshold are pruned from these buckets.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revspine.llm import hyperminhash
from revspine.llm.components import find_connected_components
from revspine.llm.corpus import select_texts_with_ids
from revspine.llm.similarity import ANY_BAND, BOTH, LEFT, RIGHT, Similarity
from revspine.operators.joins import skew_join
from revspine.workspace import Scratch

# Per-document overhead added to the shingle count when sizing tiles. Bounds the pairs per tile for very short texts.
_DOCUMENT_WEIGHT = 400

# With at least this many probes, counting a bucket's shingles is cheaper than comparing its members.
_LARGE_GROUP_THRESHOLD = 100


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` for each row. Text is split on ASCII whitespace and ASCII letters are lowercased. Text shorter
    than a shingle counts as one shingle. Null or blank text has no shingles and matches nothing.
    Rows with a null id are dropped. Rows that share an id are all returned, but count as one node.

    Every edge is verified against the full shingle sets. Banding misses a pair exactly at the threshold
    with probability at most ``false_negative_rate``, and more similar pairs far less often. Each task
    holds the shingle sets of two blocks of about ``block_shingles`` each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    similarity = Similarity(
        shingle_words,
        Fraction(str(threshold)),
        hyperminhash.band_width(threshold, false_negative_rate),
    )
    texts = select_texts_with_ids(docs, id_column, text_column)

    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(
            texts.mapInArrow(
                similarity.sketch,
                "doc_id long, digest binary, n_shingles long, registers binary",
            )
        )
        representatives = scratch.store(_deduplicate_sketches(sketches))
        members = scratch.store(_find_candidate_buckets(representatives, similarity))
        candidate_sketches = representatives.drop("digest").join(
            members, "doc_id", "left_semi"
        )
        candidates = scratch.store(
            candidate_sketches.join(texts, "doc_id").dropDuplicates(["doc_id"])
        )

        def find_component_roots(groups: DataFrame) -> DataFrame:
            with_sizes = scratch.store(
                skew_join(
                    groups,
                    candidates.select("doc_id", "n_shingles"),
                    ["doc_id"],
                    "inner",
                )
            )
            return find_connected_components(
                _find_verified_edges(
                    _partition_into_tiles(with_sizes, block_shingles),
                    candidates,
                    similarity,
                ),
                scratch,
            )

        first_pass_roots = find_component_roots(_group_by_pivot(members))
        unresolved_groups = scratch.store(
            _group_cross_component_buckets(
                _resolve_components(members, "doc_id", first_pass_roots)
            )
        )
        second_pass_roots = find_component_roots(
            _prune_low_overlap_members(unresolved_groups, candidates, similarity)
        )

        with_representative = skew_join(
            sketches,
            representatives.select("digest", F.col("doc_id").alias("original")),
            ["digest"],
        )
        assignments = with_representative.select(
            "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original")
        )
        assignments = _resolve_components(
            _resolve_components(assignments, "original", first_pass_roots),
            "component",
            second_pass_roots,
        )
        is_root = (F.col("doc_id") == F.col("component")).alias("kept")
        return scratch.result(
            assignments.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                is_root,
            )
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Deduplicate the sketches of non-blank texts by digest, keeping the smallest id."""
    sketch_columns = (
        F.any_value(name).alias(name) for name in ("n_shingles", "registers")
    )
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_columns)
    )


def _find_candidate_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``band``, ``bucket`` and ``pivot`` (smallest id) for LSH buckets with at least two members."""
    band_bytes = similarity.band_width * hyperminhash.REGISTER_DTYPE.itemsize
    keys = [
        F.xxhash64(F.lit(n), F.substring("registers", n * band_bytes + 1, band_bytes))
        for n in range(similarity.bands)
    ]
    entries = sketches.select(
        "doc_id", F.posexplode(F.array(*keys)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return skew_join(
        entries, buckets.filter(F.col("size") > 1).drop("size"), ["bucket"], "inner"
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one group per pivot from the members of all its buckets, with the pivot as the only probe."""
    doc_id = F.col("doc_id")
    groups = members.select(F.col("pivot").alias("group"), doc_id).distinct()
    return groups.withColumns(
        {
            "band": F.lit(ANY_BAND),
            "component": doc_id,
            "probes": doc_id == F.col("group"),
        }
    )


def _group_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Build one group per bucket that spans multiple components; members outside the largest component are probes."""
    probe_count = F.sum("count") - F.max("count")
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            probe_count.alias("probe_count"),
        )
        .filter(F.col("probe_count") > 0)
    )
    is_probe = (F.col("component") != F.col("largest")).alias("probes")
    unresolved_members = skew_join(members, unresolved_buckets, ["bucket"], "inner")
    return unresolved_members.select(
        F.col("bucket").alias("group"),
        "doc_id",
        "band",
        "component",
        is_probe,
        "probe_count",
    )


def _prune_low_overlap_members(
    groups: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop documents from large groups if they share too few shingles with all other large-group members combined.

    This overlap is an upper bound on the overlap with any single member, so no edge is lost.
    """
    is_large = F.col("probe_count") >= _LARGE_GROUP_THRESHOLD
    large_group_docs = candidates.join(groups.filter(is_large), "doc_id", "left_semi")
    unique_shingle_counts = (
        large_group_docs.select("doc_id", "text")
        .mapInArrow(
            similarity.shingle_owners, "shingle long, least long, greatest long"
        )
        .groupBy("shingle")
        .agg(F.min("least").alias("doc_id"), F.max("greatest").alias("greatest"))
        .filter(F.col("doc_id") == F.col("greatest"))
        .groupBy("doc_id")
        .count()
    )
    size = F.col("n_shingles")
    threshold = similarity.threshold
    low_overlap = unique_shingle_counts.join(candidates, "doc_id").filter(
        (size - F.col("count")) * threshold.denominator < size * threshold.numerator
    )
    return groups.filter(~is_large).unionByName(
        groups.filter(is_large).join(low_overlap, "doc_id", "left_anti")
    )


def _partition_into_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Partition each group into tiles so that each probe is paired with every other member in exactly one tile.

    Probes and non-probes are hashed into separate blocks, with probe blocks numbered first. A tile
    pairs a probe block with itself or with any later block.
    """
    weight = F.least(
        (F.col("n_shingles") + _DOCUMENT_WEIGHT) / block_shingles, F.lit(1.0)
    ).cast("decimal(18,12)")
    block_counts = groups.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probes"), weight))).cast("long").alias("probing"),
        F.ceil(F.sum(F.when(~F.col("probes"), weight))).cast("long").alias("passive"),
    )
    member_hash = F.xxhash64("group", "doc_id")
    probe_block_count = F.col("probing")
    block = F.when(F.col("probes"), F.pmod(member_hash, probe_block_count)).otherwise(
        probe_block_count + F.pmod(member_hash, F.col("passive"))
    )
    partner_count = probe_block_count + F.coalesce(
        F.when(F.col("probes"), F.col("passive")), F.lit(0)
    )
    replicated = (
        skew_join(groups, block_counts, ["group"], "inner")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    side = F.when(F.col("block") < F.col("partner"), LEFT).when(
        F.col("block") > F.col("partner"), RIGHT
    )
    return replicated.select(
        tile.alias("tile"),
        side.otherwise(BOTH).alias("side"),
        "doc_id",
        "band",
        "component",
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough verified edges to connect all components that have similar documents within a tile."""
    with_sketches = skew_join(tiles, candidates.drop("text"), ["doc_id"], "inner")
    screened = _map_by_tile(
        with_sketches, similarity.screen, with_sketches.schema
    ).select(*tiles.columns)
    return _map_by_tile(
        skew_join(screened, candidates, ["doc_id"], "inner"),
        similarity.confirm,
        "first long, second long",
    )


def _map_by_tile(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "side", "doc_id")
        .mapInArrow(func, schema)
    )


def _resolve_components(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Set ``component`` to the root of ``node_column``, falling back to the node itself if it is not in ``roots``."""
    joined = skew_join(df, roots.withColumnRenamed("node", node_column), [node_column])
    return joined.withColumn("component", F.coalesce("root", node_column)).drop("root")
