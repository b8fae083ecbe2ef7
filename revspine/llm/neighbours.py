"""Approximate nearest-neighbour search using forests of random-projection trees.

The top-level index (see ``regions``) assigns each row to one region and routes each query to the most
promising ones. A region's rows are hash-partitioned by id into shards of bounded size, so even a heavily
duplicated vector cannot cause skew, and its queries are partitioned into blocks. Each task builds a forest over
one shard (see ``projection_forest``), searches it for one query block and ranks the candidates by exact distance.
A task emits only the top ``k`` per query, which are then merged across shards.

The required search effort depends on the data, so each forest is calibrated against brute-force search
on a sample of its own vectors and visits as many leaves as the target recall requires.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revspine.llm.arrays import counts_to_offsets, expand_group_indices, to_matrix
from revspine.llm.projection_forest import Forest, euclidean_distances
from revspine.llm.regions import fit_regions, assign_region, select_probe_regions
from revspine.operators.joins import skew_join
from revspine.workspace import materialize

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_REGION_KEYS = ["length", "region"]


def search_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.99,
    trees: int = 24,
    leaf_size: int = 32,
    shard_rows: int = 16_384,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance, with ties broken by the smaller id. Rows with
    the query's own id are excluded. Only vectors of the same dimension are compared. Rows with a null id
    and vectors that are null, all zero or contain a null or non-finite value are ignored.
    Results are deduplicated by id, keeping the smallest distance. Each task holds about ``shard_rows`` rows
    and as many queries. Regions are fitted on at most ``sample_rows`` rows collected to the driver, but every
    row is indexed. Lower both settings for vectors with thousands of dimensions.
    """
    if k < 1 or leaf_size < 2:
        raise ValueError("k must be at least 1 and leaf_size at least 2.")
    corpus = _select_valid_vectors(corpus, id_column, vector_column)
    queries = _select_valid_vectors(queries, id_column, vector_column)
    regions = fit_regions(corpus, k, recall, shard_rows, sample_rows, seed)
    corpus = corpus.withColumn("region", assign_region(regions))
    queries = queries.withColumn("region", F.explode(select_probe_regions(regions, k)))
    partition_counts = _parts(corpus, shard_rows, "shards").join(
        _parts(queries, shard_rows, "blocks"), _REGION_KEYS
    )
    partition_counts = materialize(partition_counts, "regions")
    salted_corpus = _salt_and_replicate(corpus, partition_counts, "shard", "block")
    salted_queries = _salt_and_replicate(queries, partition_counts, "block", "shard")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        index = _ShardIndex(shard, trees, leaf_size, seed)
        leaf_count = index.forest.leaves_for_recall(recall, k)
        return pa.concat_tables(
            index.nearest(*query, k, leaf_count)
            for query in zip(*_unpack_ids_and_vectors(block))
        ).combine_chunks()

    group_keys = *_REGION_KEYS, "shard", "block"
    candidates = (
        salted_corpus.groupBy(*group_keys)
        .cogroup(salted_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA))
    )
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            ),
        )
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class _ShardIndex:
    """A forest over the distinct vectors of a shard, with a mapping from each vector to its row ids."""

    def __init__(self, shard: pa.Table, trees: int, leaf_size: int, seed: int):
        ids, vectors = _unpack_ids_and_vectors(shard)
        unique_vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
        vector_indices, self._ids = np.unique(np.stack((vector_indices, ids)), axis=1)
        self._copies = np.bincount(vector_indices)
        self._first_copy = counts_to_offsets(self._copies)
        self.forest = Forest(unique_vectors, trees, leaf_size, seed)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, leaf_count: int
    ) -> pa.Table:
        """Return the ``k`` nearest candidates, doubling the number of leaves searched while there are too few."""
        candidates = self.forest.candidates(query, leaf_count)
        while len(candidates) < min(k + 1, len(self._copies)):
            leaf_count *= 2
            candidates = self.forest.candidates(query, leaf_count)
        scores = euclidean_distances(self.forest.vectors[candidates], query)

        # Keep the top k + 1 vectors and the first k + 1 ids per vector, since one may be the query itself.
        top_indices = np.flatnonzero(scores <= np.sort(scores)[: k + 1][-1])
        vector_indices, id_offsets = expand_group_indices(
            np.minimum(self._copies[candidates[top_indices]], k + 1)
        )
        ids = self._ids[
            self._first_copy[candidates[top_indices]][vector_indices] + id_offsets
        ]
        scores = scores[top_indices][vector_indices]
        order = np.lexsort((ids, scores))
        order = order[ids[order] != query_id][:k]
        return pa.table(
            [np.full(len(order), query_id), ids[order], scores[order]],
            schema=_NEIGHBOURS_SCHEMA,
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vectors = vectors.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.withColumn("length", F.size("vector"))


def _parts(df: DataFrame, rows_per_partition: int, output_column: str) -> DataFrame:
    """Compute the number of partitions needed for the rows of each region."""
    return df.groupBy(*_REGION_KEYS).agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_column)
    )


def _salt_and_replicate(
    df: DataFrame, partition_counts: DataFrame, salt_column: str, replica_column: str
) -> DataFrame:
    """Hash each row's id into ``salt_column`` and replicate the row for each ``replica_column`` value in its region."""
    return skew_join(df, partition_counts, _REGION_KEYS).select(
        *df.columns,
        F.pmod(F.xxhash64("id"), f"{salt_column}s").alias(salt_column),
        F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)).alias(
            replica_column
        ),
    )


def _unpack_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_matrix(table["vector"].combine_chunks())
