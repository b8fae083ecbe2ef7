"""Top-level nearest-neighbour index: a random-projection tree that partitions the vector space into regions.

The tree is fitted on a bounded sample. Each row is assigned to one region, and each query probes the most promising
ones. The number to probe is calibrated to the target recall by brute-force search on the sample. Neighbours are
farther apart in the sample than in the full dataset, so this tends to be an overestimate.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.arrays import get_lengths, to_matrix
from revspine.llm.projection_forest import (
    NUM_PROBES,
    Forest,
    Planes,
    euclidean_distances,
)

# Number of sampled vectors above which a region may be split. This also bounds the number of regions.
_MIN_SPLIT_SIZE = 32


class Regions(NamedTuple):
    """The tree for one vector length, the sample count per region, and the number of regions to probe per query."""

    planes: Planes
    sampled: np.ndarray
    visits: int

    def to_visit(self, query: np.ndarray, k: int) -> Iterator[int]:
        """Yield regions to probe, best first, continuing past ``visits`` until they hold over ``k`` sampled rows."""
        sampled_count = 0
        for visit_count, (_, region) in enumerate(self.planes.walk(query), start=1):
            yield region
            sampled_count += self.sampled[region]
            if visit_count >= self.visits and sampled_count > k:
                return


def fit_regions(
    df: DataFrame, k: int, recall: float, region_rows: int, sample_rows: int, seed: int
) -> dict[int, Regions]:
    """Fit regions of about ``region_rows`` rows for each vector ``length``, sampling at most ``sample_rows`` rows."""
    row_count = df.count()
    id_hash = F.xxhash64(F.lit(seed), "id")
    prefiltered = df.filter(F.pmod(id_hash, F.lit(max(row_count, 1))) < sample_rows)
    sample = prefiltered.orderBy(id_hash, "vector").limit(sample_rows).toArrow()
    sample = sample.take(np.unique(sample["id"].to_numpy(), return_index=True)[1])
    leaf_size = max(region_rows * len(sample) // max(row_count, 1), _MIN_SPLIT_SIZE)

    vectors = sample["vector"].combine_chunks()
    dims = sample["length"].to_numpy()
    vectors_by_dim = {
        dim: np.unique(to_matrix(vectors.filter(dims == dim)), axis=0)
        for dim in set(dims.tolist())
    }
    return {
        dim: _fit_region_tree(unique_vectors, k, recall, leaf_size, seed)
        for dim, unique_vectors in vectors_by_dim.items()
    }


def assign_region(regions: Mapping[int, Regions]) -> Column:
    """Return the region id of ``vector``. Vectors whose length was not seen in the sample default to region 0."""

    @F.arrow_udf("long")
    def find_region(vectors: pa.Array) -> pa.Array:
        dims = get_lengths(vectors)
        region_ids = np.zeros(len(vectors), dtype=np.int64)
        for dim in regions.keys() & set(dims.tolist()):
            region_ids[dims == dim] = regions[dim].planes.leaves_of(
                to_matrix(vectors.filter(dims == dim))
            )
        return pa.array(region_ids)

    return find_region("vector")


def select_probe_regions(regions: Mapping[int, Regions], k: int) -> Column:
    """Return the ids of the regions to probe for the ``k`` nearest neighbours of ``vector``."""

    @F.arrow_udf("array<long>")
    def find_probe_regions(vectors: pa.Array) -> pa.Array:
        queries = (vector.values.to_numpy() for vector in vectors)
        region_ids = [
            (
                list(regions[len(query)].to_visit(query, k))
                if len(query) in regions
                else [0]
            )
            for query in queries
        ]
        return pa.array(region_ids, pa.list_(pa.int64()))

    return find_probe_regions("vector")


def _fit_region_tree(
    vectors: np.ndarray, k: int, recall: float, leaf_size: int, seed: int
) -> Regions:
    planes = Forest(vectors, 1, leaf_size, seed).planes
    region_ids = planes.leaves_of(vectors)
    required_visits = [1]
    for query_index in np.random.default_rng(seed).permutation(len(vectors))[
        :NUM_PROBES
    ]:
        visit_ranks = (
            np.argsort([region for _, region in planes.walk(vectors[query_index])]) + 1
        )
        required_visits.extend(
            visit_ranks[
                region_ids[
                    np.argsort(euclidean_distances(vectors, vectors[query_index]))[
                        1 : k + 1
                    ]
                ]
            ]
        )
    visits = int(np.quantile(required_visits, recall, method="higher"))
    return Regions(planes, np.bincount(region_ids, minlength=planes.leaf_count), visits)
