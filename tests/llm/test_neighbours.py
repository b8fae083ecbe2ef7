"""Tests for projection forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from revspine.llm import jobs
from revspine.llm.neighbours import search_nearest_neighbours
from revspine.llm.projection_forest import Forest
from revspine.llm.regions import fit_regions
from tests.llm.support import make_documents, stored
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours, ids, vectors, every):
    """Return recall@10 over query IDs divisible by ``every``, also asserting that ranks and scores are correct."""
    hits = []
    for query_id, query in zip(ids[ids % every == 0], vectors[ids % every == 0]):
        distances = dict(zip(ids.tolist(), np.linalg.norm(vectors - query, axis=1)))
        del distances[query_id]
        results = [row[1:] for row in neighbours if row[0] == query_id]
        assert [rank for rank, *_ in results] == list(range(1, 11))
        assert [score for *_, score in results] == pytest.approx(
            sorted(distances[n] for _, n, _ in results), rel=1e-12
        )
        hits += [n in sorted(distances, key=distances.get)[:10] for _, n, _ in results]
    return np.mean(hits)


def test_recall_across_multiple_shards_and_query_blocks(spark):
    ids = np.arange(1_500)
    vectors = np.random.default_rng(0).normal(size=(1_500, 24)).astype(np.float32)
    df = make_documents(spark, list(zip(ids.tolist(), vectors.tolist())), SCHEMA)
    neighbours = collect_sorted_rows(
        search_nearest_neighbours(
            df.filter("vec_id % 3 = 0"), df, shard_rows=400, trees=6, leaf_size=8
        )
    )
    assert len(neighbours) == 5_000
    assert compute_recall(neighbours, ids, vectors.astype(float), every=15) >= 0.9


def test_job_meets_recall_target(spark, large_dir):
    table = stored(large_dir, "embeddings")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            collect_sorted_rows(jobs.search_embeddings(spark, large_dir)),
            ids,
            vectors,
            every=100,
        )
        >= 0.9
    )


def test_clustered_vectors_yield_small_candidate_set():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + rng.normal(
        scale=0.2, size=(8_000, 32)
    )
    forest = Forest(vectors, trees=12, leaf_size=32, seed=0)
    assert len(forest.candidates(vectors[0], forest.leaves_for_recall(0.97, 10))) < 400


def test_queries_on_clustered_vectors_probe_few_regions_and_maintain_recall(spark):
    rng = np.random.default_rng(2)
    ids = np.arange(8_000)
    centroids = np.repeat(rng.normal(size=(100, 16)), 80, axis=0)
    vectors = (centroids + rng.normal(scale=0.1, size=centroids.shape)).astype(
        np.float32
    )
    df = make_documents(spark, list(zip(ids.tolist(), vectors.tolist())), SCHEMA)

    vectors_df = df.selectExpr("vec_id AS id", "embedding AS vector", "16 AS length")
    regions = fit_regions(
        vectors_df, k=10, recall=0.99, region_rows=250, sample_rows=4_000, seed=0
    )[16]
    assert regions.sampled.sum() <= 4_000 and regions.visits <= len(regions.sampled) / 4

    neighbours = search_nearest_neighbours(
        df.filter("vec_id % 200 = 0"), df, shard_rows=250, sample_rows=4_000, trees=4
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours), ids, vectors.astype(float), every=200
        )
        >= 0.9
    )


def test_returns_full_results_for_small_regions_and_unsampled_vector_lengths(spark):
    collinear_rows = [(n, [n + 1.0]) for n in range(300)]
    paired_rows = [(1_000 + n, [1.0 + n % 2] * (2 + n // 2)) for n in range(20)]
    df = make_documents(spark, collinear_rows + paired_rows, SCHEMA)
    queries = df.filter("vec_id = 0 OR vec_id >= 1000")
    neighbours = search_nearest_neighbours(
        queries, df, k=90, shard_rows=20, sample_rows=100, trees=2
    )
    expected = [(0, n) for n in range(1, 91)] + [(n, n ^ 1) for n, _ in paired_rows]
    assert collect_sorted_rows(neighbours, "query_id", "vec_id") == expected


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [0.0, -4.0]),
        (13, [1.0, 1.0, 1.0]),
    ]
    df = make_documents(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 1.0])], SCHEMA
    )
    assert collect_sorted_rows(search_nearest_neighbours(df, df)) == [
        (10, 1, 11, 5.0),
        (10, 2, 12, 5.0),
        (11, 1, 10, 5.0),
        (11, 2, 12, 8.0),
        (12, 1, 10, 5.0),
        (12, 2, 11, 8.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = make_documents(
        spark, [(n, [1.0, 0.0 if n % 3 == 0 else n]) for n in range(900)], SCHEMA
    )
    neighbours = search_nearest_neighbours(
        df.filter("vec_id IN (3, 600)"), df, k=3, shard_rows=300, leaf_size=2
    )
    assert collect_sorted_rows(neighbours, "query_id", "vec_id") == [
        (3, 0),
        (3, 6),
        (3, 9),
        (600, 0),
        (600, 3),
        (600, 6),
    ]
