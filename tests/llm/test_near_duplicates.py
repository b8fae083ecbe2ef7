"""Tests for HyperMinHash, connected components, and near-duplicate detection against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from revspine.llm import crosscheck, hyperminhash, jobs
from revspine.llm.components import find_connected_components
from revspine.llm.near_duplicates import cluster_near_duplicates
from revspine.operators.frames import from_rows
from revspine.workspace import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_reference_sql,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows


def brute_force(rows, threshold=Fraction(3, 4), shingle_words=5):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    shingles.pop(None, None)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    ids = (doc_id for doc_id, _ in rows if doc_id is not None)
    return sorted(
        (n, len(shingles[n]), min(components[n]), n == min(components[n])) for n in ids
    )


def assign_random_ids(texts):
    return list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


def build_sketches(*hash_sets):
    set_indices = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    return hyperminhash.sketch(np.concatenate(hash_sets), set_indices, len(hash_sets))


def test_matches_brute_force_on_edge_cases_and_pairs_near_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two\nWORDS", "again " * 9]
    for seed, (long_length, short_length) in enumerate(
        [(8, 7), (104, 79), (104, 78), (4_004, 3_004), (4_004, 3_003)]
    ):
        texts += [
            " ".join(random_words(seed, long_length)),
            "\t".join(random_words(seed, short_length)).upper(),
        ]
    rows = [
        *assign_random_ids(texts),
        (700, "said twice"),
        (700, "said twice"),
        (None, "one"),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents(spark, rows))
    ) == brute_force(rows)


@pytest.mark.parametrize("block_shingles", [250_000, 2_000])
def test_finds_all_duplicates_in_skewed_buckets_and_transitive_chains(
    spark, block_shingles
):
    passage = random_words(0, 60)
    chain_words = random_words(1, 500)
    texts = [passage + random_words(seed, 4 + seed % 12) for seed in range(10, 110)]
    texts += [
        passage + random_words(seed, 30)[:count]
        for seed in range(200, 215)
        for count in (30, 27)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 10)]
    rows = assign_random_ids([" ".join(words) for words in texts + texts[-1:] * 80])
    assert collect_sorted_rows(
        cluster_near_duplicates(
            make_documents(spark, rows), block_shingles=block_shingles
        )
    ) == brute_force(rows)


def test_pruning_bucket_skewed_by_shared_passage_preserves_clusters(spark):
    passage = random_words(0, 154)
    texts = [passage] + [
        passage + random_words(seed, 49 + seed % 4) for seed in range(10, 710)
    ]
    texts += [
        passage + random_words(seed, 49 + seed % 4)[:count]
        for seed, count in ((12, 30), (15, 24), (19, 45))
    ]
    rows = assign_random_ids([" ".join(words) for words in texts])
    expected = brute_force(rows)
    assert 300 < sum(is_kept for *_, is_kept in expected) < 400
    assert (
        collect_sorted_rows(cluster_near_duplicates(make_documents(spark, rows)))
        == expected
    )


def test_supports_custom_threshold_and_shingle_length(spark):
    rows = assign_random_ids(
        [" ".join(random_words(seed, 9, vocabulary=5)) for seed in range(60)]
    )
    clusters = cluster_near_duplicates(
        make_documents(spark, rows), threshold=0.5, shingle_words=2
    )
    assert collect_sorted_rows(clusters) == brute_force(rows, Fraction(1, 2), 2)


def test_finds_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 800)),
        (201, 202),
        (202, 200),
        (200, 201),
        (7, 7),
    ]
    with Scratch(spark, "test") as scratch:
        roots = collect_sorted_rows(
            find_connected_components(
                from_rows(spark, edges, "a long, b long"), scratch
            )
        )
    components = range(100), range(200, 203), [*range(500, 800), 999]
    assert roots == [
        (node, component[0]) for component in components for node in component[1:]
    ]


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = (0b0001_1010101010_1 << 49) | 5
    larger_hash = (1 << 63) | 5
    registers = build_sketches(
        np.array([larger_hash, min_hash], dtype=np.uint64),
        np.array([], dtype=np.uint64),
    )
    assert registers[0, 5] == (3 + 1) << 10 | 0b1010101010
    assert set(np.delete(registers[0], 5)) == {registers[0, 5] | 1 << 15}
    assert not registers[1].any()


@pytest.mark.parametrize("size", [8, 200, 8_000])
def test_jaccard_estimates_are_unbiased(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    sizes = np.full(200, size * 7 // 8)
    left = build_sketches(*hashes[:, size // 8 :])
    right = build_sketches(*hashes[:, : size * 7 // 8])
    assert hyperminhash.estimate_jaccard(left, right, sizes, sizes)[
        0
    ].mean() == pytest.approx(0.75, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        *np.random.default_rng(0).integers(2**64, size=(400, 2_000), dtype=np.uint64)
    )
    observed = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(2_000, 2_000), rel=0.15
    )


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(
        stored(small_dir, "documents"), crosscheck.NEAR_DUPLICATE_COMPONENTS
    )
    assert collect_sorted_rows(
        jobs.find_near_duplicates(spark, small_dir)
    ) == collect_sorted_rows(expected)
