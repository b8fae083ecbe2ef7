"""Tests for relative Lempel-Ziv substring deduplication against a brute-force reference."""

import random
from functools import partial
from unittest import mock

import pytest

from revspine.llm import crosscheck, jobs, substrings, window_index
from revspine.llm.substrings import factorize, deduplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_reference_sql,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, duplicate_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        results[doc_id] = (
            doc_id,
            deduplicated.decode(),
            len(words),
            len(duplicate_positions),
        )
    return sorted(results[doc_id] for doc_id, _ in rows if doc_id is not None)


def run_remove_repeats(spark, rows, **options):
    return collect_sorted_rows(
        deduplicate_substrings(make_documents(spark, rows), **options).drop("removed")
    )


def test_matches_brute_force_on_edge_cases_and_window_size_boundary(spark):
    shared = random_words(0, 40)
    long_doc = random_words(1, 30_000)
    texts = [
        shared,
        random_words(2, 9) + shared[:19],
        shared[5:25] + random_words(3, 9),
        [word.upper() for word in shared],
    ]
    texts += [
        long_doc + long_doc[100:700],
        long_doc[20_000:],
        *(random_words(seed, 30) + shared for seed in range(10, 60)),
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" \n".join, texts)], start=-7
        )
    )
    rows += [(2**40, " ".join(random_words(4, 50) + shared))] * 2 + [
        (None, " ".join(shared))
    ]
    assert run_remove_repeats(spark, rows) == brute_force(rows, 20)


@pytest.mark.parametrize(
    ("window", "block_words", "bits"),
    [(1, 3, 32), (6, 4, 32), (7, 512, 32), (7, 16, 3)],
)
def test_matches_brute_force_with_small_vocabulary_and_fingerprint_collisions(
    spark, window, block_words, bits
):
    doc_ids = random.Random(window).sample(range(1_000), 40)
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 90, vocabulary=3)))
        for doc_id in doc_ids
    ]
    find_duplicate_spans = partial(
        window_index.repeated_stretches, fingerprint_bits=bits
    )
    with mock.patch.object(substrings, "repeated_stretches", find_duplicate_spans):
        assert run_remove_repeats(
            spark, rows, window=window, block_words=block_words
        ) == brute_force(rows, window)


def test_removed_spans_are_merged_and_matched_against_original_text(spark):
    rows = [(1, "a b c . d e f"), (2, "x a b c d e f y a b c"), (3, "c d e")]
    results = {
        row.doc_id: row
        for row in deduplicate_substrings(
            make_documents(spark, rows), window=3
        ).collect()
    }
    assert (results[2].text, results[2].removed) == ("x y", [(1, 6), (8, 3)])
    assert (results[3].text, results[1].removed) == ("", [])


def test_factorize_returns_longest_overlapping_matches():
    words = b"a b c d e f z".split()
    block = b"a b c . a b c d . c d e f"
    assert list(factorize(words, block, 3, float("inf"))) == [(0, 4), (2, 4), (4, 0)]


def test_factorize_does_not_match_first_occurrence_against_itself():
    words = b"a b a b a b".split()
    assert list(factorize(words, b" ".join(words), 2, lead=0)) == [
        (0, 0),
        (1, 0),
        (2, 4),
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(
        stored(small_dir, "documents"), crosscheck.WORDS_WITHOUT_REPEATS
    )
    assert collect_sorted_rows(
        jobs.remove_repeated_passages(spark, small_dir)
    ) == collect_sorted_rows(expected)
