"""Tests for Grace hash deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict
from unittest import mock

import pytest

from revspine.llm import crosscheck, jobs
from revspine.llm.corpus import filter_by_doc_ids
from revspine.llm.exact_duplicates import ContentHashTable, group_exact_duplicates
from revspine.workspace import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, run_reference_sql, stored
from tests.support import collect_sorted_rows

LONG_TEXT = "long " * 40_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "A",
    *["hot"] * 60,
    *map(str, range(80)),
]
ROWS = [
    *enumerate(TEXTS, start=-5),
    (900, "twice"),
    (900, "twice"),
    (None, "one"),
    (2**62, "7"),
]


def brute_force(rows, ignore_case=True):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            content = (text or "").encode()
            groups[content.lower() if ignore_case else content].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("ignore_case", [True, False])
def test_groups_edge_case_rows_by_full_content(spark, ignore_case):
    assert collect_sorted_rows(
        group_exact_duplicates(make_documents(spark, ROWS), ignore_case=ignore_case)
    ) == brute_force(ROWS, ignore_case)


def test_repartitions_oversized_buckets(spark):
    rows = [(doc_id, str(doc_id % 70)) for doc_id in range(200)]
    with mock.patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as store_spy:
        assert collect_sorted_rows(
            group_exact_duplicates(make_documents(spark, rows), table_bytes=250)
        ) == brute_force(rows)
    assert store_spy.call_count > 2


def test_hash_table_resolves_collisions():
    class CollidingBytes(bytes):
        def __hash__(self):
            return -7

    table = ContentHashTable(capacity=700)
    groups = [
        table.add(record, CollidingBytes(text), 1, record)
        for record, text in enumerate(b"a b a c d b".split())
    ]
    assert [group and group.record for group in groups] == [0, 1, 0, 3, None, 1]
    assert [(group.group_size, group.keep_id) for group in table.groups] == [
        (2, 2),
        (2, 5),
        (1, 3),
    ]


def test_deduplicated_documents_are_unique_and_preserve_columns(spark):
    docs = make_documents(spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (None, "b")])
    deduplicated_df = filter_by_doc_ids(
        docs, group_exact_duplicates(docs).filter("kept")
    )
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (2, "A", "clash"),
        (3, None, "clash"),
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(
        stored(small_dir, "documents"), crosscheck.EXACT_DUPLICATE_GROUPS
    )
    assert collect_sorted_rows(
        jobs.find_exact_duplicates(spark, small_dir)
    ) == collect_sorted_rows(expected)
