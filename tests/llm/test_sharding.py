"""Tests for rendezvous hashing: shard balance, minimal key reassignment and contiguous slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revspine.llm import jobs
from revspine.llm.sharding import assign_shards, shard_for_key
from revspine.session import with_settings
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, get_query_plan, stored
from tests.support import collect_sorted_rows


def compute_shards(spark, *weight_lists):
    return collect_sorted_rows(
        spark.range(20_000).select(
            *(
                shard_for_key(F.col("id"), w).alias(str(n))
                for n, w in enumerate(weight_lists)
            )
        )
    )


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_distributes_keys_in_proportion_to_shard_weights(spark):
    counts = Counter(compute_shards(spark, [1, 0, 2, 5]))
    assert [counts[shard,] / 20_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], abs=0.01
    )


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    rows = compute_shards(
        spark, [1] * 8, [1] * 9, [1, 1, 0, 1, 1, 1, 1, 1], [3] + [1] * 7
    )
    assert all(
        after_add in (before, 8) and after_reweight in (before, 0)
        for before, after_add, _, after_reweight in rows
    )
    assert all(
        (after_remove == before) == (before != 2) for before, _, after_remove, _ in rows
    )
    assert sum(after_add == 8 for _, after_add, *_ in rows) / len(
        rows
    ) == pytest.approx(1 / 9, abs=0.01)


def test_assigns_slots_to_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 30, *[(5, "repeated")] * 30],
    )
    sharded_df = assign_shards(docs, "doc_id", [1, 1, 1])
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert (
        len(set(collect_sorted_rows(sharded_df, "doc_id", "shard")))
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))


def test_assignments_are_independent_of_partitioning_and_key_type(spark):
    expected = collect_sorted_rows(assign_shards(spark.range(500), "id", [1, 2]))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        int_key_df = spark.range(500).repartition(5).select(F.col("id").cast("int"))
        assert collect_sorted_rows(assign_shards(int_key_df, "id", [1, 2])) == expected


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.lit(1), weights)


def test_job_returns_metadata_for_every_document_without_python_udfs(
    spark, small_dir, capsys
):
    result = jobs.shard_documents(spark, small_dir)
    assert (
        "Python" not in (plan := get_query_plan(result, capsys))
        and "SinglePartition" not in plan
    )
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted_rows(
            stored(small_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "size", "text_crc32", "law") == expected
    )
    assert_contiguous_slots(collect_sorted_rows(result, "shard", "slot"))
    assert {
        new_shard
        for shard, new_shard in collect_sorted_rows(result, "shard", "grown_shard")
        if new_shard != shard
    } == {8}
