"""Tests for source mixing: targets against an iterative redistribution reference, and output invariants."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from revspine.llm import jobs, mixing
from revspine.operators.frames import from_rows
from revspine.session import with_settings
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, get_query_plan
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 6 + ["Zeta", "alpha", "é", None]
ROWS = [(n, "word " * (n * 7 % 45), SOURCES[n % 10]) for n in range(300)] + [
    (300, "a b", "tiny"),
    (301, None, "none"),
]
BLOCK_SIZE = 16


def redistribute_targets(sizes, weights):
    capped = {}
    while True:
        remaining_size, remaining_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            s: remaining_size * weights[s] / remaining_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in targets if targets[s] > 3 * sizes[s]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    sizes = mixing.compute_document_sizes(make_documents(spark, ROWS, SCHEMA))
    targets = jobs.build_default_targets(sizes)
    return (
        sizes,
        targets,
        sorted(mixing.mix_sources(sizes, targets, BLOCK_SIZE).collect()),
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rng = random.Random(0)
    rows = [(str(n), int(1.5**n) - 1, rng.randint(1, 3)) for n in range(25)]
    targets = mixing.with_targets(
        from_rows(spark, rows, "source string, source_size long, weight int")
    )
    expected = redistribute_targets(
        {source: size for source, size, _ in rows},
        {source: weight for source, _, weight in rows},
    )
    assert dict(collect_sorted_rows(targets, "source", "target")) == pytest.approx(
        expected
    )


def test_zero_or_null_weight_gives_zero_target_and_caps_still_apply(spark):
    rows = [("a", 10, 0.1), ("b", 1_000, 0.0), ("c", 1_000, None), ("d", 20, 0.2)]
    targets = mixing.with_targets(
        from_rows(spark, rows, "source string, source_size long, weight double")
    )
    assert dict(collect_sorted_rows(targets, "source", "target")) == pytest.approx(
        {"a": 30, "b": 0, "c": 0, "d": 60}
    )


def test_default_weights_cycle_in_code_point_order_with_nulls_last(mix):
    expected = [
        ("Zeta", 1),
        ("alpha", 2),
        ("hot", 3),
        ("none", 1),
        ("tiny", 2),
        ("é", 3),
        (None, 1),
    ]
    assert collect_sorted_rows(mix[1], "source", "weight") == expected


def test_blocks_are_full_and_each_source_meets_its_target(mix):
    _, targets, segments = mix
    segments_by_slot = defaultdict(list)
    block_sizes = defaultdict(list)
    for segment in segments:
        segments_by_slot[segment.slot].append(segment)
    assert list(segments_by_slot) == list(range(len(segments_by_slot)))
    for block in segments_by_slot.values():
        assert [segment.slot_offset for segment in block] == [
            0,
            *accumulate(segment.n_words for segment in block[:-1]),
        ]
        (source,) = {segment.source for segment in block}
        block_sizes[source].append(sum(segment.n_words for segment in block))
    for source, target in collect_sorted_rows(targets, "source", "target"):
        assert (
            set(block_sizes[source][:-1]) <= {BLOCK_SIZE}
            and abs(sum(block_sizes[source]) - target) <= 0.5
        )


def test_every_prefix_preserves_source_proportions(mix):
    source_order = [
        source
        for _, source in sorted({(segment.slot, segment.source) for segment in mix[2]})
    ]
    for source, total in Counter(source_order).items():
        running_counts = accumulate(
            slot_source == source for slot_source in source_order
        )
        assert (
            max(
                abs(count - total * length / len(source_order))
                for length, count in enumerate(running_counts, start=1)
            )
            < 4
        )


def test_documents_repeat_only_after_source_is_exhausted(spark, mix):
    sizes, targets, _ = mix
    docs = make_documents(spark, ROWS, SCHEMA)
    mixed_df = mixing.select_mixed_documents(
        docs, mixing.mix_sources(sizes, targets, BLOCK_SIZE)
    )
    assert mixed_df.columns == docs.columns
    ordered_ids = mixed_df.toArrow()["doc_id"].to_pylist()
    assert ordered_ids == [
        segment.doc_id for segment in mix[2] if segment.first_word == 0
    ]
    for source in {*SOURCES, "tiny"}:
        counts = [
            ordered_ids.count(doc_id)
            for doc_id, text, doc_source in ROWS
            if doc_source == source and text
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 3
    assert ordered_ids.count(300) == 3


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, capsys):
    sizes, targets, segments = mix
    with with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            sorted(
                mixing.mix_sources(sizes.repartition(7), targets, BLOCK_SIZE).collect()
            )
            == segments
        )
    reseeded_df = mixing.mix_sources(sizes, targets, BLOCK_SIZE, seed=1)
    assert sorted(reseeded_df.collect()) != segments
    assert (
        "Python" not in (plan := get_query_plan(reseeded_df, capsys))
        and "NestedLoop" not in plan
    )


def test_computes_one_size_per_document_for_edge_case_rows(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    sizes = mixing.compute_document_sizes(
        make_documents(spark, [*rows, *rows, (None, "no id", "a")], SCHEMA)
    )
    assert collect_sorted_rows(sizes) == [
        (n, None, len((text or "").encode().split())) for n, text, _ in rows
    ]


def test_job_meets_source_targets_and_samples_documents_at_most_three_times(
    spark, small_dir
):
    result = jobs.mix_documents(spark, small_dir)
    source_totals = result.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken"), F.max(F.col("taken") - 3 * F.col("size"))
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_excess,
    ) in source_totals.collect():
        assert (
            source_size == total_size
            and abs(sampled_size - target) <= 0.5
            and max_excess <= 0
        )
