"""Check the generic DataFrame operators against brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revspine.functions.dates import last_closed_month, month_end, shift_months
from revspine.operators.duplicates import deduplicate_with_counts
from revspine.operators.forest import with_roots
from revspine.operators.frames import from_rows
from revspine.operators.intervals import (
    explode_months,
    fill_missing_months,
    sum_over_intervals,
    merge_intervals,
)
from revspine.operators.joins import asof_join, skew_join
from revspine.operators.running import (
    build_hot_key_condition,
    with_range_blocks,
    with_lag,
    with_running_aggregates,
)
from revspine.session import with_settings
from tests.support import count_records_read, collect_sorted_rows

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "c", "", None]
POINTS = range(-1, 32)


def interval_contains(start, end, point) -> bool:
    return start is not None and start <= point and (end is None or point < end)


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    rng = random.Random(1)
    starts = [rng.randrange(28) for _ in range(60)]
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            start,
            start + rng.randrange(-1, 4),
            rng.choice([None, -2, 1, 5]),
        )
        for start in starts
    ]
    return [*rows, *rows[:5], ("a", None, 5, 1), ("b", 20, None, 1)]


@pytest.fixture(scope="module")
def intervals(spark, spans):
    return from_rows(
        spark, spans, "key string, valid_from int, valid_to int, weight int"
    )


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(2)
    row_keys = {
        (rng.choice(SKEWED_KEYS), rng.choice([None, *range(-40, 40)]))
        for _ in range(400)
    }
    rows = [
        (*row_key, rng.choice([None, -3, 1, 8]))
        for row_key in sorted(row_keys, key=str)
    ]
    return from_rows(spark, rows, "key string, at int, value long")


def test_sum_over_intervals_matches_total_active_weight_at_every_point(
    intervals, spans
):
    segments = collect_sorted_rows(
        sum_over_intervals(intervals, ["key"], weight=F.col("weight"))
    )
    for key in set(SKEWED_KEYS):
        for point in POINTS:
            active_weights = [
                weight
                for row_key, *bounds, weight in segments
                if row_key == key and interval_contains(*bounds, point)
            ]
            assert len(active_weights) <= 1
            assert sum(active_weights) == sum(
                w or 0
                for row_key, *bounds, w in spans
                if row_key == key and interval_contains(*bounds, point)
            )


def test_merge_intervals_preserves_coverage_without_overlapping_or_adjacent_intervals(
    intervals, spans
):
    merged = collect_sorted_rows(merge_intervals(intervals, ["key"]))
    coverage = Counter(
        (key, point)
        for key, *bounds in merged
        for point in POINTS
        if interval_contains(*bounds, point)
    )
    assert coverage == Counter(
        {
            (key, point)
            for key, *bounds, _ in spans
            for point in POINTS
            if interval_contains(*bounds, point)
        }
    )
    assert not {(key, start) for key, start, _ in merged} & {
        (key, end) for key, _, end in merged
    }


def test_explode_months_clips_to_date_range(spark):
    rows = [
        ("open", date(2020, 1, 1), None),
        ("over", date(2020, 1, 1), date(2024, 12, 1)),
    ]
    rows += [
        ("short", date(2025, 1, 1), date(2025, 2, 1)),
        ("later", date(2025, 3, 1), None),
    ]
    intervals_df = from_rows(spark, rows, "key string, valid_from date, valid_to date")
    months_df = explode_months(
        intervals_df, through=date(2025, 2, 10), since=date(2024, 12, 31)
    )
    expected = [("open", 1), ("open", 2), ("open", 12), ("short", 1)]
    assert (
        collect_sorted_rows(months_df.select("key", F.month("month_start"))) == expected
    )


def test_fill_missing_months_adds_zeros(spark):
    monthly_df = from_rows(
        spark,
        [(date(2025, month, 1), month) for month in (1, 3, 9)],
        "month_start date, value int",
    )
    assert [
        value
        for _, value in collect_sorted_rows(
            fill_missing_months(monthly_df, date(2025, 4, 2))
        )
    ] == [1, 0, 3, 0]


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_blockwise_windows_match_native_windows(sequence, block_size):
    block = F.floor(F.col("at") / block_size)
    window = Window.partitionBy("key").orderBy("at")
    lagged_df = with_lag(sequence, ["key"], ["at"], block, ["value"])
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        sequence.withColumn("previous", F.lag(F.struct("value")).over(window))
    )

    running_df = with_running_aggregates(
        sequence, ["key"], ["at"], block, sums={"sum": "value"}, maxima={"max": "value"}
    )
    expected_df = sequence.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.max("value").over(window),
    )
    assert collect_sorted_rows(running_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("large_key", ["a", None])
def test_running_aggregates_match_with_and_without_hot_key_condition(spark, large_key):
    row_counts = {"a": 3, "b": 1, "": 2, None: 3} | {large_key: 400}
    rows = [
        (key, i, i % 7 if i % 2 else None)
        for key, row_count in row_counts.items()
        for i in range(row_count)
    ]
    df = from_rows(spark, rows, "key string, at int, value int")
    is_hot_key = build_hot_key_condition(df, ["key"])
    assert set(collect_sorted_rows(df.select("key", is_hot_key))) == {
        (key, key == large_key) for key in row_counts
    }

    args = (
        df,
        ["key"],
        ["at"],
        F.floor(F.col("at") / 2),
        {"sum": "value"},
        {"max": "value"},
    )
    running_df = with_running_aggregates(*args, is_large=is_hot_key)
    expected_df = with_running_aggregates(*args)
    assert running_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(running_df) == collect_sorted_rows(expected_df)


def test_lag_over_range_blocks_matches_native_lag(spark, sequence):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = with_range_blocks(sequence, ["key"], ["at"])
        lagged_table = with_lag(
            blocks_df, ["key"], ["at"], F.col("block"), ["value"]
        ).toArrow()
    expected_df = sequence.withColumn(
        "previous",
        F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("at")),
    )
    assert len(set(collect_sorted_rows(lagged_table, "key", "block"))) > len(
        set(SKEWED_KEYS)
    )
    assert collect_sorted_rows(
        lagged_table, *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    df = from_rows(spark, [("",), ("a",), (None,)], "key string")
    lookup_df = from_rows(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_sorted_rows(skew_join(df, lookup_df, ["key"])) == [
        ("", None),
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted_rows(skew_join(df, lookup_df, ["key"], match_nulls=True)) == [
        ("", None),
        ("a", 1),
        (None, 2),
    ]


def test_asof_join_matches_latest_row_on_or_before_date(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(6)]
    points_df = from_rows(
        spark,
        [(key, day) for key in ("a", "b", None) for day in [*days, None]],
        "key string, day date",
    )
    history_df = from_rows(
        spark,
        [("a", days[1], 1), ("a", days[4], 4), (None, days[0], 9)],
        "key string, at date, v int",
    )
    joined_df = asof_join(points_df.union(points_df), history_df, ["key"], "day", "at")
    assert collect_sorted_rows(joined_df, "key", "day", "v") == [
        ("a", day, value) for day, value in zip(days[1:], [1, 1, 1, 4, 4])
    ]


def test_deduplicate_with_counts_distinguishes_exact_duplicates_from_conflicts(
    intervals, spans
):
    spans = [
        *spans,
        ("copied", 1, 2, None),
        ("copied", 1, 2, None),
        ("single", 1, 2, 3),
    ]
    row_counts = Counter(spans)
    version_counts = Counter(key for key, *_ in row_counts)
    df = from_rows(intervals.sparkSession, spans, intervals.schema.toDDL())
    expected = Counter(
        (*row, count, version_counts[row[0]] > 1) for row, count in row_counts.items()
    )
    assert Counter(collect_sorted_rows(deduplicate_with_counts(df, "key"))) == expected


def test_with_roots_resolves_long_chains_and_wide_trees(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    star = [(100, None), *((node, 100) for node in range(101, 130))]
    nodes_df = from_rows(spark, chain + star, "node int, parent int")
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 100, int(node > 100)) for node, _ in star
    ]
    assert (
        collect_sorted_rows(
            with_roots(nodes_df, "node", "parent", F.col("node")),
            "node",
            "root",
            "depth",
        )
        == expected
    )


def test_with_roots_matches_sequential_traversal_of_random_trees(spark):
    rng = random.Random(3)
    parents = [
        max(node - rng.randint(1, 4), 0) if node and rng.random() > 0.01 else None
        for node in range(400)
    ]
    expected = []
    for node, parent in enumerate(parents):
        expected.append(
            (node, node, 0)
            if parent is None
            else (node, expected[parent][1], expected[parent][2] + 1)
        )
    nodes_df = from_rows(spark, list(enumerate(parents)), "node int, parent int")
    assert (
        collect_sorted_rows(
            with_roots(nodes_df, "node", "parent", F.col("node")),
            "node",
            "root",
            "depth",
        )
        == expected
    )


def test_with_roots_avoids_full_scan_per_iteration_for_single_long_chain(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "IF(id BETWEEN 1 AND 69, id - 1, NULL) AS parent"
    )
    assert (
        count_records_read(
            spark, lambda: with_roots(nodes_df, "node", "parent", F.col("node"))
        )
        < 4 * 20_000
    )


def test_calendar_helpers():
    assert shift_months(date(2024, 5, 31), -3) == date(2024, 2, 29)
    assert month_end(date(2024, 11, 5), 3) == date(2025, 2, 28)
    assert [last_closed_month(date(2025, 1, day)) for day in (30, 31)] == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
