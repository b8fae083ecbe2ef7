"""Tests for the physical plan properties that large-scale runs depend on."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from revspine.defaults import AS_OF
from revspine.jobs import JOBS
from revspine.models.billing import Billing
from revspine.operators.joins import skew_join
from revspine.operators.running import (
    with_range_blocks,
    with_lag,
    with_running_aggregates,
)
from revspine.reports.standard import failing_accounts, movement_by_month
from tests.support import (
    assert_matches_reference_sql,
    make_billing,
    event_log,
    invoice,
    collect_sorted_rows,
    subscription,
    write_sources,
)

# Simulate large data: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def large_spark(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def skewed(large_spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return large_spark.range(0, 30000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS payload"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    """Return the largest partition's share of rows. Hashing all columns stops Spark from pruning the measured work."""
    partition_ids = df.select(
        F.xxhash64("*"), F.spark_partition_id().alias("task")
    ).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def find_shuffled_scans(node, is_shuffled=False) -> list[str]:
    """Return the root paths of the Parquet scans below an Exchange in a physical plan."""
    if node.nodeName().startswith("Scan parquet"):
        return (
            [node.relation().location().rootPaths().toString()] if is_shuffled else []
        )
    children, is_shuffled = (
        node.children(),
        is_shuffled or node.nodeName() == "Exchange",
    )
    return [
        path
        for index in range(children.size())
        for path in find_shuffled_scans(children.apply(index), is_shuffled)
    ]


@pytest.mark.parametrize(
    "job", ["merge_invoice_changes", "account_history", "refresh_account_monthly_mrr"]
)
def test_reading_merged_table_shuffles_only_updates(large_spark, odd_dir, job):
    merged_df = JOBS[job](large_spark, odd_dir, load_count=1)
    plan = merged_df._jdf.queryExecution().executedPlan().initialPlan()
    assert "Bucketed: true" in plan.toString()
    assert find_shuffled_scans(plan) and not any(
        ".full" in path for path in find_shuffled_scans(plan)
    )
    assert_matches_reference_sql(merged_df, job, odd_dir)


def test_failed_invoice_report_pushes_down_filters_and_prunes_columns(
    spark, small_dir, capsys
):
    billing = Billing.read(spark, small_dir)
    plan = get_query_plan(
        failing_accounts(billing["fct_invoice"], billing["fct_subscription"], AS_OF),
        capsys,
    )
    assert (
        "GreaterThanOrEqual(invoice_date,2025-03-15)" in plan
        and "IsNull(end_date)" in plan
    )
    assert not re.search(r"ReadSchema:.*(invoice_id|subscription_id|paid_at)", plan)


@pytest.mark.parametrize(
    "model", ["int_account_months", "int_account_monthly_mrr", "int_mrr_movement"]
)
def test_account_months_are_generated_in_parallel_without_join(spark, capsys, model):
    rows = [subscription(str(n), str(n), 1, date(2025, 1, 1)) for n in range(200)]
    months_df = make_billing(spark, raw_subscriptions=rows)[model]
    assert "Join" not in get_query_plan(months_df, capsys)
    assert largest_task_share(months_df) < 0.4


def test_movement_report_from_raw_tables_does_not_generate_unchanged_months(
    spark, odd_dir, capsys
):
    billing = Billing.read(spark, odd_dir)
    report_df = movement_by_month(billing.mrr_movements())
    assert "sequence(" not in get_query_plan(report_df, capsys)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        movement_by_month(billing["fct_account_monthly_mrr"])
    )


def test_skew_join_to_aggregate_distributes_hot_key_unlike_plain_join(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(key_counts_df, "key", "left")) > 0.33
    assert largest_task_share(skew_join(skewed, key_counts_df, ["key"])) < 0.1


def test_block_partitioned_windows_distribute_hot_key(skewed):
    block = F.floor(F.col("id") / 300)
    assert largest_task_share(with_lag(skewed, ["key"], ["id"], block, ["id"])) < 0.1
    assert (
        largest_task_share(
            with_running_aggregates(
                skewed, ["key"], ["id"], block, sums={"so_far": "id"}
            )
        )
        < 0.1
    )


def test_statements_shuffle_unskewed_entries_once_and_distribute_skewed_account(
    large_spark, tmp_path
):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(151)]
    rows = [
        invoice(str(n), days[n % 151], account_id=str(n % 500) if n % 5 else "large")
        for n in range(3000)
    ]
    # Synthetic edge cases: duplicate rows, a duplicate ID, and rows with a null column.
    rows += [
        *rows[:10],
        rows[1] | {"amount": -5},
        *(row | {column: None} for row in rows[:2] for column in row),
    ]
    source_dir = write_sources(tmp_path, raw_invoices=rows)
    statements_df = JOBS["account_statements"](large_spark, source_dir)
    with event_log(large_spark) as get_events:
        entries = statements_df.toArrow()
    shuffle_write_counts = (
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in get_events("TaskEnd")
    )
    assert sum(shuffle_write_counts) < 2.5 * entries.num_rows
    assert largest_task_share(statements_df) < 0.1
    assert_matches_reference_sql(entries, "account_statements", source_dir)


def test_range_blocks_split_hot_key_ordered_by_arbitrary_strings(skewed):
    blocks_df = with_range_blocks(skewed, ["key"], ["payload"])
    assert (
        blocks_df.groupBy("key", "block").count().agg(F.max("count")).first()[0]
        < 0.1 * skewed.count()
    )


def test_plan_transitions_span_block_boundaries(large_spark, odd_dir):
    assert_matches_reference_sql(
        JOBS["plan_change_paths"](large_spark, odd_dir), "plan_change_paths", odd_dir
    )


@pytest.mark.parametrize(
    "job", ["invoice_usd", "invoices_outside_subscription", "validated_invoice_load"]
)
def test_results_match_reference_with_auto_broadcast_disabled(
    large_spark, odd_dir, job
):
    assert_matches_reference_sql(JOBS[job](large_spark, odd_dir), job, odd_dir)
