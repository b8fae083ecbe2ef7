"""Tests that streaming results match batch results regardless of batch boundaries, arrival order and restarts."""

import os
from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from revspine import filesystem
from revspine.jobs import JOBS
from revspine.session import shuffle_partitions
from revspine.streaming import dunning, jobs
from tests.support import (
    add_files,
    make_change,
    event_log,
    make_df,
    invoice,
    count_records_read,
    collect_sorted_rows,
    subscription,
    write_sources,
)

STREAMING_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]

# These streams make three inbox and table writes by the end of their first micro-batch. The others make two.
THREE_WRITE_STREAMS = (
    "stream_payment_failure_rate",
    "stream_load_checks",
    "stream_cancellations_after_failure",
)

START_TIME = datetime(2025, 7, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_payment_attempt(
    change_id: int, event_time: datetime, status: str = "failed", invoice_id: str = "I"
) -> dict:
    return make_change(
        change_id, event_time, invoice(invoice_id, START_TIME.date(), status)
    )


def test_single_file_feed_is_read_in_multiple_batches(spark, small_dir, tmp_path):
    jobs.stream_invoice_usd(spark, small_dir, str(tmp_path), batch_count=4)
    assert len(list(tmp_path.glob("streams/invoice_usd/progress/commits/[0-9]"))) == 4


def test_empty_feed_produces_empty_table_until_first_file_arrives(spark, tmp_path):
    (tmp_path / "in" / "invoice_changes.parquet").mkdir(parents=True)
    assert (
        jobs.stream_invoice_usd(
            spark, add_files(tmp_path / "in"), str(tmp_path)
        ).count()
        == 0
    )
    source_dir = add_files(
        tmp_path / "in", invoice_changes=[make_payment_attempt(1, START_TIME)]
    )
    assert jobs.stream_invoice_usd(spark, source_dir, str(tmp_path)).count() == 1


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    source_dir = add_files(
        tmp_path / "in", invoice_changes=[make_payment_attempt(1, START_TIME)]
    )
    jobs.stream_invoice_usd(spark, source_dir, str(tmp_path))
    add_files(tmp_path / "in", invoice_changes=[make_payment_attempt(2, START_TIME)])
    os.utime(tmp_path / "in" / "invoice_changes.parquet" / "1.parquet", (1, 1))
    assert jobs.stream_invoice_usd(spark, source_dir, str(tmp_path)).count() == 2


def test_growing_single_file_feed_ingests_each_delivery_once(spark, tmp_path):
    changes = [
        make_payment_attempt(2, START_TIME),
        make_payment_attempt(1, START_TIME - timedelta(hours=1)),
        make_payment_attempt(2, START_TIME),
    ]
    for feed_size, expected_counts in ((1, (1, 1)), (3, (3, 2)), (3, (3, 2))):
        source_dir = write_sources(tmp_path / "in", invoice_changes=changes[:feed_size])
        checks_df = jobs.stream_load_checks(spark, source_dir, str(tmp_path))
        assert collect_sorted_rows(checks_df, "delivered_count", "change_count") == [
            expected_counts
        ]


def test_changes_ingested_by_interrupted_run_are_counted_once(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", invoice_changes=[make_payment_attempt(1, START_TIME)]
    )
    with mock.patch.object(
        filesystem, "touch", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        jobs.stream_load_checks(spark, source_dir, str(tmp_path))
    assert collect_sorted_rows(
        jobs.stream_load_checks(spark, source_dir, str(tmp_path)), "delivered_count"
    ) == [(1,)]


@pytest.mark.parametrize(
    "job", ["stream_failed_payment_bursts", "stream_daily_mrr_movement"]
)
def test_batch_does_not_scan_history_of_unaffected_records(spark, tmp_path, job):
    def run_batch(record_ids, event_time):
        invoices = [
            make_payment_attempt(n, event_time, invoice_id=str(n)) for n in record_ids
        ]
        subscriptions = [
            make_change(n, event_time, subscription(str(n), "A", 1, START_TIME.date()))
            for n in record_ids
        ]
        source_dir = add_files(
            tmp_path / "in",
            invoice_changes=invoices,
            subscription_changes=subscriptions,
        )
        return count_records_read(
            spark, lambda: JOBS[job](spark, source_dir, str(tmp_path), batch_count=1)
        )

    assert run_batch(range(2_000), START_TIME) > 2_000
    assert run_batch(range(2_000, 2_010), START_TIME + timedelta(days=1)) < 200


def test_late_failure_merges_two_bursts_and_counts_shared_invoice_once(spark, tmp_path):
    failure_times = [START_TIME + timedelta(hours=offset) for offset in (0, 72, 144)]
    next_burst_start = failure_times[2] + timedelta(hours=72) + ONE_MICROSECOND
    isolated_failures = [
        make_payment_attempt(1, failure_times[0]),
        make_payment_attempt(3, failure_times[2]),
        make_payment_attempt(4, next_burst_start),
    ]
    source_dir = add_files(tmp_path / "in", invoice_changes=isolated_failures)
    assert (
        jobs.stream_failed_payment_bursts(spark, source_dir, str(tmp_path)).count() == 3
    )

    add_files(
        tmp_path / "in",
        invoice_changes=[make_payment_attempt(2, failure_times[1], invoice_id="J")],
    )
    bursts_df = jobs.stream_failed_payment_bursts(spark, source_dir, str(tmp_path))
    assert collect_sorted_rows(bursts_df) == [
        ("A", failure_times[0], failure_times[2], 3, 2),
        ("A", next_burst_start, next_burst_start, 1, 1),
    ]


def test_small_failure_batch_uses_one_window_query_and_few_tasks(spark, tmp_path):
    def run_batch(change_ids, event_time):
        changes = [
            make_payment_attempt(n, event_time, invoice_id=str(n % 40))
            | {"account_id": str(n % 20)}
            for n in change_ids
        ]
        source_dir = add_files(tmp_path / "in", invoice_changes=changes)
        jobs.stream_failed_payment_bursts(
            spark, source_dir, str(tmp_path), batch_count=1
        )

    run_batch(range(40), START_TIME)
    with event_log(spark) as get_events:
        run_batch(range(40, 80), START_TIME + timedelta(days=1))
    assert (
        sum(
            "Window" in query["physicalPlanDescription"]
            for query in get_events("SQLExecutionStart")
        )
        == 1
    )
    stages = [event["Stage Info"] for event in get_events("StageCompleted")]
    task_counts = [
        stage["Number of Tasks"]
        for stage in stages
        if "Window" in str(stage["RDD Info"])
    ]
    assert max(task_counts) < shuffle_partitions(spark)


def test_bursts_handle_late_failures_duplicates_and_null_ids(spark, tmp_path):
    days = [START_TIME + timedelta(days=offset) for offset in range(11)]
    # Synthetic edge cases: failures with a null invoice or account ID, and a change delivered three times.
    initial_changes = [
        make_payment_attempt(1, days[2]),
        make_payment_attempt(2, days[10]),
        make_payment_attempt(3, days[10], invoice_id=None),
    ]
    late_changes = [
        make_payment_attempt(4, days[0]),
        make_payment_attempt(5, days[2], invoice_id="J"),
        make_payment_attempt(6, days[9], invoice_id=None),
    ]
    late_changes += [
        make_payment_attempt(0, days[10]),
        make_payment_attempt(7, days[5]) | {"account_id": None},
        initial_changes[0],
    ]
    for changes in (initial_changes, late_changes, initial_changes[:1]):
        source_dir = add_files(tmp_path / "in", invoice_changes=changes)
        bursts_df = jobs.stream_failed_payment_bursts(
            spark, source_dir, str(tmp_path), batch_count=1
        )
    assert collect_sorted_rows(bursts_df) == [
        ("A", days[0], days[2], 3, 2),
        ("A", days[9], days[10], 4, 2),
    ]


def test_cancellation_lookback_bounds_are_inclusive(spark):
    cancelled_at = START_TIME + timedelta(days=30)
    failure_times = [
        START_TIME - ONE_MICROSECOND,
        START_TIME,
        cancelled_at,
        cancelled_at + ONE_MICROSECOND,
    ]
    cancellation = make_change(
        1,
        cancelled_at,
        subscription("S", "A", 1, START_TIME.date(), cancelled_at=cancelled_at),
    )
    events_df = dunning.union_cancellations_and_failures(
        make_df(spark, "subscription_changes", [cancellation]),
        make_df(
            spark,
            "invoice_changes",
            [
                make_payment_attempt(n, event_time)
                for n, event_time in enumerate(failure_times)
            ],
        ),
    )
    assert collect_sorted_rows(
        dunning.count_failures_before_cancellations(events_df)
    ) == [("S", cancelled_at, 2, 1, cancelled_at)]


def test_waiting_invoice_becomes_overdue_without_new_changes(spark, tmp_path):
    changes = [
        make_payment_attempt(1, START_TIME),
        make_payment_attempt(2, START_TIME, invoice_id="J"),
        make_payment_attempt(3, START_TIME + timedelta(days=14), "paid", "J"),
    ]
    source_dir = write_sources(tmp_path / "in", invoice_changes=changes)
    for day, expected_outcome in ((14, "waiting"), (15, "overdue")):
        result_df = jobs.stream_payment_recovery(
            spark, source_dir, str(tmp_path), 1, as_of=date(2025, 7, day)
        )
        assert collect_sorted_rows(result_df, "invoice_id", "outcome") == [
            ("I", expected_outcome),
            ("J", "recovered"),
        ]


def test_payment_is_buffered_until_its_invoice_has_a_failure(spark, tmp_path):
    paid_at = START_TIME + timedelta(days=1)
    payments = [make_payment_attempt(n, paid_at, "paid", str(n)) for n in range(1_000)]
    source_dir = add_files(tmp_path / "in", invoice_changes=payments)
    records_read = count_records_read(
        spark, lambda: jobs.stream_payment_recovery(spark, source_dir, str(tmp_path), 1)
    )
    # Each change is read twice by the inbox and once by the stream.
    assert records_read < 4 * len(payments)

    # Synthetic edge cases: a duplicate delivery, changes with a null invoice ID or status, and a delete.
    late_changes = [make_payment_attempt(1_000, START_TIME, "FAILED", "7")] * 2 + [
        make_payment_attempt(1_001, START_TIME, invoice_id=None)
    ]
    late_changes += [
        make_payment_attempt(1_002, START_TIME, None, "8"),
        make_payment_attempt(1_003, START_TIME, invoice_id="9") | {"is_deleted": True},
    ]
    add_files(tmp_path / "in", invoice_changes=late_changes)
    result_df = jobs.stream_payment_recovery(spark, source_dir, str(tmp_path), 1)
    assert collect_sorted_rows(result_df) == [
        ("7", START_TIME, 1, paid_at, "recovered")
    ]


def test_invalid_changes_log_warning(spark, tmp_path, caplog):
    jobs.stream_load_checks(
        spark,
        write_sources(
            tmp_path, invoice_changes=[make_payment_attempt(1, START_TIME, "void")]
        ),
    )
    assert "'bad_status_count': 1" in caplog.text
