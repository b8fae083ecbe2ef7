"""Tests for change feed merges: late and replayed loads, failure recovery, and changes to the date spine."""

import random
from datetime import date, datetime

import pytest

from revspine.incremental import jobs
from revspine.incremental.facts import open_subscription_fact
from revspine.incremental.history import AccountHistory
from revspine.incremental.monthly import MonthlyFact
from revspine.models import bronze
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    add_files,
    assert_matches_reference_sql,
    make_change,
    make_df,
    collect_sorted_rows,
    stopped_at_write,
    subscription,
    write_sources,
)

FEED_BY_JOB = {
    "merge_subscription_changes": "subscription_changes",
    "merge_invoice_changes": "invoice_changes",
    "account_history": "account_changes",
    "refresh_account_monthly_mrr": "subscription_changes",
}
OLDEST_SUBSCRIPTION = subscription("1", "A", 10, "2025-01-10")
UNCHANGED_SUBSCRIPTION = subscription("2", "B", 20, "2025-04-01")
JULY_DATES = [datetime(2025, 7, day) for day in range(1, 6)]


def test_late_or_replayed_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path
):
    fact = open_subscription_fact(spark, str(tmp_path))
    fact.initialize(
        make_df(
            spark,
            "raw_subscriptions",
            [OLDEST_SUBSCRIPTION, UNCHANGED_SUBSCRIPTION, UNCHANGED_SUBSCRIPTION],
        )
    )
    newer_changes = [
        make_change(3, JULY_DATES[2], OLDEST_SUBSCRIPTION, is_deleted=True),
        make_change(4, JULY_DATES[2], UNCHANGED_SUBSCRIPTION | {"plan_price": 25}),
    ]
    older_changes = [
        make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION),
        make_change(2, JULY_DATES[2], UNCHANGED_SUBSCRIPTION),
    ]
    for batch_id, changes in enumerate([newer_changes, older_changes, newer_changes]):
        fact.merge(make_df(spark, "subscription_changes", changes), str(batch_id))
        assert collect_sorted_rows(fact.read(), "subscription_id", "mrr_amount") == [
            ("2", 25)
        ]


@pytest.mark.parametrize("job", FEED_BY_JOB)
def test_repeated_failures_cause_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, job
):
    run_job = getattr(jobs, job)
    for _ in range(4):
        with stopped_at_write(2):
            run_job(spark, odd_dir, str(tmp_path))
    run_job(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(run_job(spark, odd_dir, str(tmp_path)), job, odd_dir)


@pytest.mark.parametrize("job", FEED_BY_JOB)
def test_late_arriving_file_is_merged_regardless_of_loaded_at(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    feed_name = FEED_BY_JOB[job]
    changes = sorted(tables.pop(feed_name), key=lambda row: row["loaded_at"])
    add_files(tmp_path / "in", **tables)
    for batch in (changes[70:], changes[:70]):
        source_dir = add_files(tmp_path / "in", **{feed_name: batch})
        assert_matches_reference_sql(
            getattr(jobs, job)(spark, source_dir, str(tmp_path), load_count=1),
            job,
            source_dir,
        )


def test_single_file_feed_can_be_overwritten_with_additional_changes(spark, tmp_path):
    changes = [
        make_change(2, JULY_DATES[1], UNCHANGED_SUBSCRIPTION),
        make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION),
    ]
    for count in (1, 2, 2):
        source_dir = write_sources(
            tmp_path / "in", subscription_changes=changes[:count]
        )
        assert (
            jobs.merge_subscription_changes(spark, source_dir, str(tmp_path)).count()
            == count
        )


@pytest.mark.parametrize("load_count", [1, 2, 3])
def test_late_delete_with_same_timestamp_as_insert_leaves_no_version(
    spark, tmp_path, load_count
):
    account = {"account_id": "A", "status": "trial"}
    changes = [
        make_change(1, JULY_DATES[0], account),
        make_change(2, JULY_DATES[0], account, loaded_at="2025-07-10", is_deleted=True),
    ]
    source_dir = write_sources(tmp_path, account_changes=changes)
    assert jobs.account_history(spark, source_dir, load_count=load_count).count() == 0


def test_history_is_independent_of_arrival_order_for_same_timestamp_changes(
    spark, tmp_path
):
    rng = random.Random(5)
    records = [
        {"account_id": str(rng.randrange(40)), "status": rng.choice("xy")}
        for _ in range(120)
    ]
    changes = [
        make_change(
            n, rng.choice(JULY_DATES[:2]), row, rng.choice(JULY_DATES), n % 2 == 0
        )
        for n, row in enumerate(records)
    ]
    source_dir = write_sources(tmp_path, account_changes=changes)
    assert_matches_reference_sql(
        jobs.account_history(spark, source_dir, load_count=4),
        "account_history",
        source_dir,
    )


def test_late_change_turns_noop_update_into_new_version(spark, tmp_path):
    trial, active = (
        {"account_id": "A", "status": status} for status in ("trial", "active")
    )
    history = AccountHistory(spark, str(tmp_path))
    history.initialize(bronze.ACCOUNTS.over(make_df(spark, "raw_accounts", [trial])))
    history.merge(
        make_df(spark, "account_changes", [make_change(2, JULY_DATES[3], trial)]),
        "on-time",
    )
    assert history.read().count() == 1

    history.merge(
        make_df(spark, "account_changes", [make_change(1, JULY_DATES[1], active)]),
        "late",
    )
    versions = [
        collect_sorted_rows(history.at(as_of), "version", "account_status")
        for as_of in JULY_DATES[:4]
    ]
    assert versions == [
        [(1, "trial")],
        [(2, "active")],
        [(2, "active")],
        [(3, "trial")],
    ]


@pytest.mark.parametrize(
    "changes",
    [
        pytest.param([], id="only new months"),
        pytest.param(
            [make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION | {"account_id": "B"})],
            id="moved",
        ),
        pytest.param(
            [make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION | {"account_id": None})],
            id="orphaned",
        ),
        pytest.param(
            [
                make_change(
                    1, JULY_DATES[0], OLDEST_SUBSCRIPTION | {"start_date": "2024-11-01"}
                )
            ],
            id="calendar grows",
        ),
        pytest.param(
            [make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION, is_deleted=True)],
            id="calendar shrinks",
        ),
        pytest.param(
            [
                make_change(n, JULY_DATES[0], row, is_deleted=True)
                for n, row in enumerate([OLDEST_SUBSCRIPTION, UNCHANGED_SUBSCRIPTION])
            ],
            id="all go",
        ),
    ],
)
def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, changes):
    source_dir = write_sources(
        tmp_path,
        raw_subscriptions=[OLDEST_SUBSCRIPTION, UNCHANGED_SUBSCRIPTION],
        subscription_changes=changes,
    )
    refreshed_df = jobs.refresh_account_monthly_mrr(spark, source_dir)
    assert_matches_reference_sql(
        refreshed_df, "refresh_account_monthly_mrr", source_dir
    )


@pytest.mark.parametrize("has_started", [True, False])
def test_refresh_handles_date_spine_starting_in_newly_added_month(
    spark, tmp_path, has_started
):
    rows = [
        subscription("2", "B", 20, "2025-08-01"),
        subscription("3", "idle", 5, None),
        *[OLDEST_SUBSCRIPTION] * has_started,
    ]
    deletion = make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION, is_deleted=True)
    source_dir = write_sources(
        tmp_path, raw_subscriptions=rows, subscription_changes=[deletion]
    )
    refreshed_df = jobs.refresh_account_monthly_mrr(spark, source_dir)
    assert_matches_reference_sql(
        refreshed_df, "refresh_account_monthly_mrr", source_dir
    )


def test_refresh_writes_only_new_months_for_unchanged_accounts(spark, tmp_path):
    subscription_fact = open_subscription_fact(spark, f"{tmp_path}/subscriptions")
    subscription_fact.initialize(
        make_df(
            spark, "raw_subscriptions", [OLDEST_SUBSCRIPTION, UNCHANGED_SUBSCRIPTION]
        )
    )
    monthly_fact = MonthlyFact(spark, f"{tmp_path}/months", subscription_fact)
    monthly_fact.refresh(date(2025, 6, 15))
    subscription_fact.merge(
        make_df(
            spark,
            "subscription_changes",
            [make_change(1, JULY_DATES[0], OLDEST_SUBSCRIPTION | {"plan_price": 5})],
        ),
        "load",
    )
    monthly_fact.refresh(date(2025, 7, 15))
    written_df = spark.read.parquet(monthly_fact.table.latest().path).filter(
        "account_id = 'B'"
    )
    assert collect_sorted_rows(written_df, "month_start") == [(date(2025, 7, 1),)]

    with pytest.raises(ValueError, match="already reaches"):
        monthly_fact.refresh(date(2025, 6, 15))
