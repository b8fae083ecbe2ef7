"""Tests that each data quality check detects violations, including fact rows the models would never produce."""

import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revspine.defaults import AS_OF
from revspine.operators.frames import from_rows
from revspine.quality import checks, gates, jobs, suites
from revspine.quality.mrr import count_history_mismatches, reconcile_mrr
from revspine.quality.runner import DataQualityError, get_check_results
from revspine.sinks.tables import SnapshotTable
from tests.support import (
    make_billing,
    make_df,
    invoice,
    collect_sorted_rows,
    subscription,
    write_sources,
)

VALID_TABLES = {
    "raw_accounts": [{"account_id": "A", "status": "active"}],
    "raw_subscriptions": [subscription("S", "A", 1000, "2025-03-01")],
    "raw_invoices": [invoice("I", "2025-03-01", currency="EUR")],
    "raw_exchange_rates": [
        {"rate_date": "2025-03-01", "currency": "EUR", "rate_to_usd": "1.1"}
    ],
}


def test_all_65_declared_checks_pass_on_valid_tables(spark):
    results = get_check_results(
        make_billing(spark, **VALID_TABLES),
        {**suites.VIEW_CHECKS, **suites.gold_checks(AS_OF)},
    )
    assert len(results) == 65
    assert all(result.passed for result in results)


def test_failure_counts_match_with_and_without_shared_aggregation(spark):
    values = [None, None, -1, -1, -1, 0, 1, 1, 2]
    relations = {
        "child": from_rows(spark, [(v,) for v in values], "v int"),
        "parent": spark.sql("SELECT 1 AS v"),
    }
    base_checks = [
        checks.NotNull("v"),
        checks.AcceptedRange("v"),
        checks.AcceptedRange("v", inclusive=True),
    ]
    base_checks += [checks.AcceptedValues("v", [1, 2]), checks.UniqueCombination("v")]
    key_checks = [checks.Unique("v"), checks.Relationship("v", "parent")]
    assert [
        result.failures
        for result in get_check_results(relations, {"child": base_checks})
    ] == [2, 4, 3, 2, 3]
    assert [
        result.failures
        for result in get_check_results(relations, {"child": base_checks + key_checks})
    ] == [2, 4, 3, 2, 3, 2, 5]
    assert collect_sorted_rows(key_checks[0].violations(relations["child"])) == [
        (-1, 3),
        (1, 2),
    ]


def test_monthly_grain_finds_same_duplicates_as_unique_combination(spark):
    days = [
        None,
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 12, 31),
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    pairs = [(key, day) for key in ("A", "B", None) for day in days]
    df = from_rows(
        spark, pairs + pairs[::2] + pairs[::5], "account_id string, month_start date"
    )
    expected = collect_sorted_rows(checks.UniqueCombination(*df.columns).violations(df))
    assert len(expected) == 11
    assert (
        collect_sorted_rows(checks.MonthlyGrain(*df.columns).violations(df)) == expected
    )
    suite = {"fact": [checks.NotNull("account_id"), checks.MonthlyGrain(*df.columns)]}
    assert [result.failures for result in get_check_results({"fact": df}, suite)] == [
        10,
        11,
    ]


def test_movement_consistency_validates_each_category(spark):
    valid_rows = [
        ("new", 0, 5),
        ("reactivated", 0, 5),
        ("churned", 5, 0),
        ("expansion", 1, 5),
        ("contraction", 5, 1),
    ]
    valid_rows += [("retained", 5, 5), ("no_activity", 0, 0)]
    invalid_rows = [
        ("new", 1, 5),
        ("reactivated", 1, 5),
        ("churned", 0, 0),
        ("churned", 5, 1),
        ("expansion", 5, 5),
    ]
    invalid_rows += [
        ("contraction", 5, 0),
        ("contraction", 5, 5),
        ("retained", 5, 6),
        ("no_activity", 0, -1),
    ]
    df = from_rows(
        spark,
        valid_rows + invalid_rows,
        "mrr_movement_category string, previous_mrr int, current_mrr int",
    )
    assert collect_sorted_rows(checks.MovementConsistency().violations(df)) == sorted(
        invalid_rows
    )


@pytest.mark.parametrize(
    ("month", "column", "value", "breaks"),
    [
        (6, "month_start", date(2025, 7, 1), [1, 0, 0, 0]),
        (5, "previous_mrr", 999, [0, 1, 1, 1]),
        (5, "mrr_change", 1, [0, 0, 1, 0]),
        (3, "mrr_movement_category", "reactivated", [0, 0, 0, 1]),
        (3, "mrr_movement_category", "expansion", [0, 0, 0, 1]),
    ],
)
def test_history_check_detects_corrupted_month(spark, month, column, value, breaks):
    fact_df = make_billing(spark, **VALID_TABLES)["fct_account_monthly_mrr"]
    corrupted_df = fact_df.withColumn(
        column, F.when(F.month("month_start") == month, value).otherwise(F.col(column))
    )
    assert [
        sum(counts)
        for counts in list(
            zip(*collect_sorted_rows(count_history_mismatches(corrupted_df)))
        )[2:]
    ] == breaks


@pytest.mark.parametrize(("future_price", "passes"), [("1", True), ("1.000001", False)])
def test_reconciliation_relative_tolerance_is_exactly_one_thousandth(
    spark, future_price, passes
):
    rows = [
        *VALID_TABLES["raw_subscriptions"],
        subscription("later", "A", future_price, "2025-07-01"),
    ]
    billing = make_billing(spark, raw_subscriptions=rows)
    result_df = reconcile_mrr(
        billing["fct_account_monthly_mrr"], billing["fct_subscription"], AS_OF
    )
    expected = [("declared", Decimal(future_price), passes), ("started", 0, True)]
    assert collect_sorted_rows(result_df, "variant", "difference", "passed") == expected


def test_failures_warn_by_default_and_raise_in_strict_mode_after_writing_report(
    spark, tmp_path, caplog
):
    source_dir = write_sources(tmp_path / "in", raw_accounts=[{"account_id": None}])
    with caplog.at_level(logging.WARNING, "revspine"):
        jobs.staging_checks(spark, source_dir)
    assert caplog.messages == [
        "stg_raw_accounts: not_null(account_id) has 1 failure(s)"
    ]

    with pytest.raises(DataQualityError, match="not_null"):
        jobs.staging_checks(spark, source_dir, str(tmp_path), strict=True)
    assert (
        SnapshotTable(spark, f"{tmp_path}/checks/bronze")
        .read()
        .filter("NOT passed")
        .count()
        == 1
    )


def test_validated_load_deduplicates_and_rerun_overwrites_clean_and_quarantine_tables(
    spark, tmp_path
):
    valid = VALID_TABLES["raw_invoices"][0]
    invalid = invoice("J", "2025-03-01", amount=0)
    for invoices, expected_quarantine in (
        ([valid, valid, invalid, invalid], [("J", 2, "bad_amount")]),
        ([valid], []),
    ):
        source_dir = write_sources(
            tmp_path / str(len(invoices)), **VALID_TABLES | {"raw_invoices": invoices}
        )
        jobs.validated_invoice_load(spark, source_dir, str(tmp_path))
        load = gates.ValidatedLoad(
            SnapshotTable(spark, f"{tmp_path}/validated/invoices")
        )
        assert collect_sorted_rows(load.clean()) == collect_sorted_rows(
            make_df(spark, "raw_invoices", [valid])
        )
        assert (
            collect_sorted_rows(load.quarantine(), "invoice_id", "copies", "verdict")
            == expected_quarantine
        )
