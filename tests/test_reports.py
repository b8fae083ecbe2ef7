"""Tests for consistency between the standard reports and for the format of their exports."""

import csv
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from revspine.models.billing import Billing
from revspine.reports import jobs, standard
from revspine.sinks.tables import SnapshotTable
from tests.support import (
    make_billing,
    make_change,
    invoice,
    collect_sorted_rows,
    subscription,
    write_sources,
)


def read_latest_export(output_dir: Path, report_name: str) -> list[dict]:
    latest_dir = max((output_dir / "reports" / report_name / "csv").iterdir())
    return [
        row
        for part_file in sorted(latest_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_monthly_movements_reconcile_with_retention(spark, small_dir):
    billing = Billing.read(spark, small_dir)
    billing["raw_subscriptions"] = billing["raw_subscriptions"].filter("plan_price > 0")
    monthly_mrr_df = billing["fct_account_monthly_mrr"]
    movements = defaultdict(
        Decimal,
        {
            (month, movement_type): mrr
            for month, movement_type, mrr in collect_sorted_rows(
                standard.movement_by_month(monthly_mrr_df)
            )
        },
    )
    running_mrr = 0
    for month, retained_mrr, base_mrr, _ in collect_sorted_rows(
        standard.retention_by_month(monthly_mrr_df)
    ):
        assert base_mrr == running_mrr
        assert retained_mrr == base_mrr + sum(
            movements[month, movement_type]
            for movement_type in ("expansion", "contraction", "churned")
        )
        running_mrr += movements[month, "net_mrr_change"]
        assert (
            running_mrr
            == retained_mrr + movements[month, "new"] + movements[month, "reactivated"]
        )
    assert running_mrr > 0


@pytest.mark.parametrize(
    ("before", "after", "rate"),
    [
        ("800", "1", "0.13"),
        ("999999.999999", "49.999999", "0.00"),
        ("100", "250", "250.00"),
        ("800", "-1", "-0.13"),
    ],
)
def test_retention_rate_is_rounded_half_up_once(spark, before, after, rate):
    rows = [
        subscription("1", "A", before, "2025-05-01", "2025-06-01"),
        subscription("2", "A", after, "2025-06-01"),
    ]
    report_df = standard.retention_by_month(
        make_billing(spark, raw_subscriptions=rows)["fct_account_monthly_mrr"]
    )
    assert [row[-1] for row in collect_sorted_rows(report_df)] == [None, Decimal(rate)]


def test_failure_lookback_clamps_to_month_end_and_has_no_upper_bound(spark):
    days = ("2024-02-28", "2024-02-29", "2030-01-01")
    billing = make_billing(
        spark,
        raw_invoices=[invoice(day, day, "FAILED", account_id=day) for day in days],
    )
    report_df = standard.failing_accounts(
        billing["fct_invoice"], billing["fct_subscription"], date(2024, 5, 31)
    )
    assert collect_sorted_rows(report_df) == [
        ("2024-02-29", 0, False),
        ("2030-01-01", 0, False),
    ]


def test_plan_export_is_sorted_by_mrr_descending_with_total_last(spark, tmp_path):
    prices = {"starter": 1, "Pro": 30, None: 2}
    rows = [
        subscription("1", "A", price, "2025-01-01", plan_name=plan)
        for plan, price in prices.items()
    ]
    jobs.current_mrr_with_total(
        spark, write_sources(tmp_path / "in", raw_subscriptions=rows), str(tmp_path)
    )
    exported_rows = [
        (row["plan_name"], Decimal(row["mrr"]))
        for row in read_latest_export(tmp_path, "current_mrr_with_total")
    ]
    assert exported_rows == [("pro", 30), ("", 2), ("starter", 1), ("TOTAL", 33)]


def test_retention_export_is_sorted_by_month_with_fixed_point_numbers_and_empty_nulls(
    spark, small_dir, tmp_path
):
    report_df = jobs.mrr_retention_rate(spark, small_dir, str(tmp_path))
    exported_rows = read_latest_export(tmp_path, "mrr_retention_rate")
    assert [row["month_start"] for row in exported_rows] == [
        str(row[0]) for row in collect_sorted_rows(report_df)
    ]
    assert list(exported_rows[0].values())[1:] == ["0.0000000000", "0.0000000000", ""]


def test_failing_accounts_export_is_sorted_by_mrr_descending(
    spark, small_dir, tmp_path
):
    report_df = jobs.accounts_with_failed_invoices(spark, small_dir, str(tmp_path))
    amounts = [
        Decimal(row["current_mrr"])
        for row in read_latest_export(tmp_path, "accounts_with_failed_invoices")
    ]
    assert amounts == sorted(
        (mrr for (mrr,) in collect_sorted_rows(report_df, "current_mrr")), reverse=True
    )


def test_backfill_uses_point_in_time_data_and_overwrites_only_its_date_range(
    spark, tmp_path
):
    def run_backfill(start_date, end_date, price):
        record = subscription("S", "A", price, "2025-01-01")
        source_dir = write_sources(
            tmp_path / "in",
            raw_subscriptions=[record, record],
            raw_invoices=[invoice("I", "2025-02-28", "failed")],
            subscription_changes=[
                make_change(
                    2,
                    "2025-05-20",
                    record | {"plan_price": 7},
                    loaded_at="2025-05-31 23:59",
                ),
                make_change(
                    1, "2025-05-19", record, loaded_at="2025-06-01", is_deleted=True
                ),
            ],
        )
        return collect_sorted_rows(
            jobs.backfill_daily_reports(
                spark, source_dir, str(tmp_path), start_date, end_date
            )
        )

    days = date(2025, 5, 30), date(2025, 5, 31), date(2025, 6, 1)
    assert run_backfill(days[0], days[2], 10) == [
        (days[0], 2, 20, 1, 20),
        (days[1], 1, 7, 1, 7),
        (days[2], 1, 7, 0, 0),
    ]
    assert run_backfill(days[0], days[0], 11) == [(days[0], 2, 22, 1, 22)]
    history_df = SnapshotTable(spark, f"{tmp_path}/reports/daily_history").read()
    assert collect_sorted_rows(history_df, "run_date", "current_mrr") == list(
        zip(days, (22, 7, 7))
    )
