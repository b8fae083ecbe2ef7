"""Tests for jobs that need only the published gold tables: month-end close, analyses and reports."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from revspine.jobs import JOBS
from revspine.models.billing import Billing
from revspine.models.warehouse import Warehouse
from tests.support import assert_matches_reference_sql, stopped_at_write

CLOSING_TABLES = [
    "analytics.mrr_bridge",
    "analytics.arr_by_cohort",
    "finance.revenue_recognition",
    "finance.receivables_aging",
    "audits.double_billed_invoices",
    "audits.unbilled_subscription_periods",
]


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("gold")), schema_prefix="stored_"
    )
    warehouse.publish_gold(Billing.read(spark, odd_dir))
    return warehouse.root


def test_month_end_close_publishes_complete_tables_from_gold_after_interruption(
    spark, odd_dir, warehouse_dir, tmp_path
):
    with stopped_at_write(3):
        JOBS["month_end_close"](spark, warehouse_dir, str(tmp_path))
    assert_matches_reference_sql(
        JOBS["month_end_close"](spark, warehouse_dir, str(tmp_path)),
        "month_end_close",
        odd_dir,
    )
    for table in CLOSING_TABLES:
        assert_matches_reference_sql(
            spark.table(table), table.partition(".")[2], odd_dir
        )
    assert not (tmp_path / "marts").exists()


def test_analyses_on_gold_match_reference_on_raw_tables(spark, odd_dir, warehouse_dir):
    job_names = (
        "account_counts_by_month account_summary churn_after_failed_invoice upcoming_renewals account_statements "
        "failed_invoice_streaks days_sales_outstanding accounts_with_failed_invoices check_mrr_reconciliation"
    ).split()
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(
            pool.map(
                lambda job: assert_matches_reference_sql(
                    JOBS[job](spark, warehouse_dir), job, odd_dir
                ),
                job_names,
            )
        )


@pytest.mark.parametrize("job", ["failed_invoice_exposure", "check_mrr_reconciliation"])
def test_recent_month_jobs_prune_prior_year_partitions(
    spark, warehouse_dir, capsys, job
):
    JOBS[job](spark, warehouse_dir).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*calendar_year#\d+ >= 2025", capsys.readouterr().out
    )


def test_missing_raw_table_error_includes_table_name(spark, warehouse_dir):
    with pytest.raises(Exception, match="raw_invoices"):
        JOBS["fx_rate_gaps"](spark, warehouse_dir)
