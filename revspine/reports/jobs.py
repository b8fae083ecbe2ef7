"""Report jobs.

``source_dir`` is either a built warehouse, whose materialized gold tables are read directly, or a
directory of raw tables, from which the gold facts are derived on the fly. Exports are written to
``<output_dir>/reports/<name>/csv``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.defaults import AS_OF, FEEDS_AS_OF
from revspine.models.billing import Billing
from revspine.models.warehouse import load_gold_tables
from revspine.reports import standard
from revspine.reports.backfill import compute_daily_metrics
from revspine.sinks.csv import export_csv
from revspine.sinks.tables import SnapshotTable
from revspine.workspace import job_folder


def current_mrr_by_plan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and export current MRR and active subscriptions by plan, highest MRR first."""
    report = standard.mrr_by_plan(
        load_gold_tables(spark, source_dir)["fct_subscription"]
    )
    return _export_report(
        report, output_dir, "current_mrr_by_plan", [F.desc("mrr"), "plan_name"]
    )


def current_mrr_with_total(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and export current MRR by plan with a final TOTAL row."""
    report = standard.mrr_by_plan_with_total(
        load_gold_tables(spark, source_dir)["fct_subscription"]
    )
    order = [
        F.col("plan_name").eqNullSafe(standard.TOTAL_LABEL),
        F.desc("mrr"),
        "plan_name",
    ]
    return _export_report(report, output_dir, "current_mrr_with_total", order)


def mrr_movement_by_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute and export monthly MRR movement by category, with the net change."""
    report = standard.movement_by_month(
        load_gold_tables(spark, source_dir, as_of).mrr_movements()
    )
    return _export_report(
        report,
        output_dir,
        "mrr_movement_by_month",
        ["month_start", "mrr_movement_category"],
    )


def mrr_retention_rate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute and export month-over-month net MRR retention."""
    report = standard.retention_by_month(
        load_gold_tables(spark, source_dir, as_of)["fct_account_monthly_mrr"]
    )
    return _export_report(report, output_dir, "mrr_retention_rate", ["month_start"])


def accounts_with_failed_invoices(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find and export the accounts with a failed invoice in the last three months."""
    gold = load_gold_tables(spark, source_dir, since=standard.lookback_start(as_of))
    report = standard.failing_accounts(
        gold["fct_invoice"], gold["fct_subscription"], as_of
    )
    return _export_report(
        report,
        output_dir,
        "accounts_with_failed_invoices",
        [F.desc("current_mrr"), "account_id"],
    )


def failed_invoice_exposure(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize failed payments: accounts affected, how many are still active, and the MRR at risk."""
    gold = load_gold_tables(spark, source_dir, since=standard.lookback_start(as_of))
    return standard.failure_exposure(
        gold["fct_invoice"], gold["fct_subscription"], as_of
    )


def backfill_daily_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_run: date = AS_OF,
    last_run: date = FEEDS_AS_OF,
) -> DataFrame:
    """Compute point-in-time daily metrics for a date range and upsert them into a history table.

    Dates outside the range are unchanged. ``source_dir`` must contain the raw tables and their change feeds.
    """
    metrics = compute_daily_metrics(
        Billing.read(spark, source_dir), first_run, last_run
    )
    is_backfilled = F.col("run_date").between(first_run, last_run)
    history = SnapshotTable(
        spark, job_folder(spark, output_dir, "reports/daily_history")
    )
    if history.exists():
        metrics = metrics.unionByName(history.read().filter(~is_backfilled))
    return history.replace(metrics).filter(is_backfilled)


def _export_report(
    report: DataFrame, output_dir: str | None, name: str, order: list[Column | str]
) -> DataFrame:
    """Materialize a report so it is computed only once, export it as sorted CSV, and return it."""
    spark = report.sparkSession
    report_dir = job_folder(spark, output_dir, f"reports/{name}")
    sorted_report = (
        SnapshotTable(spark, f"{report_dir}/table").replace(report).orderBy(*order)
    )
    export_csv(sorted_report, f"{report_dir}/csv")
    return sorted_report
