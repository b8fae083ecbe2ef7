"""Rebuild the gold tables and publish the results of all warehouse data quality checks."""

from datetime import date

from revspine.concurrency import map_concurrently
from revspine.models import gold
from revspine.models.billing import MODELS
from revspine.models.model import Relations
from revspine.models.warehouse import Warehouse
from revspine.operators.frames import from_rows
from revspine.quality import suites
from revspine.quality.runner import SuiteResult, CheckResult, enforce_checks, run_checks

CHECK_RESULTS_TABLE = "quality.check_results"

_RESULTS_SCHEMA = (
    "as_of date, layer string, model string, check_name string, column_name string,"
    " severity string, failures long, passed boolean"
)


def build_and_validate_gold(
    warehouse: Warehouse, views: Relations, as_of: date, strict: bool
) -> dict[str, int]:
    """Rebuild gold, run all checks and return each relation's row count, computed in the same scans.

    All results are published before any failure aborts the run. Strict mode validates gold before
    writing, so a bad load leaves the existing tables intact. Otherwise, gold is validated after writing.
    """

    def check_views() -> SuiteResult:
        return run_checks(views, suites.VIEW_CHECKS)

    def check_gold() -> SuiteResult:
        return run_checks(
            gold.build_gold_tables(views) if strict else warehouse.publish_gold(views),
            suites.gold_checks(as_of),
        )

    view_result, gold_result = map_concurrently(
        warehouse.spark, lambda step: step(), [check_views, check_gold]
    ).values()
    check_results = view_result.outcomes + gold_result.outcomes
    _publish_check_results(
        warehouse, check_results, as_of, "error" if strict else "warn"
    )
    enforce_checks(check_results, strict)
    if strict:
        warehouse.publish_gold(views)
    return view_result.row_counts | gold_result.row_counts


def _publish_check_results(
    warehouse: Warehouse, check_results: list[CheckResult], as_of: date, severity: str
) -> None:
    rows = [
        (
            as_of,
            MODELS[model].layer.name,
            model,
            check_name,
            column_name,
            severity,
            failures,
            passed,
        )
        for model, check_name, column_name, failures, passed in check_results
    ]
    results_df = from_rows(warehouse.spark, rows, _RESULTS_SCHEMA).coalesce(1)
    warehouse.publish(
        CHECK_RESULTS_TABLE,
        results_df,
        "The outcome of every check in the latest build.",
        {"frequency": "daily"},
    )
