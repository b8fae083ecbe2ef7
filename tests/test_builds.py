"""Tests for published build outputs and warehouse state after an interrupted write or invalid load."""

from dataclasses import replace
from datetime import date

import pytest

from revspine.models import gold
from revspine.models.billing import MODELS
from revspine.models.glossary import COLUMN_COMMENTS
from revspine.models.warehouse import YEAR_COLUMN, Warehouse
from revspine.plans import jobs
from revspine.quality.runner import DataQualityError
from revspine.reports import jobs as reports
from tests.support import (
    assert_matches_reference_sql,
    invoice,
    count_records_read,
    collect_sorted_rows,
    stopped_at_write,
    write_sources,
)

# Valid synthetic source data for a single company.
SEEDS = {
    "raw_accounts": [
        "account_id,account_name,country,created_at,status",
        'A,"Acme, Co",us,2025-01-01 09:00:00,Active',
    ],
    "raw_subscriptions": [
        "subscription_id,account_id,plan_name,plan_interval,plan_price,start_date,end_date,cancelled_at",
        "S,A,Pro,annual,1200,2025-01-10,,",
    ],
    "raw_invoices": [
        "invoice_id,account_id,subscription_id,amount,currency,status,invoice_date,paid_at",
        "I,A,S,1000.00,eur,failed,2025-01-10,",
    ],
    "raw_exchange_rates": ["rate_date,currency,rate_to_usd", "2025-01-10,EUR,1.2"],
}


def test_daily_build_publishes_documented_and_tagged_relations_after_interruption(
    spark, odd_dir, tmp_path
):
    with stopped_at_write(2):
        jobs.daily_build(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(
        jobs.daily_build(spark, odd_dir, str(tmp_path)), "daily_build", odd_dir
    )

    for model in MODELS.values():
        table_name = f"{model.layer.schema}.{model.name}"
        catalog_entry = spark.catalog.getTable(table_name)
        assert (catalog_entry.tableType == "VIEW") == (
            model.layer.materialized == "view"
        )
        assert catalog_entry.description == model.description
        comments = {
            field.name: field.metadata["comment"]
            for field in spark.table(table_name).schema
        }
        columns = [*model.columns, YEAR_COLUMN] if model.dated_by else model.columns
        assert list(comments.items()) == [
            (column, COLUMN_COMMENTS[column]) for column in columns
        ]
        assert (
            "REPARTITION" not in spark.sql(f"SHOW CREATE TABLE {table_name}").first()[0]
        )
        assert (
            model.layer.tags.items()
            <= dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).items()
        )

    assert_matches_reference_sql(
        spark.table("quality.check_results"), "warehouse_check_results", odd_dir
    )
    assert_matches_reference_sql(
        spark.table("marts.fct_invoice").drop(YEAR_COLUMN), "fct_invoice", odd_dir
    )
    assert_matches_reference_sql(
        spark.table("intermediate.int_account_monthly_mrr"),
        "account_monthly_mrr",
        odd_dir,
    )
    gold_report_df = reports.mrr_movement_by_month(spark, str(tmp_path))
    assert_matches_reference_sql(gold_report_df, "mrr_movement_by_month", odd_dir)


def test_daily_build_loads_valid_csv_sources_in_strict_mode(spark, tmp_path):
    for name, lines in SEEDS.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    jobs.daily_build(
        spark, str(tmp_path), str(tmp_path / "out"), as_of=date(2025, 2, 1), strict=True
    )
    fact_df = spark.table("marts.fct_account_monthly_mrr")
    assert collect_sorted_rows(fact_df, "current_mrr", "mrr_movement_category") == [
        (100, "new"),
        (100, "retained"),
    ]
    assert collect_sorted_rows(
        spark.table("marts.fct_invoice"), "amount_usd", "is_failed"
    ) == [(1200, True)]


@pytest.mark.parametrize("build", [jobs.daily_build, jobs.fct_invoice])
def test_strict_build_does_not_write_gold_tables_when_checks_fail(
    spark, odd_dir, tmp_path, build
):
    with pytest.raises(DataQualityError):
        build(spark, odd_dir, str(tmp_path), strict=True)
    assert not any(
        Warehouse(spark, str(tmp_path)).storage(model.name).exists()
        for model in gold.MODELS
    )


def test_strict_build_publishes_all_check_results_before_raising(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", raw_accounts=[{"account_id": None}])
    with pytest.raises(DataQualityError):
        jobs.warehouse_check_results(spark, source_dir, str(tmp_path), strict=True)
    results_df = spark.table("quality.check_results")
    assert results_df.count() == 65
    failed_checks = collect_sorted_rows(
        results_df.filter("NOT passed"), "layer", "severity"
    )
    assert failed_checks == [
        ("bronze", "error"),
        ("gold", "error"),
        ("silver", "error"),
    ]


def test_daily_build_scans_raw_invoices_three_times_and_stored_invoices_once(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path, raw_invoices=[invoice(str(i), "2025-01-01") for i in range(1_000)]
    )
    assert (
        count_records_read(spark, lambda: jobs.daily_build(spark, source_dir)) == 4_000
    )


def test_partitioned_table_is_fully_overwritten_and_keeps_null_date_rows(
    spark, tmp_path
):
    for days in (["2024-12-31", "2025-01-01", None], ["2023-05-05"], [None], []):
        source_dir = write_sources(
            tmp_path / "in", raw_invoices=[invoice(day, day) for day in days]
        )
        published_df = jobs.fct_invoice(spark, source_dir, str(tmp_path))
        reloaded_df = Warehouse(spark, str(tmp_path)).stored("fct_invoice")
        for df in (
            published_df,
            reloaded_df,
            spark.table("marts.fct_invoice").drop(YEAR_COLUMN),
        ):
            assert tuple(df.columns) == gold.FCT_INVOICE.columns
            assert collect_sorted_rows(df, "invoice_id") == [(day,) for day in days]


def test_fct_invoice_warns_on_missing_fx_rate(spark, tmp_path, caplog):
    jobs.fct_invoice(
        spark,
        write_sources(
            tmp_path, raw_invoices=[invoice("I", "2025-01-01", currency="CAD")]
        ),
    )
    assert "missing_fx_rate(amount_usd) has 1 failure" in caplog.text


def test_readers_see_previous_table_until_rebuild_commits(spark, tmp_path):
    old_dir, new_dir = (
        write_sources(tmp_path / name, raw_accounts=[{"account_id": name}])
        for name in ("old", "new")
    )
    jobs.dim_account(spark, old_dir, str(tmp_path))
    with stopped_at_write(1):
        jobs.dim_account(spark, new_dir, str(tmp_path))
    assert collect_sorted_rows(spark.table("marts.dim_account"), "account_id") == [
        ("old",)
    ]
    jobs.dim_account(spark, new_dir, str(tmp_path))
    assert collect_sorted_rows(spark.table("marts.dim_account"), "account_id") == [
        ("new",)
    ]


def test_publish_recreates_table_on_schema_change_and_rejects_managed_table(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), schema_prefix="redeclared_")
    df = spark.sql("SELECT 'A' AS account_id, 'US' AS country_code")
    for columns in (("account_id",), ("account_id", "country_code")):
        warehouse.publish_table(replace(gold.DIM_ACCOUNT, columns=columns), df)
    assert collect_sorted_rows(warehouse["dim_account"]) == [("A", "US")]

    df.write.saveAsTable(warehouse.qualified_name("fct_invoice"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish_table(
            replace(gold.FCT_INVOICE, columns=("account_id",), dated_by=None), df
        )
    assert not warehouse.storage("fct_invoice").exists()


def test_dry_run_does_not_overwrite_published_table(spark, odd_dir, tmp_path):
    jobs.dim_account(
        spark,
        write_sources(tmp_path / "in", raw_accounts=[{"account_id": "kept"}]),
        str(tmp_path),
    )
    jobs.dim_account(spark, odd_dir)
    assert collect_sorted_rows(spark.table("marts.dim_account"), "account_id") == [
        ("kept",)
    ]


def test_build_from_csv_recovers_after_interruption(spark, odd_dir, tmp_path):
    with stopped_at_write(3):
        jobs.build_from_csv(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(
        jobs.build_from_csv(spark, odd_dir, str(tmp_path)), "build_from_csv", odd_dir
    )
