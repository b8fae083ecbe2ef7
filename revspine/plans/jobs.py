"""Build jobs.

Each job publishes to the warehouse at ``output_dir``, or to a scratch warehouse if it is omitted.
Failed checks are logged as warnings; ``strict`` turns them into an error.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF
from revspine.ingest.loaders import load_delivery, load_extract
from revspine.models import gold
from revspine.models.billing import MODELS, VIEW_MODELS, Billing
from revspine.models.model import Model
from revspine.models.warehouse import StoredGold, Warehouse, load_gold_tables
from revspine.operators.frames import from_rows
from revspine.plans.close import close_months
from revspine.plans.gold import CHECK_RESULTS_TABLE, build_and_validate_gold
from revspine.quality import suites
from revspine.quality.runner import enforce_checks, get_check_results
from revspine.reports.standard import monthly_totals
from revspine.sources.inputs import read_source, resolve_source_path
from revspine.sources.schemas import RAW_SCHEMAS

_INVENTORY_SCHEMA = "relation string, layer string, schema_name string, materialized string, row_count long"


def daily_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish all views, rebuild the gold tables, run all checks and return an inventory of the published relations."""
    row_counts = _build_all(Warehouse.at(spark, output_dir), source_dir, as_of, strict)
    layers = {name: model.layer for name, model in MODELS.items()}
    rows = [
        (name, layer.name, layer.schema, layer.materialized, row_counts[name])
        for name, layer in layers.items()
    ]
    return from_rows(spark, rows, _INVENTORY_SCHEMA)


def warehouse_check_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the daily build and return the published check results table from the catalog."""
    warehouse = Warehouse.at(spark, output_dir)
    _build_all(warehouse, source_dir, as_of, strict)
    return warehouse[CHECK_RESULTS_TABLE]


def month_end_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the month-end reports from stored gold and return MRR, billings and cash per closed month.

    ``source_dir`` is an existing warehouse. If it holds raw tables instead, the gold tables are built first.
    """
    warehouse = Warehouse.at(spark, output_dir)
    gold_tables = load_gold_tables(spark, source_dir, as_of)
    if not isinstance(gold_tables, StoredGold):
        warehouse.publish_gold(gold_tables)
        gold_tables = StoredGold(warehouse, as_of)
    return close_months(gold_tables, warehouse)


def build_from_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Ingest delivered CSV lines, build and validate the gold tables, and return MRR by month."""
    warehouse = Warehouse.at(spark, output_dir)
    raw_tables = load_delivery(
        read_source(spark, source_dir, "csv_lines"), f"{warehouse.root}/delivery"
    )
    raw_tables["raw_exchange_rates"] = read_source(
        spark, source_dir, "raw_exchange_rates"
    )
    billing = Billing(raw_tables.__getitem__, as_of)
    views = {model.name: billing[model.name] for model in VIEW_MODELS}
    build_and_validate_gold(warehouse, views, as_of, strict)
    return monthly_totals(warehouse.stored("fct_account_monthly_mrr"))


def dim_account(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the account dimension."""
    return _build_table(
        spark, Billing.read(spark, source_dir), gold.DIM_ACCOUNT, output_dir, strict
    )


def fct_subscription(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the subscription fact table, with prices normalized to MRR and an active flag."""
    return _build_table(
        spark,
        Billing.read(spark, source_dir),
        gold.FCT_SUBSCRIPTION,
        output_dir,
        strict,
    )


def fct_invoice(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the invoice fact table, with amounts converted to USD at the invoice date's exchange rate."""
    return _build_table(
        spark, Billing.read(spark, source_dir), gold.FCT_INVOICE, output_dir, strict
    )


def fct_account_monthly_mrr(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish the account-month fact table: month-end MRR, MRR change and movement type."""
    billing = Billing.read(spark, source_dir, as_of)
    return _build_table(
        spark, billing, gold.FCT_ACCOUNT_MONTHLY_MRR, output_dir, strict
    )


def _build_table(
    spark: SparkSession,
    billing: Billing,
    model: Model,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    """Publish one table. Strict mode validates before writing; otherwise the stored rows are validated, which is cheaper."""
    checks = suites.single_table_checks(model.name, billing.as_of)
    if strict:
        enforce_checks(get_check_results(billing, checks), strict)
    billing[model.name] = Warehouse.at(spark, output_dir).publish_table(
        model, billing[model.name]
    )
    if not strict:
        enforce_checks(get_check_results(billing, checks))
    return billing[model.name]


def _build_all(
    warehouse: Warehouse, source_dir: str, as_of: date, strict: bool
) -> dict[str, int]:
    """Publish and validate all models, and return their row counts."""
    _register_sources(warehouse, source_dir)
    for model in VIEW_MODELS:
        warehouse.publish_view(model, as_of)
    return build_and_validate_gold(
        warehouse,
        {model.name: warehouse[model.name] for model in VIEW_MODELS},
        as_of,
        strict,
    )


def _register_sources(warehouse: Warehouse, source_dir: str) -> None:
    """Register the raw sources. Parquet is read in place; CSV is loaded into the warehouse first."""
    spark = warehouse.spark
    paths = {name: resolve_source_path(spark, source_dir, name) for name in RAW_SCHEMAS}
    csv_paths = {name: path for name, path in paths.items() if path.endswith(".csv")}
    for name, table in load_extract(spark, csv_paths, f"{warehouse.root}/raw").items():
        paths[name] = table.latest().path
    for name, path in paths.items():
        warehouse.register_source(name, path)
