"""Ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from revspine.concurrency import map_concurrently
from revspine.ingest.loaders import load_delivery, load_extract
from revspine.models import bronze
from revspine.models.warehouse import Warehouse
from revspine.operators.profile import profile_columns
from revspine.sinks.csv import export_csv
from revspine.sources.csv_lines import QUARANTINE, get_accepted_records
from revspine.sources.inputs import read_source
from revspine.sources.schemas import RAW_SCHEMAS
from revspine.workspace import job_folder


def load_raw_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four sources as CSV, load the files into raw tables, and profile their columns."""
    folder = job_folder(spark, output_dir, "extract")

    def export_source(name: str) -> str:
        return export_csv(read_source(spark, source_dir, name), f"{folder}/csv/{name}")

    tables = load_extract(
        spark, map_concurrently(spark, export_source, RAW_SCHEMAS), folder
    )
    return profile_columns({name: table.read() for name, table in tables.items()})


def csv_load_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery of CSV lines into raw tables and return the quarantined lines."""
    lines = read_source(spark, source_dir, "csv_lines")
    tables = load_delivery(lines, job_folder(spark, output_dir, "delivery"))
    return tables[QUARANTINE].select(
        "line_id", "file_name", "line_no", "reason", "column_name"
    )


def stage_invoice_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the valid invoice records in a CSV delivery as a typed, normalized bronze table."""
    records = get_accepted_records(
        read_source(spark, source_dir, "csv_lines"), "raw_invoices"
    )
    model = bronze.DELIVERED_INVOICES
    return Warehouse.at(spark, output_dir).publish_table(model, model.over(records))
