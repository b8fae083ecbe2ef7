"""CSV loaders for full extracts and incremental file deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from revspine.concurrency import map_concurrently
from revspine.operators.joins import skew_join
from revspine.sinks.tables import AppendTable, SnapshotTable
from revspine.sources.csv_files import read_csv_files
from revspine.sources.csv_lines import IDENTITY_COLUMNS, split_delivery
from revspine.sources.schemas import RAW_SCHEMAS


def load_extract(
    spark: SparkSession, csv_paths: Mapping[str, str], folder: str
) -> dict[str, SnapshotTable]:
    """Overwrite each raw table under ``folder`` with the corresponding files in ``csv_paths``.

    A malformed line fails the load and leaves that table unchanged.
    """

    def load_table(name: str) -> SnapshotTable:
        table = SnapshotTable(spark, f"{folder}/{name}")
        table.replace(read_csv_files(spark, csv_paths[name], RAW_SCHEMAS[name]))
        return table

    return map_concurrently(spark, load_table, csv_paths)


def load_delivery(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Append CSV lines to the raw and quarantine tables under ``folder`` and return all four tables.

    Each table atomically appends only the lines it does not already contain. Redelivering a file
    or retrying an interrupted run therefore adds no duplicates, while new lines under a
    previously seen file name are still loaded.
    """
    spark = lines.sparkSession
    rows_by_table = split_delivery(lines)

    def load_table(name: str) -> DataFrame:
        table = AppendTable(spark, f"{folder}/{name}")
        rows = rows_by_table[name]
        if table.exists():
            existing_rows = skew_join(
                table.read(),
                lines.select("file_name").distinct(),
                ["file_name"],
                "left_semi",
            )
            rows = rows.join(existing_rows, IDENTITY_COLUMNS, "left_anti").select(
                *rows.columns
            )
        table.append(rows)
        return table.read()

    return map_concurrently(spark, load_table, rows_by_table)
