"""Read input tables from a source directory.

Each table is read from ``<name>.parquet``, a file or a directory. If that is missing, raw tables
fall back to ``<name>.csv``, and ``csv_lines`` to the files in ``deliveries/<raw table>/``.
"""

from pyspark.sql import DataFrame, SparkSession

from revspine import filesystem
from revspine.sources.csv_files import read_csv_files
from revspine.sources.csv_lines import read_delivery
from revspine.sources.schemas import FEED_SCHEMAS, RAW_SCHEMAS, SCHEMAS


def resolve_source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, preferring Parquet over CSV."""
    parquet_path = f"{source_dir}/{name}.parquet"
    if name in FEED_SCHEMAS or filesystem.exists(spark, parquet_path):
        return parquet_path
    csv_path = (
        f"{source_dir}/{name}.csv"
        if name in RAW_SCHEMAS
        else f"{source_dir}/deliveries"
    )
    return csv_path if filesystem.exists(spark, csv_path) else parquet_path


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table, change feed or CSV delivery with its declared schema."""
    path = resolve_source_path(spark, source_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        read_csv_files(spark, path, SCHEMAS[name])
        if name in RAW_SCHEMAS
        else read_delivery(spark, path)
    )
