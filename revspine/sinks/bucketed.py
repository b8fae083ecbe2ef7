"""Parquet files bucketed by a join key, so that Spark can join them without shuffling them.

Spark keeps bucketing metadata only in the catalog. The files are therefore temporarily registered
as an external table in the current schema while they are written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine import filesystem
from revspine.functions.text import quote_sql_string
from revspine.session import shuffle_partitions

_KEYED, _UNKEYED = "buckets-", "unkeyed"


def write_bucketed(
    df: DataFrame, path: str, key: str, order_by: Sequence[str] = ()
) -> None:
    """Write one bucket per shuffle partition. Null-key rows are written separately to avoid skewing a bucket."""
    spark = df.sparkSession
    num_buckets = shuffle_partitions(spark)
    df.filter(F.isnull(key)).write.parquet(f"{path}/{_UNKEYED}")
    writer = (
        df.filter(F.isnotnull(key))
        .repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
    )
    with _temp_table_name(spark) as table:
        location = filesystem.qualify_path(spark, f"{path}/{_KEYED}{num_buckets}")
        (writer.sortBy(*order_by) if order_by else writer).saveAsTable(
            table, format="parquet", path=location
        )


def read_bucketed(
    spark: SparkSession, path: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the bucketed rows and the null-key rows as separate DataFrames."""
    (bucket_dir,) = filesystem.children(spark, path, f"{_KEYED}*")
    null_key_df = spark.read.parquet(f"{path}/{_UNKEYED}")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({null_key_df.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {bucket_dir.removeprefix(_KEYED)} BUCKETS"
            f" LOCATION {quote_sql_string(filesystem.qualify_path(spark, f'{path}/{bucket_dir}'))}"
        )
        return spark.table(table), null_key_df


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and open DataFrames remain valid."""
    name = f"revspine_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
