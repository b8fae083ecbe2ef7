"""Grouping rows by numbered buckets of roughly equal size."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Grouping keys, which a grouped map function receives alongside the data columns.
BUCKET_KEYS = ["task", "bucket"]


def group_by_bucket(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin.

    With only a few buckets per partition, hash partitioning would make some partitions several times the average size.
    """
    assigned_df = df.withColumn(
        "task", F.pmod("bucket", F.lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy(*BUCKET_KEYS)
