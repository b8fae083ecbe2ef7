"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.session import shuffle_partitions


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    range_size: int,
    size: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the exclusive prefix sum of ``size``, partitioned by ``keys`` and sorted by ``order_by``.

    The first ``order_by`` column must be an integer distributed uniformly over a range of ``range_size`` values.
    That range is split into one bucket per shuffle partition. Each task sorts one bucket of a group, and only
    the bucket totals are combined. The result does not depend on the bucket boundaries.
    """
    bucket_width = range_size // max(shuffle_partitions(df.sparkSession), 4) + 1
    bucket_key = F.struct(
        *keys,
        F.call_function("div", F.col(order_by[0]), F.lit(bucket_width)).alias("number"),
    )
    bucketed = df.withColumns({"_stretch": bucket_key, "_size": size.cast("long")})

    group_window = Window.partitionBy(*(f"_stretch.{key}" for key in keys)).orderBy(
        "_stretch.number"
    )
    bucket_offsets = (
        bucketed.groupBy("_stretch")
        .agg(F.sum("_size").alias("_size"))
        .select("_stretch", _sum_preceding_sizes(group_window).alias("_start"))
    )
    local_offset = _sum_preceding_sizes(
        Window.partitionBy("_stretch").orderBy(*order_by)
    )
    return bucketed.join(bucket_offsets, "_stretch").select(
        *df.columns, (F.col("_start") + local_offset).alias(output_column)
    )


def _sum_preceding_sizes(window: Window) -> Column:
    return F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_size")
