"""Skew-resistant window functions for keys that may have too many rows for one task.

A plain window sorts all rows of a key in one task. Here each key's rows are split into blocks along
the sort order (hours, days, value ranges), and each block is sorted independently. A second window
puts a key's block boundary rows in one partition, while all other rows stay partitioned by block.

``block`` must be an integer that is non-decreasing along ``order``, with nulls first, and
``order`` must uniquely identify a row within its key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.money import coalesce_zero
from revspine.session import shuffle_partitions

_NULL_BLOCK_ID = -(2**63)

# A key is hot if its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.1


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key and return a condition matching the hot keys that need to be split into blocks.

    Regardless of data size, there are fewer than ten hot keys per shuffle partition, and only
    their hashes are collected. A hash collision only causes a small key to be treated as hot.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count()
    rows_per_task = key_counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    hot_keys = key_counts.filter(
        F.col("count") > rows_per_task * _HOT_KEY_TASK_FRACTION
    ).select("key_hash")
    return key_hash.isin([row.key_hash for row in hot_keys.collect()])


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column for data that no existing column splits evenly. Costs one extra shuffle.

    Blocks are Spark range partitions, whose bounds are stable across task retries.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        "block", F.spark_partition_id()
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``value_cols``. As with ``lag``, it is null for a key's first row."""
    value_struct = F.struct(*value_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    is_interior = (
        F.lag("_block").over(block_window).isNotNull()
        & F.lead("_block").over(block_window).isNotNull()
    )
    boundary_window = Window.partitionBy(*keys, "_stays_in").orderBy(*order)
    return (
        _with_block(df, block)
        .withColumns(
            {
                "previous": F.lag(value_struct).over(block_window),
                "_stays_in": F.when(is_interior, F.col("_block")),
            }
        )
        .select(
            *df.columns,
            F.coalesce("previous", F.lag(value_struct).over(boundary_window)).alias(
                "previous"
            ),
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
    is_large: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, up to and including the current row.

    ``sums`` and ``maxima`` map output column names to input column names. Outputs keep the input type,
    as Spark would otherwise widen decimals until they lose scale. An all-null sum is 0, an all-null maximum null.

    Block-wise aggregation costs three shuffles. If ``is_large`` is given (see :func:`build_hot_key_condition`),
    only the matching keys are split into blocks, and all other rows are shuffled once.
    """
    maxima = maxima or {}
    input_cols = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    block_partition = Window.partitionBy(*keys, "_block")
    block_window = block_partition.orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = _with_block(
        df if is_large is None else df.filter(is_large), block
    ).withColumns(
        {
            name: agg_funcs[name](input_col).over(running_window)
            for name, input_col in input_cols.items()
        }
        | {"_stays_in": F.lead("_block").over(block_window)}
    )

    # The last row of each block holds the block totals and receives the carry-over from preceding blocks.
    is_last = F.col("_stays_in").isNull()
    preceding_window = (
        Window.partitionBy(*keys, "_stays_in")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = partial_df.withColumns(
        {
            f"_carried_{name}": F.when(
                is_last, agg_funcs[name](name).over(preceding_window)
            )
            for name in input_cols
        }
    )

    output_cols = {}
    for name, input_col in input_cols.items():
        carryover = F.max(f"_carried_{name}").over(block_partition)
        data_type = df.schema[input_col].dataType
        if name in sums:
            output_cols[name] = (
                coalesce_zero(name, data_type) + coalesce_zero(carryover, data_type)
            ).cast(data_type)
        else:
            output_cols[name] = F.greatest(name, carryover)
    blockwise_df = carryover_df.withColumns(output_cols).select(
        *df.columns, *output_cols
    )
    if is_large is None:
        return blockwise_df

    key_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    small_keys_df = df.filter(~is_large).withColumns(
        {
            name: coalesce_zero(
                F.sum(input_col).over(key_window), df.schema[input_col].dataType
            )
            for name, input_col in sums.items()
        }
        | {
            name: F.max(input_col).over(key_window)
            for name, input_col in maxima.items()
        }
    )
    return small_keys_df.unionByName(blockwise_df)


def _with_block(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn("_block", F.coalesce(block, F.lit(_NULL_BLOCK_ID)))
