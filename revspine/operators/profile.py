"""Column profiling for detecting lost or changed data in a copy of a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from revspine.functions.money import AMOUNT_TOTAL, coalesce_zero
from revspine.operators.frames import from_rows, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus total string length or decimal sum.

    All statistics are derived from value counts, and all columns of the same data type
    share one shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    data_types = dict.fromkeys(
        field.dataType for df in tables.values() for field in df.schema
    )
    column_metadata: list[tuple[int, str, str, bool]] = []
    stats_dfs = []
    for data_type in data_types:
        unpivoted_dfs = []
        for table_name, df in tables.items():
            if col_names := [
                field.name for field in df.schema if field.dataType == data_type
            ]:
                offset = len(column_metadata)
                unpivoted_dfs.append(
                    df.select(F.posexplode(F.array(*col_names))).withColumn(
                        "pos", F.col("pos") + offset
                    )
                )
                column_metadata += [
                    (pos, table_name, name, data_type == StringType())
                    for pos, name in enumerate(col_names, offset)
                ]
        stats_dfs.append(
            _compute_value_stats(
                union_all(unpivoted_dfs).groupBy("pos", "col").count(), data_type
            )
        )

    column_stats = (
        union_all(stats_dfs)
        .groupBy("pos")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count", "nulls", "values", "characters", "number")
            )
        )
    )
    return (
        from_rows(
            spark,
            column_metadata,
            "pos int, table_name string, column_name string, is_text boolean",
        )
        .join(column_stats, "pos", "left")
        .select(
            "table_name",
            "column_name",
            coalesce_zero("count", "long").alias("row_count"),
            coalesce_zero("nulls", "long").alias("null_count"),
            coalesce_zero("values", "long").alias("distinct_count"),
            F.when(F.col("is_text"), coalesce_zero("characters", "long")).alias(
                "char_count"
            ),
            F.col("number").cast(AMOUNT_TOTAL).alias("value_sum"),
        )
    )


def _compute_value_stats(value_counts: DataFrame, data_type: DataType) -> DataFrame:
    """Compute each distinct value's contribution to its column's statistics."""
    value, count = F.col("col"), F.col("count")
    return value_counts.select(
        "pos",
        count,
        F.when(value.isNull(), count).alias("nulls"),
        F.when(value.isNotNull(), 1).alias("values"),
        (
            F.length(value) * count
            if isinstance(data_type, StringType)
            else F.lit(None)
        ).alias("characters"),
        (value * count if isinstance(data_type, DecimalType) else F.lit(None)).alias(
            "number"
        ),
    )
