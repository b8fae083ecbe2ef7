"""Joins between a large, possibly skewed table and a lookup table with one row per key.

No broadcast hints are used. Spark broadcasts a side whose size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.nulls import all_not_null


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` and an optional ``where`` condition, spreading hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A lookup table is usually aggregated on the join key, so a plain join would reuse
    its partitioning and leave the hot key in one task. Null-safe equality partitions on different
    expressions, which forces a separate shuffle of the lookup table and lets AQE handle the skew.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            df = df.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Return the latest ``history_df`` row as of each distinct key and date in ``df``.

    ``history_df`` must have one row per key and date. Dates before a key's first history row are
    dropped. Only distinct dates are sorted, so the work per key is bounded by the date range; join
    the result back to ``df`` with :func:`skew_join`.
    """
    value_cols = [name for name in history_df.columns if name not in keys]
    lookup_dates = (
        df.filter(all_not_null(*keys, date_col))
        .select(*keys, F.col(date_col).alias("_day"))
        .distinct()
    )
    versions = history_df.select(
        *keys,
        F.col(history_date_col).alias("_day"),
        F.struct(*value_cols).alias("_row"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_day", F.col("_row").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        versions.filter(all_not_null(*keys, "_day"))
        .unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_row", ignorenulls=True).over(running_window))
        .filter(F.col("_row").isNull() & F.col("_latest").isNotNull())
        .select(*keys, F.col("_day").alias(date_col), "_latest.*")
    )
