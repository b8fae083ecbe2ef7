"""Operators on half-open intervals ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended.

These replace range joins between intervals and a date spine. Each interval becomes two boundary
events regardless of its length, and events are partially aggregated before the shuffle, so a key
never has more rows than the spine has dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import month_start, calendar_months_between
from revspine.functions.nulls import all_not_null


def filter_non_empty(intervals: DataFrame) -> DataFrame:
    """Keep intervals that have a non-null start and either end after it or are open-ended."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return intervals.filter(start.isNotNull() & (end.isNull() | (end > start)))


def compute_deltas(
    intervals: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Compute the net change in each measure per key and interval boundary (``valid_from``)."""
    measures_df = filter_non_empty(intervals).select(
        *keys,
        "valid_from",
        "valid_to",
        *(expr.alias(name) for name, expr in measures.items()),
    )
    start_event = F.struct("valid_from", *measures)
    end_event = F.struct(
        F.col("valid_to").alias("valid_from"),
        *((-F.col(name)).alias(name) for name in measures),
    )
    return (
        measures_df.select(*keys, F.inline(F.array(start_event, end_event)))
        .filter(all_not_null("valid_from"))
        .groupBy(*keys, "valid_from")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )


def sum_over_intervals(
    intervals: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum each measure over the active intervals per key, producing a step function.

    The result is also a set of intervals: per key they are disjoint and contiguous, and the
    last one is open-ended. Null measures count as 0.
    """
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return compute_deltas(intervals, keys, **measures).select(
        *keys,
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
        *(F.sum(name).over(running_window).alias(name) for name in measures),
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping, adjacent and duplicate intervals per key."""
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    active_count = F.sum("change").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        compute_deltas(intervals, keys, change=F.lit(1))
        .withColumn("depth", active_count)
        .filter((F.col("depth") > 0) != (F.col("depth") - F.col("change") > 0))
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .filter(F.col("depth") > 0)
        .select(*keys, "valid_from", "valid_to")
    )


def shift_intervals(intervals: DataFrame, months: Column | int) -> DataFrame:
    """Shift both bounds of each interval forward by ``months``."""
    return intervals.withColumns(
        {bound: F.add_months(bound, months) for bound in ("valid_from", "valid_to")}
    )


def explode_months(
    intervals: DataFrame, through: date, since: date | None = None
) -> DataFrame:
    """Explode each interval into one row per month (``month_start``), up to and including the month of ``through``.

    Interval bounds must fall on the first day of a month.
    """
    first_month = (
        F.greatest("valid_from", F.lit(month_start(since)))
        if since
        else F.col("valid_from")
    )
    num_months = calendar_months_between(
        F.least("valid_to", F.lit(month_start(through, 1))), first_month
    )
    return (
        filter_non_empty(intervals)
        .filter(num_months > 0)
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), num_months - 1)))
        .withColumn("month_start", F.add_months(first_month, F.col("month_offset")))
        .drop("month_offset")
    )


def fill_missing_months(
    monthly_df: DataFrame, through: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps in a monthly series, from each key's first month to the month of ``through``.

    ``monthly_df`` must have one row per key and ``month_start``. Its other columns are 0 in added months.
    """
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    intervals = monthly_df.withColumnRenamed("month_start", "valid_from").withColumn(
        "valid_to", next_start
    )
    is_original = F.col("month_start") == F.col("valid_from")
    measures = (
        F.when(is_original, F.col(field.name))
        .otherwise(F.lit(0).cast(field.dataType))
        .alias(field.name)
        for field in monthly_df.schema
        if field.name not in (*keys, "month_start")
    )
    return explode_months(intervals, through).select(*keys, "month_start", *measures)
