"""Aggregate functions for HyperLogLog sketches and histograms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate a non-null column into an HLL sketch. Values are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(column), _LOG2_REGISTERS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's HLL sketches and estimate the number of distinct values."""
    merged = F.hll_union_agg(sketch_col)
    # The estimate of an unmerged sketch depends on input order. A union with itself
    # leaves only the registers, making the estimate deterministic for a given set.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def histogram_percentile(
    value_col: str, cumulative_count: Column, total_col: str, percent: int
) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative count reaches ``percent`` of the total."""
    return F.min(
        F.when(cumulative_count * 100 >= F.col(total_col) * percent, F.col(value_col))
    )
