"""Duplicate key detection that avoids grouping the many rows with unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.operators.joins import skew_join
from revspine.workspace import materialize


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and duplicate candidates.

    Duplicates are detected on 64-bit key hashes; as long as they are few enough to broadcast, the
    rows themselves are not shuffled. A hash collision only adds a unique row to the candidates,
    so results are exact provided the caller groups the candidates by the actual key.
    """
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy("_key_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("_key_hash")
    )
    duplicate_hashes_df = materialize(duplicate_hashes_df, "repeated-keys")
    return (
        hashed_df.join(duplicate_hashes_df, "_key_hash", "left_anti").drop("_key_hash"),
        hashed_df.join(duplicate_hashes_df, "_key_hash", "left_semi").drop("_key_hash"),
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, counting ``copies`` and setting ``is_conflicting`` if a different row shares the key."""
    unique_df, candidates_df = split_duplicate_candidates(df, [key])
    row_counts_df = candidates_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    conflicts_df = row_counts_df.groupBy(key).agg(
        (F.sum("copies") > F.max("copies")).alias("is_conflicting")
    )
    return skew_join(row_counts_df, conflicts_df, [key], match_nulls=True).unionByName(
        unique_df.withColumns({"copies": F.lit(1), "is_conflicting": F.lit(False)})
    )
