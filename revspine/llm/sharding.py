"""Weighted shard assignment using rendezvous hashing and built-in DataFrame functions only.

Each shard is scored by hashing the record key with the shard ID, and the record goes to the shard
with the highest score. Scores are independent across shards, so adding a shard only moves records
to the new shard, and removing a shard only reassigns that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.offsets import with_offset


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return a key's shard as an index into ``weights``. Keys are distributed in proportion to the weights.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening the key type does not change assignments. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all 0.")
    active_weights = {
        shard_id: float(weight) for shard_id, weight in enumerate(weights) if weight
    }

    def score_shard(shard_id: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(_hash_key(key, seed), shard_id), 12) + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / weight).alias("score"), shard_id.alias("shard")
        )

    return F.array_max(
        F.zip_with(
            F.lit(list(active_weights)),
            F.lit(list(active_weights.values())),
            score_shard,
        )
    )["shard"]


def assign_shards(
    df: DataFrame, key_column: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's index within its shard), replacing existing columns with those names.

    Slots are contiguous from 0, in a pseudorandom order determined by the keys and the seed. No rows
    are dropped. Rows with the same key, including null, get the same shard and consecutive slots.
    """
    key = F.col(key_column)
    passthrough_columns = [df[f"`{name}`"] for name in df.drop("shard", "slot").columns]
    sharded_df = df.select(
        F.struct(*passthrough_columns).alias("row"),
        shard_for_key(key, weights, seed).alias("shard"),
        _hash_key(key, seed).alias("draw"),
        key.alias("key"),
    )
    indexed_df = with_offset(
        sharded_df, ["shard"], ["draw", "key"], 2**64, F.lit(1), "slot"
    )
    return indexed_df.select("row.*", "shard", "slot")


def _hash_key(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key.cast("string"))
