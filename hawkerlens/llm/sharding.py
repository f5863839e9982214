"""A reproducible shuffle of all rows into shards of equal row counts.

Rows are numbered 0 to n - 1 in the order of their ids. A Feistel network
permutes the numbers below the next power of two; a result of n or more is
permuted again until it falls below n (cycle walking), which gives a
permutation of 0 to n - 1. Its value names the shard and the slot, so both can
be computed for one row, and the row for a slot, without looking at any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.session import shared_dir

_ROUNDS = 4


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each value."""
    x = (half ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(_ROUNDS, np.uint64)]


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The seeded permutation of 0 to n - 1, or its inverse, for some numbers."""
    half = np.uint64(max(1, -(-max(1, n - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, dtype=np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for key in _keys(seed)[::-1] if inverse else _keys(seed):
            if inverse:
                left, right = right ^ (_mix(left, key) & low), left
            else:
                left, right = right, left ^ (_mix(right, key) & low)
        out[walking] = (left << half) | right
        walking = out >= n
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, n_rows: int, n_shards: int, seed: int) -> int:
    """The row number that lies in a slot of a shard."""
    return int(permute(np.array([slot * n_shards + shard]), n_rows, seed, inverse=True)[0])


def number_rows(rows: DataFrame, key: str, rows_per_bucket: int = 500_000) -> DataFrame:
    """Add row_number (0 to n - 1) in an order that only the data decides.

    Rows are dealt into buckets by a hash of all their columns and ordered by
    key and columns inside; a table of bucket sizes gives each bucket's first
    number. Rows that are equal in all columns can take each other's number.
    """
    shared_dir(rows.sparkSession)
    every = F.xxhash64(*rows.columns)
    n = rows.count()
    dealt = rows.withColumn("__hash", every).withColumn("__bucket", F.pmod("__hash", F.lit(n // rows_per_bucket + 16)))
    ordered = Window.partitionBy("__bucket").orderBy(key, "__hash")
    numbered = dealt.withColumn("__place", F.row_number().over(ordered) - 1).checkpoint()
    sizes = numbered.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    return (numbered.join(F.broadcast(starts), "__bucket")
            .withColumn("row_number", F.col("__start") + F.col("__place"))
            .drop("__hash", "__bucket", "__place", "__start"))


def assign_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Add row_number, shard and slot; shard row counts differ by at most one.

    Slots run from 0 without gaps in each shard. NULL keys come first. Pass
    the key and small columns only: the rows are shuffled once to be numbered.
    """
    numbered = number_rows(rows, key)
    n = numbered.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (numbered.withColumn("__position", position("row_number"))
            .withColumn("shard", (F.col("__position") % n_shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__position") / n_shards).cast("long")).drop("__position"))


def write_shards(rows: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write whole rows as one folder per shard, in slot order.

    ``placed`` holds the unique ``key`` with its shard and slot.
    """
    (rows.join(placed.select(key, "shard", "slot"), key)
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
