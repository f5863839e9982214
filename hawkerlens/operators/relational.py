"""Deduplication, ranking and top-k built from aggregates and windows.

``best_per_key`` uses an aggregate (``max_by``) rather than a window so that
Spark combines map-side before the shuffle: a key holding a third of all
rows collapses to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def best_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column | str],
                 payload: Sequence[str] | None = None, lowest: bool = False) -> DataFrame:
    """One row per key: the row whose ``ordering`` struct is greatest
    (smallest with ``lowest``).

    ``ordering`` lists the comparison fields from most to least significant;
    end it with a unique tie-break so the pick is deterministic. NULL keys
    form one group. ``payload`` defaults to every non-key column.
    """
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    pick = F.min_by if lowest else F.max_by
    winner = pick(F.struct(*[F.col(c) for c in payload]),
                  F.struct(*_cols(ordering))).alias("__winner")
    return (df.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col("__winner")[c].alias(c) for c in payload]))


def ranked_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each key by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans this as a partial per-task limit before the shuffle plus a
    final one after it, so a hot group ships at most ``n`` rows per task.
    """
    return ranked_within(df, keys, order, rank_col).filter(F.col(rank_col) <= n)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N by ``order`` without funnelling them into one task.

    Rows are range-partitioned and sorted, each row gets its position inside
    its partition, and a table of per-partition row counts (one row per
    partition, so its size is bounded by the partition count) supplies the
    offsets. The positioned rows are stored first: rows and counts must come
    from the same partitioning, and each range partitioning draws its own
    bounds. ``order`` must be a total order for the numbering to be stable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__id", F.monotonically_increasing_id())
              .withColumn("__part", F.shiftright("__id", _LOCAL_BITS))
              .withColumn("__local", F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .checkpoint())
    offsets = (tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__offset", F.coalesce(
                   F.sum("__n").over(Window.orderBy("__part")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("__part", "__offset"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(rank_col, F.col("__offset") + F.col("__local") + 1)
            .drop("__id", "__part", "__local", "__offset"))


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on one column in which NULL keys match each other."""
    other = right.withColumnRenamed(key, "__key")
    return left.join(other, F.col(key).eqNullSafe(F.col("__key")), how).drop("__key")


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all aligned by column name; a column missing on one side is NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def explode_zipped(df: DataFrame, keep: Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """Unnest parallel arrays in lockstep: one row per position."""
    return df.select(*keep, F.inline(F.arrays_zip(*[F.col(a) for a in arrays])))
