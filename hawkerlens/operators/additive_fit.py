"""Least-squares split of values into an effect of their left and one of their right key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.session import shared_dir


def _taken(pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """id and taken: what the right keys take of each left key's step."""
    mean = F.sum(F.col("n") * F.col("step")).over(Window.partitionBy("right")) / F.col("size")
    return (pairs.join(steps, "id").select("id", "n", mean.alias("mean"))
            .groupBy("id").agg(F.sum(F.col("n") * F.col("mean")).alias("taken")))


def left_effects(values: DataFrame, penalty: float = 0.0, tolerance: float = 1e-11, max_passes: int = 2000) -> DataFrame:
    """left and effect, from rows of left, right and value.

    The effects make the sum of (value - left effect - right effect)², plus
    ``penalty`` times every squared effect, least. Given the left effects, the best
    right effect of a key is the sum of its values less their left effects, divided
    by their number plus ``penalty``. That leaves equations in the left effects
    alone, solved by conjugate gradients. A pass sums over the distinct pairs of keys,
    first by right key, then by left key. Tables of right keys, which may be many, are
    neither joined nor sent through the driver; at most one number per left key is.
    Each pass is stored in the checkpoint folder.

    Without a penalty, a constant can move between the two sides of each connected
    group of keys; differences of effects inside a group are determined. Fails if
    ``max_passes`` don't bring the residual below ``tolerance`` of its start. No
    rows give no effects.
    """
    shared_dir(values.sparkSession)
    pairs = values.dropna(subset=["left", "right"]).groupBy("left", "right").agg(F.count("*").alias("n"), F.sum("value").alias("total")).checkpoint()
    lefts = pairs.select("left").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    of_right = Window.partitionBy("right")
    pairs = (pairs.join(lefts, "left")
             .select("id", "right", "n", "total", (F.sum("n").over(of_right) + penalty).alias("size"), F.sum("total").over(of_right).alias("sum"))
             .checkpoint())

    residual = F.sum(F.col("total") - F.col("n") * F.col("sum") / F.col("size"))
    state = (pairs.groupBy("id").agg((F.sum("n") + penalty).alias("weight"), residual.alias("residual"))
             .withColumns({"effect": F.lit(0.0), "step": F.col("residual") / F.col("weight")}).checkpoint())
    pairs = pairs.select("id", "right", "n", "size")
    error = F.sum(F.col("residual") * F.col("residual") / F.col("weight"))
    start = left = state.agg(error).first()[0] or 0.0
    for _ in range(max_passes):
        if left <= tolerance ** 2 * start:
            return lefts.join(state, "id").select("left", "effect")
        moved = (state.join(_taken(pairs, state.select("id", "step")), "id")
                 .withColumn("change", F.col("weight") * F.col("step") - F.col("taken")).drop("taken").checkpoint())
        length = left / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns({"effect": F.col("effect") + length * F.col("step"),
                                   "residual": F.col("residual") - length * F.col("change")})
        before, left = left, moved.agg(error).first()[0]
        state = moved.withColumn("step", F.col("residual") / F.col("weight") + left / before * F.col("step")).drop("change")
    raise ArithmeticError(f"no fit within {max_passes} passes")
