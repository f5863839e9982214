"""One long series of search interest from overlapping fetches.

The values of a fetch are relative to its own highest day, so two fetches only
compare through the days they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.operators.additive_fit import left_effects
from hawkerlens.operators.components import connected_components
from hawkerlens.sources import store


def joined_series(points: DataFrame) -> DataFrame:
    """Levels per keyword, geo, segment and day, from fetched points.

    ``points`` has fetch_id, keyword, geo, day and interest, without NULLs; exact
    repeats count once. Fetches that share a day with interest above 0 are linked,
    and all fetches linked directly or through others form a segment, named by its
    smallest fetch_id. Each fetch of a segment gets a factor, such that the logs of
    the scaled values differ least from the logs of one level per day. The highest
    level of a segment is 100, and a day without interest above 0 has level 0.
    """
    points = store.stage(points.select("fetch_id", "keyword", "geo", "day", "interest").distinct()
                         .withColumn("fetch", F.struct("keyword", "geo", "fetch_id")), "interest-points")
    positive = points.filter("interest > 0").select("fetch", F.struct("keyword", "geo", "day").alias("on"), "interest")
    first = positive.groupBy("on").agg(F.min("fetch").alias("a"))
    links = positive.join(first, "on").select("a", F.col("fetch").alias("b")).filter("a < b").distinct()
    segments = connected_components(links).select(F.col("node").alias("fetch"), F.col("component.fetch_id").alias("segment"))
    scales = left_effects(positive.select(F.col("fetch").alias("left"), F.col("on").alias("right"), F.log("interest").alias("value")))

    scaled = (points.join(segments, "fetch", "left").join(scales.withColumnRenamed("left", "fetch"), "fetch", "left")
              .withColumn("segment", F.coalesce("segment", "fetch_id"))
              .withColumn("log_level", F.when(F.col("interest") > 0, F.log("interest") - F.col("effect"))))
    days = scaled.groupBy("keyword", "geo", "segment", "day").agg(
        F.avg("log_level").alias("log_level"), F.count_distinct("fetch_id").alias("fetches"))
    highest = F.max("log_level").over(Window.partitionBy("keyword", "geo", "segment"))
    return days.select("keyword", "geo", "segment", "day",
                       F.coalesce(100 * F.exp(F.col("log_level") - highest), F.lit(0.0)).alias("interest"), "fetches")
