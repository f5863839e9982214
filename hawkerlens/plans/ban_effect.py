"""Whether diners rated chicken-rice places lower once the export ban began.

Chicken-rice places are compared with the other places of their country, before
and after: a constant of its own for every place takes out how good it is, one for
every month what moved all ratings. What is left of "matched and after the start"
is the effect of the ban.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.operators.additive_fit import left_effects
from hawkerlens.operators.relational import best_per_key
from hawkerlens.plans import price_watch, reviews
from hawkerlens.sources import store

BAN_START = dt.date(2022, 6, 1)
# A treated value whose remains are smaller than this, per review, is rounding.
ROUNDING = 1e-16


def treated_ratings(records: DataFrame, start: dt.date = BAN_START) -> DataFrame:
    """country, placeId, month, stars and treated, one row per review with stars, date and place.

    treated is 1 for a review of a matched place written on ``start`` or later.
    """
    fields = ["placeId", "publishedDate", "stars", "text", "countryCode"]
    winners = store.stage(price_watch.winning_occurrences(records, fields), "ratings")
    titles = best_per_key(reviews.place_rows(records), ["placeId"], ["file_name", "line_no", "elem_pos"], ["title"], lowest=True)
    matched = reviews.flag_places(titles, winners).select("placeId", "matched")
    after = F.col("publishedDate") >= F.lit(start).cast("timestamp_ntz")
    return winners.dropna(subset=["placeId", "publishedDate", "stars"]).join(matched, "placeId").select(
        F.col("countryCode").alias("country"), "placeId", F.trunc(F.to_date("publishedDate"), "month").alias("month"),
        F.col("stars").cast("double").alias("stars"), (F.coalesce("matched", F.lit(False)) & after).cast("double").alias("treated"))


def _remains(ratings: DataFrame, value: str) -> DataFrame:
    """``ratings`` with ``value`` less its fitted constants of month and place.

    Months are few and broadcast. Places and ratings, which may be many, are joined
    by a shuffle, so neither goes through the driver.
    """
    months = left_effects(ratings.select(F.col("in_month").alias("left"), F.col("in_place").alias("right"), F.col(value).alias("value")))
    less_month = ratings.join(F.broadcast(months.withColumnRenamed("left", "in_month")), "in_month").withColumn(value, F.col(value) - F.col("effect")).drop("effect")
    means = less_month.groupBy("in_place").agg(F.avg(value).alias("mean"))
    return less_month.join(means.hint("merge"), "in_place").withColumn(value, F.col(value) - F.col("mean")).drop("mean")


def ban_effect(ratings: DataFrame) -> DataFrame:
    """Per country: reviews, places, effect in stars and std_error, which lets a place's reviews depend on each other.

    ``ratings`` is as ``treated_ratings`` returns it and is read several times. Stars and
    treated are both freed from the constants first; the effect is then the slope of
    one remainder over the other. effect and std_error are NULL where the constants
    explain treated, for instance without a matched place. A NULL country is one of its own.
    """
    def inside(column: str) -> Column:
        return F.to_json(F.struct("country", column))

    keyed = ratings.withColumns({"in_month": inside("month"), "in_place": inside("placeId")})
    free = store.stage(_remains(_remains(keyed, "stars"), "treated"), "rating-remains")
    # Sums per place are enough for all that follows.
    d, stars = F.col("treated"), F.col("stars")
    places = free.groupBy("country", "placeId").agg(F.count("*").alias("n"), F.sum(d * d).alias("dd"), F.sum(d * stars).alias("ds"))
    slopes = places.groupBy("country").agg(
        F.sum("n").alias("reviews"), F.count("*").alias("places"), F.sum("dd").alias("all_dd"), F.sum("ds").alias("all_ds"))
    slopes = slopes.withColumn("effect", F.when(F.col("all_dd") > ROUNDING * F.col("reviews"), F.col("all_ds") / F.col("all_dd")))
    slope = slopes.select(F.col("country").alias("of"), "effect")
    spread = places.join(slope, F.col("country").eqNullSafe(F.col("of"))).groupBy("of").agg(
        F.sum(F.pow(F.col("ds") - F.col("effect") * F.col("dd"), 2)).alias("spread"))
    return slopes.join(spread, F.col("country").eqNullSafe(F.col("of"))).select(
        "country", "reviews", "places", "effect", F.when(F.col("effect").isNotNull(), F.sqrt("spread") / F.col("all_dd")).alias("std_error"))


def ban_effect_on_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect per country over the reviews of both crawls."""
    return ban_effect(store.stage(treated_ratings(price_watch.landed_records(spark, data_dir)), "treated-ratings"))
