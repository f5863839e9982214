"""How harsh or lenient reviewers are, apart from how good the places are that they rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.operators.additive_fit import left_effects
from hawkerlens.plans import price_watch
from hawkerlens.sources import store

# Pulls the corrections of places and reviewers with few reviews towards zero.
PENALTY = 3.0


def place_scores(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """placeId and score: the stars a place deserves, corrected for who rated it.

    ``ratings`` has placeId, reviewerId and stars, without NULLs. A rating is taken
    as the mean of all, plus a correction of its place and one of its reviewer.
    """
    mean = ratings.agg(F.avg("stars")).first()[0]
    rated = ratings.select(F.col("placeId").alias("left"), F.col("reviewerId").alias("right"),
                           (F.col("stars") - F.lit(mean)).alias("value"))
    return left_effects(rated, penalty).select(F.col("left").alias("placeId"), (F.col("effect") + F.lit(mean)).alias("score"))


def reviewer_scores(ratings: DataFrame, scores: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per reviewer: reviews, mean_stars, place_stars (what their places deserve) and
    typical_stars (what they would give an average place)."""
    mean = ratings.agg(F.avg("stars")).first()[0]
    correction = F.sum(F.col("stars") - F.col("score")) / (F.count("*") + penalty)
    return ratings.join(scores, "placeId").groupBy("reviewerId").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"), F.avg("score").alias("place_stars"),
        (F.lit(mean) + correction).cast("double").alias("typical_stars"))


def reviewer_reliability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each place's corrected score, then compare reviewers with it."""
    rows = price_watch.winning_occurrences(price_watch.landed_records(spark, data_dir), ["reviewerId", "placeId", "stars"])
    ratings = store.stage(rows.select("reviewerId", "placeId", "stars").dropna(), "ratings")
    return reviewer_scores(ratings, store.publish(place_scores(ratings), "place_scores"))
