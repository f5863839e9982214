"""Analytics over the deduplicated review tables: per-place and per-reviewer
summaries, rankings, mentions, search and approximate statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.text import contains_phrase, search_match
from hawkerlens.operators.relational import global_rank
from hawkerlens.plans.reviews import DISH_PHRASE, tables_at

# Default ad-hoc review search: the dish phrase AND a price word.
DEFAULT_REVIEW_QUERY = (("chicken rice",), ("cheap", "price", "expensive"))
LENGTH_QUANTILES = (0.5, 0.9, 0.99)
# Accuracy of the quantile sketch: relative rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def place_review_mentions(review_table: DataFrame, phrase: str = DISH_PHRASE) -> DataFrame:
    """Per place: reviews with usable text, how many mention the phrase, and whether any do."""
    usable = review_table.filter(F.col("placeId").isNotNull() & F.col("text").isNotNull()
                                 & (F.col("text") != "None"))
    stats = usable.groupBy("placeId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(contains_phrase("text", phrase), 1)).alias("mentions"))
    return stats.withColumn("any_mention", F.col("mentions") > 0)


def place_review_coverage(place_table: DataFrame, review_table: DataFrame) -> DataFrame:
    """Declared review count against distinct reviews crawled, per place."""
    crawled = (review_table.filter(F.col("placeId").isNotNull())
               .groupBy("placeId").agg(F.count(F.lit(1)).alias("crawled")))
    base = place_table.filter(F.col("placeId").isNotNull()).select("placeId", F.col("reviewsCount").alias("declared"))
    joined = base.join(crawled, "placeId", "left").withColumn("crawled", F.coalesce("crawled", F.lit(0)).cast("bigint"))
    missing = F.when(F.col("declared").isNull(), F.lit(None).cast("bigint")) \
        .otherwise(F.greatest(F.col("declared") - F.col("crawled"), F.lit(0)))
    return joined.select("placeId", "declared", "crawled", missing.alias("missing"))


def place_rating_summary(review_table: DataFrame) -> DataFrame:
    """Per place: reviews, rated reviews, mean stars and the count of each star value."""
    stars = F.col("stars")
    return (review_table.filter(F.col("placeId").isNotNull()).groupBy("placeId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(stars).alias("rated"),
        F.avg(stars).alias("avg_stars"),
        *[F.count(F.when(stars == s, 1)).alias(f"star_{s}") for s in range(1, 6)]))


def matched_place_ranking(matched_places: DataFrame, review_table: DataFrame) -> DataFrame:
    """Places flagged as the dish, ranked by mean stars (NULL last), then
    review count descending, then placeId."""
    stats = (review_table.filter(F.col("placeId").isNotNull()).groupBy("placeId")
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))
    flagged = (matched_places.filter(F.col("matched")).select("placeId", "title")
               .join(stats, "placeId", "left")
               .withColumn("reviews", F.coalesce("reviews", F.lit(0)).cast("bigint")))
    ranked = global_rank(flagged, [F.col("avg_stars").desc_nulls_last(), F.col("reviews").desc(),
                                   F.col("placeId").asc()])
    return ranked.select("placeId", "title", "reviews", "avg_stars", "rank")


def reviewer_activity(review_table: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct places, first and last review time, mean stars."""
    return (review_table.filter(F.col("reviewerId").isNotNull()).groupBy("reviewerId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("placeId").alias("places"),
        F.min("publishedDate").alias("first_review"),
        F.max("publishedDate").alias("last_review"),
        F.avg("stars").alias("avg_stars")))


def place_monthly_reviews(review_table: DataFrame) -> DataFrame:
    """Per place and calendar month of the written publication clock."""
    dated = review_table.filter(F.col("placeId").isNotNull() & F.col("publishedDate").isNotNull())
    month = F.trunc(F.to_date("publishedDate"), "month").alias("month")
    return dated.groupBy("placeId", month).agg(F.count(F.lit(1)).alias("reviews"),
                                               F.avg("stars").alias("avg_stars"))


def local_guide_share(review_table: DataFrame, reviewer_table: DataFrame) -> DataFrame:
    """Per place: the share of reviews whose reviewer is a local guide."""
    guides = reviewer_table.filter(F.col("reviewerId").isNotNull()).select("reviewerId", "isLocalGuide")
    rows = (review_table.filter(F.col("placeId").isNotNull() & F.col("reviewerId").isNotNull())
            .select("placeId", "reviewerId").join(guides, "reviewerId", "left"))
    stats = rows.groupBy("placeId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("isLocalGuide"), 1)).alias("guide_reviews"))
    return stats.withColumn("guide_share", F.col("guide_reviews") / F.col("reviews"))


def matched_place_reviews(matched_places: DataFrame, processed: DataFrame) -> DataFrame:
    """Cleaned reviews of the places flagged as the dish."""
    flagged = matched_places.filter(F.col("matched")).select("placeId", "title")
    return (processed.join(flagged, "placeId")
            .select("placeId", "title", "reviewId", "publishedDate", "stars", "processed"))


def review_phrase_search(processed: DataFrame,
                         groups: Sequence[Sequence[str]] = DEFAULT_REVIEW_QUERY) -> DataFrame:
    """Reviews whose cleaned text matches an AND of OR-groups of words/phrases."""
    return processed.filter(search_match("processed", groups)).select("reviewId", "placeId", "processed")


def place_distinct_reviewers_approx(occ: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct reviewers per place, with a HyperLogLog++ sketch per group."""
    return (occ.filter(F.col("placeId").isNotNull() & F.col("reviewerId").isNotNull())
            .groupBy("placeId").agg(F.approx_count_distinct("reviewerId", rsd).alias("reviewers_est")))


def review_length_quantiles_approx(processed: DataFrame, place_table: DataFrame,
                                   quantiles: Sequence[float] = LENGTH_QUANTILES,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of cleaned text length per country of the place."""
    countries = place_table.filter(F.col("placeId").isNotNull()).select("placeId", "countryCode")
    lengths = (processed.filter(F.col("processed").isNotNull())
               .select("placeId", F.length("processed").alias("len"))
               .join(countries, "placeId", "left"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = lengths.groupBy("countryCode").agg(
        F.percentile_approx("len", list(quantiles), accuracy).alias("values"))
    return (agg.select("countryCode", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("length_q"))))
            .select("countryCode", "q", F.col("length_q").cast("bigint").alias("length_q")))


# Entry points over a data folder ------------------------------------------------

def place_review_mentions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_review_mentions(tables_at(spark, data_dir).reviews)


def place_review_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return place_review_coverage(t.places, t.reviews)


def place_rating_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_rating_summary(tables_at(spark, data_dir).reviews)


def matched_place_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return matched_place_ranking(t.matched, t.reviews)


def reviewer_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_activity(tables_at(spark, data_dir).reviews)


def place_monthly_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_monthly_reviews(tables_at(spark, data_dir).reviews)


def local_guide_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return local_guide_share(t.reviews, t.reviewers)


def matched_place_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return matched_place_reviews(t.matched, t.processed)


def review_phrase_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_phrase_search(tables_at(spark, data_dir).processed)


def place_distinct_reviewers_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_distinct_reviewers_approx(tables_at(spark, data_dir).occurrences)


def review_length_quantiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return review_length_quantiles_approx(t.processed, t.places)
