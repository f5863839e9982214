"""Place, reviewer and review tables from crawled records, and the place flag.

Records are re-crawled, so every table is deduplicated on its key with
``best_per_key`` (a map-side-combined aggregate). Where the winner is
arbitrary, the newest crawl wins: latest ``landed_at``, then file name,
line and element position, which makes every run pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.json_values import as_array, as_boolean, as_double, as_text, as_whole_number
from hawkerlens.functions.text import contains_all_terms, contains_phrase, strip_translation
from hawkerlens.functions.times import label_zone, parse_iso_millis_z
from hawkerlens.operators.relational import best_per_key
from hawkerlens.sources import crawl, store
from hawkerlens.sources.landing import table_path

# The dish places are flagged for by default: both words in a title, or the phrase
# in a review.
DISH_TITLE_TERMS = ("chicken", "rice")
DISH_PHRASE = "chicken rice"
# Review times are written in UTC clock form but are relabelled as this zone.
REVIEW_ZONE = "Asia/Singapore"

PLACE_COLUMNS = ("placeId", "title", "categoryName", "city", "countryCode", "address", "locatedIn",
                 "neighborhood", "street", "postalCode", "latitude", "longitude", "phone",
                 "reviewsCount", "url")
REVIEW_COLUMNS = ("placeId", "reviewId", "publishedDate", "stars", "text", "likesCount", "reviewerId")
RECORD_POSITION = ("landed_at", "file_name", "line_no", "elem_pos")


def place_rows(records: DataFrame, strict: bool = False) -> DataFrame:
    """One typed place row per crawl record, position columns kept.

    Values that do not convert to their column type become NULL, or fail
    the job with ``strict``.
    """
    src = F.col("src")
    return records.select(
        *RECORD_POSITION,
        as_text(src, "$.placeId").alias("placeId"),
        as_text(src, "$.title").alias("title"),
        as_text(src, "$.categoryName").alias("categoryName"),
        as_text(src, "$.city").alias("city"),
        as_text(src, "$.countryCode").alias("countryCode"),
        as_text(src, "$.address").alias("address"),
        as_text(src, "$.locatedIn").alias("locatedIn"),
        as_text(src, "$.neighborhood").alias("neighborhood"),
        as_text(src, "$.street").alias("street"),
        as_whole_number(src, "$.postalCode", strict).alias("postalCode"),
        as_double(src, "$.location.lat", strict).alias("latitude"),
        as_double(src, "$.location.lng", strict).alias("longitude"),
        F.replace(as_text(src, "$.phone"), F.lit(" "), F.lit("")).alias("phone"),
        as_whole_number(src, "$.reviewsCount", strict).alias("reviewsCount"),
        as_text(src, "$.url").alias("url"))


def places(records: DataFrame, strict: bool = False) -> DataFrame:
    """The place table: one row per placeId (NULL ids form one group)."""
    return best_per_key(place_rows(records, strict), ["placeId"],
                        [F.col(c) for c in RECORD_POSITION], list(PLACE_COLUMNS[1:]))


def occurrences(records: DataFrame, strict: bool = False) -> DataFrame:
    """Every review element of every record, one row per occurrence.

    Columns: record position, review_pos, the record's placeId and countryCode,
    and the typed review fields.
    A record whose reviews is missing, null, empty or not an array adds none.
    Counts that do not convert become NULL, or fail the job with ``strict``.
    """
    flat = records.select(*RECORD_POSITION, as_text("src", "$.placeId").alias("placeId"),
                          as_text("src", "$.countryCode").alias("countryCode"),
                          F.posexplode(as_array("src", "$.reviews")).alias("review_pos", "r"))
    r = F.col("r")
    return flat.select(
        *RECORD_POSITION, F.col("review_pos").cast("int").alias("review_pos"), "placeId", "countryCode",
        as_text(r, "$.reviewId").alias("reviewId"),
        as_text(r, "$.reviewerId").alias("reviewerId"),
        as_text(r, "$.text").alias("text"),
        as_whole_number(r, "$.stars", strict).alias("stars"),
        as_whole_number(r, "$.reviewerNumberOfReviews", strict).alias("reviewerNumberOfReviews"),
        as_boolean(r, "$.isLocalGuide").alias("isLocalGuide"),
        parse_iso_millis_z(as_text(r, "$.publishedAtDate")).alias("publishedDate"),
        as_whole_number(r, "$.likesCount", strict).alias("likesCount"))


def occurrence_rank(nulls_first: bool = True) -> Column:
    """Winner order for reviewers and reviews: the highest reviewer review
    count, a missing count ranking above every number (below with
    ``nulls_first=False``), then the newest crawl position."""
    n = F.col("reviewerNumberOfReviews")
    missing = n.isNull() if nulls_first else n.isNotNull()
    return F.struct(missing.alias("n_missing"), F.coalesce(n, F.lit(-(1 << 62))).alias("n"),
                    *[F.col(c) for c in RECORD_POSITION], F.col("review_pos"))


def reviewers(occ: DataFrame, nulls_first: bool = True) -> DataFrame:
    """One row per reviewerId from its highest-ranked occurrence."""
    return best_per_key(occ, ["reviewerId"], [occurrence_rank(nulls_first)],
                        ["isLocalGuide", "reviewerNumberOfReviews"])


def ranked_reviews(occ: DataFrame, nulls_first: bool = True) -> DataFrame:
    """One row per reviewId from its highest-ranked occurrence, keeping the
    rank as ``winner_rank`` so later merges can compare against it."""
    return best_per_key(occ.withColumn("winner_rank", occurrence_rank(nulls_first)), ["reviewId"],
                        [F.col("winner_rank")],
                        [c for c in REVIEW_COLUMNS if c != "reviewId"] + ["winner_rank"])


def reviews(occ: DataFrame, nulls_first: bool = True) -> DataFrame:
    """The review table: one row per reviewId."""
    return ranked_reviews(occ, nulls_first).select(*REVIEW_COLUMNS)


def review_flags(review_table: DataFrame, phrase: str) -> DataFrame:
    """Per placeId, whether any of its reviews contains the phrase.

    Reviews with NULL text or the literal 'None' are ignored.
    """
    usable = review_table.filter(F.col("placeId").isNotNull() & F.col("text").isNotNull()
                                 & (F.col("text") != "None"))
    return usable.groupBy("placeId").agg(F.bool_or(contains_phrase("text", phrase)).alias("__any_review"))


def flag_places(place_table: DataFrame, review_table: DataFrame,
                title_terms: Sequence[str] = DISH_TITLE_TERMS, phrase: str = DISH_PHRASE) -> DataFrame:
    """Add ``matched``: the title holds every term, or any review the phrase.

    Places are flagged, never dropped (except the NULL-id group). An existing
    flag is replaced, so running it on its own output changes nothing.
    """
    base = place_table.drop("matched").filter(F.col("placeId").isNotNull())
    flagged = base.join(review_flags(review_table, phrase), "placeId", "left")
    matched = contains_all_terms("title", title_terms) | F.coalesce(F.col("__any_review"), F.lit(False))
    return flagged.withColumn("matched", matched).drop("__any_review")


def clean_reviews(review_table: DataFrame, zone: str = REVIEW_ZONE, relabel: bool = True,
                  keep_last_char: bool = False) -> DataFrame:
    """The cleaned review table: publication time as an instant and
    ``processed``, the text without its translation wrapper.

    With ``relabel`` the written clock is read as ``zone`` time (the stored
    clock is taken as local); otherwise it is read as UTC.
    """
    published = label_zone("publishedDate", zone if relabel else "UTC")
    return (review_table.withColumn("publishedDate", published)
            .withColumn("processed", strip_translation("text", keep_last_char)))


def with_text(processed: DataFrame) -> DataFrame:
    """Reviews the text models read: processed present and not 'None'."""
    return (processed.filter(F.col("processed").isNotNull() & (F.col("processed") != "None"))
            .select("reviewId", "processed"))


class ReviewTables:
    """The review tables over one landed crawl, built lazily and shared.

    The parsed lines are staged as Parquet in the shared folder the first time
    they are used, so the crawl is parsed once. With ``materialize`` the
    deduplicated review table is staged too, for plans that use it twice.
    """

    def __init__(self, lines: DataFrame, materialize: bool = False):
        self.lines = lines
        self.materialize = materialize

    @cached_property
    def records(self) -> DataFrame:
        return crawl.raw_records(self.lines)

    @cached_property
    def occurrences(self) -> DataFrame:
        return occurrences(self.records)

    @cached_property
    def places(self) -> DataFrame:
        return places(self.records)

    @cached_property
    def reviews(self) -> DataFrame:
        table = reviews(self.occurrences)
        return store.stage(table, "reviews") if self.materialize else table

    @property
    def reviewers(self) -> DataFrame:
        return reviewers(self.occurrences)

    @property
    def matched(self) -> DataFrame:
        return flag_places(self.places, self.reviews)

    @property
    def processed(self) -> DataFrame:
        return clean_reviews(self.reviews)

    @property
    def with_text(self) -> DataFrame:
        return with_text(self.processed)


def tables_at(spark: SparkSession, data_dir: str, materialize: bool = False) -> ReviewTables:
    """Review tables over ``data_dir``; ``materialize`` for plans that use several of them."""
    return ReviewTables(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")), materialize)


# Entry points over a data folder ------------------------------------------------

def crawl_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_records(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")), "")


def crawl_documents_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of files that hold one JSON document each, indented or not."""
    lines = crawl.read_crawl_documents(spark, table_path(data_dir, "crawl_documents"))
    return _publish_records(lines, "document_").drop("line_no")


def _publish_records(lines: DataFrame, prefix: str) -> DataFrame:
    """Write the list of rejected files, then the raw record table; returns the latter."""
    with store.staged_until_done(lines.sparkSession):
        parsed = crawl.staged_lines(lines)
        store.publish(crawl.rejected_from_parsed(parsed), f"{prefix}rejected_files")
        return store.publish(crawl.ingest_from_parsed(parsed), f"{prefix}raw_records")


def crawl_rejected_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.rejected_files(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")))


def crawl_file_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.file_stats(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")))


def place_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    with store.staged_until_done(spark):
        return store.publish(tables_at(spark, data_dir).places, "place_unflagged")


def reviewer_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    with store.staged_until_done(spark):
        return store.publish(tables_at(spark, data_dir).reviewers, "reviewer")


def review_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    with store.staged_until_done(spark):
        return store.publish(tables_at(spark, data_dir).reviews, "review")


def review_occurrences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    occ = tables_at(spark, data_dir).occurrences
    return occ.select("file_name", "line_no", "elem_pos", "review_pos", "placeId", "reviewId",
                      "reviewerId", "text", "stars", "reviewerNumberOfReviews", "isLocalGuide")


def place_matched_query(spark: SparkSession, data_dir: str) -> DataFrame:
    with store.staged_until_done(spark):
        return store.publish(tables_at(spark, data_dir, materialize=True).matched, "place")


def place_dish_match_query(spark: SparkSession, data_dir: str,
                           title_terms: Sequence[str] = DISH_TITLE_TERMS,
                           phrase: str = DISH_PHRASE) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return flag_places(t.places, t.reviews, title_terms, phrase).select("placeId", "title", "matched")


def review_processed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    with store.staged_until_done(spark):
        return store.publish(tables_at(spark, data_dir).processed, "review_processed")


def reviews_with_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_at(spark, data_dir).with_text
