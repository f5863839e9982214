"""Merging newly landed crawl files into the stored review tables.

Every stored place, reviewer and review carries ``rank``, what decided that it
won over its other occurrences. A merge reduces the new files to their own
winners and compares those with the stored ones, so no old crawl is read again.
Topics, keywords and place flags are worked out anew only where a review is new
or says something else than before.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.json_values import as_text
from hawkerlens.operators.relational import best_per_key, join_on_key
from hawkerlens.plans import jobs, keywords, reviews, topics
from hawkerlens.session import warehouse_dir
from hawkerlens.sources import crawl, store
from hawkerlens.sources.landing import read_landed, table_path

RANK = "rank"
TABLES = ("raw_records", "rejected_files", "place_unflagged", "reviewer", "review", "place", "review_processed",
          "review_topics", "review_keywords")


def _record_rank() -> Column:
    """The record in the file with the smallest name wins, then the earliest there."""
    return F.struct("file_name", "line_no", "elem_pos").alias(RANK)


def occurrence_rank() -> Column:
    """The highest reviewer review count wins, a missing one first, then the earliest record."""
    count = F.col("reviewerNumberOfReviews")
    return F.struct(count.isNotNull().alias("counted"), (-count).alias("minus_count"), "file_name", "line_no", "elem_pos",
                    "review_pos").alias(RANK)


def winners(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    return best_per_key(rows, [key], [F.col(RANK)], [*(c for c in columns if c != key), RANK], lowest=True)


def _merged(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Stored and new winners together, one per key."""
    return new if old is None else winners(old.select(*new.columns).unionByName(new), key, tuple(c for c in new.columns if c != RANK))


def replaced_rows(old: DataFrame | None, new: DataFrame, key: str, replaced: DataFrame) -> DataFrame:
    """Stored rows whose ``key`` is not in ``replaced``, with the new rows.

    The keys are stored first: where they are few, the stored rows need no shuffle.
    """
    if old is None:
        return new
    keys = store.stage(replaced.select(key).distinct(), "replaced-keys")
    return join_on_key(old, keys, key, "left_anti").unionByName(new.select(*old.columns))


def _without_known(rows: DataFrame, known: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows that ``known`` does not hold with the same ``columns``, NULL equal to NULL."""
    other = known.select(*(F.col(c).alias(f"__{c}") for c in columns))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return rows.join(other, same, "left_anti")


def update_review_tables(spark: SparkSession, lines: DataFrame, vocab: DataFrame, seeds: DataFrame, root: str,
                         rebuild: bool = False) -> DataFrame:
    """Merge crawl lines into the tables under ``root``; returns what it did to each place in them.

    Columns: placeId, new_reviews (distinct reviews not stored before),
    was_matched (NULL for a new place) and matched. With ``rebuild``, or where
    nothing is stored, the tables are made from these lines alone. Merging the
    same files again leaves every table as it is. Each table is swapped in once
    it is complete.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in TABLES}
    fresh = rebuild or store.latest_version(spark, paths["review_keywords"]) is None
    old = {name: None if fresh else store.read_table(spark, path) for name, path in paths.items()}

    parsed = crawl.staged_lines(lines)
    records = crawl.records_from_parsed(parsed)
    occurrences = store.stage(reviews.occurrences(records).withColumn(RANK, occurrence_rank()), "occurrences")
    place_rows = reviews.place_rows(records).withColumn(RANK, _record_rank())
    new = {
        "raw_records": replaced_rows(old["raw_records"], crawl.ingest_from_parsed(parsed), "file_name", parsed),
        "rejected_files": replaced_rows(old["rejected_files"], crawl.rejected_from_parsed(parsed), "file_name", parsed),
        "place_unflagged": _merged(old["place_unflagged"], winners(place_rows, "placeId", reviews.PLACE_COLUMNS), "placeId"),
        "reviewer": _merged(old["reviewer"], winners(occurrences, "reviewerId", ("isLocalGuide", "reviewerNumberOfReviews")), "reviewerId"),
        "review": _merged(old["review"], winners(occurrences, "reviewId", reviews.REVIEW_COLUMNS), "reviewId"),
    }
    write_tables(new, paths)
    places, review_table = (store.read_table(spark, paths[name]) for name in ("place_unflagged", "review"))

    said = ("reviewId", "placeId", "text")
    changed = review_table.select(*said) if fresh else _without_known(review_table.select(*said), old["review"], said)
    changed = store.stage(changed, "changed-reviews")
    touched = records.select(as_text("src", "$.placeId").alias("placeId")).unionAll(changed.select("placeId"))
    if not fresh:
        # A review that moved to another place changes both.
        touched = touched.unionAll(join_on_key(old["review"].select("reviewId", "placeId"), changed.select("reviewId"), "reviewId").select("placeId"))
    touched = store.stage(touched.filter("placeId IS NOT NULL").distinct(), "touched-places")
    write_tables(dependent_tables(old, places, review_table, changed, touched, vocab, seeds), paths)

    found = occurrences.filter("placeId IS NOT NULL AND reviewId IS NOT NULL").select("placeId", "reviewId").distinct()
    if not fresh:
        found = found.join(old["review"].select("reviewId"), "reviewId", "left_anti")
    was = F.lit(None).cast("boolean") if fresh else F.col("was_matched")
    report = (records.select(as_text("src", "$.placeId").alias("placeId")).filter("placeId IS NOT NULL").distinct()
              .join(found.groupBy("placeId").agg(F.count(F.lit(1)).alias("new_reviews")), "placeId", "left")
              .join(store.read_table(spark, paths["place"]).select("placeId", "matched"), "placeId"))
    if not fresh:
        report = report.join(old["place"].select("placeId", F.col("matched").alias("was_matched")), "placeId", "left")
    return report.select("placeId", F.coalesce("new_reviews", F.lit(0)).cast("long").alias("new_reviews"), was.alias("was_matched"), "matched")


def dependent_tables(old: dict[str, DataFrame | None], places: DataFrame, review_table: DataFrame, changed: DataFrame,
                     touched: DataFrame, vocab: DataFrame, seeds: DataFrame) -> dict[str, DataFrame]:
    """The tables made from places and reviews, worked out anew for ``changed`` reviewIds and ``touched`` placeIds alone."""
    flagged = reviews.flag_places(*(table.join(touched, "placeId", "left_semi") for table in (places, review_table)))
    texts = store.stage(reviews.with_text(reviews.clean_reviews(join_on_key(review_table, changed.select("reviewId"), "reviewId", "left_semi"))),
                        "changed-texts")
    return {
        "place": replaced_rows(old["place"], flagged, "placeId", touched),
        "review_processed": reviews.clean_reviews(review_table),
        "review_topics": replaced_rows(old["review_topics"], topics.seeded_topics(texts, keywords.vocab_stop_terms(vocab), seeds), "reviewId", changed),
        "review_keywords": replaced_rows(old["review_keywords"], keywords.vocab_keywords(texts, vocab), "reviewId", changed),
    }


def write_tables(tables: dict[str, DataFrame], paths: dict[str, str]) -> None:
    jobs.write_together({name: partial(store.replace_table, table, paths[name]) for name, table in tables.items()})


def review_tables_update_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review tables from the crawled lines, then merge the later crawl documents into them."""
    vocab, seeds = read_landed(spark, data_dir, "vocab"), read_landed(spark, data_dir, "topic_seeds")
    root = f"{warehouse_dir(spark)}/review_tables"
    update_review_tables(spark, crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")), vocab, seeds, root, rebuild=True)
    return update_review_tables(spark, crawl.read_crawl_documents(spark, table_path(data_dir, "crawl_documents")), vocab, seeds, root)
