"""Erasing everything that given reviewers wrote from the stored review tables.

The raw records lose the reviewers' elements, so that no later job can bring them
back from there. Where someone else's copy of an erased review remains, it takes
the review's place. Only reviews and places that change are worked out anew.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.json_values import as_array, as_object
from hawkerlens.operators.relational import join_on_key
from hawkerlens.plans import reviews
from hawkerlens.plans.review_updates import (RANK, TABLES, dependent_tables, occurrence_rank, replaced_rows, update_review_tables, winners,
                                             write_tables)
from hawkerlens.session import run_scoped_dir, warehouse_dir
from hawkerlens.sources import crawl, store
from hawkerlens.sources.landing import read_landed, table_path

RECORD = ["file_name", "line_no", "elem_pos"]


def without_elements(raw_records: DataFrame, erased: DataFrame) -> DataFrame:
    """Raw records whose reviews array lacks the elements that ``erased`` names by record and review_pos."""
    positions = erased.groupBy(*RECORD).agg(F.collect_set("review_pos").alias("gone"))
    kept = F.filter(as_array("src", "$.reviews"), lambda _, position: ~F.array_contains("gone", position))
    others = F.map_filter(as_object("src"), lambda key, _: key != "reviews")
    edited = F.to_variant_object(F.map_concat(others, F.create_map(F.lit("reviews"), F.to_variant_object(kept))))
    records = raw_records.join(positions, RECORD, "left").withColumn("src", F.when(F.col("gone").isNull(), F.col("src")).otherwise(edited))
    return crawl.with_record_summary(records).select(*crawl.RAW_COLUMNS)


def erase_reviewers(spark: SparkSession, reviewer_ids: DataFrame, vocab: DataFrame, seeds: DataFrame, root: str) -> DataFrame:
    """Erase the reviewers in ``reviewer_ids`` (reviewerId) from the tables of ``update_review_tables`` under ``root``.

    Returns one row per place whose records lose an element: placeId, erased_reviews
    (distinct reviewIds), was_matched and matched. Elements without a reviewerId stay,
    and so do places left without reviews. Erasing again changes nothing.

    Raw records, reviewers and reviews are replaced last, so a run that failed can be
    repeated. Then earlier versions of the tables go, with everything staged on the
    way. Versions that another process wrote are not this job's to remove: they are
    logged, and hold erased data until retention tooling expires them.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in TABLES}
    old = {name: store.read_table(spark, path) for name, path in paths.items()}
    with store.staged_until_done(spark):
        listed = store.stage(reviewer_ids.select("reviewerId").dropna().distinct(), "listed-reviewers")
        occurrences = reviews.occurrences(old["raw_records"].withColumn("landed_at", F.lit(None).cast("timestamp")))
        erased = store.stage(occurrences.join(listed, "reviewerId", "left_semi").select(*RECORD, "review_pos", "placeId", "reviewId"), "erased")
        gone = store.stage(old["review"].join(listed, "reviewerId", "left_semi").select("reviewId", "placeId"), "gone-reviews")

        others = join_on_key(occurrences.join(listed, "reviewerId", "left_anti"), gone.select("reviewId"), "reviewId", "left_semi")
        instead = store.stage(winners(others.withColumn(RANK, occurrence_rank()), "reviewId", reviews.REVIEW_COLUMNS), "next-reviews")
        review_table = replaced_rows(old["review"], instead, "reviewId", gone)
        touched = gone.select("placeId").unionAll(instead.select("placeId")).filter("placeId IS NOT NULL").distinct()
        write_tables(dependent_tables(old, old["place_unflagged"], review_table, gone, touched, vocab, seeds), paths)

        flags = store.read_table(spark, paths["place"]).select("placeId", "matched")
        report = (erased.filter("placeId IS NOT NULL").groupBy("placeId").agg(F.count_distinct("reviewId").alias("erased_reviews"))
                  .join(old["place"].select("placeId", F.col("matched").alias("was_matched")), "placeId").join(flags, "placeId"))
        store.replace_table(report, f"{root}/erasures")
        write_tables({
            "raw_records": without_elements(old["raw_records"], erased),
            "reviewer": old["reviewer"].join(listed, "reviewerId", "left_anti"),
            "review": review_table,
        }, paths)
    for path in paths.values():
        for version in store.remove_earlier(spark, path):
            logging.getLogger(__name__).warning("erased data may remain in %s", version)
    return store.read_table(spark, f"{root}/erasures")


def review_erasure_query(spark: SparkSession, data_dir: str, ending: str = "4") -> DataFrame:
    """Build the review tables from the crawled lines, then erase the reviewers whose id has the given ending."""
    vocab, seeds = read_landed(spark, data_dir, "vocab"), read_landed(spark, data_dir, "topic_seeds")
    root = run_scoped_dir(warehouse_dir(spark), "reviews-for-erasure")
    with store.staged_until_done(spark):
        update_review_tables(spark, crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")), vocab, seeds, root, rebuild=True)
    listed = store.read_table(spark, f"{root}/reviewer").filter(F.col("reviewerId").endswith(ending))
    return erase_reviewers(spark, listed, vocab, seeds, root)
