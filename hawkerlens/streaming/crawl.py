"""Continuous crawl ingest and review-table maintenance.

The input is a stream of landed lines ``(file_name, line_no, landed_at,
body)`` in which each crawl file arrives whole inside one micro-batch: a
file source never splits one input file across batches, so landing each
crawl file (or a group of whole crawl files) as one input file keeps the
whole-file accept/reject rule exact. Files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hawkerlens.operators.relational import best_per_key
from hawkerlens.plans import reviews
from hawkerlens.sources import crawl, store
from hawkerlens.streaming.change_log import COMPACT_EVERY, ChangeLog

LINES_SCHEMA = "file_name string, line_no int, landed_at timestamp, body string"
RAW_SCHEMA = ("file_name string, line_no int, elem_pos int, place_id string, review_count int, "
              "src variant")
RANKED_SCHEMA = ("reviewId string, placeId string, publishedDate timestamp_ntz, stars bigint, text string, "
                 "likesCount bigint, reviewerId string, winner_rank struct<n_missing: boolean, n: bigint, "
                 "landed_at: timestamp, file_name: string, line_no: int, elem_pos: int, review_pos: int>")
REJECTED_SCHEMA = "file_name string, lines bigint, bad_lines bigint, first_bad_line int, landed_at timestamp"


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed line files (Parquet, ``LINES_SCHEMA``) from a folder."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream crawler JSON-lines files, one row per whole file."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"), "value")


def read_jsonl_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream crawler JSON-lines files as lines (for the line-based jobs)."""
    return crawl.lines_of_files(read_file_stream(spark, landing_dir, files_per_batch))


def start_file_ingest(files: DataFrame, raw_root: str, rejected_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Like ``start_ingest`` for a stream of whole files: every file is
    judged inside its own task, so a micro-batch needs no shuffle."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.append_batch(crawl.ingest_files(batch), raw_root, batch_id)
            store.append_batch(crawl.rejected_of_files(batch), rejected_root, batch_id)
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ingest(lines: DataFrame, raw_root: str, rejected_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each accepted file's records to the raw table and each rejected
    file to the quarantine list, one folder per micro-batch. Each batch is
    parsed once and the parsed lines are reused for both outputs."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = crawl.parse_lines(batch).persist()
        try:
            store.append_batch(crawl.ingest_from_parsed(parsed), raw_root, batch_id)
            store.append_batch(crawl.rejected_from_parsed(parsed), rejected_root, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return store.read_batches(spark, raw_root, RAW_SCHEMA)


def read_rejected(spark: SparkSession, rejected_root: str) -> DataFrame:
    return store.read_batches(spark, rejected_root, REJECTED_SCHEMA)


def _ranked_batch(batch: DataFrame) -> DataFrame:
    return reviews.ranked_reviews(reviews.occurrences(crawl.raw_records(batch)))


def review_log(table_root: str) -> ChangeLog:
    """The stored review table: the highest-ranked row of each review."""
    return ChangeLog(table_root, RANKED_SCHEMA, lambda rows: best_per_key(rows, ["reviewId"], [F.col("winner_rank")]))


def start_review_table(lines: DataFrame, table_root: str, checkpoint: str,
                       available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Maintain the deduplicated review table from a stream of landed lines.

    Each micro-batch appends its ranked reviews, one row per review in the
    batch with its ranking key. The highest-ranked row wins, so a late
    occurrence replaces a stored row only when it ranks higher, and arrival
    order does not matter.
    """
    log = review_log(table_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(_ranked_batch(batch), batch_id, compact_every)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_review_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The maintained review table (one row per reviewId)."""
    return review_log(table_root).read(spark).select(*reviews.REVIEW_COLUMNS)
