"""Continuous news history: fold each landed poll into the history table.

Each micro-batch appends its own stories to a change log. Every row
keeps its merge priority (poll time, poll id, position; history below every
poll), so the fold does not depend on arrival order: a late poll only wins
the stories for which it is the newest copy, and applying a poll twice
changes nothing. There is no watermark, so late articles are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hawkerlens.plans import feeds
from hawkerlens.streaming.change_log import COMPACT_EVERY, ChangeLog

NEWS_LANDED_SCHEMA = (
    "poll_id bigint, fetched_at timestamp, query string, status string, total_results int, "
    "articles array<struct<source: struct<id: string, name: string>, author: string, title: string, "
    "description: string, url: string, urlToImage: string, publishedAt: string, content: string>>")

STORY_SCHEMA = (", ".join(f"{c} string" for c in feeds.NEWS_COLUMNS)
                + f", {feeds.PRIORITY} struct<from_history: int, neg_fetch: bigint, neg_poll: bigint, file: string, pos: bigint>")


def story_log(state_root: str) -> ChangeLog:
    """The stored history: the best copy of each story, with its merge priority."""
    return ChangeLog(state_root, STORY_SCHEMA, feeds.keep_story_winners)


def read_poll_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(NEWS_LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def seed_history(history: DataFrame, state_root: str) -> None:
    """Store the starting history (rows with ``row_file``/``row_pos``)."""
    story_log(state_root).write_snapshot(feeds.keep_story_winners(feeds.prioritized_history(history)), upto=-1)


def start_news_fold(polls: DataFrame, state_root: str, checkpoint: str,
                    available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Fold every micro-batch of polls into the stored history."""
    log = story_log(state_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        articles = feeds.prioritized_polls(feeds.flatten_news(batch))
        log.append(feeds.keep_story_winners(articles), batch_id, compact_every)

    writer = polls.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The folded history as the ranked news report."""
    return feeds.ranked_news(story_log(state_root).read(spark).select(*feeds.NEWS_COLUMNS))
