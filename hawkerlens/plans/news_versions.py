"""Every version of each news story with its time of validity.

The stored table answers what the news report said at any past moment, without
merging the polls of that time again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hawkerlens.operators.relational import best_per_key
from hawkerlens.plans import feeds
from hawkerlens.sources import store
from hawkerlens.sources.landing import read_landed

VERSION_COLUMNS = ("source", "title", "description", "version", "author", "url", "urlToImage", "publishedAt", "content",
                   "valid_from", "valid_to")
_STORY = ("story_source", "story_title", "story_description")


def story_versions(history: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per unbroken span in which a story's current copy keeps all its values.

    ``history`` rows carry their stored place, ``articles`` their poll and position.
    The copies of one moment are first reduced to the one that wins the merge, so a
    story has at most one row per poll time when its rows meet. NULL and '' name the
    same story, but are different values of a copy. A copy from the history has no
    ``valid_from``; a current one has no ``valid_to``.
    """
    copies = feeds.prioritized_history(history).unionByName(feeds.prioritized_polls(articles))
    priority = F.col(feeds.PRIORITY)
    copies = copies.withColumn("valid_from", F.when(priority["from_history"] == 0, F.timestamp_micros(-priority["neg_fetch"])))
    copies = copies.withColumns({key: F.coalesce(F.col(c), F.lit("")) for key, c in zip(_STORY, ("source", "title", "description"))})
    current = best_per_key(copies, [*_STORY, "valid_from"], [feeds.PRIORITY], feeds.NEWS_COLUMNS, lowest=True)

    in_time = Window.partitionBy(*_STORY).orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*feeds.NEWS_COLUMNS)
    changed = current.withColumn("before", F.lag(values).over(in_time)).filter(~values.eqNullSafe(F.col("before")))
    return (changed.withColumn("version", F.row_number().over(in_time).cast("bigint"))
            .withColumn("valid_to", F.lead("valid_from").over(in_time)).select(*VERSION_COLUMNS))


def report_as_of(versions: DataFrame, moment: str | dt.datetime | Column) -> DataFrame:
    """The ranked news report as it stood at ``moment``, polls of that very moment included."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return feeds.ranked_news(versions.filter(valid).select(*feeds.NEWS_COLUMNS))


def news_history_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all story versions."""
    history = feeds.history_positions(read_landed(spark, data_dir, "news_history"))
    articles = feeds.flatten_news(read_landed(spark, data_dir, "news_landed"))
    return store.publish(story_versions(history, articles), "news_history_versions")
