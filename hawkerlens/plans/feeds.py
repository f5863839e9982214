"""Feed monitoring: search-interest series, news history and video reports.

Landed feed responses are flattened with ``posexplode`` so element positions
survive; filters are column predicates that Spark pushes to the scan where
it can; every "latest copy" rule is an aggregate with ``max_by`` so hot keys
combine before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.text import joined_text, search_match
from hawkerlens.functions.times import format_in_zone, local_date
from hawkerlens.operators.relational import best_per_key, global_rank, top_n_per_group
from hawkerlens.sources import store
from hawkerlens.sources.landing import read_landed

# Report parameters of the monitoring job.
TREND_KEYWORD = "chicken rice"
TREND_COUNTRIES = ("SG", "MY")
START_DATE = "2022-06-01"
REPORT_ZONE = "Asia/Singapore"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
NEWS_SEARCH = (("malaysia chicken",), ("export",))
VIDEO_SEARCH = (("chicken",), ("ban", "export", "price"))
VIDEO_KIND = "vsearch#video"
VIDEO_LIMIT = 50
NEWS_LATEST_PER_SOURCE = 5

ARTICLE_FIELDS = ("author", "title", "description", "url", "urlToImage", "publishedAt", "content")
NEWS_COLUMNS = ("source",) + ARTICLE_FIELDS
SNIPPET_FIELDS = ("publishedAt", "channelId", "title", "description", "channelTitle",
                  "liveBroadcastContent", "publishTime")


def _ts(value: str | dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


# Trends -------------------------------------------------------------------------

def latest_fetch_series(points: DataFrame, keys: Sequence[str] = ("keyword", "geo")) -> DataFrame:
    """For each series key, all points of its latest fetch (greatest
    fetched_at, then fetch_id); exact repeat rows count once.

    The latest fetch per key is found with an aggregate (map-side combined),
    then the points are semi-joined to it on (key, fetch_id).
    """
    latest = (points.groupBy(*keys)
              .agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")))
    chosen = points.join(latest, [*keys, "fetch_id"], "left_semi")
    return chosen.dropDuplicates(["fetch_id", "day"])


def trend_series(points: DataFrame) -> DataFrame:
    return latest_fetch_series(points).select("keyword", "geo", "day", "interest", "is_partial", "fetch_id")


def trend_report(points: DataFrame, as_of, keyword: str = TREND_KEYWORD,
                 countries: Sequence[str] = TREND_COUNTRIES, start: str = START_DATE,
                 zone: str = REPORT_ZONE) -> DataFrame:
    """One keyword's interest per country from ``start`` to the date of
    ``as_of`` in ``zone``, using each country's latest fetch made by then."""
    as_of_col = _ts(as_of)
    cutoff = local_date(as_of_col, zone)
    usable = points.filter((F.col("keyword") == keyword) & F.col("geo").isin(*countries)
                           & (F.col("fetched_at") <= as_of_col))
    series = latest_fetch_series(usable)
    return (series.filter((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") <= cutoff))
            .select(F.col("day").alias("date"), "interest", F.col("is_partial").alias("ispartial"),
                    F.col("geo").alias("country")))


def trend_export_columns(keyword: str = TREND_KEYWORD) -> list[Column]:
    """Report header: DATE, the keyword upper-cased, ISPARTIAL, COUNTRY."""
    return [F.col("date").alias("DATE"), F.col("interest").alias(keyword.upper()),
            F.col("ispartial").alias("ISPARTIAL"), F.col("country").alias("COUNTRY")]


def trend_weekly_average(series: DataFrame) -> DataFrame:
    """Weekly (ISO week, Monday start) mean interest over complete, non-null days."""
    counted = F.col("interest").isNotNull() & ~F.col("is_partial")
    week = F.date_trunc("week", F.col("day")).cast("date").alias("week")
    return series.groupBy("keyword", "geo", week).agg(
        F.count(F.when(counted, 1)).alias("days"),
        F.avg(F.when(counted, F.col("interest"))).alias("avg_interest"))


# News ---------------------------------------------------------------------------

def flatten_news(landed: DataFrame) -> DataFrame:
    """One row per article element of each poll, source object replaced by its name."""
    exploded = landed.select("poll_id", "fetched_at", F.posexplode("articles").alias("pos", "a"))
    return exploded.select("poll_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                           F.col("a.source.name").alias("source"),
                           *[F.col(f"a.{f}").alias(f) for f in ARTICLE_FIELDS])


def search_news(articles: DataFrame, groups: Sequence[Sequence[str]] = NEWS_SEARCH) -> DataFrame:
    """Articles whose title + description match the boolean whole-word search."""
    return articles.filter(search_match(joined_text("title", "description"), groups))


def _story_key() -> list[Column]:
    return [F.coalesce(F.col(c), F.lit("")).alias(f"__k_{c}") for c in ("source", "title", "description")]


PRIORITY = "__prio"


def prioritized_history(history: DataFrame) -> DataFrame:
    """History rows tagged with their merge priority (below every poll).

    ``history`` rows carry ``row_file`` and ``row_pos``, their place in the
    stored report (see ``history_positions``).
    """
    return history.select(*NEWS_COLUMNS, F.struct(
        F.lit(1).alias("from_history"), F.lit(0).cast("bigint").alias("neg_fetch"),
        F.lit(0).cast("bigint").alias("neg_poll"), F.col("row_file").cast("string").alias("file"),
        F.col("row_pos").cast("bigint").alias("pos")).alias(PRIORITY))


def prioritized_polls(articles: DataFrame) -> DataFrame:
    """Polled articles tagged with their merge priority: later polls first
    (fetched_at, then poll_id), then the smaller position in the response."""
    return articles.select(*NEWS_COLUMNS, F.struct(
        F.lit(0).alias("from_history"), (-F.unix_micros("fetched_at")).alias("neg_fetch"),
        (-F.col("poll_id")).cast("bigint").alias("neg_poll"), F.lit("").alias("file"),
        F.col("pos").cast("bigint").alias("pos")).alias(PRIORITY))


def keep_story_winners(tagged: DataFrame) -> DataFrame:
    """One row per story key (source, title, description, NULL equal to ''):
    the copy with the best (lowest) priority, priority column kept.

    Because the priority travels with the row, merging is order-independent
    and idempotent: polls can be applied in any order, or twice.
    """
    keyed = tagged.select("*", *_story_key())
    keys = ["__k_source", "__k_title", "__k_description"]
    return best_per_key(keyed, keys, [F.col(PRIORITY)], [*NEWS_COLUMNS, PRIORITY], lowest=True) \
        .select(*NEWS_COLUMNS, PRIORITY)


def merge_news(history: DataFrame, articles: DataFrame) -> DataFrame:
    """Upsert polled articles into the history: one row per story key, the
    copy from the latest poll winning, the smallest position within a poll;
    a history copy wins only when no poll has the key."""
    tagged = prioritized_history(history).unionByName(prioritized_polls(articles))
    return keep_story_winners(tagged).select(*NEWS_COLUMNS)


def news_order() -> list[Column]:
    """Newest first by publishedAt text (NULL last), then source, title and
    description ascending with NULL as ''."""
    return [F.col("publishedAt").desc_nulls_last(),
            *[F.coalesce(F.col(c), F.lit("")).asc() for c in ("source", "title", "description")]]


def ranked_news(merged: DataFrame) -> DataFrame:
    return global_rank(merged, news_order()).select("rank", *NEWS_COLUMNS)


def history_positions(history: DataFrame) -> DataFrame:
    """Stored history rows with ``row_file`` and ``row_pos``: the Parquet file
    and the row index inside it, which give the report's row order exactly
    however the scan is split."""
    return history.select(*NEWS_COLUMNS, F.col("_metadata.file_path").alias("row_file"),
                          F.col("_metadata.row_index").alias("row_pos"))


def news_daily_counts(merged: DataFrame) -> DataFrame:
    """Stories per (publication day, source); rows without a valid date skipped."""
    day_text = F.substring("publishedAt", 1, 10)
    day = F.when(day_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(day_text, "yyyy-MM-dd"))
    return (merged.select(day.alias("day"), "source").filter(F.col("day").isNotNull())
            .groupBy("day", "source").agg(F.count(F.lit(1)).alias("stories")))


def news_latest_per_source(merged: DataFrame, n: int = NEWS_LATEST_PER_SOURCE) -> DataFrame:
    order = [F.col("publishedAt").desc_nulls_last(), F.coalesce(F.col("title"), F.lit("")).asc(),
             F.coalesce(F.col("description"), F.lit("")).asc()]
    return (top_n_per_group(merged, ["source"], order, n, "pos")
            .select("source", "pos", "title", "description", "url", "publishedAt"))


def news_duplicate_audit(articles: DataFrame) -> DataFrame:
    """Story keys that come in several forms: NULL and '' description,
    repeats within one poll, or several URLs. One aggregation: a key repeats
    within a poll exactly when it has more copies than distinct polls."""
    keyed = articles.select("*", *_story_key())
    stats = keyed.groupBy("__k_source", "__k_title", "__k_description").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("poll_id").alias("polls"),
        (F.bool_or(F.col("description").isNull()) & F.bool_or(F.col("description") == "")).alias("null_and_empty"),
        F.count_distinct("url").alias("urls"))
    flagged = (stats.withColumn("null_and_empty", F.coalesce("null_and_empty", F.lit(False)))
               .withColumn("within_poll_repeat", F.col("copies") > F.col("polls"))
               .withColumn("several_urls", F.col("urls") > 1))
    return (flagged.filter(F.col("null_and_empty") | F.col("within_poll_repeat") | F.col("several_urls"))
            .select(F.col("__k_source").alias("source"), F.col("__k_title").alias("title"),
                    F.col("__k_description").alias("description"), "copies", "polls", "null_and_empty",
                    "within_poll_repeat", "urls", "several_urls"))


def news_story_lifetime(articles: DataFrame) -> DataFrame:
    """Per story key (NULL as ''): first and last poll that carried it, the
    polls and distinct URLs, and the hours from publication to the first
    poll, which measures how late stories reach the feed."""
    keyed = articles.select("*", *_story_key())
    published = F.try_to_timestamp(F.col("publishedAt"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    stats = keyed.groupBy("__k_source", "__k_title", "__k_description").agg(
        F.min("fetched_at").alias("first_polled"), F.max("fetched_at").alias("last_polled"),
        F.count_distinct("poll_id").alias("polls"), F.count_distinct("url").alias("urls"),
        F.min(published).alias("__published"))
    lag = (F.unix_micros("first_polled") - F.unix_micros("__published")) / F.lit(3600 * 1000000)
    return stats.select(F.col("__k_source").alias("source"), F.col("__k_title").alias("title"),
                        F.col("__k_description").alias("description"), "first_polled", "last_polled",
                        "polls", "urls", lag.alias("hours_to_first_poll"))


def news_trend_daily(report: DataFrame, daily: DataFrame) -> DataFrame:
    totals = daily.groupBy(F.col("day").alias("date")).agg(F.sum("stories").alias("stories"))
    return (report.join(totals, "date", "left")
            .select("country", "date", "interest", "ispartial",
                    F.coalesce("stories", F.lit(0)).cast("bigint").alias("stories")))


# Videos -------------------------------------------------------------------------

def flatten_videos(landed: DataFrame) -> DataFrame:
    """One row per item of each response; thumbnails dropped."""
    exploded = landed.select("request_id", "channel_id", "fetched_at",
                             F.posexplode("response.items").alias("pos", "it"))
    return exploded.select("request_id", "channel_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                           F.col("it.id.kind").alias("kind"), F.col("it.id.videoId").alias("videoId"),
                           *[F.col(f"it.snippet.{f}").alias(f) for f in SNIPPET_FIELDS])


def matching_videos(items: DataFrame, channels: DataFrame, start: str = START_DATE,
                    groups: Sequence[Sequence[str]] = VIDEO_SEARCH, kind: str = VIDEO_KIND) -> DataFrame:
    """Items that are videos of an active watched channel, published since
    ``start`` (00:00Z), matching the search; one copy per videoId (latest
    fetch, then greatest request_id, then lowest position)."""
    active = channels.filter(F.col("active")).select(F.col("channel_id").alias("channelId"))
    kept = (items.filter((F.col("kind") == kind) & (F.col("publishedAt") >= f"{start}T00:00:00Z")
                         & search_match(joined_text("title", "description"), groups))
            .join(active, "channelId", "left_semi"))
    order = F.struct("fetched_at", "request_id", (-F.col("pos")).alias("neg_pos"))
    return best_per_key(kept, ["videoId"], [order], list(SNIPPET_FIELDS))


def video_report(items: DataFrame, channels: DataFrame, start: str = START_DATE,
                 limit: int = VIDEO_LIMIT) -> DataFrame:
    videos = matching_videos(items, channels, start)
    top = top_n_per_group(videos, ["channelId"], [F.col("publishedAt").desc(), F.col("videoId").asc()],
                          limit, "__rank")
    return top.select("videoId", *SNIPPET_FIELDS)


def video_channel_summary(items: DataFrame, channels: DataFrame, start: str = START_DATE) -> DataFrame:
    videos = matching_videos(items, channels, start)
    per_channel = videos.groupBy(F.col("channelId").alias("channel_id")).agg(
        F.count_distinct("videoId").alias("videos"), F.max("publishedAt").alias("latest_published"))
    active = channels.filter(F.col("active")).select("channel_id", "channel_title")
    return (active.join(per_channel, "channel_id", "left")
            .select("channel_id", "channel_title", F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                    "latest_published"))


def refresh_stamp(as_of, zone: str = REPORT_ZONE, fmt: str = STAMP_FORMAT) -> Column:
    return format_in_zone(_ts(as_of), zone, fmt)


# Entry points over a data folder ------------------------------------------------

def latest_fetch_time(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> dt.datetime:
    """The most recent fetch time across feed tables: the moment a report
    over everything landed so far is as of."""
    frames = [read_landed(spark, data_dir, t).select("fetched_at") for t in tables]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.agg(F.max("fetched_at")).first()[0]


def _news(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    history = history_positions(read_landed(spark, data_dir, "news_history"))
    return history, flatten_news(read_landed(spark, data_dir, "news_landed"))


def trend_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_series(read_landed(spark, data_dir, "trend_points"))


def _trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = latest_fetch_time(spark, data_dir, ["trend_points"])
    return trend_report(read_landed(spark, data_dir, "trend_points"), as_of)


def trend_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.publish(_trend_report(spark, data_dir), "trend_report")


def trend_weekly_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_weekly_average(trend_series_query(spark, data_dir))


def news_articles_flat_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_news(read_landed(spark, data_dir, "news_landed"))


def news_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_news(news_articles_flat_query(spark, data_dir))


def news_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.publish(ranked_news(merge_news(*_news(spark, data_dir))), "news_report")


def news_daily_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_daily_counts(merge_news(*_news(spark, data_dir)))


def news_latest_per_source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_latest_per_source(merge_news(*_news(spark, data_dir)))


def news_duplicate_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_duplicate_audit(news_articles_flat_query(spark, data_dir))


def news_story_lifetime_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_story_lifetime(news_articles_flat_query(spark, data_dir))


def news_trend_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_trend_daily(_trend_report(spark, data_dir), news_daily_counts_query(spark, data_dir))


def video_items_flat_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_videos(read_landed(spark, data_dir, "video_landed"))


def video_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    report = video_report(video_items_flat_query(spark, data_dir), read_landed(spark, data_dir, "watch_channels"))
    return store.publish(report, "video_report")


def video_channel_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_channel_summary(video_items_flat_query(spark, data_dir),
                                 read_landed(spark, data_dir, "watch_channels"))
