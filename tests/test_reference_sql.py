"""Every query with reference SQL returns the same rows as DuckDB running it.

Rows are compared as multisets; floats are rounded to 9 places and instants
are compared in UTC.
"""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from hawkerlens.plans import (crawl_quality, feeds, feeds_sql, keywords, keywords_sql, review_stats,
                              review_stats_sql, reviews, reviews_sql, topics)

LANDED = ["crawl_lines", "news_landed", "news_history", "video_landed", "watch_channels", "trend_points",
          "vocab", "topic_seeds"]

CASES = {
    "crawl_ingest": (reviews.crawl_ingest_query, reviews_sql.CRAWL_INGEST_SQL),
    "crawl_rejected_files": (reviews.crawl_rejected_files_query, reviews_sql.CRAWL_REJECTED_FILES_SQL),
    "crawl_file_stats": (reviews.crawl_file_stats_query, reviews_sql.CRAWL_FILE_STATS_SQL),
    "place_table": (reviews.place_table_query, reviews_sql.PLACE_TABLE_SQL),
    "reviewer_table": (reviews.reviewer_table_query, reviews_sql.REVIEWER_TABLE_SQL),
    "review_table": (reviews.review_table_query, reviews_sql.REVIEW_TABLE_SQL),
    "review_occurrences": (reviews.review_occurrences_query, reviews_sql.REVIEW_OCCURRENCES_SQL),
    "place_matched": (reviews.place_matched_query, reviews_sql.PLACE_MATCHED_SQL),
    "place_dish_match": (reviews.place_dish_match_query, reviews_sql.PLACE_DISH_MATCH_SQL),
    "review_processed": (reviews.review_processed_query, reviews_sql.REVIEW_PROCESSED_SQL),
    "reviews_with_text": (reviews.reviews_with_text_query, reviews_sql.REVIEWS_WITH_TEXT_SQL),
    "place_review_mentions": (review_stats.place_review_mentions_query, review_stats_sql.PLACE_REVIEW_MENTIONS_SQL),
    "place_review_coverage": (review_stats.place_review_coverage_query, review_stats_sql.PLACE_REVIEW_COVERAGE_SQL),
    "place_rating_summary": (review_stats.place_rating_summary_query, review_stats_sql.PLACE_RATING_SUMMARY_SQL),
    "matched_place_ranking": (review_stats.matched_place_ranking_query, review_stats_sql.MATCHED_PLACE_RANKING_SQL),
    "reviewer_activity": (review_stats.reviewer_activity_query, review_stats_sql.REVIEWER_ACTIVITY_SQL),
    "place_monthly_reviews": (review_stats.place_monthly_reviews_query, review_stats_sql.PLACE_MONTHLY_REVIEWS_SQL),
    "local_guide_share": (review_stats.local_guide_share_query, review_stats_sql.LOCAL_GUIDE_SHARE_SQL),
    "matched_place_reviews": (review_stats.matched_place_reviews_query, review_stats_sql.MATCHED_PLACE_REVIEWS_SQL),
    "review_phrase_search": (review_stats.review_phrase_search_query, review_stats_sql.REVIEW_PHRASE_SEARCH_SQL),
    "crawl_field_profile": (crawl_quality.crawl_field_profile_query, review_stats_sql.CRAWL_FIELD_PROFILE_SQL),
    "crawl_type_violations": (crawl_quality.crawl_type_violations_query, review_stats_sql.CRAWL_TYPE_VIOLATIONS_SQL),
    "place_conflicts": (crawl_quality.place_conflicts_query, review_stats_sql.PLACE_CONFLICTS_SQL),
    "review_dedup_conflicts": (crawl_quality.review_dedup_conflicts_query, review_stats_sql.REVIEW_DEDUP_CONFLICTS_SQL),
    "keyword_candidates": (keywords.keyword_candidates_query, keywords_sql.KEYWORD_CANDIDATES_SQL),
    "keyword_similarity": (keywords.keyword_similarity_query, keywords_sql.KEYWORD_SIMILARITY_SQL),
    "review_token_sets": (keywords.review_token_sets_query, keywords_sql.REVIEW_TOKEN_SETS_SQL),
    "review_topics_seeded": (topics.review_topics_seeded_query, keywords_sql.REVIEW_TOPICS_SEEDED_SQL),
    "place_topic_share": (topics.place_topic_share_query, keywords_sql.PLACE_TOPIC_SHARE_SQL),
    "trend_series": (feeds.trend_series_query, feeds_sql.TREND_SERIES_SQL),
    "trend_report": (feeds.trend_report_query, feeds_sql.TREND_REPORT_SQL),
    "trend_weekly_average": (feeds.trend_weekly_average_query, feeds_sql.TREND_WEEKLY_AVERAGE_SQL),
    "news_articles_flat": (feeds.news_articles_flat_query, feeds_sql.NEWS_ARTICLES_FLAT_SQL),
    "news_search": (feeds.news_search_query, feeds_sql.NEWS_SEARCH_SQL),
    "news_merge": (feeds.news_merge_query, feeds_sql.NEWS_MERGE_SQL),
    "news_daily_counts": (feeds.news_daily_counts_query, feeds_sql.NEWS_DAILY_COUNTS_SQL),
    "news_latest_per_source": (feeds.news_latest_per_source_query, feeds_sql.NEWS_LATEST_PER_SOURCE_SQL),
    "news_duplicate_audit": (feeds.news_duplicate_audit_query, feeds_sql.NEWS_DUPLICATE_AUDIT_SQL),
    "news_trend_daily": (feeds.news_trend_daily_query, feeds_sql.NEWS_TREND_DAILY_SQL),
    "video_items_flat": (feeds.video_items_flat_query, feeds_sql.VIDEO_ITEMS_FLAT_SQL),
    "video_report": (feeds.video_report_query, feeds_sql.VIDEO_REPORT_SQL),
    "video_channel_summary": (feeds.video_channel_summary_query, feeds_sql.VIDEO_CHANNEL_SUMMARY_SQL),
    "place_title_history": (crawl_quality.place_title_history_query, review_stats_sql.PLACE_TITLE_HISTORY_SQL),
    "news_story_lifetime": (feeds.news_story_lifetime_query, feeds_sql.NEWS_STORY_LIFETIME_SQL),
    "topic_share_by_country_month": (topics.topic_share_by_country_month_query,
                                     keywords_sql.TOPIC_SHARE_BY_COUNTRY_MONTH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_equals_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    query, sql = CASES[name]
    df = query(spark, data_dir)
    cols = [c for c in df.columns if c != "src"]
    ours = Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
    result = _duck(data_dir).sql(sql)
    ref_cols = [c for c in result.columns if c != "src"]
    assert ref_cols == cols
    keep = [i for i, c in enumerate(result.columns) if c != "src"]
    reference = Counter(tuple(_norm(r[i]) for i in keep) for r in result.fetchall())
    assert ours == reference
