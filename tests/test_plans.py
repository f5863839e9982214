"""Physical plans: what Spark is asked to do, not just what comes back."""

import pytest

from hawkerlens.plans import crawl_quality, feeds, keywords, review_stats, reviews, topics
from hawkerlens.sources import store

QUERIES = [reviews.crawl_ingest_query, reviews.crawl_rejected_files_query, reviews.crawl_file_stats_query,
           reviews.place_table_query, reviews.reviewer_table_query, reviews.review_table_query,
           reviews.review_occurrences_query, reviews.place_matched_query, reviews.review_processed_query,
           crawl_quality.crawl_field_profile_query, crawl_quality.crawl_type_violations_query,
           crawl_quality.place_conflicts_query, crawl_quality.review_dedup_conflicts_query,
           review_stats.place_review_coverage_query, review_stats.matched_place_ranking_query,
           review_stats.local_guide_share_query, review_stats.review_length_quantiles_approx_query,
           keywords.keyword_candidates_query, keywords.keyword_similarity_query, keywords.keyword_mmr_query,
           keywords.review_keywords_vocab_query, keywords.review_keywords_query, keywords.review_embeddings_query,
           keywords.keyword_heavy_hitters_query, keywords.place_top_keywords_query,
           topics.review_topics_seeded_query, topics.place_topic_share_query,
           feeds.trend_report_query, feeds.news_merge_query, feeds.news_latest_per_source_query,
           feeds.news_duplicate_audit_query, feeds.video_report_query, feeds.video_channel_summary_query]

# Queries whose plans hold a Python (Arrow) stage: the keyword pick and the models.
PYTHON_STAGES = {"keyword_mmr_query", "review_keywords_vocab_query", "review_keywords_query",
                 "review_embeddings_query", "keyword_heavy_hitters_query", "place_top_keywords_query"}
# Queries with a single-partition step, each over a bounded input: the per-partition
# offsets of a global rank, and the merge of fixed-size frequent-item sketches.
SINGLE_PARTITION = {"matched_place_ranking_query", "news_merge_query", "keyword_heavy_hitters_query"}


@pytest.fixture(autouse=True)
def plans_of_what_is_written(monkeypatch):
    """Look at the plan that computes a stored table, not at the scan of its rows."""
    monkeypatch.setattr(store, "publish", lambda df, name: df)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert ("MapInPandas" in plan or "ArrowEvalPython" in plan) == (query.__name__ in PYTHON_STAGES)
    assert ("SinglePartition" in plan) == (query.__name__ in SINGLE_PARTITION)


def test_feed_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(feeds.trend_report_query(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(keyword,chicken rice)" in pushed and "In(geo, [MY,SG])" in pushed
    assert "LessThanOrEqual(fetched_at," in pushed


def test_crawl_scan_reads_only_line_columns(spark, small_dir):
    plan = _plan(reviews.crawl_rejected_files_query(spark, small_dir))
    assert "ReadSchema: struct<file_name:string,line_no:int,landed_at:timestamp,body:string>" in plan


@pytest.mark.parametrize("query", [reviews.place_table_query, crawl_quality.crawl_field_profile_query, reviews.crawl_ingest_query])
def test_crawl_is_parsed_once(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "crawl_lines" not in plan and "parsed-lines" in plan
