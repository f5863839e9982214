"""Properties of the outputs: unique keys, and no dependence on partitioning."""

from collections import Counter

import pytest

from hawkerlens.plans import crawl_quality, feeds, keywords, review_stats, reviews, topics

# Output key of each job.
KEYS = {
    reviews.crawl_ingest_query: ["file_name", "line_no", "elem_pos"],
    reviews.crawl_rejected_files_query: ["file_name"],
    reviews.crawl_file_stats_query: ["file_name"],
    crawl_quality.crawl_field_profile_query: ["field"],
    crawl_quality.crawl_type_violations_query: ["file_name", "line_no", "elem_pos", "review_pos", "field"],
    crawl_quality.place_conflicts_query: ["placeId", "column_name"],
    crawl_quality.review_dedup_conflicts_query: ["reviewId"],
    crawl_quality.place_title_history_query: ["placeId", "title"],
    reviews.place_table_query: ["placeId"],
    reviews.reviewer_table_query: ["reviewerId"],
    reviews.review_table_query: ["reviewId"],
    reviews.review_occurrences_query: ["file_name", "line_no", "elem_pos", "review_pos"],
    reviews.place_matched_query: ["placeId"],
    reviews.review_processed_query: ["reviewId"],
    reviews.reviews_with_text_query: ["reviewId"],
    review_stats.place_review_mentions_query: ["placeId"],
    review_stats.place_rating_summary_query: ["placeId"],
    review_stats.matched_place_ranking_query: ["placeId"],
    review_stats.reviewer_activity_query: ["reviewerId"],
    review_stats.place_monthly_reviews_query: ["placeId", "month"],
    review_stats.local_guide_share_query: ["placeId"],
    review_stats.matched_place_reviews_query: ["reviewId"],
    review_stats.place_distinct_reviewers_approx_query: ["placeId"],
    review_stats.review_length_quantiles_approx_query: ["countryCode", "q"],
    keywords.keyword_candidates_query: ["reviewId", "term"],
    keywords.keyword_similarity_query: ["reviewId", "term"],
    keywords.keyword_mmr_query: ["reviewId", "pick"],
    keywords.keyword_lemmas_query: ["reviewId", "keyword"],
    keywords.review_keywords_vocab_query: ["reviewId", "keyword"],
    keywords.review_token_sets_query: ["reviewId"],
    keywords.review_embeddings_query: ["reviewId"],
    keywords.keyword_heavy_hitters_query: ["rank"],
    keywords.place_top_keywords_query: ["placeId", "rank"],
    keywords.keyword_place_index_query: ["keyword", "placeId"],
    topics.review_topics_seeded_query: ["reviewId", "labels"],
    topics.place_topic_share_query: ["placeId", "label"],
    feeds.trend_series_query: ["keyword", "geo", "day"],
    feeds.trend_report_query: ["country", "date"],
    feeds.trend_weekly_average_query: ["keyword", "geo", "week"],
    feeds.news_articles_flat_query: ["poll_id", "pos"],
    feeds.news_merge_query: ["rank"],
    feeds.news_daily_counts_query: ["day", "source"],
    feeds.news_latest_per_source_query: ["source", "pos"],
    feeds.news_duplicate_audit_query: ["source", "title", "description"],
    feeds.news_story_lifetime_query: ["source", "title", "description"],
    feeds.video_items_flat_query: ["request_id", "pos"],
    feeds.video_report_query: ["videoId"],
    feeds.video_channel_summary_query: ["channel_id"],
}


@pytest.mark.parametrize("query", list(KEYS), ids=lambda q: q.__name__)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keys_are_unique(spark, data_root, query, scale):
    key = KEYS[query]
    rows = query(spark, f"{data_root}/{scale}").select(*key).collect()
    counts = Counter(tuple(r) for r in rows)
    assert all(n == 1 for n in counts.values())


@pytest.mark.parametrize("query", [reviews.place_matched_query, keywords.review_keywords_vocab_query,
                                   feeds.news_merge_query, review_stats.matched_place_ranking_query,
                                   topics.review_topics_seeded_query, feeds.video_report_query],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, small_dir, query):
    def rows(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return Counter(tuple(r) for r in query(spark, small_dir).drop("src").collect())
    try:
        assert rows(3) == rows(13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
