"""Jobs that write their tables, and rules that hold for unusual input."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from hawkerlens.functions.json_values import as_double
from hawkerlens.functions.times import parse_iso_millis_z
from hawkerlens.operators.relational import global_rank
from hawkerlens.plans import crawl_quality, feeds, keywords, reviews, topics
from hawkerlens.sources import crawl, store


def test_ranks_of_a_large_table_are_gapless(spark, tmp_path):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("payload "), 9).alias("text"))
    global_rank(rows, [F.col("k").desc()], partitions=16).write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    got = ranked.agg(F.count_distinct("rank").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high")).first()
    assert tuple(got) == (60_000, 1, 60_000)
    assert [r["rank"] for r in ranked.orderBy(F.desc("k")).limit(200).collect()] == list(range(1, 201))


@pytest.mark.parametrize("query", [
    reviews.crawl_ingest_query, reviews.crawl_documents_ingest_query, reviews.place_table_query, reviews.reviewer_table_query,
    reviews.review_table_query, feeds.trend_report_query, feeds.news_merge_query, feeds.video_report_query])
def test_second_run_replaces_the_first(spark, small_dir, query):
    first = query(spark, small_dir)
    count = first.count()
    assert query(spark, small_dir).count() == count == first.count()
    assert first.inputFiles()


def test_json_documents(spark):
    documents = lines_df(spark, [
        ("a.json", 1, '[\n  {"placeId": "p1", "reviews": [\n 1, 2]},\n  {"placeId": 7}\n]\n'), ("b.json", 1, "[]"),
        ("c.json", 1, '{"placeId": "p2", "placeId": "p3"}'), ("d.json", 1, '[{"placeId": "p4"}'), ("e.json", 1, "{} {}")])
    found = {(r.file_name, r.elem_pos, r.place_id, r.review_count) for r in crawl.ingest(documents).collect()}
    assert found == {("a.json", 0, "p1", 2), ("a.json", 1, None, None), ("c.json", 0, "p3", None)}
    assert {r.file_name for r in crawl.rejected_files(documents).collect()} == {"d.json", "e.json"}


def test_files_of_the_same_name_are_judged_apart(spark, tmp_path):
    for folder, text in (("a", '{"placeId": '), ("b", '{"placeId": "p1"}'), ("c", '{"placeId": "p2"}')):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "000001.json").write_text(text)
    files = crawl.read_crawl_files(spark, str(tmp_path / "*/*.json"))
    for records in (crawl.ingest_files(files), crawl.ingest(crawl.lines_of_files(files))):
        assert sorted(r.place_id for r in records.collect()) == ["p1", "p2"]


def test_values_that_only_look_right(spark):
    row = spark.range(1).select(
        parse_iso_millis_z(F.lit("2022-06-01T20:30:00.123Z\n")).alias("time"),
        as_double(F.parse_json(F.lit('{"lat": true}')), "$.lat").alias("lat")).first()
    assert tuple(row) == (None, None)


def test_reports_keep_outer_white_space(spark, tmp_path):
    root = str(tmp_path / "report")
    store.write_report(spark.createDataFrame([(" a title ",)], "title string"), root)
    assert store.read_report(spark, root, "title string").first().title == " a title "


def test_review_without_an_id_has_topics_and_keywords(spark, small_dir):
    seeds = spark.read.parquet(f"{small_dir}/topic_seeds.parquet")
    vocab = spark.read.parquet(f"{small_dir}/vocab.parquet")
    words = [r.seed_word for r in seeds.join(vocab.filter("not is_stop"), F.col("seed_word") == F.col("term")).filter("label_order = 1").collect()]
    texts = spark.createDataFrame([(None, " ".join(words)), ("r1", "xqz")], "reviewId string, processed string")
    scored = topics.seeded_topics(texts, keywords.vocab_stop_terms(vocab), seeds).filter("reviewId is null and rank = 1").collect()
    assert len(scored) == 1 and scored[0].scores > 0.5
    found = keywords.vocab_keywords(texts, vocab).collect()
    assert {r.keyword is None for r in found if r.reviewId is None} == {False}
    assert [r.keyword for r in found if r.reviewId == "r1"] == [None]


def test_conflicts_from_records(spark):
    lines = lines_df(spark, [("f", 1, '{"placeId": "p", "title": "A", "city": null}'), ("f", 2, '{"placeId": "p", "title": "A ", "city": null}')])
    found = [(r.placeId, r.column_name, r.distinct_values, r.records) for r in crawl_quality.place_conflicts(crawl.raw_records(lines)).collect()]
    assert found == [("p", "title", 2, 2)]
