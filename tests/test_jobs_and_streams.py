"""Table store, multi-table jobs and the streaming folds.

Crawl lines and news polls below are made up for the tests.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from hawkerlens.plans import feeds as FD
from hawkerlens.plans import reviews as R
from hawkerlens.sources import crawl, store
from hawkerlens.streaming import crawl as crawl_stream
from hawkerlens.streaming import news as news_stream
from tests.conftest import lines_df
from tests.test_crawl_and_reviews import crawl_lines
from tests.test_feeds import news


@pytest.fixture
def scratch(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


def test_store_versions_swap_on_complete(spark, scratch):
    root = f"{scratch}/t"
    assert store.read_table(spark, root, "x int").count() == 0
    store.replace_table(spark.range(3).select(F.col("id").cast("int").alias("x")), root)
    store.replace_table(spark.range(5).select(F.col("id").cast("int").alias("x")), root)
    assert store.read_table(spark, root).count() == 5
    assert len(store.committed_versions(spark, root)) == 2


def test_report_round_trip_reads_blank_as_empty(spark, scratch):
    df = spark.createDataFrame([("a", None, "multi\nline"), ("b", "", "x")], "k string, d string, c string")
    store.write_report(df.orderBy("k"), f"{scratch}/r")
    back = store.read_report(spark, f"{scratch}/r", "k string, d string, c string").orderBy("k").collect()
    assert [tuple(r) for r in back] == [("a", "", "multi\nline"), ("b", "", "x")]


def _land_lines(spark, df, folder):
    df.repartition(1).write.mode("append").parquet(folder)


def test_crawl_stream_survives_restart_and_late_files(spark, scratch):
    lines = crawl_lines(spark)
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    # b.jsonl is the newest file; it lands first, the older ones later.
    _land_lines(spark, lines.filter(F.col("file_name") == "b.jsonl"), landing)
    crawl_stream.start_ingest(crawl_stream.read_line_stream(spark, landing, 1), f"{scratch}/raw",
                              f"{scratch}/rej", cp).awaitTermination()
    for name in ("c.jsonl", "a.jsonl"):
        _land_lines(spark, lines.filter(F.col("file_name") == name), landing)
    crawl_stream.start_ingest(crawl_stream.read_line_stream(spark, landing, 1), f"{scratch}/raw",
                              f"{scratch}/rej", cp).awaitTermination()
    # A restart with nothing new changes nothing.
    crawl_stream.start_ingest(crawl_stream.read_line_stream(spark, landing, 1), f"{scratch}/raw",
                              f"{scratch}/rej", cp).awaitTermination()
    got = crawl_stream.read_raw(spark, f"{scratch}/raw").drop("src")
    expected = crawl.ingest(lines).drop("src")
    assert got.count() == expected.count() == 7 and got.exceptAll(expected).count() == 0
    assert [r.file_name for r in crawl_stream.read_rejected(spark, f"{scratch}/rej").collect()] == ["c.jsonl"]


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_review_table_stream(spark, scratch, compact_every):
    lines = crawl_lines(spark)
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    # The newest file first, then older ones; each start is a restart from the checkpoint.
    for name in ("b.jsonl", "a.jsonl", "c.jsonl"):
        _land_lines(spark, lines.filter(F.col("file_name") == name), landing)
        crawl_stream.start_review_table(crawl_stream.read_line_stream(spark, landing, 1), f"{scratch}/rv",
                                        cp, compact_every=compact_every).awaitTermination()
    got = crawl_stream.read_review_table(spark, f"{scratch}/rv")
    expected = R.ReviewTables(lines).reviews
    assert got.count() == expected.count() == 7
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_review_change_log_replay_changes_nothing(spark, scratch):
    lines = crawl_lines(spark)
    root = f"{scratch}/rv"
    ranked = crawl_stream._ranked_batch(lines.filter(F.col("file_name") == "a.jsonl"))
    log = crawl_stream.review_log(root)
    for batch_id in (0, 0):
        log.append(ranked, batch_id)
    log.write_snapshot(log.read(spark), 0)
    again = crawl_stream._ranked_batch(lines.filter(F.col("file_name") == "b.jsonl"))
    log.append(again, 1)
    got = crawl_stream.read_review_table(spark, root)
    expected = R.ReviewTables(lines.filter(F.col("file_name") != "c.jsonl")).reviews
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("compact_every", [0, 2])
def test_news_fold_is_order_independent(spark, scratch, compact_every):
    history, polls = news(spark)
    landing, cp, state = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/state"
    news_stream.seed_history(history, state)
    # Newer poll first, the older one arrives late; an error poll and a replay change nothing.
    for pid in (2, 1, 3, 1):
        polls.filter(F.col("poll_id") == pid).repartition(1).write.mode("append").parquet(landing)
        news_stream.start_news_fold(news_stream.read_poll_stream(spark, landing, 1), state, cp,
                                    compact_every=compact_every).awaitTermination()
    got = news_stream.read_history(spark, state).orderBy("rank").collect()
    assert [r.url for r in got] == ["n6", "n4", "n3", "n7"]


def _name_in(folder, row):
    """A row's file name below ``folder``; rows carry the full path."""
    assert row.file_name.startswith(f"file:{folder}/")
    return row.file_name.removeprefix(f"file:{folder}/")


def test_jsonl_landing_stream(spark, scratch, tmp_path):
    # Crawler files as they land: one accepted, one cut off mid-record (made up for the test).
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "crawl_a.jsonl").write_text('{"placeId": "p1", "reviews": [{"reviewId": "r1"}]}\n'
                                           '[{"placeId": "p2"}, {"placeId": "p3"}]\n')
    (landing / "crawl_b.jsonl").write_text('{"placeId": "p9"}\n{"placeId": ')
    query = crawl_stream.start_ingest(crawl_stream.read_jsonl_stream(spark, str(landing), 1),
                                      f"{scratch}/raw", f"{scratch}/rej", f"{scratch}/cp")
    query.awaitTermination()
    got = sorted((_name_in(landing, r), r.line_no, r.elem_pos, r.place_id, r.review_count)
                 for r in crawl_stream.read_raw(spark, f"{scratch}/raw").collect())
    assert got == [("crawl_a.jsonl", 1, 0, "p1", 1), ("crawl_a.jsonl", 2, 0, "p2", None),
                   ("crawl_a.jsonl", 2, 1, "p3", None)]
    rejected = crawl_stream.read_rejected(spark, f"{scratch}/rej").collect()
    assert [(_name_in(landing, r), r.lines, r.first_bad_line) for r in rejected] == [("crawl_b.jsonl", 2, 2)]


def test_whole_file_stream(spark, scratch, tmp_path):
    # Crawler files as they land (made up for the test).
    landing = tmp_path / "files"
    landing.mkdir()
    (landing / "crawl_a.jsonl").write_text('{"placeId": "p1"}\n[{"placeId": "p2"}, {"placeId": "p3"}]\n')
    (landing / "crawl_b.jsonl").write_text('{"placeId": "p9"}\n{"placeId": ')
    crawl_stream.start_file_ingest(crawl_stream.read_file_stream(spark, str(landing), 1), f"{scratch}/raw",
                                   f"{scratch}/rej", f"{scratch}/cp").awaitTermination()
    got = sorted((_name_in(landing, r), r.line_no, r.elem_pos, r.place_id) for r in crawl_stream.read_raw(spark, f"{scratch}/raw").collect())
    assert got == [("crawl_a.jsonl", 1, 0, "p1"), ("crawl_a.jsonl", 2, 0, "p2"), ("crawl_a.jsonl", 2, 1, "p3")]
    assert [_name_in(landing, r) for r in crawl_stream.read_rejected(spark, f"{scratch}/rej").collect()] == ["crawl_b.jsonl"]
