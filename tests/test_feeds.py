"""Trend, news and video reports on small made-up feeds."""

import datetime as dt

from hawkerlens.plans import feeds as FD

ARTICLE = "struct<source: struct<id: string, name: string>, author: string, title: string, description: string, url: string, urlToImage: string, publishedAt: string, content: string>"
NEWS_SCHEMA = f"poll_id bigint, fetched_at timestamp, query string, status string, total_results int, articles array<{ARTICLE}>"
HISTORY_SCHEMA = ("source string, author string, title string, description string, url string, urlToImage string, "
                  "publishedAt string, content string, row_file string, row_pos bigint")


def _article(source, title, description, published, url):
    return ((None, source), "a", title, description, url, None, published, "c")


def news(spark):
    history = spark.createDataFrame([
        ("Daily", "a", "Ban starts", "Day one", "n1", "", "2022-06-02T08:00:00Z", "c", "h", 1),
        ("Daily", "a", "Prices up", "", "n2", "", "2022-06-01T09:00:00Z", "c", "h", 2),
        ("Wire", "a", "Ban starts", "Day one", "n3", "", "2022-06-01T07:00:00Z", "c", "h", 3)], HISTORY_SCHEMA)
    polls = spark.createDataFrame([
        (1, dt.datetime(2022, 6, 2, 10), "q", "ok", 3, [
            _article("Daily", "Ban starts", "Day one", "2022-06-01T08:00:00Z", "n4"),
            _article("Daily", "Ban starts", "Day one", "2022-06-02T10:00:00Z", "n5"),
            _article("Daily", "Prices up", None, "2022-06-01T09:00:00Z", "n6")]),
        (2, dt.datetime(2022, 6, 2, 12), "q", "ok", 1, [_article("Wire", "Old story", "Late", "2021-01-01T00:00:00Z", "n7")]),
        (3, dt.datetime(2022, 6, 2, 13), "q", "error", None, None),
        (4, dt.datetime(2022, 6, 2, 14), "q", "ok", 0, [])], NEWS_SCHEMA)
    return history, polls


def test_news_merge_order_and_winners(spark):
    history, polls = news(spark)
    merged = FD.ranked_news(FD.merge_news(history, FD.flatten_news(polls))).orderBy("rank").collect()
    assert [r.url for r in merged] == ["n6", "n4", "n3", "n7"]
    assert [r.rank for r in merged] == [1, 2, 3, 4]
    assert merged[0].description is None


def test_news_merge_is_idempotent_and_empty_polls_change_nothing(spark):
    history, polls = news(spark)
    articles = FD.flatten_news(polls)
    once = FD.merge_news(history, articles)
    twice = FD.merge_news(history, articles.unionByName(articles))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    empty = FD.flatten_news(polls.filter("status = 'error'"))
    only_history = FD.merge_news(history, empty)
    assert sorted(r.url for r in only_history.collect()) == ["n1", "n2", "n3"]


def test_news_search_whole_words(spark):
    polls = spark.createDataFrame([(1, dt.datetime(2022, 6, 2), "q", "ok", 3, [
        _article("S", "Malaysia chicken export ban", None, "2022-06-01T00:00:00Z", "u1"),
        _article("S", "Malaysian chicken exports", "", "2022-06-01T00:00:00Z", "u2"),
        _article("S", "Malaysia  chicken", "export resumes", "2022-06-01T00:00:00Z", "u3")])], NEWS_SCHEMA)
    got = [r.url for r in FD.search_news(FD.flatten_news(polls)).collect()]
    assert sorted(got) == ["u1", "u3"]


def test_duplicate_audit(spark):
    polls = spark.createDataFrame([
        (1, dt.datetime(2022, 6, 2), "q", "ok", 2, [_article("S", "T", None, "x", "u1"), _article("S", "T", "", "x", "u1")]),
        (2, dt.datetime(2022, 6, 3), "q", "ok", 1, [_article("S", "T", "", "x", "u2")]),
        (3, dt.datetime(2022, 6, 3), "q", "ok", 1, [_article("S", "Solo", "d", "x", "u3")])], NEWS_SCHEMA)
    got = {(r.source, r.title, r.description): r for r in FD.news_duplicate_audit(FD.flatten_news(polls)).collect()}
    assert set(got) == {("S", "T", "")}
    r = got[("S", "T", "")]
    assert (r.copies, r.polls, r.null_and_empty, r.within_poll_repeat, r.urls, r.several_urls) == (3, 2, True, True, 2, True)


def _video(vid, channel, published, title, kind="vsearch#video"):
    return ("k", "e", (kind, vid, None, None), (published, channel, title, None, None, channel, "none", published))


VIDEO_SCHEMA = ("request_id bigint, channel_id string, fetched_at timestamp, response struct<kind: string, etag: string, "
                "items: array<struct<kind: string, etag: string, id: struct<kind: string, videoId: string, channelId: string, "
                "playlistId: string>, snippet: struct<publishedAt: string, channelId: string, title: string, "
                "description: string, thumbnails: string, channelTitle: string, liveBroadcastContent: string, "
                "publishTime: string>>>>")


def test_video_report(spark):
    items = [_video("v1", "c1", "2022-06-01T01:00:00Z", "Chicken ban"),
             _video("v2", "c1", "2022-06-02T01:00:00Z", "Price of CHICKEN"),
             _video("v3", "c1", "2022-06-02T02:00:00Z", "Chicken export"),
             _video("v4", "c1", "2022-06-02T03:00:00Z", "Chicken and banana"),
             _video("v5", "c2", "2022-06-01T00:00:00Z", "Chicken ban"),
             _video("v6", "c2", "2022-05-31T23:59:59Z", "Chicken ban"),
             _video("v7", "c3", "2022-06-02T01:00:00Z", "Chicken ban"),
             _video(None, "c1", "2022-06-02T05:00:00Z", "Chicken ban", kind="vsearch#playlist")]
    landed = spark.createDataFrame([(1, "c1", dt.datetime(2022, 6, 3), ("r", "e", items)),
                                    (2, "c2", dt.datetime(2022, 6, 3), ("r", "e", []))], VIDEO_SCHEMA)
    channels = spark.createDataFrame([("c1", "One", "SG", dt.date(2022, 1, 1), True), ("c2", "Two", "MY", dt.date(2022, 1, 1), True),
                                      ("c3", "Three", "SG", dt.date(2022, 1, 1), False)],
                                     "channel_id string, channel_title string, country string, listed_from date, active boolean")
    flat = FD.flatten_videos(landed)
    assert flat.count() == 8
    report = FD.video_report(flat, channels, limit=2)
    assert sorted(r.videoId for r in report.collect()) == ["v2", "v3", "v5"]
    assert "thumbnails" not in report.columns
    summary = {r.channel_id: (r.videos, r.latest_published) for r in FD.video_channel_summary(flat, channels).collect()}
    assert summary == {"c1": (3, "2022-06-02T02:00:00Z"), "c2": (1, "2022-06-01T00:00:00Z")}


def test_trend_report_cutoff_and_latest_fetch(spark):
    rows = [(1, dt.datetime(2022, 6, 2), "chicken rice", "SG", dt.date(2022, 5, 31), 40, False),
            (1, dt.datetime(2022, 6, 2), "chicken rice", "SG", dt.date(2022, 6, 1), 100, False),
            (2, dt.datetime(2022, 6, 2, 16), "chicken rice", "MY", dt.date(2022, 6, 3), 55, True),
            (2, dt.datetime(2022, 6, 2, 16), "chicken rice", "MY", dt.date(2022, 6, 4), 60, True),
            (2, dt.datetime(2022, 6, 2, 16), "chicken rice", "MY", dt.date(2022, 6, 4), 60, True),
            (3, dt.datetime(2022, 6, 2), "chicken rice", "ID", dt.date(2022, 6, 1), 10, False),
            (4, dt.datetime(2022, 6, 2), "noodles", "SG", dt.date(2022, 6, 1), 70, False),
            (5, dt.datetime(2022, 6, 3), "chicken rice", "SG", dt.date(2022, 6, 1), 1, False)]
    points = spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, keyword string, geo string, day date, interest int, is_partial boolean")
    got = sorted((r.country, r.date, r.interest) for r in FD.trend_report(points, dt.datetime(2022, 6, 2, 17)).collect())
    assert got == [("MY", dt.date(2022, 6, 3), 55), ("SG", dt.date(2022, 6, 1), 100)]
    series = FD.trend_series(points).collect()
    assert len(series) == 5
    weekly = {(r.geo, r.week): (r.days, r.avg_interest) for r in FD.trend_weekly_average(FD.trend_series(points)).collect()}
    assert weekly[("MY", dt.date(2022, 5, 30))] == (0, None)


def test_stamp(spark):
    got = spark.range(1).select(FD.refresh_stamp(dt.datetime(2022, 6, 2, 17, tzinfo=dt.timezone.utc)).alias("s")).first().s
    assert got == "2022-06-03 01:00:00"
