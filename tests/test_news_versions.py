"""Story versions by hand, and read back at every poll against merging the polls until then."""

import datetime as dt

from hawkerlens.plans import feeds
from hawkerlens.plans.news_versions import news_history_versions_query, report_as_of, story_versions
from hawkerlens.sources.landing import read_landed

POLLED = "poll_id bigint, fetched_at timestamp, pos int, source string, author string, title string, description string, url string, urlToImage string, publishedAt string, content string"
STORED = "source string, author string, title string, description string, url string, urlToImage string, publishedAt string, content string, row_file string, row_pos bigint"


def _hour(n):
    return dt.datetime(2022, 6, 1, n)


def _poll(poll_id, hour, pos, description, url):
    return (poll_id, _hour(hour), pos, "Wire", None, "Ban", description, url, None, "2022-06-01", "c")


def test_versions_by_hand(spark):
    history = spark.createDataFrame([("Wire", None, "Ban", "", "u1", None, "2022-06-01", "c", "f", 0),
                                     ("Wire", None, "Other", "", "u9", None, None, "c", "f", 1)], STORED)
    articles = spark.createDataFrame([
        _poll(1, 1, 0, "", "u1"),                            # same values as the stored copy: no new version
        _poll(2, 2, 0, None, "u1"), _poll(2, 2, 1, "", "u5"),  # NULL is another value; the first position counts
        _poll(3, 3, 0, None, "u1"),
        _poll(4, 4, 0, "", "u1"), _poll(5, 4, 3, "", "u2"),    # fetched together: the later poll counts
        _poll(6, 5, 0, "", "u1")], POLLED)
    rows = story_versions(history, articles).orderBy("title", "version").collect()
    assert [(r.title, r.version, r.description, r.url, r.valid_from, r.valid_to) for r in rows] == [
        ("Ban", 1, "", "u1", None, _hour(2)), ("Ban", 2, None, "u1", _hour(2), _hour(4)),
        ("Ban", 3, "", "u2", _hour(4), _hour(5)), ("Ban", 4, "", "u1", _hour(5), None), ("Other", 1, "", "u9", None, None)]
    assert story_versions(history.limit(0), articles.limit(0)).count() == 0


def test_the_report_of_any_moment_equals_the_merge_of_the_polls_until_then(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        versions = news_history_versions_query(spark, data_dir)
        history = feeds.history_positions(read_landed(spark, data_dir, "news_history"))
        articles = feeds.flatten_news(read_landed(spark, data_dir, "news_landed"))
        moments = [r.fetched_at for r in articles.select("fetched_at").distinct().orderBy("fetched_at").collect()]
        for moment in (moments[0] - dt.timedelta(seconds=1), moments[len(moments) // 2], moments[-1]):
            merged = feeds.ranked_news(feeds.merge_news(history, articles.filter(articles.fetched_at <= moment)))
            assert sorted(map(repr, report_as_of(versions, moment).collect())) == sorted(map(repr, merged.collect()))
