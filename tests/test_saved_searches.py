"""Saved searches matched together against the same searches run one by one."""

import datetime as dt

from hawkerlens.plans import feeds
from hawkerlens.plans.saved_searches import search_hits

FIRST, LATER = dt.datetime(2022, 6, 1), dt.datetime(2022, 6, 2)


def test_searches_by_hand(spark):
    articles = spark.createDataFrame([
        (LATER, "Post", "Malaysia  CHICKEN ban", "No export"), (FIRST, "Post", "Malaysia  CHICKEN ban", "No export"),
        (FIRST, "Post", "Malaysia, chicken ban", "export"), (FIRST, None, "malaysia chicken", None), (FIRST, "Post", None, None),
        (LATER, "Post", "Exports of Malaysia chicken_rice: export!", "")],
        "fetched_at timestamp, source string, title string, description string")
    searches = spark.createDataFrame([("malaysia chicken", "export"), ("malaysia chicken", "export"), ("malaysia chicken", "chicken"),
                                      ("malaysia chicken", "absent"), (None, "export"), ("", "export")], "phrase string, word string")
    found = {tuple(r) for r in search_hits(articles, searches).collect()}
    both, again = '"malaysia chicken" AND export', '"malaysia chicken" AND chicken'
    first, last = ("Post", "Malaysia  CHICKEN ban", "No export", FIRST), ("Post", "Exports of Malaysia chicken_rice: export!", "", LATER)
    assert found == {(both, *first), (both, *last), (again, *first), (again, *last), (again, "", "malaysia chicken", "", FIRST)}
    assert search_hits(articles, searches.limit(0)).collect() == search_hits(articles.limit(0), searches).collect() == []


def test_equals_one_by_one(spark, small_dir):
    articles = feeds.news_articles_flat_query(spark, small_dir)
    words = ["malaysia chicken", "chicken export", "export ban", "of the"], ["export", "chicken", "prices", "ban"]
    pairs = [(phrase, word) for phrase in words[0] for word in words[1]]
    found = {tuple(r) for r in search_hits(articles, spark.createDataFrame(pairs, "phrase string, word string"))
             .select("search", "source", "title", "description").collect()}
    expected = set()
    for phrase, word in pairs:
        for r in feeds.search_news(articles, ((phrase,), (word,))).select("source", "title", "description").distinct().collect():
            expected.add((f'"{phrase}" AND {word}', *(value or "" for value in r)))
    assert expected and found == expected
