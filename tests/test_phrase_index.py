"""The phrase index by hand, and its lookups against searching the texts."""

from hawkerlens.plans import feeds
from hawkerlens.plans.phrase_index import find_phrase, text_phrase_index_query, word_positions


def test_positions_by_hand(spark):
    texts = spark.createDataFrame([("a", "¡Rice  rice, - (RICE)\nnow_then!"), ("b", None), ("c", " ?! "), ("d", "")], "doc string, text string")
    found = {(r.word, r.doc): r.positions for r in word_positions(texts.selectExpr("'t' AS kind", "*")).collect()}
    assert found == {("rice", "a"): [1, 2, 4], ("now", "a"): [6], ("then", "a"): [8]}


def test_lookups_equal_searching_the_texts(spark, small_dir):
    index = text_phrase_index_query(spark, small_dir)
    assert "PushedFilters: [In(word" in find_phrase(index, "chicken rice")._jdf.queryExecution().toString()
    articles = feeds.news_articles_flat_query(spark, small_dir)
    for phrase in ("malaysia chicken", "export", "Chicken  Export ban", "ban ban"):
        expected = {f"{r.poll_id}/{r.pos}" for r in feeds.search_news(articles, ((phrase,),)).select("poll_id", "pos").collect()}
        assert {r.doc for r in find_phrase(index, phrase).filter("kind = 'news'").collect()} == expected, phrase


def test_the_index_is_shuffled_once(spark):
    texts = spark.createDataFrame([("news", "1", "one two")], "kind string, doc string, text string")
    plan = word_positions(texts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(word" in plan
