"""Stored review tables after a merge against tables built from all files at once."""

import json

import pytest

from hawkerlens.plans import review_updates
from hawkerlens.sources import crawl, store
from tests.conftest import lines_df


def stored(spark, root):
    """Rows of every stored table as text, in a fixed order."""
    tables = {}
    for name in review_updates.TABLES:
        df = store.read_table(spark, f"{root}/{name}")
        columns = [f"to_json({c}) AS {c}" if c == "src" else c for c in df.columns]
        tables[name] = sorted(map(str, df.selectExpr(*columns).collect()))
    return tables


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return [spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("vocab", "topic_seeds")]


def place(place_id, title, *reviews):
    return json.dumps({"placeId": place_id, "title": title, "reviews": [
        {"reviewId": r, "reviewerId": "p", "text": text, "reviewerNumberOfReviews": n} for r, text, n in reviews]})


def test_report_by_hand(spark, models, tmp_path):
    old = lines_df(spark, [("b", 1, place("1", "Cafe", ("r1", "good tea", 3))), ("b", 2, place("2", "Bar", ("r2", "cheap", 3)))])
    new = lines_df(spark, [("c", 1, place("1", "Cafe", ("r1", "best chicken rice", 4), ("r3", "ok", 1))), ("a", 1, place("3", "Den")), ("x", 1, "{")])
    root = str(tmp_path / "tables")
    update = lambda lines: {tuple(r) for r in review_updates.update_review_tables(spark, lines, *models, root).collect()}
    assert update(old) == {("1", 1, None, False), ("2", 1, None, False)}
    assert update(new) == {("1", 1, False, True), ("3", 0, None, False)}
    assert [r.file_name for r in store.read_table(spark, f"{root}/rejected_files").collect()] == ["x"]


def test_merge_equals_rebuild_and_repeats_change_nothing(spark, small_dir, models, tmp_path):
    lines = crawl.read_crawl_lines(spark, f"{small_dir}/crawl_lines.parquet")
    documents = crawl.read_crawl_documents(spark, f"{small_dir}/crawl_documents.parquet")
    merged, whole = str(tmp_path / "merged"), str(tmp_path / "whole")
    for batch in (lines, documents):
        review_updates.update_review_tables(spark, batch, *models, merged)
    review_updates.update_review_tables(spark, lines.unionByName(documents), *models, whole)
    expected = stored(spark, whole)
    assert stored(spark, merged) == expected
    review_updates.update_review_tables(spark, documents, *models, merged)
    assert stored(spark, merged) == expected
