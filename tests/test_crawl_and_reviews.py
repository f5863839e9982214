"""Crawl ingest and the review tables on small crawls built here.

All place and review records below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hawkerlens.plans import reviews as R
from hawkerlens.sources import crawl
from tests.conftest import lines_df

A_LINES = [
    '{"placeId": "p1", "title": "Rice & CHICKEN House", "postalCode": "018956", "phone": "+65 6000 0001", '
    '"location": {"lat": 1.28, "lng": 103.85}, "reviewsCount": 2, "reviews": ['
    '{"reviewId": "r1", "text": "Good", "reviewerId": "u1", "isLocalGuide": false, "reviewerNumberOfReviews": 3}, '
    '{"reviewId": "r2", "text": null, "reviewerId": "u2", "isLocalGuide": true, "reviewerNumberOfReviews": 10}]}',
    '[{"placeId": "p2", "title": "Corner Stall", "reviews": ['
    '{"reviewId": "r3", "text": "(Translated by Vendor) Tasty\\n\\n(Original)\\nChicken Rice sedap", '
    '"reviewerId": "u1", "isLocalGuide": false, "reviewerNumberOfReviews": 7}, '
    '{"reviewId": "r4", "text": "None", "reviewerId": "u2", "isLocalGuide": false, "reviewerNumberOfReviews": null}]}, '
    '{"placeId": "p3", "title": "Chicken at a fair price", "reviews": []}]',
    '{"placeId": "p4", "title": "Noodle Bar"}',
    '{"placeId": "p5", "title": null, "reviews": ['
    '{"reviewId": "r5", "text": "rice and chicken", "reviewerId": "u3", "isLocalGuide": true, "reviewerNumberOfReviews": 1}, '
    '{"reviewId": "r6", "text": "", "reviewerId": "u3", "isLocalGuide": false, "reviewerNumberOfReviews": 1}, '
    '{"reviewId": "r7", "text": "(Translated by Vendor) Slow service", "reviewerId": "u3", "isLocalGuide": false, '
    '"reviewerNumberOfReviews": 1}]}',
    '{"placeId": null, "title": "Chicken Rice"}',
]
B_LINES = ['{"placeId": "p1", "title": "Renamed", "reviews": [{"reviewId": "r1", '
           '"publishedAtDate": "2022-06-01T20:30:00.123Z", "stars": 4.5, "text": "Big portion", "likesCount": 1, '
           '"reviewerId": "u1", "isLocalGuide": true, "reviewerNumberOfReviews": 9}]}']
C_LINES = ['{"placeId": "p9", "title": "Chicken Rice"}', '{"placeId": "p9"']


def crawl_lines(spark):
    rows = ([("a.jsonl", i + 1, b) for i, b in enumerate(A_LINES)]
            + [("b.jsonl", i + 1, b) for i, b in enumerate(B_LINES)]
            + [("c.jsonl", i + 1, b) for i, b in enumerate(C_LINES)])
    return lines_df(spark, rows)


def test_strict_lines_and_whole_file_rejection(spark):
    rows = [("f1", 1, '{"a": 1}'), ("f1", 2, '{"a": 1} trailing'), ("f2", 1, ' [1, {"placeId": "x"}] '),
            ("f2", 2, "null"), ("f3", 1, '{"a": 1}, {"b": 2}'), ("f4", 1, "{'a': 1}"), ("f5", 1, "   "),
            ("f6", 1, None), ("f7", 1, "[]"), ("f8", 1, '"text"')]
    lines = lines_df(spark, rows)
    rejected = {r.file_name: (r.lines, r.bad_lines, r.first_bad_line)
                for r in crawl.rejected_files(lines).collect()}
    assert rejected == {"f1": (2, 1, 2), "f3": (1, 1, 1), "f4": (1, 1, 1), "f5": (1, 1, 1), "f6": (1, 1, 1)}
    got = sorted((r.file_name, r.line_no, r.elem_pos, r.place_id, r.review_count)
                 for r in crawl.ingest(lines).collect())
    assert got == [("f2", 1, 0, None, None), ("f2", 1, 1, "x", None), ("f2", 2, 0, None, None),
                   ("f8", 1, 0, None, None)]


def test_file_stats(spark):
    stats = {r.file_name: (r.lines, r.accepted, r.records, r.review_occurrences)
             for r in crawl.file_stats(crawl_lines(spark)).collect()}
    assert stats == {"a.jsonl": (5, True, 6, 7), "b.jsonl": (1, True, 1, 1), "c.jsonl": (2, False, 0, 0)}


def test_jsonl_files_split_into_lines(spark, tmp_path):
    (tmp_path / "one.jsonl").write_text('{"placeId": "p1"}\n[{"placeId": "p2"}, {"placeId": "p3"}]\n')
    lines = crawl.read_jsonl_files(spark, str(tmp_path / "*.jsonl"))
    got = sorted((r.line_no, r.elem_pos, r.place_id) for r in crawl.ingest(lines).collect())
    assert got == [(1, 0, "p1"), (2, 0, "p2"), (2, 1, "p3")]


def test_review_tables(spark):
    t = R.ReviewTables(crawl_lines(spark))
    places = {r.placeId: r for r in t.places.collect()}
    assert set(places) == {"p1", "p2", "p3", "p4", "p5", None}
    # b.jsonl landed last, so its copy of p1 wins the arbitrary pick.
    assert places["p1"].title == "Renamed" and places["p1"].postalCode is None
    occ = t.occurrences.collect()
    assert len(occ) == 8
    reviewers = {r.reviewerId: (r.isLocalGuide, r.reviewerNumberOfReviews) for r in t.reviewers.collect()}
    # u3's occurrences tie on the count, so either of its flags may be kept.
    assert reviewers["u1"] == (True, 9) and reviewers["u2"] == (False, None) and reviewers["u3"][1] == 1
    reviews = {r.reviewId: r for r in t.reviews.collect()}
    assert len(reviews) == 7
    assert reviews["r1"].publishedDate == dt.datetime(2022, 6, 1, 20, 30, 0, 123000)
    assert reviews["r1"].stars == 5 and reviews["r1"].text == "Big portion"


def test_nulls_last_option_is_not_default(spark):
    t = R.ReviewTables(crawl_lines(spark))
    # NULL review counts rank above every number.
    assert {r.reviewerId: r.reviewerNumberOfReviews for r in t.reviewers.collect()}["u2"] is None


def test_place_matched(spark):
    t = R.ReviewTables(crawl_lines(spark))
    matched = {r.placeId: r.matched for r in t.matched.collect()}
    assert matched == {"p1": False, "p2": True, "p3": True, "p4": False, "p5": False}
    again = {r.placeId: r.matched for r in R.flag_places(t.matched, t.reviews).collect()}
    assert again == matched
    assert R.flag_places(t.matched, t.reviews).columns.count("matched") == 1


def test_place_matched_first_copy(spark):
    rows = [("a.jsonl", i + 1, b) for i, b in enumerate(A_LINES)]
    t = R.ReviewTables(lines_df(spark, rows))
    places = {r.placeId: r for r in t.places.collect()}
    assert places["p1"].postalCode == 18956 and places["p1"].phone == "+6560000001"
    assert {r.placeId: r.matched for r in t.matched.collect()}["p1"] is True


def test_cleaned_reviews(spark):
    t = R.ReviewTables(crawl_lines(spark))
    got = {r.reviewId: r.processed for r in t.processed.collect()}
    assert got == {"r1": "Big portion", "r2": None, "r3": "Tasty", "r4": "None", "r5": "rice and chicken",
                   "r6": "", "r7": "Slow servic"}
    r1 = t.processed.filter(F.col("reviewId") == "r1").select(F.unix_micros("publishedDate").alias("u")).first()
    assert r1.u == int(dt.datetime(2022, 6, 1, 12, 30, 0, 123000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert sorted(r.reviewId for r in t.with_text.collect()) == ["r1", "r3", "r5", "r6", "r7"]


def test_convert_mode_reads_clock_as_utc(spark):
    t = R.ReviewTables(crawl_lines(spark))
    converted = R.clean_reviews(t.reviews, relabel=False)
    r1 = converted.filter(F.col("reviewId") == "r1").select(F.unix_micros("publishedDate").alias("u")).first()
    assert r1.u == int(dt.datetime(2022, 6, 1, 20, 30, 0, 123000, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_whole_file_ingest_equals_line_ingest(spark, tmp_path):
    # Crawler files as they land (made up for the test): one good, one cut off, one with trailing text.
    (tmp_path / "a.jsonl").write_text("\n".join(A_LINES) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(B_LINES))
    (tmp_path / "c.jsonl").write_text("\n".join(C_LINES) + "\n")
    (tmp_path / "d.jsonl").write_text('{"placeId": "p7"}\n{"placeId": "p8"} extra\n{"placeId": "p9"}\n')
    files = crawl.read_crawl_files(spark, str(tmp_path / "*.jsonl"))
    by_files = crawl.ingest_files(files).drop("src")
    by_lines = crawl.ingest(crawl.lines_of_files(files)).drop("src")
    assert by_files.count() == 7 and by_files.exceptAll(by_lines).count() == 0
    rejected = sorted((r.file_name.rsplit("/", 1)[1], r.lines, r.bad_lines, r.first_bad_line)
                      for r in crawl.rejected_of_files(files).collect())
    assert rejected == [("c.jsonl", 2, 1, 2), ("d.jsonl", 3, 1, 2)]
    plan = crawl.ingest_files(files)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_missing_counts_can_rank_last(spark):
    t = R.ReviewTables(crawl_lines(spark))
    got = {r.reviewerId: (r.isLocalGuide, r.reviewerNumberOfReviews)
           for r in R.reviewers(t.occurrences, nulls_first=False).collect()}
    assert got["u2"] == (True, 10) and got["u1"] == (True, 9)


def test_strict_typing_fails_on_bad_values(spark):
    # A made-up record whose postal code is not a number.
    lines = lines_df(spark, [("s.jsonl", 1, '{"placeId": "p1", "postalCode": "N/A", "reviewsCount": "12"}')])
    records = crawl.raw_records(lines)
    assert [r.postalCode for r in R.places(records).collect()] == [None]
    with pytest.raises(Exception):
        R.places(records, strict=True).collect()
    ok = lines_df(spark, [("s.jsonl", 1, '{"placeId": "p1", "postalCode": "018956", "reviewsCount": 4.5}')])
    assert [(r.postalCode, r.reviewsCount) for r in R.places(crawl.raw_records(ok), strict=True).collect()] == [(18956, 5)]


def test_type_violations_see_written_fractions(spark):
    from hawkerlens.plans import crawl_quality as Q
    # Made-up records: 5.0 and 1e3 are not JSON integers; "018956" and 7 are fine.
    rows = [("t.jsonl", 1, '{"placeId": "p1", "postalCode": "018956", "reviewsCount": 5.0, '
                            '"reviews": [{"stars": 7, "likesCount": 1e3, "isLocalGuide": "yes", '
                            '"publishedAtDate": "2022-06-01T20:30:00Z"}]}'),
            ("t.jsonl", 2, '[{"placeId": "p2", "reviewsCount": 3}, {"placeId": "p3", "reviewsCount": 2.5}]'),
            ("t.jsonl", 3, '[{"placeId": "p4", "reviewsCount": 4.5}, 7]')]
    got = sorted((r.line_no, r.elem_pos, r.review_pos if r.review_pos is not None else -1, r.field)
                 for r in Q.type_violations_of_lines(lines_df(spark, rows)).collect())
    assert got == [(1, 0, -1, "reviewsCount"), (1, 0, 0, "reviews[].isLocalGuide"),
                   (1, 0, 0, "reviews[].likesCount"), (1, 0, 0, "reviews[].publishedAtDate"),
                   (2, 1, -1, "reviewsCount"), (3, 0, -1, "reviewsCount")]


def test_removing_bad_files_leaves_the_records_in_place(spark):
    parsed = crawl.staged_lines(lines_df(spark, [("a", 1, "{}"), ("b", 1, "{")]))
    records = crawl.records_from_parsed(parsed)
    assert "hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    assert [r.file_name for r in records.select("file_name").collect()] == ["a"]
