"""The effect of the ban against numpy's least squares with one column per constant, on made-up ratings."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from hawkerlens.plans.ban_effect import _remains, ban_effect, treated_ratings
from hawkerlens.sources import crawl
from tests.conftest import lines_df

RATINGS = "country string, placeId string, month date, stars double, treated double"


def _direct(rows):
    places, months = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    constants = np.array([[r[1] == p for p in places] + [r[2] == m for m in months] for r in rows], dtype=float)
    treated, stars = np.array([r[4] for r in rows]), np.array([r[3] for r in rows])
    d = treated - constants @ np.linalg.lstsq(constants, treated, rcond=None)[0]
    whole = np.column_stack([constants, treated])
    fit = np.linalg.lstsq(whole, stars, rcond=None)[0]
    e = stars - whole @ fit
    sums = [sum(d[i] * e[i] for i, r in enumerate(rows) if r[1] == p) for p in places]
    return fit[-1], np.sqrt(np.square(sums).sum()) / (d @ d)


def _ratings(country, rng, effect):
    rows = []
    for _ in range(150):
        place, month = rng.randrange(9), rng.randrange(1, 13)
        treated = float(place < 4 and month >= 6)
        stars = 3 + place % 3 / 2 + month / 12 + effect * treated + rng.choice([-1, 0, 1])
        rows.append((country, f"p{place}", dt.date(2022, month, 1), stars, treated))
    return rows


def test_effect_and_error_equal_a_direct_solution(spark):
    rng = random.Random(4)
    countries = {"SG": _ratings("SG", rng, -1.5), None: _ratings(None, rng, 0)}
    untreated = [("MY", "p1", dt.date(2022, m, 1), float(m), 0.0) for m in (1, 2, 7)]
    explained = [("TH", p, dt.date(2022, m, 1), 4.0, float(m == 7)) for p in "ab" for m in (1, 7)]
    rows = [r for part in countries.values() for r in part] + untreated + explained
    found = {r.country: r for r in ban_effect(spark.createDataFrame(rows, RATINGS)).collect()}
    assert set(found) == {"SG", None, "MY", "TH"}
    for country, part in countries.items():
        assert (found[country].effect, found[country].std_error) == pytest.approx(_direct(part), abs=1e-8)
        assert (found[country].reviews, found[country].places) == (150, 9)
    assert tuple(found["MY"]) == ("MY", 3, 1, None, None)
    assert tuple(found["TH"]) == ("TH", 4, 2, None, None)


def test_no_ratings(spark):
    assert ban_effect(spark.createDataFrame([], RATINGS)).count() == 0


def test_reviews_of_matched_places_count_as_treated_from_the_first_day(spark):
    def review(name, date, stars=4, text=None):
        return {"reviewId": name, "publishedAtDate": date, "stars": stars, "text": text}

    late, early = "2022-06-01T00:00:00.000Z", "2022-05-31T23:59:59.000Z"
    places = [{"placeId": "1", "title": "Chicken & Rice", "countryCode": "SG", "reviews": [review("a", late), review("b", early)]},
              {"placeId": "2", "title": "Cafe", "reviews": [review("c", late), review("d", None), review("e", late, None)]},
              {"placeId": "3", "title": None, "reviews": [review("f", late, 1, "bad chicken rice")]},
              {"title": "Chicken rice", "reviews": [review("g", late)]}]
    lines = lines_df(spark, [("f", i, json.dumps(p)) for i, p in enumerate(places, 1)])
    june, may = dt.date(2022, 6, 1), dt.date(2022, 5, 1)
    assert {tuple(r) for r in treated_ratings(crawl.raw_records(lines)).collect()} == {
        ("SG", "1", june, 4.0, 1.0), ("SG", "1", may, 4.0, 0.0), (None, "2", june, 4.0, 0.0), (None, "3", june, 1.0, 1.0)}


def test_ratings_and_places_do_not_pass_through_the_driver(spark, tmp_path):
    rows = [(f"m{n % 3}", f"p{n % 7}", float(n % 5)) for n in range(60)]
    spark.createDataFrame(rows, "in_month string, in_place string, stars double").write.parquet(f"{tmp_path}/ratings")
    plan = _remains(spark.read.parquet(f"{tmp_path}/ratings"), "stars")._jdf.queryExecution().executedPlan().toString()
    by_month = [line for line in plan.splitlines() if "BroadcastHashJoin [in_month" in line]
    assert by_month and all("BuildRight" in line for line in by_month)
    assert "SortMergeJoin [in_place" in plan and "HashJoin [in_place" not in plan
