"""Fits against numpy's least squares, on made-up ratings and interest values."""

import datetime as dt
import random

import numpy as np
import pytest

from hawkerlens.operators import additive_fit
from hawkerlens.operators.additive_fit import _taken, left_effects
from hawkerlens.plans.interest_series import joined_series
from hawkerlens.plans.reviewer_reliability import place_scores, reviewer_scores

POINTS = "fetch_id bigint, keyword string, geo string, day date, interest double"


def _solve(rows, penalty):
    lefts, rights = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    width = len(lefts) + len(rights)
    matrix = np.zeros((len(rows) + width, width))
    for i, (left, right, _) in enumerate(rows):
        matrix[i, lefts.index(left)] = matrix[i, len(lefts) + rights.index(right)] = 1
    matrix[len(rows):] = np.sqrt(penalty) * np.eye(width)
    found = np.linalg.lstsq(matrix, np.array([r[2] for r in rows] + [0.0] * width), rcond=None)[0]
    return dict(zip(lefts, found)), dict(zip(rights, found[len(lefts):]))


def test_ratings_equal_a_direct_solution_and_find_the_harsh_reviewer(spark):
    rng = random.Random(1)
    rows = [(f"p{place}", f"r{reviewer}", max(1, min(5, 3 + place % 3 - (3 if reviewer == 0 else 0) + rng.randint(-1, 1))))
            for place in range(12) for reviewer in range(9) if place == 0 or rng.random() < 0.5]
    rows += rows[:3]
    ratings = spark.createDataFrame(rows, "placeId string, reviewerId string, stars bigint")
    scores = place_scores(ratings)
    mean = np.mean([r[2] for r in rows])
    places, reviewers = _solve([(p, r, stars - mean) for p, r, stars in rows], 3)
    assert {r.placeId: r.score for r in scores.collect()} == pytest.approx({p: mean + e for p, e in places.items()}, abs=1e-8)
    found = {r.reviewerId: r for r in reviewer_scores(ratings, scores).collect()}
    assert {r: row.typical_stars for r, row in found.items()} == pytest.approx({r: mean + e for r, e in reviewers.items()}, abs=1e-8)
    assert min(found, key=lambda r: found[r].typical_stars) == "r0"
    assert found["r0"].place_stars == pytest.approx(np.mean([mean + places[p] for p, r, _ in rows if r == "r0"]))


def test_planted_scales_are_recovered_along_a_chain_of_fetches(spark):
    start = dt.date(2022, 6, 1)
    level = [40 + 30 * np.sin(d / 9) + d / 4 for d in range(150)]
    rows = [(fetch, "laksa", "SG", start + dt.timedelta(d), float(level[d] * (fetch + 1) ** 0.5))
            for fetch in range(12) for d in range(fetch * 10, fetch * 10 + 25)]
    rows += rows[:5] + [(50, "laksa", "SG", start + dt.timedelta(200 + d), float(d)) for d in range(3)]
    rows += [(60, "laksa", "MY", start, 0.0), (61, "laksa", "MY", start, 0.0)]
    found = joined_series(spark.createDataFrame(rows, POINTS)).orderBy("geo", "segment", "day").collect()
    by_segment = {}
    for r in found:
        by_segment.setdefault((r.geo, r.segment), []).append((r.interest, r.fetches))
    assert set(by_segment) == {("SG", 0), ("SG", 50), ("MY", 60), ("MY", 61)}
    seen = level[:135]
    assert [x for x, _ in by_segment["SG", 0]] == pytest.approx([100 * v / max(seen) for v in seen])
    assert [n for _, n in by_segment["SG", 0]][:21:10] == [1, 2, 3]
    assert [x for x, _ in by_segment["SG", 50]] == pytest.approx([0, 50, 100])
    assert by_segment["MY", 60] == by_segment["MY", 61] == [(0.0, 1)]


def test_contradicting_fetches_meet_in_the_least_squares(spark):
    rng = random.Random(2)
    rows = [(fetch, "k", "g", dt.date(2022, 6, 1) + dt.timedelta(d), rng.uniform(1, 100))
            for fetch in range(6) for d in range(fetch * 3, fetch * 3 + 8)]
    fetches, days = _solve([(r[0], r[3], np.log(r[4])) for r in rows], 1e-14)
    found = {r.day: r.interest for r in joined_series(spark.createDataFrame(rows, POINTS)).collect()}
    top = max(days.values())
    assert found == pytest.approx({day: 100 * np.exp(v - top) for day, v in days.items()}, rel=1e-5)


def test_no_rows(spark):
    assert left_effects(spark.createDataFrame([], "left string, right string, value double")).count() == 0
    assert joined_series(spark.createDataFrame([], POINTS)).count() == 0


def test_a_pass_moves_left_keys_only(spark, monkeypatch):
    """Right keys may be many, so no table of them is joined, which could send it through the driver in every pass."""
    plans = []

    def taken(pairs, steps):
        found = _taken(pairs, steps)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(additive_fit, "_taken", taken)
    rows = [(f"l{n % 3}", f"r{n % 50}", float(n % 7)) for n in range(200)]
    assert left_effects(spark.createDataFrame(rows, "left string, right string, value double")).count() == 3
    assert plans and all("Window" in plan and plan.count("Join") == 1 for plan in plans)
