"""Level changes against trying every cut of short made-up series."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from hawkerlens.plans.interest_levels import best_runs, level_changes

SERIES = "keyword string, geo string, day date, interest int"


def _all_cuts(values):
    n, spread = len(values), np.var(values)
    options = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            starts = (0, *cuts, n)
            cost = sum(np.var(values[a:b]) * (b - a) + 2 * spread * np.log(n) for a, b in zip(starts, starts[1:]))
            options.append((cost, count, starts))
    least = min(o[0] for o in options)
    starts = min(o[1:] for o in options if o[0] < least + 1e-6)[1]
    return [(a, b - 1) for a, b in zip(starts, starts[1:])]


def test_runs_equal_trying_every_cut():
    rng = random.Random(3)
    several = 0
    for n in [1, 2, 3] + [11] * 60:
        jump = rng.choice([0, 20, 60])
        values = np.array([rng.randint(0, 4) + jump * (i // 4 % 2) for i in range(n)], float)
        assert best_runs(values) == best_runs(values + 7) == _all_cuts(values)
        several += len(best_runs(values)) > 1
    assert several > 10


def test_a_new_level_is_dated(spark):
    start = dt.date(2022, 5, 1)
    rows = [("laksa", "SG", start + dt.timedelta(d), None if d == 5 else 20 + d % 3 + 50 * (d >= 31)) for d in range(60) if d != 9]
    rows += [("laksa", "MY", start, 4), ("satay", "MY", start, None)]
    found = level_changes(spark.createDataFrame(rows, SERIES)).orderBy("geo", "first_day").collect()
    assert [(r.geo, r.first_day, r.last_day, r.days) for r in found] == [
        ("MY", start, start, 1), ("SG", start, dt.date(2022, 5, 31), 29), ("SG", dt.date(2022, 6, 1), dt.date(2022, 6, 29), 29)]
    assert found[2].level - found[1].level == pytest.approx(50, abs=0.2)
    assert level_changes(spark.createDataFrame([], SERIES)).count() == 0
