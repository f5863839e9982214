"""Days on which search interest moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hawkerlens.operators.python_stage import ship_package

# Cuts whose costs are closer than this count as equally good.
TIE = 1e-6


def best_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run in the cheapest cut of a series.

    A run costs its squared differences from its own mean, plus twice the variance
    of the series times the log of its length. Of equally cheap cuts the one with
    the fewest runs counts, then the one whose runs start earliest.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    per_run = 2 * squares[-1] / n * np.log(n)
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        costs = spread + per_run + cost[ends]
        cheap = ends[costs < costs.min() + TIE]
        following[i] = cheap[np.argmin(runs[cheap])]
        cost[i], runs[i] = costs[following[i] - i - 1], runs[following[i]] + 1
    found, start = [], 0
    while start < n:
        found.append((start, int(following[start]) - 1))
        start = following[start]
    return found


def level_changes(series: DataFrame) -> DataFrame:
    """keyword, geo, first_day, last_day, days and level of each run of a series.

    ``series`` has one row per keyword, geo and day; days without interest are left
    out and end no run. One task cuts one series, which has a point a day at most.
    """
    def cut(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("day")
        days, values = points["day"].to_numpy(), points["interest"].to_numpy(float)
        return pd.DataFrame([(points["keyword"].iloc[0], points["geo"].iloc[0], days[a], days[b], b - a + 1, values[a:b + 1].mean())
                             for a, b in best_runs(values)], columns=["keyword", "geo", "first_day", "last_day", "days", "level"])

    ship_package()
    points = series.filter("interest IS NOT NULL").select("keyword", "geo", "day", F.col("interest").cast("double"))
    return points.groupBy("keyword", "geo").applyInPandas(
        cut, "keyword string, geo string, first_day date, last_day date, days bigint, level double")
