"""Duplicate listings against comparing all pairs, on made-up places."""

import math
import random

from hawkerlens.plans.duplicate_places import duplicate_listings

LISTINGS = "listing string, title string, latitude double, longitude double"


def _metres(a, b):
    la, lb = math.radians(a[2]), math.radians(b[2])
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def _groups(rows):
    group = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if "".join(a[1].split()).lower() == "".join(b[1].split()).lower() and _metres(a, b) <= 50:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if v == high else v for k, v in group.items()}
    sizes = {g: sum(v == g for v in group.values()) for g in group.values()}
    return {(k, g, sizes[g]) for k, g in group.items() if sizes[g] > 1}


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for lat, lng in ((1.3, 103.8), (0.0, 0.0), (89.9999, 10.0), (-36.8, 180.0)):
        for _ in range(90):
            east = lng + rng.uniform(-0.0025, 0.0025)
            title = rng.choice(["Tian Tian", "tian　TIAN ", "Ah Hock"])
            rows.append((f"p{len(rows)}", title, lat + rng.uniform(-0.0025, 0.0025) * (lat < 89), east - 360 * (east > 180)))
    rows += [(f"same{i}", "Kiosk", 1.0, 100.0) for i in range(30)]
    odd = [("n1", None, 1.0, 100.0), ("n2", "Kiosk", None, 100.0), (None, "Kiosk", 1.0, 100.0)]
    found = duplicate_listings(spark.createDataFrame(rows + odd + rows[:4], LISTINGS)).collect()
    expected = _groups(rows)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert len({g for _, g, _ in expected}) > 20


def test_no_listings(spark):
    assert duplicate_listings(spark.createDataFrame([], LISTINGS)).count() == 0
