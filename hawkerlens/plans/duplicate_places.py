"""Places that a crawl lists several times, so that their reviews and ratings are split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.operators.components import connected_components

EARTH_RADIUS = 6_371_000.0
REACH = 50.0


def distance(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Metres between two points given in degrees, on a sphere."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(side: float) -> list[Column]:
    """The cube that holds a point, counted from the Earth's centre; poles and date line need no special case."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS / side)) for axis in axes]


def duplicate_listings(listings: DataFrame, reach: float = REACH) -> DataFrame:
    """listing, group_id and group_size of every place listed more than once.

    ``listings`` has listing, title, latitude and longitude; rows with a NULL are
    left out, and repeated rows count once. Two listings are one place if their titles are equal apart from case
    and white space and they lie at most ``reach`` metres apart; a group holds all
    that are linked directly or through others. ``group_id`` is its smallest listing.

    Listings of one title in a small cube are all within reach of each other, so
    each is linked to the first of them alone. Only the distinct positions then look
    for partners in other cubes, through the larger cubes around them.
    """
    title = F.lower(F.regexp_replace("title", r"(?U)\s+", ""))
    # A little less than the side whose diagonal is the reach, for rounding.
    near = F.array(*_cube(reach / 3 ** 0.5 * 0.999))
    placed = listings.dropna(subset=["listing", "title", "latitude", "longitude"]).select(
        "listing", title.alias("title"), "latitude", "longitude", near.alias("near"))
    first = placed.groupBy("title", "near").agg(F.min("listing").alias("a"))
    within = placed.join(first, ["title", "near"]).select("a", F.col("listing").alias("b"))

    positions = (placed.groupBy("title", "near", "latitude", "longitude").agg(F.min("listing").alias("node"))
                 .withColumns(dict(zip("xyz", _cube(reach)))))
    shifts = F.array(*map(F.lit, (-1, 0, 1)))
    around = positions
    for axis in "xyz":
        around = around.withColumn("shift", F.explode(shifts)).withColumn(axis, F.col(axis) + F.col("shift")).drop("shift")
    a, b = around.alias("a"), positions.alias("b")
    met = a.join(b, ["title", "x", "y", "z"]).filter(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.near") != F.col("b.near"))
        & (distance(*(F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude"))) <= reach))
    links = within.unionByName(met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))).filter("a < b").distinct()

    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("listing"), F.col("component").alias("group_id"), "group_size")
