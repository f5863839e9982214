"""Relational operators: dedup, global ranking and per-group top-k."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hawkerlens.operators.relational import best_per_key, explode_zipped, global_rank, top_n_per_group


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    ours = global_rank(df, order, partitions=7).select("k", "rank")
    expected = df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    assert ours.exceptAll(expected).count() == 0 and ours.count() == 5000


def test_best_per_key_keeps_whole_rows_and_null_group(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), (None, 5, "n1"), (None, 4, "n2"), ("b", None, "q")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    got = {r.k: (r.n, r.v) for r in best_per_key(df, ["k"], [F.col("n")]).collect()}
    assert got == {"a": (3, "y"), None: (5, "n1"), "b": (None, "q")}
    low = {r.k: r.v for r in best_per_key(df, ["k"], [F.col("n")], lowest=True).collect()}
    assert low["a"] == "x"


def test_top_n_per_group_with_a_hot_group(spark):
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), F.col("id").alias("v"))
    cold = spark.range(0, 3).select(F.lit("cold").alias("g"), F.col("id").alias("v"))
    got = top_n_per_group(hot.unionByName(cold), ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.v, r.rank) for r in got) == [("cold", 1, 2), ("cold", 2, 1), ("hot", 2998, 2), ("hot", 2999, 1)]


def test_explode_zipped(spark):
    df = spark.createDataFrame([("r", ["a", "b"], [0.7, 0.3], [1, 2])], "id string, l array<string>, s array<double>, k array<int>")
    got = [tuple(r) for r in explode_zipped(df, ["id"], ["l", "s", "k"]).collect()]
    assert got == [("r", "a", 0.7, 1), ("r", "b", 0.3, 2)]
