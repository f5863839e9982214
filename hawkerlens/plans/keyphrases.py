"""Fixed expressions of several words in reviews, which single keywords tear apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hawkerlens.plans import keywords, price_watch
from hawkerlens.sources import store
from hawkerlens.sources.landing import read_landed

MIN_USES = 5
TIMES_CHANCE = 5


def word_pairs(texts: DataFrame) -> DataFrame:
    """doc, pos, a and b for every two successive words with only white space between them.

    A word is a run of letters, digits and underscores, lower-cased. Pairs that
    follow each other directly have successive positions.
    """
    # A bar stands for anything else between two words.
    barred = F.regexp_replace(F.lower("text"), r"(?U)[^\p{L}\p{Nd}_\s]+", " | ")
    words = F.split(F.regexp_replace(barred, r"(?U)\A\s+|\s+\z", ""), r"(?U)\s+")
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))
    return (texts.select("doc", F.posexplode(pairs).alias("pos", "pair")).select("doc", "pos", "pair.a", "pair.b")
            .filter("a NOT IN ('|', '') AND b NOT IN ('|', '')"))


def bound_pairs(pairs: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Pairs a, b without stop words that occur often, and far more often than by chance."""
    counts = pairs.groupBy("a", "b").agg(F.count("*").cast("decimal(19,0)").alias("c")).checkpoint()
    n = counts.agg(F.sum("c").cast("decimal(19,0)").alias("n"))
    begins = counts.groupBy("a").agg(F.sum("c").cast("decimal(18,0)").alias("begins"))
    ends = counts.groupBy("b").agg(F.sum("c").cast("decimal(18,0)").alias("ends"))
    total = n.first()["n"] or 0
    often = counts.filter(F.col("c") >= MIN_USES).join(begins, "a").join(ends, "b")
    stops = stop_terms.select("term").distinct()
    return (often.filter(F.col("c") * F.lit(total) >= F.lit(TIMES_CHANCE) * F.col("begins") * F.col("ends"))
            .join(stops.toDF("a"), "a", "left_anti").join(stops.toDF("b"), "b", "left_anti").select("a", "b"))


def keyphrases(texts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """keyphrase, uses and reviews of the longest runs of words in which all neighbours are bound.

    ``texts`` has doc and text, one row per review. NULL texts hold no words.
    """
    pairs = store.stage(word_pairs(texts), "word-pairs")
    found = pairs.join(bound_pairs(pairs, stop_terms), ["a", "b"])
    # Successive positions less their rank are equal within a run.
    rank = F.row_number().over(Window.partitionBy("doc").orderBy("pos"))
    runs = found.withColumn("run", F.col("pos") - rank).groupBy("doc", "run").agg(
        F.array_sort(F.collect_list(F.struct("pos", "a", "b"))).alias("pairs"))
    phrase = F.concat_ws(" ", F.col("pairs.a"), F.element_at("pairs.b", -1))
    return (runs.select("doc", phrase.alias("keyphrase")).groupBy("keyphrase", "doc").agg(F.count("*").alias("uses"))
            .groupBy("keyphrase").agg(F.sum("uses").alias("uses"), F.count("*").alias("reviews")))


def review_keyphrases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = price_watch.landed_reviews(spark, data_dir).select(F.col("reviewId").alias("doc"), F.col("processed").alias("text"))
    return store.publish(keyphrases(texts, keywords.vocab_stop_terms(read_landed(spark, data_dir, "vocab"))), "review_keyphrases")
