"""Review topics: one ranked row per review and label, scores summing to 1.

A scorer yields one logit per label; softmax and ranking are array
expressions evaluated per review row, so no shuffle is needed after
scoring. The seed-word scorer is a pure DataFrame plan; the zero-shot
scorer runs an ONNX model in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.operators.models import OnnxZeroShotScorer, score_column
from hawkerlens.operators.relational import join_on_key
from hawkerlens.plans.keywords import candidates, vocab_stop_terms
from hawkerlens.plans.reviews import tables_at
from hawkerlens.sources import store
from hawkerlens.sources.landing import read_landed

# The four review topics, in their tie-break order.
TOPIC_LABELS = ("price", "portion", "taste", "service")
NLI_MODEL_CONF = "hawkerlens.topics.model"
NLI_TOKENIZER_CONF = "hawkerlens.topics.tokenizer"
NLI_ENTAILMENT_CONF = "hawkerlens.topics.entailment_index"


def scorable(texts: DataFrame) -> DataFrame:
    """Reviews with something other than white space in ``processed``."""
    return texts.filter(F.col("processed").rlike(r"(?U)\S"))


def _softmax(logits: Column) -> Column:
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def rank_topics(logits: DataFrame, labels: Sequence[str] = TOPIC_LABELS) -> DataFrame:
    """(reviewId, labels, scores, rank) from ``(reviewId, logits array)``.

    Rank 1..n by score descending; equal scores keep the label order.
    """
    label_arr = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(i).alias("ord")) for i, lab in enumerate(labels)])
    scored = logits.select("reviewId", F.zip_with(label_arr, _softmax(F.col("logits")),
                                                  lambda lab, s: F.struct(lab["label"].alias("label"),
                                                                          lab["ord"].alias("ord"),
                                                                          s.alias("score"))).alias("items"))
    ordered = F.array_sort("items", lambda a, b: F.when(a["score"] > b["score"], -1)
                           .when(a["score"] < b["score"], 1)
                           .otherwise(a["ord"] - b["ord"]))
    return (scored.select("reviewId", F.posexplode(ordered).alias("pos", "it"))
            .select("reviewId", F.col("it.label").alias("labels"), F.col("it.score").alias("scores"),
                    (F.col("pos") + 1).cast("int").alias("rank")))


def _equals(value: str):
    return lambda x: x == F.lit(value)


def seed_labels(seeds: DataFrame) -> list[str]:
    """The topic labels of a seed table in their tie-break order.

    A seed table is a small dimension table (a few rows per label), so its
    distinct labels are read as a parameter list.
    """
    rows = seeds.groupBy("label").agg(F.min("label_order").alias("o")).orderBy("o", "label").collect()
    return [r.label for r in rows]


def seed_logits(texts: DataFrame, stop_terms: DataFrame, seeds: DataFrame,
                labels: Sequence[str] = TOPIC_LABELS) -> DataFrame:
    """Per review, the count of each label's distinct seed words among its candidates."""
    base = scorable(texts)
    hits = (candidates(base, stop_terms)
            .join(seeds.select("label", F.col("seed_word").alias("term")).distinct(), "term")
            .groupBy("reviewId").agg(F.collect_list("label").alias("hit_labels")))
    hit_list = F.coalesce("hit_labels", F.array().cast("array<string>"))
    counts = F.array(*[F.size(F.filter(hit_list, _equals(lab))).cast("double") for lab in labels])
    return join_on_key(base.select("reviewId"), hits, "reviewId", "left").select("reviewId", counts.alias("logits"))


def seeded_topics(texts: DataFrame, stop_terms: DataFrame, seeds: DataFrame,
                  labels: Sequence[str] | None = None) -> DataFrame:
    """Seed-word topic scores; labels default to those of the seed table."""
    labels = list(labels) if labels is not None else seed_labels(seeds)
    return rank_topics(seed_logits(texts, stop_terms, seeds, labels), labels)


def model_topics(texts: DataFrame, scorer, labels: Sequence[str] = TOPIC_LABELS) -> DataFrame:
    """Topics from a zero-shot classifier over the non-blank texts."""
    logits = score_column(scorable(texts), "reviewId", "processed", scorer, labels)
    return rank_topics(logits, labels)


def scorer_from_session(spark: SparkSession):
    model = spark.conf.get(NLI_MODEL_CONF, None)
    if not model:
        return None
    return OnnxZeroShotScorer(model, spark.conf.get(NLI_TOKENIZER_CONF),
                              int(spark.conf.get(NLI_ENTAILMENT_CONF, "2")))


# Entry points over a data folder ------------------------------------------------

def _seeded(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    vocab = read_landed(spark, data_dir, "vocab")
    return seeded_topics(texts, vocab_stop_terms(vocab), read_landed(spark, data_dir, "topic_seeds"))


def _topics(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    scorer = scorer_from_session(spark)
    return _seeded(spark, data_dir, texts) if scorer is None else model_topics(texts, scorer)


def review_topics_seeded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seeded(spark, data_dir, tables_at(spark, data_dir, materialize=True).with_text)


def review_topics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-shot topics when a model is configured in the session, else the
    seed-word scorer over the landed seed table."""
    return store.publish(_topics(spark, data_dir, tables_at(spark, data_dir, materialize=True).with_text), "review_topics")


def place_topic_share(topic_rows: DataFrame, review_table: DataFrame) -> DataFrame:
    """Per place and label: the share of the place's scored reviews whose
    rank-1 label it is. Every scored review has one row per label, so the
    four shares of a place sum to 1 with no cross join."""
    places = review_table.filter(F.col("placeId").isNotNull()).select("reviewId", "placeId")
    rows = join_on_key(topic_rows, places, "reviewId")
    stats = rows.groupBy("placeId", F.col("labels").alias("label")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("__first"))
    return stats.select("placeId", "label", "reviews", (F.col("__first") / F.col("reviews")).alias("share"))


def place_topic_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return place_topic_share(_topics(spark, data_dir, t.with_text), t.reviews)


def topic_share_by_country_month(topic_rows: DataFrame, review_table: DataFrame,
                                 place_table: DataFrame) -> DataFrame:
    """Per country of the reviewed place, publication month and label: the
    scored reviews and the share whose top-ranked topic is that label.

    Reviews without a place row or country form the NULL country; reviews
    without a publication time are left out. The month is that of the
    written clock.
    """
    countries = place_table.filter(F.col("placeId").isNotNull()).select("placeId", "countryCode")
    dated = (review_table.filter(F.col("publishedDate").isNotNull())
             .select("reviewId", "placeId", F.trunc(F.to_date("publishedDate"), "month").alias("month"))
             .join(countries, "placeId", "left"))
    rows = join_on_key(topic_rows, dated, "reviewId")
    stats = rows.groupBy("countryCode", "month", F.col("labels").alias("label")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("__first"))
    return stats.select("countryCode", "month", "label", "reviews",
                        (F.col("__first") / F.col("reviews")).alias("share"))


def topic_share_by_country_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return topic_share_by_country_month(_topics(spark, data_dir, t.with_text), t.reviews, t.places)
