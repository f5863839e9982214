"""Keyword extraction: candidates, similarity, MMR picks and lemmas.

Two model set-ups share one dataflow:

* the vocabulary models: term vectors, stop flags and lemmas come from a
  ``vocab`` table ``(term, lemma, is_stop, vector)``; a review's vector is
  the sum of its candidates' vectors;
* a sentence embedder (``operators.models``) that embeds the review text and
  each distinct candidate term once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.text import token_set, words
from hawkerlens.operators.keyword_pick import (DEFAULT_DIVERSITY, DEFAULT_TOP_N, pick_keywords,
                                               pick_keywords_with_embedder)
from hawkerlens.operators.models import HashingEmbedder, OnnxSentenceEmbedder, embed_column
from hawkerlens.operators.relational import join_on_key, top_n_per_group
from hawkerlens.plans.reviews import tables_at
from hawkerlens.sources import store
from hawkerlens.sources.landing import read_landed

# Session settings that select a real sentence-embedding model.
EMBED_MODEL_CONF = "hawkerlens.embedding.model"
EMBED_TOKENIZER_CONF = "hawkerlens.embedding.tokenizer"
EMBED_DIM_CONF = "hawkerlens.embedding.dim"
HEAVY_HITTERS_K = 20
# Items tracked by the frequent-items sketch; its count error is at most
# N / tracked, well inside 0.001 * N.
HEAVY_HITTERS_TRACKED = 10000


def candidates(texts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """(reviewId, term): distinct lower-cased words of two or more word
    characters that are not stop words. ``stop_terms`` has a ``term`` column."""
    exploded = texts.select("reviewId", F.explode(F.array_distinct(words("processed", 2))).alias("term"))
    return exploded.join(stop_terms.select("term").distinct(), "term", "left_anti").select("reviewId", "term")


def vocab_stop_terms(vocab: DataFrame) -> DataFrame:
    return vocab.filter(F.col("is_stop")).select("term")


def _as_double_vector(c: Column) -> Column:
    return F.transform(c, lambda x: x.cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _norm(a: Column) -> Column:
    return F.sqrt(_dot(a, a))


def _cosine(a: Column, b: Column) -> Column:
    denom = _norm(a) * _norm(b)
    return F.when(denom > 0, _dot(a, b) / denom)


def _sum_vectors(vectors: Column) -> Column:
    return F.aggregate(F.slice(vectors, 2, 1 << 30), F.element_at(vectors, 1),
                       lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y))


def scored_by_vocab(cands: DataFrame, vocab: DataFrame) -> DataFrame:
    """(reviewId, term, vec, similarity) for candidates with a vocab vector.

    The review vector is the sum of its participating candidates' vectors
    (summed in term order). Cosines are NULL when either norm is 0.
    """
    vectors = vocab.select("term", _as_double_vector(F.col("vector")).alias("vec"))
    joined = cands.join(vectors, "term")
    per_review = joined.groupBy("reviewId").agg(
        F.array_sort(F.collect_list(F.struct("term", "vec"))).alias("items"))
    with_doc = per_review.withColumn("doc", _sum_vectors(F.transform("items", lambda it: it["vec"])))
    return (with_doc.select("reviewId", "doc", F.explode("items").alias("it"))
            .select("reviewId", F.col("it.term").alias("term"), F.col("it.vec").alias("vec"),
                    _cosine(F.col("it.vec"), F.col("doc")).alias("similarity")))


def lemmatize(picks: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(reviewId, keyword): each pick mapped one step to its lemma (itself
    when there is none), picks sharing a lemma merged."""
    table = lemmas.select("term", "lemma").filter(F.col("lemma").isNotNull())
    return (picks.join(table, "term", "left")
            .select("reviewId", F.coalesce("lemma", "term").alias("keyword")).distinct())


def with_empty_rows(keywords: DataFrame, texts: DataFrame) -> DataFrame:
    """Add one NULL keyword row for every review that has no keyword."""
    missing = (join_on_key(texts.select("reviewId"), keywords.select("reviewId"), "reviewId", "left_anti")
               .select("reviewId", F.lit(None).cast("string").alias("keyword")))
    return keywords.unionByName(missing)


def vocab_keywords(texts: DataFrame, vocab: DataFrame, top_n: int = DEFAULT_TOP_N,
                   diversity: float = DEFAULT_DIVERSITY) -> DataFrame:
    """Review keywords with the vocabulary models, NULL row for reviews without any.

    Texts are dealt out by review before they are split into words, so the words'
    vectors, which take far more room, need no shuffle to come together.
    """
    cands = candidates(texts.repartition("reviewId"), vocab_stop_terms(vocab))
    picks = pick_keywords(scored_by_vocab(cands, vocab), top_n, diversity)
    return with_empty_rows(lemmatize(picks, vocab), texts)


def embedder_keywords(texts: DataFrame, embedder, stop_terms: DataFrame, lemmas: DataFrame,
                      top_n: int = DEFAULT_TOP_N, diversity: float = DEFAULT_DIVERSITY) -> DataFrame:
    """Review keywords chosen by sentence-embedding similarity."""
    cands = candidates(texts, stop_terms)
    picks = pick_keywords_with_embedder(texts, cands, embedder, top_n, diversity)
    return with_empty_rows(lemmatize(picks, lemmas), texts)


def token_sets(texts: DataFrame) -> DataFrame:
    """(reviewId, tokens): sorted distinct words, apostrophes removed first."""
    return texts.select("reviewId", token_set("processed").alias("tokens"))


def heavy_hitters(keywords: DataFrame, k: int = HEAVY_HITTERS_K,
                  tracked: int = HEAVY_HITTERS_TRACKED) -> DataFrame:
    """Approximate top-k keywords with a frequent-items sketch (bounded memory)."""
    top = (keywords.filter(F.col("keyword").isNotNull())
           .agg(F.expr(f"approx_top_k(keyword, {int(k)}, {int(tracked)})").alias("top")))
    ranked = top.select(F.posexplode(F.array_sort(
        "top", lambda a, b: F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
        .when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0))).alias("pos", "it"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("it.item").alias("keyword"),
                         F.col("it.count").cast("bigint").alias("count_est"))


def embedder_from_session(spark: SparkSession):
    """The configured sentence embedder, or the hashing stand-in."""
    model = spark.conf.get(EMBED_MODEL_CONF, None)
    if model:
        return OnnxSentenceEmbedder(model, spark.conf.get(EMBED_TOKENIZER_CONF))
    return HashingEmbedder(int(spark.conf.get(EMBED_DIM_CONF, "768")))


# Entry points over a data folder ------------------------------------------------

def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_at(spark, data_dir, materialize=True).with_text


def keyword_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates(_texts(spark, data_dir), vocab_stop_terms(read_landed(spark, data_dir, "vocab")))


def keyword_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = read_landed(spark, data_dir, "vocab")
    cands = candidates(_texts(spark, data_dir), vocab_stop_terms(vocab))
    return scored_by_vocab(cands, vocab).select("reviewId", "term", "similarity")


def keyword_mmr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = read_landed(spark, data_dir, "vocab")
    cands = candidates(_texts(spark, data_dir), vocab_stop_terms(vocab))
    return pick_keywords(scored_by_vocab(cands, vocab))


def keyword_lemmas_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = read_landed(spark, data_dir, "vocab")
    cands = candidates(_texts(spark, data_dir), vocab_stop_terms(vocab))
    return lemmatize(pick_keywords(scored_by_vocab(cands, vocab)), vocab)


def review_keywords_vocab_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocab_keywords(_texts(spark, data_dir), read_landed(spark, data_dir, "vocab"))


def review_keywords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords by sentence-embedding similarity; the stop list and lemmas
    come from the vocabulary table, the embedder from the session settings."""
    vocab = read_landed(spark, data_dir, "vocab")
    return store.publish(embedder_keywords(_texts(spark, data_dir), embedder_from_session(spark),
                                           vocab_stop_terms(vocab), vocab), "review_keywords")


def review_token_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_sets(tables_at(spark, data_dir).with_text)


def review_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = tables_at(spark, data_dir).with_text.filter(F.col("processed").rlike(r"(?U)\S"))
    return embed_column(texts, "reviewId", "processed", embedder_from_session(spark))


def keyword_heavy_hitters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(review_keywords_vocab_query(spark, data_dir))


def place_top_keywords(review_keywords: DataFrame, review_table: DataFrame, k: int = 10) -> DataFrame:
    """Per place, the ``k`` keywords found in the most of its reviews
    (ties by keyword); the per-group limit is applied before the shuffle."""
    counts = _keyword_places(review_keywords, review_table).groupBy("placeId", "keyword").agg(
        F.count(F.lit(1)).alias("reviews"))
    top = top_n_per_group(counts, ["placeId"], [F.col("reviews").desc(), F.col("keyword").asc()], k)
    return top.select("placeId", F.col("rank").cast("int").alias("rank"), "keyword", "reviews")


def keyword_place_index(review_keywords: DataFrame, review_table: DataFrame) -> DataFrame:
    """Inverted index keyword -> place: distinct reviews and the latest review time."""
    return _keyword_places(review_keywords, review_table).groupBy("keyword", "placeId").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("publishedDate").alias("last_seen"))


def _keyword_places(review_keywords: DataFrame, review_table: DataFrame) -> DataFrame:
    places = review_table.filter(F.col("placeId").isNotNull()).select("reviewId", "placeId", "publishedDate")
    return join_on_key(review_keywords.filter(F.col("keyword").isNotNull()), places, "reviewId")


def place_top_keywords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return place_top_keywords(vocab_keywords(t.with_text, read_landed(spark, data_dir, "vocab")), t.reviews)


def keyword_place_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_at(spark, data_dir, materialize=True)
    return keyword_place_index(vocab_keywords(t.with_text, read_landed(spark, data_dir, "vocab")), t.reviews)
