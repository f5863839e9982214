"""Corpus jobs over the landed tables, with production parameters.

Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.llm import (credentials, hamming_search, html_text, lexical_search, mixing, packing, quality_grades, quality_rules,
                            sharding, simhash, toxicity, url_filter)
from hawkerlens.sources.landing import read_landed

# Host, path and verdict of the URL rules in force.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Shares of the tokens that the training mixture aims at: large sources are
# damped, English has half, and rare topics weigh more than they occur.
MIXTURE = [mixing.Target("source", temper=0.7), mixing.Target("lang", temper=0.9, shares={"en": 0.5}),
           mixing.Target("topic", temper=0.95)]

SHARDS = 40
SEQUENCE_TOKENS = 2048


def byte_vocabulary() -> str:
    """The byte-level vocabulary's rank file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (read_landed(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text().alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out fold."""
    docs = read_landed(spark, data_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_landed(spark, data_dir, "labels")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_landed(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors, by sign code, of every twentieth vector."""
    codes = read_landed(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code().alias("code"))
    return hamming_search.nearest_codes(codes, codes.filter(F.col("id") % 20 == 0), k=10)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_landed(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    rows = read_landed(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the learned rules' verdict for every document."""
    docs = read_landed(spark, data_dir, "documents")
    return quality_rules.judge_documents(docs, quality_rules.train(docs, read_landed(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing_digest(packing.pack_documents(read_landed(spark, data_dir, "documents"), byte_vocabulary(), SEQUENCE_TOKENS))


def packing_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def usefulness_grade() -> Column:
    """Grade of a labelled document: 0 poor, 1 well-formed but toxic, 2 good."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected usefulness grade of every document and the chance of each grade or better."""
    docs = read_landed(spark, data_dir, "documents")
    model = quality_grades.train(docs, read_landed(spark, data_dir, "labels"), usefulness_grade(), n_grades=3)
    return quality_grades.grade_documents(docs, model)


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document is in the training mixture, which has as many tokens as the documents."""
    return mixing.sampling_plan(read_landed(spark, data_dir, "documents"), MIXTURE)


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find benchmark text in the corpus."""
    return lexical_search.best_documents(read_landed(spark, data_dir, "documents"), read_landed(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = credentials.find_secrets(read_landed(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    strong = F.filter("spans", lambda span: span["kind"].isin(*credentials.STRONG_PATTERNS))
    return found.select("doc_id", *map(count, credentials.STRONG_PATTERNS), F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
