"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, data_dir) and returns documents for
the next one; the last returns packed pieces. ``run`` writes each stage as
Parquet in the shared folder and reads it back, so a lost executor never
restarts an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hawkerlens.llm import mixing, packing, quality_rules, queries, simhash, toxicity
from hawkerlens.session import run_scoped_dir, shared_dir
from hawkerlens.sources.landing import read_landed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(docs, read_landed(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity(model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the learned quality rules."""
    rules = quality_rules.train(docs, read_landed(spark, data_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents dropped or repeated so that sources, languages and topics meet their shares."""
    return mixing.sample_mixture(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return queries.packing_digest(packing.pack_documents(docs, queries.byte_vocabulary(), queries.SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = run_scoped_dir(shared_dir(spark), "corpus")
    docs = read_landed(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
