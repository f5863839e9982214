"""Bounded samples of labelled documents for fitting the small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.session import shared_dir

FOLDS = 5


def held_out(id_col: str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the fold that no model may learn from: crc32 of the id's text
    divisible by ``folds``. A NULL id belongs to no fold and is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, classes: tuple[int, ...],
                    max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled training documents, spread over the classes.

    Returns text, label and weight. Each class gives up to its equal part of
    ``max_rows``, those whose ids have the smallest hashes, so the sample does
    not depend on how the tables are laid out. ``weight`` is the number of
    labelled documents a row stands for. Rows in the held-out fold, with a
    NULL id or a NULL label are left out; an id labelled twice counts once,
    with its highest label. The chosen ids number at most ``max_rows``, so
    they are broadcast and the documents are not shuffled.
    """
    usable = (labels.select("doc_id", label.cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    totals = {row.label: row["count"] for row in usable.groupBy("label").count().collect() if row.label in classes}
    quota = max(1, max_rows // len(classes))
    chosen = None
    for value in classes:
        part = (usable.filter(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(quota)
                .withColumn("weight", F.lit(max(1.0, totals.get(value, 0) / quota))))
        chosen = part if chosen is None else chosen.unionAll(part)
    shared_dir(docs.sparkSession)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label", "weight").checkpoint())
