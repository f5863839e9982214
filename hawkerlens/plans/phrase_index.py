"""A stored index of every word in reviews and news, with its positions.

The table is sorted by word, so a phrase lookup reads only the parts of it that
hold the phrase's own words, and no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.text import joined_text
from hawkerlens.plans import feeds, price_watch
from hawkerlens.plans.saved_searches import spaced_words
from hawkerlens.sources import store


def word_positions(texts: DataFrame) -> DataFrame:
    """word, kind, doc and ascending positions, from rows of kind, doc and text.

    The first word has position 1. A word follows the one before by 1 if only
    white space lies between them, else by 2. NULL texts and texts without words
    give no rows.
    """
    # A bar stands for what separates two words, and takes a position itself.
    parts = F.split(F.regexp_replace(spaced_words(F.col("text")), r"^[ |]+| +$", ""), " ")
    placed = texts.select("kind", "doc", F.posexplode(parts).alias("before", "word")).filter("word NOT IN ('|', '')")
    # Dealt out in the order of the index, so that grouping needs no further shuffle.
    return placed.repartitionByRange("word", "kind", "doc").groupBy("word", "kind", "doc").agg(F.array_sort(F.collect_list(F.col("before") + 1)).alias("positions"))


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """kind and doc of the texts in which the phrase's words follow one another."""
    words = phrase.lower().split()
    if not words:
        raise ValueError("empty phrase")
    places = {word: [i for i, other in enumerate(words) if other == word] for word in words}
    offsets = F.create_map(*(c for word, found in places.items() for c in (F.lit(word), F.array(*map(F.lit, found)))))
    starts = (index.filter(F.col("word").isin(*places)).select("kind", "doc", "positions", F.explode(offsets[F.col("word")]).alias("offset"))
              .select("kind", "doc", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start")))
    return starts.groupBy("kind", "doc", "start").count().filter(F.col("count") == len(words)).select("kind", "doc").distinct()


def text_phrase_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the cleaned reviews of both crawls and every polled article."""
    reviews = price_watch.landed_reviews(spark, data_dir).filter("reviewId IS NOT NULL").select(
        F.lit("review").alias("kind"), F.col("reviewId").alias("doc"), F.col("processed").alias("text"))
    news = feeds.news_articles_flat_query(spark, data_dir).select(
        F.lit("news").alias("kind"), F.concat_ws("/", "poll_id", "pos").alias("doc"), joined_text("title", "description").alias("text"))
    index = word_positions(reviews.unionByName(news))
    return store.publish(index.sortWithinPartitions("word", "kind", "doc"), "text_phrase_index")
