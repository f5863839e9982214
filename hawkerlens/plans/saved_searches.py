"""Many saved news searches matched in one pass over the stories.

Trying every search on every story would grow with their product. Instead each
search is filed under the rarest word that it requires, and meets only stories
that hold this word. What meets is then checked in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.functions.text import joined_text
from hawkerlens.sources import store

_STORY = ("source", "title", "description")


def spaced_words(text: Column) -> Column:
    """Lower-cased text with one space around every word.

    Anything but white space between two words leaves one bar there, so words
    that stand one space apart are neighbours in a phrase.
    """
    barred = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\p{N}\s][^\p{L}\p{N}]*", " | ")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(barred, r"(?U)\s+", " ")), F.lit(" "))


def search_hits(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """search, source, title, description and first_seen for every story that a search finds.

    ``articles`` are polled articles; copies of a story (NULL equal to '') count
    once, from the first poll that had one. ``searches`` has ``phrase``, lower-case
    words one space apart, and ``word``; a story must hold both, as whole words in
    its title or description. Equal searches count once. Searches with a NULL or
    without words find nothing.
    """
    key = [F.coalesce(c, F.lit("")).alias(c) for c in _STORY]
    grouped = articles.groupBy(*key).agg(F.min("fetched_at").alias("first_seen"))
    stories = store.stage(grouped.select("*", spaced_words(joined_text("title", "description")).alias("words"),
                                         F.monotonically_increasing_id().alias("story")), "stories")
    listed = stories.select("story", F.explode(F.array_distinct(F.split(F.trim("words"), " "))).alias("rarest"))
    frequency = listed.groupBy("rarest").agg(F.count(F.lit(1)).alias("stories"))
    required = (searches.select("phrase", "word").dropna().filter("phrase <> '' AND word <> ''").distinct()
                .withColumn("rarest", F.explode(F.split(F.concat_ws(" ", "phrase", "word"), " "))))
    filed = (required.join(frequency, "rarest").groupBy("phrase", "word")
             .agg(F.min_by("rarest", F.struct("stories", "rarest")).alias("rarest")))
    space = F.lit(" ")
    holds = lambda words: F.contains(F.col("words"), F.concat(space, F.col(words), space))
    return (filed.join(listed, "rarest").join(stories, "story").filter(holds("phrase") & holds("word"))
            .select(F.concat(F.lit('"'), "phrase", F.lit('" AND '), "word").alias("search"), *_STORY, "first_seen"))
