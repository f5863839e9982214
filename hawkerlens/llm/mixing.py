"""Mixing sources, languages and topics to target shares of the tokens.

Raking (iterative proportional fitting) finds one weight for every
combination of source, language and topic, such that the weighted tokens meet
the target share of every source, every language and every topic at once. The
weights are scaled to a budget of tokens and then say how often a document is
expected in the mixture: 2.3 means two copies, and a third with a chance of 0.3.
So a rare combination that needs many copies takes nothing from the others.
Everything is DataFrame operations on counts and ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.session import run_scoped_dir, shared_dir

_WORD_OR_MARK = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

# Patterns that give a document its topic; the first that fits decides.
TOPIC_PATTERNS = {
    "licence": r"(?i)licen[sc]ed? under|all rights reserved|copyright",
    "contact": r"\w@\w[\w-]*\.\w",
    "table": r"\|[^|]*\|[^|]*\|",
}
OTHER_TOPIC = "general"


@dataclass(frozen=True)
class Target:
    """Target shares of one column's values.

    A value's share is proportional to its tokens to the power ``temper``: 1
    keeps the shares found, 0 makes them equal. ``shares`` fixes some values'
    shares; the others divide the rest.
    """

    column: str
    temper: float = 1.0
    shares: dict[str, float] = field(default_factory=dict)


def token_estimate(text: str = "text") -> Column:
    """Words and punctuation marks of a whole text; at least 1."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD_OR_MARK))).cast("long")


def topic(text: str = "text") -> Column:
    """The first topic whose pattern occurs in the whole text, else 'general'."""
    found = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        found = F.when(F.col(text).rlike(pattern), name).otherwise(found)
    return found


def _measured(docs: DataFrame) -> DataFrame:
    """The columns that decide a document's chance, added to its own."""
    def label(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    return docs.select("*", F.struct(label("source").alias("source"), label("lang").alias("lang"), topic().alias("topic"),
                                     token_estimate().alias("tokens")).alias("__mix"))


def _wanted(cells: DataFrame, target: Target) -> DataFrame:
    """The wanted share of the tokens for every value of the target's column."""
    fixed = reduce(lambda other, item: F.when(F.col(target.column) == item[0], float(item[1])).otherwise(other),
                   target.shares.items(), F.lit(None).cast("double"))
    sized = (cells.groupBy(target.column).agg(F.sum("tokens").cast("double").alias("tokens"))
             .select(target.column, fixed.alias("fixed"), F.when(fixed.isNull(), F.pow("tokens", F.lit(target.temper))).alias("size")))
    total = sized.agg(F.coalesce(F.sum("fixed"), F.lit(0.0)).alias("fixed"), F.sum("size").alias("size")).first()
    rest = max(0.0, 1.0 - total.fixed) if total.size else 0.0
    share = F.coalesce("fixed", F.col("size") * rest / (total.size or 1.0)) / ((total.fixed + rest) or 1.0)
    return sized.select(target.column, share.alias("wanted")).checkpoint()


def rake(cells: DataFrame, targets: list[Target], tolerance: float = 1e-3, max_passes: int = 20) -> DataFrame:
    """Add weight to ``cells``, one row per combination with its tokens.

    Each pass scales the weighted tokens to every target in turn, until no
    share is off by more than ``tolerance`` of itself. Targets can contradict
    each other when combinations are missing; ``max_passes`` then ends it. Sums
    are taken in every partition before they are shuffled, and the few results,
    one for each value, are joined back.
    """
    shared_dir(cells.sparkSession)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    raked = cells.withColumn("weight", F.lit(1.0))
    for t in targets:
        raked = raked.join(F.broadcast(_wanted(cells, t).withColumnRenamed("wanted", f"wanted_{t.column}")), t.column)
    for _ in range(max_passes):
        raked = raked.withColumn("off", F.lit(0.0))
        for t in targets:
            held = raked.groupBy(F.col(t.column).alias("__value")).agg(F.sum(F.col("tokens") * F.col("weight")).alias("__held"))
            factor = F.coalesce(F.try_divide(F.col(f"wanted_{t.column}") * total, F.col("__held")), F.lit(0.0))
            raked = (raked.join(F.broadcast(held), F.col(t.column) == F.col("__value")).withColumn("__factor", factor)
                     .withColumn("weight", F.col("weight") * F.col("__factor"))
                     .withColumn("off", F.greatest("off", F.abs(F.col("__factor") - 1))).drop("__value", "__held", "__factor"))
        raked = raked.checkpoint()
        worst = raked.agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return raked.select(*cells.columns, "weight")


def calibrate(docs: DataFrame, targets: list[Target], token_budget: int | None = None) -> DataFrame:
    """Raked weight and expected copies of every source, language and topic.

    Returns source, lang, topic, tokens, weight and expected, one row per
    combination, read from a table in the shared folder so that Spark knows its
    size when it joins it. The expected copies hold ``token_budget`` tokens
    together; without a budget, as many as the documents have.
    """
    spark = docs.sparkSession
    cells = _measured(docs).groupBy("__mix.source", "__mix.lang", "__mix.topic").agg(
        F.sum("__mix.tokens").alias("tokens")).checkpoint()
    raked = rake(cells, targets)
    total = raked.agg(F.sum("tokens").alias("found"), F.sum(F.col("tokens") * F.col("weight")).alias("weighted")).first()
    budget = total.found if token_budget is None else token_budget
    path = run_scoped_dir(shared_dir(spark), "mixing-weights")
    raked.withColumn("expected", F.col("weight") * ((budget or 0) / (total.weighted or 1.0))).write.parquet(path)
    return spark.read.parquet(path)


def with_copies(docs: DataFrame, calibrated: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``__mix``: source, lang, topic, tokens, weight, expected, probability, copies and sampled.

    A document has the whole part of its expected copies, and one more if the
    rest and a hash of its id and the seed, read as a number from 0 to 1, reach
    1 together: the same copies in every run, and equally many for rows that
    repeat an id. NULL ids hash like any other value. ``probability`` is the
    chance of at least one copy, ``sampled`` whether there is one.
    """
    cells = calibrated.select(F.struct("source", "lang", "topic").alias("__cell"), F.struct(
        "weight", "expected", F.least(F.lit(1.0), "expected").alias("probability")).alias("__chance"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(F.col("__chance.expected") + draw)
    return (_measured(docs).withColumn("__cell", F.struct("__mix.source", "__mix.lang", "__mix.topic"))
            .join(cells, "__cell")
            .withColumn("__mix", F.struct("__mix.*", "__chance.*", copies.alias("copies"), (copies > 0).alias("sampled")))
            .drop("__cell", "__chance"))


def sampling_plan(docs: DataFrame, targets: list[Target], seed: int = 0, token_budget: int | None = None) -> DataFrame:
    """doc_id and the columns of ``with_copies`` for every row.

    NULL sources and languages form a group of their own, named ''. NULL and
    empty texts weigh one token. An empty table gives an empty plan.
    """
    narrow = docs.select("doc_id", "source", "lang", "text")
    return with_copies(narrow, calibrate(narrow, targets, token_budget), seed).select("doc_id", "__mix.*")


def sample_mixture(docs: DataFrame, targets: list[Target], seed: int = 0, token_budget: int | None = None) -> DataFrame:
    """The documents of the mixture with their own columns, one row for every copy."""
    mixed = with_copies(docs, calibrate(docs, targets, token_budget), seed)
    return (mixed.filter("__mix.sampled").withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__mix.copies")))
            .select(*docs.columns))
