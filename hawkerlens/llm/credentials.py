"""Secrets in texts: strong ones by their form, weak ones by what stands near them.

An access key id, a long value assigned to a name like "token" and a long
hexadecimal run are secrets wherever they stand. A user name, a short password,
a bare key of 40 characters or a service address means little alone. They are
reported only when they complete one another within a scope, which is a block
of text without an empty line: a secret and an identifier no more than
``REACH`` characters apart, and an address that has both near it.

The parts meet in an interval join. Each block is cut into bins of ``REACH``
characters, every bin is reduced to its first and last part of each role, and a
weak part looks at its own bin and the two beside it. So the work grows with the
parts, however many stand in one place. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.sources import store

REACH = 400

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
MIN_ASSIGNED = 12

ASSIGN, ACCESS, HEX = "assign", "access", "hex"
IDENTIFIER, SECRET, ENDPOINT, BREAK = "identifier", "secret", "endpoint", "break"

# Patterns by kind. Runs of 18 and 16 characters are asked for in the pattern:
# if a whole run is too short, so is every part of it.
STRONG_PATTERNS = {ASSIGN: _SECRET_NAME + _ASSIGNED + _VALUE, ACCESS: r"AKIA[A-Z0-9]{14,}", HEX: r"[0-9a-f]{16,}"}
WEAK_PATTERNS = {
    IDENTIFIER: r"\b(?i:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id)" + _ASSIGNED + r"[A-Za-z0-9@_.+-]{3,}",
    SECRET: r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
            r"|\b(?i:pass|pwd|passphrase|credentials?)" + _ASSIGNED + r"(?=[^\s\"']*[0-9])[^\s\"',;]{6,}",
    ENDPOINT: r"\b(?i:https?|s?ftp|ssh|mysql|postgres(?:ql)?|mongodb(?:\+srv)?|redis|amqps?|jdbc:[a-z0-9]+)://[^\s\"'<>]+",
}
_EMPTY_LINE = r"\n[\x20\t\r]*\n"
KINDS = (*STRONG_PATTERNS, *WEAK_PATTERNS)
# What each kind contributes to a credential.
ROLES = {ASSIGN: SECRET, HEX: SECRET, ACCESS: IDENTIFIER, IDENTIFIER: IDENTIFIER, SECRET: SECRET, ENDPOINT: ENDPOINT}


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Matches in order: kind, number, characters since the match before, own characters, and whether it is strong.

    The pieces between matches give the positions, which Spark's pattern
    functions do not return. A text without a match is only searched once.
    """
    def is_strong(match: Column) -> Column:
        if kind == ASSIGN:
            return F.length(F.regexp_extract(match, pattern, 1)) >= MIN_ASSIGNED
        return F.lit(kind in STRONG_PATTERNS)

    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))
    # One more piece follows the last match.
    found = F.transform(F.filter(pairs, lambda pair: pair["0"].isNotNull()), lambda pair, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(pair["1"]).alias("gap"), F.length(pair["0"]).alias("size"),
        is_strong(pair["0"]).alias("strong"), pair["0"].rlike("[0-9]").alias("has_digit")))
    return F.when(text.rlike(pattern), found).otherwise(F.expr(_NO_MATCHES))


_NO_MATCHES = "cast(array() as array<struct<kind string, nth int, gap int, size int, strong boolean, has_digit boolean>>)"


def _placed(texts: DataFrame) -> DataFrame:
    """row, doc_id, kind, start, end, strong and the number of the block, for every match and empty line."""
    by_kind = Window.partitionBy("row", "kind").orderBy("nth")
    in_text = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(by_kind)
    return (texts.select("row", "doc_id", F.inline("found")).repartition("row")
            .withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .withColumn("block", F.count_if(F.col("kind") == BREAK).over(in_text))
            .withColumn("covered", F.coalesce(F.max(F.when(F.col("strong"), F.col("end"))).over(in_text) >= F.col("end"), F.lit(False)))
            .select("row", "doc_id", "kind", "start", "end", "strong", "block", "covered", "has_digit"))


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that complete a credential with others in their block."""
    # An assigned value that is too short to be strong is a weak secret if it has a digit.
    kind = F.when((F.col("kind") == ASSIGN) & ~F.col("strong"), SECRET).otherwise(F.col("kind"))
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("kind")]
    usable = (parts.filter((F.col("kind") != BREAK) & (F.col("strong") | ~F.col("covered")) & ((F.col("kind") != ASSIGN) | F.col("strong") | F.col("has_digit")))
              .withColumn("role", role).withColumn("kind", kind).withColumn("bin", F.floor(F.col("start") / reach)))
    edges = usable.groupBy("row", "block", "bin").agg(*(
        edge(F.when(F.col("role") == r, F.col("start"))).alias(f"{name}_{r}")
        for r in (IDENTIFIER, SECRET) for edge, name in ((F.min, "first"), (F.max, "last"))))
    asking = usable.filter(~F.col("strong")).withColumn("bin", F.explode(F.array(*(F.col("bin") + d for d in (-1, 0, 1)))))

    def near(r: str) -> Column:
        """Whether the joined bin has a part of role ``r`` within reach."""
        return F.coalesce((F.abs(F.col(f"first_{r}") - F.col("start")) <= reach) | (F.abs(F.col(f"last_{r}") - F.col("start")) <= reach), F.lit(False))

    met = (asking.join(edges, ["row", "block", "bin"]).groupBy("row", "doc_id", "kind", "role", "start", "end")
           .agg(*(F.bool_or(near(r)).alias(f"near_{r}") for r in (IDENTIFIER, SECRET))))
    return (met.filter((F.col("near_identifier") | (F.col("role") == IDENTIFIER)) & (F.col("near_secret") | (F.col("role") == SECRET)))
            .select("row", "doc_id", "kind", "start", "end", F.lit(True).alias("reported")))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """doc_id and ``spans`` of every document: an array of start, kind_order, end and kind, in text order.

    Positions count code points from 0, the end excluded; ``kind_order`` is the
    kind's place in ``KINDS``. One row per input row, repeats and NULL ids
    included. A NULL or empty text has no spans. Other columns play no part.
    """
    text = F.coalesce("text", F.lit(""))
    strong = [_matches(text, pattern, kind) for kind, pattern in STRONG_PATTERNS.items()]
    weak = [_matches(text, pattern, kind) for kind, pattern in WEAK_PATTERNS.items()]
    found = docs.select("doc_id", text.alias("text"), F.concat(*strong, *weak).alias("found"))
    # Blocks matter only where a weak part is not alone.
    several = (F.size("found") > 1) & F.exists("found", lambda part: ~part["strong"])
    breaks = F.when(several, _matches(F.col("text"), _EMPTY_LINE, BREAK)).otherwise(F.expr(_NO_MATCHES))
    texts = store.stage(found.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat("found", breaks).alias("found")),
                        "secret-parts")
    parts = _placed(texts.filter(F.size("found") > 0))
    reported = parts.select("row", "doc_id", "kind", "start", "end", F.col("strong").alias("reported")).unionByName(
        _linked(parts, reach))
    kind_order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(F.col("start").cast("long").alias("start"), kind_order.alias("kind_order"), F.col("end").cast("long").alias("end"), "kind")
    with_parts = reported.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("reported"), span))).alias("spans"))
    without = texts.filter(F.size("found") == 0).select(
        "doc_id", F.expr("cast(array() as array<struct<start long, kind_order int, end long, kind string>>)").alias("spans"))
    return with_parts.select("doc_id", "spans").unionByName(without)
