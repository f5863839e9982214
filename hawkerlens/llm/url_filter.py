"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path. It fits the host and all its subdomains when
the URL's path starts with the rule's. Every URL is expanded into the host
suffixes and path folders that a rule could name, and the expressions meet the
rules in an equi-join on the first four bytes of their SHA-256 digests. A match
counts once the full digests agree and the rest of the rule's path fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8


def url_host(url: str = "url") -> Column:
    """Lower-cased text between the first '://' and the next '/', '?' or '#'."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _host_suffixes(host: Column, most_labels: Column) -> Column:
    """The last 1, 2, ... ``most_labels`` labels of a host."""
    labels = F.split(host, r"\.")
    depth = F.least(F.size(labels), most_labels)
    return F.transform(F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_folders(path: Column, most_folders: Column) -> Column:
    """'', then the path up to its first, second, ... slash."""
    parts = F.split(path, "/")
    depth = F.least(F.size(parts) - 1, most_folders)
    return F.transform(F.sequence(F.lit(0), depth), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _prepared(rules: DataFrame) -> DataFrame:
    """Rules keyed by the digest of their host and the folders of their path.
    Of rules with the same host and path, block wins."""
    path = F.coalesce("path", F.lit(""))
    return (rules.filter(F.coalesce("host", F.lit("")) != "")
            .select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), path.alias("rule_path"), "verdict")
            .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict"))
            .withColumn("folders", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))
            .withColumn("rule_digest", F.sha2(F.concat_ws(" ", "rule_host", "folders"), 256))
            .withColumn("prefix", F.left("rule_digest", F.lit(_PREFIX_HEX_DIGITS))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    ``rules`` has host, path and verdict ('allow' or 'block'). The longest
    fitting rule wins, of equally long ones that with the longer host; pages
    without a rule have a NULL rule and the ``default`` verdict. Rules without
    a host never fit. NULL URLs and those without '://' have an empty host and
    path. URLs are expanded only as deep as the deepest rule, which loses no
    match, and each distinct host and path once.
    """
    known = _prepared(rules)
    deepest = known.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                        F.max(F.size(F.split("folders", "/")) - 1).alias("folders")).first()
    split = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    if deepest.labels is None:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    expressions = (split.select("host", "path").filter("host <> ''").distinct()
                   .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), F.lit(deepest.labels))))
                   .withColumn("folder", F.explode(_path_folders(F.col("path"), F.lit(deepest.folders))))
                   .withColumn("digest", F.sha2(F.concat_ws(" ", "suffix", "folder"), 256))
                   .withColumn("prefix", F.left("digest", F.lit(_PREFIX_HEX_DIGITS))))
    rule = F.concat("rule_host", "rule_path")
    fitting = expressions.join(known, "prefix").filter(
        (F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path")))
    best = fitting.groupBy("host", "path").agg(F.max_by(
        F.struct(rule.alias("rule"), F.col("rule_verdict").alias("verdict")),
        F.struct(F.length(rule), F.length("rule_host"))).alias("best"))
    return (split.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
