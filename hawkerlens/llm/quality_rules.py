"""Quality rules learned as an ordered list of threshold conditions.

Rules that reject poor documents are learned from statistics of labelled ones
by sequential covering: grow a conjunction of thresholds on one part of the
rows, prune it on the other, keep it if it is mostly right there, remove what
it covers and go on. The result reads like hand-written rules and runs as one
Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.llm.labelled import labelled_sample

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_WINDOW = 8
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_echoes")

# Shares of a text that rules may test, from the counts above. Length and word
# length are left out: they tell languages and genres apart, not quality.
FEATURES = {
    "symbol_share": "n_symbols / word_chars",
    "upper_share": "n_upper / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "echo_share": "n_echoes / n_words",
}


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found more than once."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[place] > 1)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + _WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(cover)))


def count_text(text: str) -> tuple[int, ...]:
    """The counts named in ``_STATS`` for one whole text.

    Words are runs of anything but ASCII white space. Echoes are words equal to
    the one before; upper-case letters are A-Z.
    """
    raw = text.encode()
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, _SPACE))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    upper = len(raw) - len(raw.translate(None, _UPPER))
    return (len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated_words(words), upper,
            sum(map(bytes.__eq__, words, words[1:])))


def text_counts(text: str = "text") -> Column:
    """Struct column of the counts; a NULL text is empty."""
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=list(_STATS), dtype="int64")


    return F.pandas_udf(count, ", ".join(f"{name} long" for name in _STATS))(F.coalesce(F.col(text), F.lit("")))


def feature(name: str) -> Column:
    """A rule feature from the struct column ``__counts``; NULL for texts without words."""
    top, _, bottom = FEATURES[name].partition(" / ")
    return F.try_divide(F.col(f"__counts.{top}").cast("double"), F.col(f"__counts.{bottom}"))


@dataclass(frozen=True)
class Condition:
    """One threshold: feature >= value, or feature <= value."""

    feature: str
    at_least: bool
    value: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        column = table[self.feature].to_numpy()
        return column >= self.value if self.at_least else column <= self.value

    def column(self) -> Column:
        return feature(self.feature) >= self.value if self.at_least else feature(self.feature) <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.value:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), dtype=bool)


def _grow(table: pd.DataFrame, poor: np.ndarray, weight: np.ndarray, thresholds: dict[str, np.ndarray]) -> Rule:
    """Add the condition with the highest information gain until only poor rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(table), dtype=bool)
    while (weight * (inside & ~poor)).sum() > 0 and len(rule) < 4:
        hits, all_ = (weight * (inside & poor)).sum(), (weight * inside).sum()
        best = (1e-9, None)
        for feature, values in thresholds.items():
            for value in values:
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(value))
                    covered = weight * (inside & condition.holds(table))
                    p, both = covered[poor].sum(), covered.sum()
                    if p and (gain := p * (np.log2(p / both) - np.log2(hits / all_))) > best[0]:
                        best = (gain, condition)
        if best[1] is None:
            break
        inside &= best[1].holds(table)
        # As strict as the poor rows that it covers allow.
        values = table[best[1].feature][inside & poor]
        rule.append(replace(best[1], value=float(values.min() if best[1].at_least else values.max())))
        inside &= rule[-1].holds(table)
    return tuple(rule)


def _worth(rule: Rule, table: pd.DataFrame, poor: np.ndarray, weight: np.ndarray) -> float:
    """(poor - good) / (poor + good) among the rows covered."""
    covered = weight * _covered(rule, table)
    return float((covered[poor].sum() - covered[~poor].sum()) / max(covered.sum(), 1e-9))


def learn_rules(table: pd.DataFrame, poor: np.ndarray, weight: np.ndarray | None = None, min_worth: float = 0.8,
                max_rules: int = 12, n_thresholds: int = 48, min_cover: float = 0.02) -> list[Rule]:
    """An ordered list of rules that each reject mostly poor rows.

    A rule is kept when it is worth ``min_worth`` (0.8: nine in ten poor) on
    the third of the rows that it was not grown on, and covers ``min_cover`` of
    the poor ones there. No poor rows, no rules.
    """
    weight = np.ones(len(table)) if weight is None else weight
    part = np.arange(len(table)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(table), dtype=bool)
    steps = np.linspace(0, 1, n_thresholds)
    while len(rules) < max_rules and (left & poor & ~part).any() and (left & poor & part).any():
        grow, prune = left & ~part, left & part
        thresholds = {f: np.unique(np.concatenate([np.nanquantile(table[f][grow & side], steps)
                                                   for side in (poor, ~poor) if (grow & side).any()])) for f in FEATURES}
        rule = _grow(table[grow], poor[grow], weight[grow], thresholds)
        seen = table[prune], poor[prune], weight[prune]
        while len(rule) > 1 and _worth(rule[:-1], *seen) >= _worth(rule, *seen):
            rule = rule[:-1]
        covered = (seen[2] * (_covered(rule, seen[0]) & seen[1])).sum()
        if not rule or _worth(rule, *seen) < min_worth or covered < min_cover * (weight * (poor & part)).sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, table)
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that rejects a row, else NULL."""
    decision = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        decision = F.when(holds, number).otherwise(decision)
    return decision


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Learn the rules from at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, F.col("quality"), (0, 1), max_rows)
    table = (sample.select("label", "weight", text_counts().alias("__counts"))
             .select("label", "weight", *(feature(name).alias(name) for name in FEATURES)).dropna().toPandas()
             .sort_values(["label", *FEATURES], ignore_index=True))
    return learn_rules(table, table["label"].to_numpy() == 0, table["weight"].to_numpy())


def _judged(docs: DataFrame, rules: list[Rule], min_words: int, max_repeat_percent: int) -> DataFrame:
    """Add ``__judged``: the counts, base_failed, rule and kept."""
    counts = F.col("__counts")
    base_failed = ((counts["n_words"] < min_words)
                   | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
    rejected_by = rule_number(rules)
    return (docs.withColumn("__counts", text_counts())
            .withColumn("__judged", F.struct("__counts.*", base_failed.alias("base_failed"), rejected_by.alias("rule"),
                                             (~base_failed & rejected_by.isNull()).alias("kept"))))


def judge_documents(docs: DataFrame, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """doc_id, the text's counts, base_failed, rule and kept for every document.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` % of them in repeated windows; NULL and
    empty texts have no words and fail. ``rule`` is the number of the learned
    rule that rejects it, if any. Repeated rows are judged alike.
    """
    return _judged(docs.select("doc_id", "text"), rules, min_words, max_repeat_percent).select("doc_id", "__judged.*")


def keep_good(docs: DataFrame, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns."""
    return _judged(docs, rules, min_words, max_repeat_percent).filter("__judged.kept").select(*docs.columns)
