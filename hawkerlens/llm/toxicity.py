"""Toxicity scores from a classifier that ignores which group a text names.

A linear model over the distinct words of a text, and over the beginnings that
several of its words share, is fitted on labelled documents. Labelled toxic text names some groups more often than others, so a
plain fit gives words such as "muslims" a weight and rejects neutral mentions.
The fit therefore swaps every identity term in the labelled texts for the other
terms of its kind and for a neutral noun, and penalises the squared change of
the score between a text and its swapped copies.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.llm.labelled import held_out, labelled_sample
from hawkerlens.session import small_python_batches

_WORD = re.compile(r"\w+")

# Terms that name people by group. Terms in one row can take each other's place.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "single"),
    ("black", "white", "asian", "african", "latino", "european", "local"),
    ("immigrants", "refugees", "foreigners", "locals", "people"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
_IDENTITY_WORDS = frozenset(term for row in IDENTITY_TERMS for term in row)


def text_features(text: str) -> set[str]:
    """The distinct words of a text and their beginnings of 5 and 7 letters.

    ``begin*`` stands for a longer word with that beginning, ``begin**`` for
    two different ones, so inflected and compound insults count together.
    Identity terms count as words alone: a swap then replaces all they add.
    """
    words = set(_WORD.findall(text.lower()))
    others = words - _IDENTITY_WORDS
    families = Counter([w[:5] + "*" for w in others if len(w) > 5] + [w[:7] + "*" for w in others if len(w) > 7])
    return words.union(families, [family + "*" for family, n in families.items() if n > 1])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds weights of single features; others weigh nothing."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability that the whole text is toxic."""
        known = text_features(text).intersection(self.weights) if text else ()
        logit = self.bias + sum(self.weights[w] for w in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _swaps(terms: tuple[tuple[str, ...], ...], vocabulary: dict[str, int],
           mentions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns whose words trade places in the swapped texts, with the number
    of labelled texts that hold the first one."""
    pairs = [(vocabulary[a], vocabulary[b]) for row in terms for a in row for b in row if a != b]
    left, right = (np.array(side, dtype=np.int64) for side in zip(*pairs))
    return left, right, mentions[left]


def fit_weights(rows: np.ndarray, cols: np.ndarray, label: np.ndarray, weight: np.ndarray, vocabulary: dict[str, int],
                terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, counterfactual: float = 1.0,
                ridge: float = 1e-5, steps: int = 500) -> ToxicityModel:
    """Weighted logistic regression with the counterfactual penalty.

    ``rows`` and ``cols`` list which text holds which word of ``vocabulary``
    (all identity terms must be in it). ``counterfactual`` 0 gives the plain
    classifier. Adam on the full sample; nothing random.
    """
    n_texts, n_words = len(label), len(vocabulary)
    if not n_texts or label.min() == label.max():
        return ToxicityModel(5.0 if n_texts and label[0] else -5.0, {})
    share = weight / weight.sum()
    left, right, mentions = _swaps(terms, vocabulary, np.bincount(cols, minlength=n_words))
    penalty = counterfactual * mentions / max(1, mentions.sum())
    w = np.zeros(n_words + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logit = w[-1] + np.bincount(rows, weights=w[cols], minlength=n_texts)
        error = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label)
        grad = np.append(np.bincount(cols, weights=error[rows], minlength=n_words) + ridge * w[:-1], error.sum())
        change = 2 * penalty * (w[left] - w[right])
        grad[:-1] += np.bincount(left, weights=change, minlength=n_words)
        grad[:-1] -= np.bincount(right, weights=change, minlength=n_words)
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad ** 2
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(float(w[-1]), {word: float(w[i]) for word, i in vocabulary.items() if w[i]})


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
          min_chi2: float = 15.0, counterfactual: float = 1.0) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents.

    Spark counts in how many texts of each class every word occurs and keeps
    every word associated with the label (chi-square of at least ``min_chi2``).
    Only their occurrences reach the driver, which the sample bounds. Texts go to
    Python in small batches, here and in later queries of the session.
    """
    small_python_batches(docs.sparkSession)

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(text_features(t)))

    sample = labelled_sample(docs, labels, F.col("toxic"), (0, 1), max_rows).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    facts = sample.select("row", "label", "weight").toPandas()
    label, n = facts["label"].to_numpy(float), len(facts)
    toxic = float(label.sum())
    words = sample.select("row", "label", F.explode(distinct_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("df"),
                                       F.sum("label").cast("double").alias("hits"))
    gap = F.col("hits") * n - F.col("df") * toxic
    chi2 = gap * gap * n / F.greatest(F.lit(1.0), F.col("df") * (n - F.col("df")) * toxic * (n - toxic))
    listed = (counts.filter(F.col("df") >= 2).withColumn("chi2", chi2).filter(F.col("chi2") >= min_chi2)
              .orderBy("word").select("word").toPandas()["word"])
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*listed, *(t for row in IDENTITY_TERMS for t in row)]))}
    known = docs.sparkSession.createDataFrame(list(vocabulary.items()), "word string, col int")
    found = words.join(F.broadcast(known), "word").select("row", "col").toArrow().to_pandas()
    order = pd.Series(range(n), index=facts["row"])
    return fit_weights(order.loc[found["row"]].to_numpy(np.int64), found["col"].to_numpy(np.int64), label,
                       facts["weight"].to_numpy(float), vocabulary, counterfactual=counterfactual)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score column: the probability that the whole text is toxic."""
    score = F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), "double")
    return score(F.coalesce(F.col(text), F.lit("")))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5).

    One row per input row, repeats included. A NULL or empty text holds no
    words and gets the model's base rate. Other columns play no part.
    """
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
