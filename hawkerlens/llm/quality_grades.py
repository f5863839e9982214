"""Expected quality grades from an ordinal regression over hashed text.

Graded ratings have an order but no even distances. A cumulative-link model
keeps one weight vector for all grades and one threshold for each step:
P(grade > j) = sigmoid(score - threshold j), with rising thresholds. That gives
the expected grade and the probability of every "at least this good".
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hawkerlens.llm.labelled import held_out, labelled_sample

HASH_BITS = 18
# Letters and digits by kind, so that word forms can be hashed beside words.
_FORMS = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b > 127 else b
               for b in range(256))


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(indices, values) of a whole text.

    Hashes every lower-cased word, the form of its first and last letters
    (which shows symbols, capitals and numbers) and a mark for words that
    repeat the one before. Values are log counts over the log text length.
    """
    raw = text.encode()
    words = raw.lower().split()
    if not words:
        return np.zeros(1, dtype=np.int32), np.ones(1, dtype=np.float32)
    forms = [b"\0" + w[:1] + w[-3:] for w in raw.translate(_FORMS).split()]
    echoes = [b"\0\0"] * sum(a == b for a, b in pairwise(words))
    tokens = [*words, *forms, *echoes]
    hashes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens)) >> np.uint32(32 - HASH_BITS)
    index, count = np.unique(hashes, return_counts=True)
    return index.astype(np.int32), (np.log1p(count) / np.log1p(len(words))).astype(np.float32)


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and the rising thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, text: str) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ..."""
        index, value = hashed_features(text)
        return _sigmoid(float(self.weights[index] @ value) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, weight: np.ndarray, n_grades: int,
        epochs: int = 8, batch: int = 64, rate: float = 0.2, ridge: float = 1e-6, min_share: float = 0.005) -> GradeModel:
    """Maximum likelihood by AdaGrad over small batches in a fixed order.

    Thresholds are the first one plus positive steps, so they stay ordered.
    Features of fewer than ``min_share`` of the texts get no weight.
    """
    n_texts = np.bincount(np.concatenate([np.zeros(0, np.int64), *(i for i, _ in features)]), minlength=1 << HASH_BITS)
    common = n_texts >= max(2, min_share * len(features))
    features = [(index[common[index]], value[common[index]]) for index, value in features]
    w, w_sum = np.zeros(1 << HASH_BITS), np.full(1 << HASH_BITS, 1e-6)
    t = np.zeros(n_grades - 1)
    t_sum = np.full(n_grades - 1, 1e-6)
    weight = weight / weight.mean() if len(weight) else weight
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(grades)), max(1, len(grades) // batch)):
            if not len(rows):
                continue
            index = np.concatenate([features[i][0] for i in rows])
            value = np.concatenate([features[i][1] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[i][0]) for i in rows])
            score = np.bincount(row, weights=w[index] * value, minlength=len(rows))
            cuts = np.concatenate([t[:1], t[0] + np.cumsum(np.exp(t[1:]))])
            above = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - cuts), np.zeros(len(rows))])
            slope = above * (1 - above)
            own, place = grades[rows], np.arange(len(rows))
            chance = np.maximum(above[place, own] - above[place, own + 1], 1e-9)
            share = weight[rows] / len(rows) / chance
            by_score = share * (slope[place, own + 1] - slope[place, own])
            by_cut = np.zeros((len(rows), n_grades + 1))
            by_cut[place, own] += share * slope[place, own]
            by_cut[place, own + 1] -= share * slope[place, own + 1]
            by_cut = by_cut[:, 1:-1].sum(axis=0)
            by_step = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(t[1:])])
            touched, place_of = np.unique(index, return_inverse=True)
            grad = np.bincount(place_of, weights=by_score[row] * value) + ridge * w[touched]
            w_sum[touched] += grad ** 2
            w[touched] -= rate * grad / np.sqrt(w_sum[touched])
            t_sum += by_step ** 2
            t -= rate * by_step / np.sqrt(t_sum)
    return GradeModel(w.astype(np.float32), np.concatenate([t[:1], t[0] + np.cumsum(np.exp(t[1:]))]))


def train(docs: DataFrame, ratings: DataFrame, grade: Column, n_grades: int, max_rows: int = 12_000) -> GradeModel:
    """Fit on at most ``max_rows`` rated documents; ``grade`` is 0 to n_grades - 1."""
    columns = "index array<int>, value array<float>"

    @F.pandas_udf(columns)
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([hashed_features(t) for t in texts], columns=["index", "value"])

    sample = labelled_sample(docs, ratings, grade, tuple(range(n_grades)), max_rows)
    rows = sample.select("label", "weight", hashed("text").alias("x")).select("label", "weight", "x.*").toArrow().to_pandas()
    return fit(list(zip(rows["index"], rows["value"])), rows["label"].to_numpy(np.int64),
               rows["weight"].to_numpy(float), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel, keep_from: int = 1) -> DataFrame:
    """doc_id, held_out, expected_grade, tail_probabilities and kept.

    ``tail_probabilities`` lists P(grade >= 1), P(grade >= 2) and so on; their
    sum is the expected grade. A document is kept when a grade of at least
    ``keep_from`` is likelier than not. NULL texts are read as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tails = F.pandas_udf(lambda texts: texts.map(lambda t: shared.value.tail_probabilities(t).astype(float)),
                         "array<double>")
    return (docs.select("doc_id", held_out().alias("held_out"),
                        tails(F.coalesce("text", F.lit(""))).alias("tail_probabilities"))
            .select("doc_id", "held_out",
                    F.aggregate("tail_probabilities", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
                    "tail_probabilities", (F.col("tail_probabilities")[keep_from - 1] >= 0.5).alias("kept")))
