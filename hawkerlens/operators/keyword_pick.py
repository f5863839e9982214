"""Maximal-marginal-relevance keyword picking.

Each review's candidates (term, vector, similarity to the review) are
gathered into one array per review by a grouped aggregate, then an
Arrow-batched ``mapInPandas`` runs the greedy pick with NumPy. A review's
candidate list is bounded by its distinct words, and the pick compares each
candidate only with the terms already chosen, so the work per review is
O(candidates x top_n).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hawkerlens.operators.python_stage import ship_package
from hawkerlens.operators.relational import join_on_key

DEFAULT_TOP_N = 5
DEFAULT_DIVERSITY = 0.5
# Scores are compared after rounding to this many decimals; ties go to the
# lexicographically smaller term.
SCORE_DECIMALS = 9

# Reviews whose terms are embedded in one call; their vectors are in memory together.
EMBEDDED_TOGETHER = 256

PICK_SCHEMA = "reviewId string, term string, pick int"


def mmr_order(terms: list[str], vectors: np.ndarray, sims: np.ndarray,
              top_n: int = DEFAULT_TOP_N, diversity: float = DEFAULT_DIVERSITY) -> list[str]:
    """Greedy MMR over one review's candidates.

    The first pick is the most similar term; each next one maximises
    ``(1-d)*sim - d*max(cos(term, picked))``. Terms with NaN similarity are
    never picked. ``terms`` must be sorted ascending so that ``argmax``
    (first maximum) breaks ties toward the smaller term.
    """
    ok = ~np.isnan(sims)
    if not ok.any() or top_n <= 0:
        return []
    norms = np.linalg.norm(vectors, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    unit = vectors / safe[:, None]
    available = ok.copy()
    first = np.where(available, np.round(sims, SCORE_DECIMALS), -np.inf)
    chosen = [int(np.argmax(first))]
    available[chosen[0]] = False
    # Highest cosine of each candidate to any picked term, updated per pick.
    max_to_picked = unit @ unit[chosen[0]]
    while len(chosen) < top_n and available.any():
        score = (1.0 - diversity) * sims - diversity * max_to_picked
        score = np.where(available, np.round(score, SCORE_DECIMALS), -np.inf)
        best = int(np.argmax(score))
        chosen.append(best)
        available[best] = False
        max_to_picked = np.maximum(max_to_picked, unit @ unit[best])
    return [terms[i] for i in chosen]


def _pick_batches(batches: Iterator[pd.DataFrame], top_n: int, diversity: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_ids, out_terms, out_picks = [], [], []
        for review_id, items in zip(pdf["reviewId"], pdf["items"]):
            if items is None or len(items) == 0:
                continue
            ordered = sorted(items, key=lambda it: it["term"])
            terms = [it["term"] for it in ordered]
            vectors = np.array([np.asarray(it["vec"], dtype=np.float64) for it in ordered])
            sims = np.array([np.nan if it["similarity"] is None else it["similarity"] for it in ordered],
                            dtype=np.float64)
            for pick, term in enumerate(mmr_order(terms, vectors, sims, top_n, diversity), start=1):
                out_ids.append(review_id)
                out_terms.append(term)
                out_picks.append(pick)
        yield pd.DataFrame({"reviewId": out_ids, "term": out_terms,
                            "pick": pd.Series(out_picks, dtype="int32")})


def pick_keywords(scored: DataFrame, top_n: int = DEFAULT_TOP_N,
                  diversity: float = DEFAULT_DIVERSITY) -> DataFrame:
    """MMR picks per review from ``(reviewId, term, vec, similarity)`` rows.

    Returns ``(reviewId, term, pick)`` with pick 1 for the first choice.
    """
    ship_package()
    grouped = scored.groupBy("reviewId").agg(
        F.collect_list(F.struct("term", "vec", "similarity")).alias("items"))
    return grouped.mapInPandas(lambda it: _pick_batches(it, top_n, diversity), PICK_SCHEMA)


def _embed_pick_batches(batches: Iterator[pd.DataFrame], embedder, top_n: int,
                        diversity: float, cache_bytes: int) -> Iterator[pd.DataFrame]:
    term_cache: dict[str, np.ndarray] = {}
    for pdf in (batch[i:i + EMBEDDED_TOGETHER] for batch in batches for i in range(0, len(batch), EMBEDDED_TOGETHER)):
        out_ids, out_terms, out_picks = [], [], []
        texts = pdf["processed"].tolist()
        docs = embedder.embed(texts) if len(texts) else np.zeros((0, 0))
        wanted = {t for terms in pdf["terms"] if terms is not None for t in terms}
        vector_bytes = next((v.nbytes for v in term_cache.values()), 0)
        if len(term_cache.keys() | wanted) * vector_bytes > cache_bytes:
            term_cache.clear()
        new_terms = sorted(wanted - term_cache.keys())
        if new_terms:
            for term, vec in zip(new_terms, embedder.embed(new_terms)):
                term_cache[term] = np.asarray(vec)
        for row, (review_id, terms) in enumerate(zip(pdf["reviewId"], pdf["terms"])):
            if terms is None or len(terms) == 0:
                continue
            ordered = sorted(set(terms))
            vectors = np.array([term_cache[t] for t in ordered], dtype=np.float64)
            doc = np.asarray(docs[row], dtype=np.float64)
            denom = np.linalg.norm(vectors, axis=1) * np.linalg.norm(doc)
            with np.errstate(invalid="ignore", divide="ignore"):
                sims = np.where(denom > 0, (vectors @ doc) / np.where(denom > 0, denom, 1.0), np.nan)
            for pick, term in enumerate(mmr_order(ordered, vectors, sims, top_n, diversity), start=1):
                out_ids.append(review_id)
                out_terms.append(term)
                out_picks.append(pick)
        yield pd.DataFrame({"reviewId": out_ids, "term": out_terms,
                            "pick": pd.Series(out_picks, dtype="int32")})


def pick_keywords_with_embedder(texts: DataFrame, cands: DataFrame, embedder,
                                top_n: int = DEFAULT_TOP_N, diversity: float = DEFAULT_DIVERSITY,
                                cache_bytes: int = 64 * 1024 ** 2) -> DataFrame:
    """MMR picks where a sentence embedder scores candidates against the text.

    Only text crosses the shuffle: each review's candidate terms are grouped
    and joined to its text, and one Arrow batch embeds the texts and their
    terms and runs the pick. A cache of ``cache_bytes`` per task keeps the vectors of
    repeated terms.
    """
    ship_package()
    grouped = cands.groupBy("reviewId").agg(F.collect_list("term").alias("terms"))
    rows = join_on_key(texts.select("reviewId", "processed"), grouped, "reviewId")
    return rows.mapInPandas(lambda it: _embed_pick_batches(it, embedder, top_n, diversity, cache_bytes),
                            PICK_SCHEMA)
