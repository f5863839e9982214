"""Keyword candidates, similarity, MMR picks, lemmas and topic scores.

Vocabulary vectors and review texts are made up for the tests.
"""

import math
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hawkerlens.operators.keyword_pick import _embed_pick_batches, mmr_order, pick_keywords
from hawkerlens.operators.models import HashingEmbedder, embed_column
from hawkerlens.plans import keywords as K
from hawkerlens.plans import topics as TP

VOCAB_SCHEMA = "term string, lemma string, is_stop boolean, vector array<float>"


def _vocab(spark):
    rows = [("tasty", None, False, [4.0, 3.0]), ("tastier", "tasty", False, [3.0, 4.0]),
            ("cheap", None, False, [5.0, -12.0]), ("the", None, True, [1.0, 1.0]),
            ("zero", None, False, [0.0, 0.0])]
    return spark.createDataFrame(rows, VOCAB_SCHEMA)


def test_candidates_drop_stop_words_and_keep_unknown_words(spark):
    texts = spark.createDataFrame([("r1", "The café's rice, the RICE: a 10"), ("r2", "a !")], "reviewId string, processed string")
    got = sorted((r.reviewId, r.term) for r in K.candidates(texts, K.vocab_stop_terms(_vocab(spark))).collect())
    assert got == [("r1", "10"), ("r1", "café"), ("r1", "rice")]


def test_cosines_against_review_vector(spark):
    # The review vector of tasty+tastier+cheap is (12, -5); cosines follow.
    texts = spark.createDataFrame([("r1", "tasty tastier cheap the")], "reviewId string, processed string")
    vocab = _vocab(spark)
    scored = {r.term: r.similarity for r in K.scored_by_vocab(K.candidates(texts, K.vocab_stop_terms(vocab)), vocab).collect()}
    doc = np.array([12.0, -5.0])
    for term, vec in {"tasty": [4, 3], "tastier": [3, 4], "cheap": [5, -12]}.items():
        v = np.array(vec, dtype=float)
        assert math.isclose(scored[term], v @ doc / (np.linalg.norm(v) * np.linalg.norm(doc)), rel_tol=1e-12)


def test_mmr_known_answer():
    terms = ["cheap", "tastier", "tasty"]
    vecs = np.array([[5.0, -12.0], [3.0, 4.0], [4.0, 3.0]])
    sims = np.array([0.384615, 0.6, 0.8])
    assert mmr_order(terms, vecs, sims, top_n=2, diversity=0.5) == ["tasty", "cheap"]
    assert mmr_order(terms, vecs, sims, top_n=2, diversity=0.0) == ["tasty", "tastier"]
    assert mmr_order(terms, vecs, np.array([np.nan, np.nan, np.nan]), 5, 0.5) == []


def _brute_force_mmr(terms, vecs, sims, top_n, d):
    """Straightforward MMR: recompute every score from scratch at each step."""
    unit = [v / np.linalg.norm(v) if np.linalg.norm(v) > 0 else v for v in vecs]
    picked = []
    pool = [i for i in range(len(terms)) if not np.isnan(sims[i])]
    while pool and len(picked) < top_n:
        def score(i):
            if not picked:
                return round(sims[i], 9)
            return round((1 - d) * sims[i] - d * max(float(unit[i] @ unit[j]) for j in picked), 9)
        best = max(pool, key=lambda i: (score(i), [-ord(c) for c in terms[i]]))
        best_score = score(best)
        best = min((i for i in pool if score(i) == best_score), key=lambda i: terms[i])
        picked.append(best)
        pool.remove(best)
    return [terms[i] for i in picked]


def test_mmr_matches_brute_force_on_random_inputs():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 12)
        terms = sorted({"".join(rng.choice("abcde") for _ in range(3)) for _ in range(n)})
        vecs = np.array([[rng.choice([-2, -1, 0, 1, 2, 3]) for _ in range(3)] for _ in terms], dtype=float)
        sims = np.array([rng.choice([np.nan, 0.5, 0.25, rng.random()]) for _ in terms])
        d = rng.choice([0.0, 0.5, 0.7])
        assert mmr_order(terms, vecs, sims, 5, d) == _brute_force_mmr(terms, vecs, sims, 5, d)


def test_pick_keywords_distributed(spark):
    rows = [("r1", "tasty", [4.0, 3.0], 0.8), ("r1", "tastier", [3.0, 4.0], 0.6), ("r1", "cheap", [5.0, -12.0], 0.384615),
            ("r2", "zero", [0.0, 0.0], None)]
    scored = spark.createDataFrame(rows, "reviewId string, term string, vec array<double>, similarity double")
    got = sorted((r.reviewId, r.pick, r.term) for r in pick_keywords(scored, 2, 0.5).collect())
    assert got == [("r1", 1, "tasty"), ("r1", 2, "cheap")]


def test_lemmas_are_one_step_and_merge(spark):
    picks = spark.createDataFrame([("r1", "tasty", 1), ("r1", "tastier", 2), ("r1", "cheap", 3)], "reviewId string, term string, pick int")
    got = sorted(r.keyword for r in K.lemmatize(picks, _vocab(spark)).collect())
    assert got == ["cheap", "tasty"]


def test_vocab_keywords_keep_reviews_without_keywords(spark):
    texts = spark.createDataFrame([("r1", "tasty tastier cheap"), ("r2", "the the"), ("r3", ""), ("r4", "zero")],
                                  "reviewId string, processed string")
    got = sorted((r.reviewId, r.keyword or "") for r in K.vocab_keywords(texts, _vocab(spark)).collect())
    assert got == [("r1", "cheap"), ("r1", "tasty"), ("r2", ""), ("r3", ""), ("r4", "")]


def test_embedder_keywords_laws(spark):
    texts = spark.createDataFrame([("r1", "Tasty chicken rice, cheap and tasty"), ("r2", "!!"), ("r3", "")],
                                  "reviewId string, processed string")
    rows = K.embedder_keywords(texts, HashingEmbedder(64), K.vocab_stop_terms(_vocab(spark)), _vocab(spark)).collect()
    per = {}
    for r in rows:
        per.setdefault(r.reviewId, []).append(r.keyword)
    assert set(per) == {"r1", "r2", "r3"}
    assert per["r2"] == [None] and per["r3"] == [None]
    assert 1 <= len(per["r1"]) <= 5 and set(per["r1"]) <= {"tasty", "chicken", "rice", "cheap", "and"}


def test_embeddings_are_deterministic(spark):
    texts = spark.createDataFrame([("a", "same text"), ("b", "same text"), ("c", "other")], "reviewId string, processed string")
    got = {r.reviewId: r.vector for r in embed_column(texts.repartition(3), "reviewId", "processed", HashingEmbedder(32)).collect()}
    assert got["a"] == got["b"] and len(got["c"]) == 32


def test_softmax_and_rank(spark):
    logits = spark.createDataFrame([("r1", [0.0, 0.0, math.log(6), math.log(2)]), ("r2", [0.0, 0.0, 0.0, 0.0])],
                                   "reviewId string, logits array<double>")
    got = {(r.reviewId, r.rank): (r.labels, r.scores) for r in TP.rank_topics(logits).collect()}
    assert [got[("r1", k)][0] for k in (1, 2, 3, 4)] == ["taste", "service", "price", "portion"]
    assert [round(got[("r1", k)][1], 9) for k in (1, 2, 3, 4)] == [0.6, 0.2, 0.1, 0.1]
    assert [got[("r2", k)] for k in (1, 2, 3, 4)] == [("price", 0.25), ("portion", 0.25), ("taste", 0.25), ("service", 0.25)]


def test_seeded_topics_skip_blank_texts(spark):
    texts = spark.createDataFrame([("r1", "Cheap price, big portion"), ("r2", "   "), ("r3", "slow service slow")],
                                  "reviewId string, processed string")
    seeds = spark.createDataFrame([("price", 1, "price"), ("price", 1, "cheap"), ("portion", 2, "portion"),
                                   ("portion", 2, "big"), ("taste", 3, "tasty"), ("service", 4, "service"),
                                   ("service", 4, "slow")], "label string, label_order int, seed_word string")
    rows = TP.seeded_topics(texts, K.vocab_stop_terms(_vocab(spark)), seeds).collect()
    assert {r.reviewId for r in rows} == {"r1", "r3"}
    r1 = {r.labels: r for r in rows if r.reviewId == "r1"}
    assert r1["price"].rank == 1 and r1["portion"].rank == 2
    assert math.isclose(sum(r.scores for r in rows if r.reviewId == "r3"), 1.0, rel_tol=1e-9)


def test_heavy_hitters_close_to_exact(spark):
    words = spark.range(0, 20000).select(F.concat(F.lit("w"), (F.col("id") % 37 * (F.col("id") % 3)).cast("string")).alias("keyword"))
    exact = {r.keyword: r["count"] for r in words.groupBy("keyword").count().collect()}
    got = K.heavy_hitters(words, k=5).collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert abs(r.count_est - exact[r.keyword]) <= 0.001 * 20000


def test_model_topics_dataflow(spark):
    class FixedScorer:
        """A stand-in classifier: logits from word counts, enough to drive the dataflow."""

        def logits(self, texts, labels):
            return np.array([[float(t.lower().count(label)) for label in labels] for t in texts])

    texts = spark.createDataFrame([("r1", "service service taste"), ("r2", "  "), ("r3", "price")],
                                  "reviewId string, processed string")
    rows = TP.model_topics(texts.repartition(2), FixedScorer()).collect()
    assert {r.reviewId for r in rows} == {"r1", "r3"}
    r1 = sorted((r.rank, r.labels) for r in rows if r.reviewId == "r1")
    assert [lab for _, lab in r1] == ["service", "taste", "price", "portion"]
    for rid in ("r1", "r3"):
        assert math.isclose(sum(r.scores for r in rows if r.reviewId == rid), 1.0, rel_tol=1e-9)


def test_token_windows_cover_every_token():
    from hawkerlens.operators.models import token_windows
    ids = [101] + list(range(1, 24)) + [102]
    windows = token_windows(ids, 8)
    assert all(len(w) <= 8 and w[0] == 101 and w[-1] == 102 for w in windows)
    assert [t for w in windows for t in w[1:-1]] == list(range(1, 24))
    assert token_windows([101, 5, 102], 8) == [[101, 5, 102]]


def test_word_windows_cover_whole_text():
    from hawkerlens.operators.models import word_windows
    text = " ".join(f"w{i}" for i in range(1000))
    windows = word_windows(text, lambda w: len(w.split()) <= 70, words_per_window=200)
    assert all(len(w.split()) <= 70 for w in windows)
    assert " ".join(windows).split() == text.split()
    assert word_windows("", lambda w: True) == [""]


def test_embedding_picks_in_bounded_memory():
    """A large batch is embedded in small parts, with the same picks as one review at a time."""
    sizes = []

    class Recording(HashingEmbedder):
        def embed(self, texts):
            sizes.append(len(texts))
            return super().embed(texts)

    reviews = pd.DataFrame({"reviewId": [str(n) for n in range(1000)], "processed": [f"word{n} rice chicken" for n in range(1000)],
                            "terms": [[f"word{n}", "rice", "chicken"] for n in range(1000)]})
    whole = pd.concat(_embed_pick_batches(iter([reviews]), Recording(16), 2, 0.5, 1000))
    assert max(sizes) < 600
    single = pd.concat(_embed_pick_batches((reviews[n:n + 1] for n in range(1000)), Recording(16), 2, 0.5, 10**6))
    assert whole.values.tolist() == single.values.tolist()


def test_vectors_of_words_are_not_shuffled(spark, tmp_path):
    _vocab(spark).write.parquet(f"{tmp_path}/vocab")
    texts = spark.createDataFrame([("r1", "tasty tastier cheap the"), ("r2", "none")], "reviewId string, processed string")
    found = K.vocab_keywords(texts, spark.read.parquet(f"{tmp_path}/vocab"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_list(struct(term" in plan
    assert not re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*partial_collect_list\(struct\(term", plan)
    assert {r.reviewId for r in found.collect()} == {"r1", "r2"}
