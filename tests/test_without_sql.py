"""Queries that SQL cannot state exactly, checked against independent versions.

Keyword picks are recomputed by a plain-Python MMR over similarities that
DuckDB computes from the reference SQL; approximate statistics are checked
against exact DuckDB results within their stated error bounds.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hawkerlens.plans import keywords, keywords_sql, review_stats, reviews_sql
from hawkerlens.plans.reviews_sql import OCCURRENCES_CTE, PROCESSED_CTE, RECORDS_CTE, REVIEWS_CTE, _with
from tests.test_reference_sql import _duck


def _mmr(items, top_n=5, d=0.5):
    """Plain MMR: every score recomputed from scratch at each step."""
    items = sorted(items)
    unit = {t: (v / np.linalg.norm(v) if np.linalg.norm(v) > 0 else v) for t, v, _ in items}
    sims = {t: s for t, _, s in items if s is not None}
    picked = []
    while len(picked) < top_n and len(picked) < len(sims):
        def score(t):
            if not picked:
                return round(sims[t], 9)
            return round((1 - d) * sims[t] - d * max(float(unit[t] @ unit[p]) for p in picked), 9)
        pool = [t for t in sims if t not in picked]
        best = max(score(t) for t in pool)
        picked.append(min(t for t in pool if score(t) == best))
    return picked


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def expected(request, data_root):
    """Brute-force picks, lemmas and keyword rows for one data folder."""
    data_dir = f"{data_root}/{request.param}"
    con = _duck(data_dir)
    sims = con.sql(_with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE, keywords_sql.CANDIDATES_CTE,
                         keywords_sql.SIMILARITY_CTE) +
                   "SELECT s.reviewId, s.term, CAST(v.vector AS DOUBLE[]), s.similarity "
                   "FROM similarity s JOIN vocab v USING (term)").fetchall()
    lemma = dict(con.sql("SELECT term, coalesce(lemma, term) FROM vocab").fetchall())
    texts = [r[0] for r in con.sql(_with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE) +
                                   "SELECT reviewId FROM with_text").fetchall()]
    review_place = dict(con.sql(reviews_sql.REVIEW_TABLE_SQL.replace(
        "SELECT * FROM reviews", "SELECT reviewId, placeId FROM reviews")).fetchall())
    per_review = defaultdict(list)
    for rid, term, vec, sim in sims:
        per_review[rid].append((term, np.array(vec), sim))
    picks = {rid: _mmr(items) for rid, items in per_review.items()}
    kw_rows = {(rid, lemma[t]) for rid, ts in picks.items() for t in ts}
    with_null = Counter(kw_rows)
    for rid in texts:
        if not any(r == rid for r, _ in kw_rows):
            with_null[(rid, None)] += 1
    return data_dir, picks, kw_rows, with_null, review_place, con


def test_mmr_picks_match_brute_force(spark, expected):
    data_dir, picks, *_ = expected
    got = defaultdict(dict)
    for r in keywords.keyword_mmr_query(spark, data_dir).collect():
        got[r.reviewId][r.pick] = r.term
    ours = {rid: [p[k] for k in sorted(p)] for rid, p in got.items()}
    assert ours == {rid: ts for rid, ts in picks.items() if ts}


def test_lemmas_and_keyword_table(spark, expected):
    data_dir, _, kw_rows, with_null, *_ = expected
    assert {(r.reviewId, r.keyword) for r in keywords.keyword_lemmas_query(spark, data_dir).collect()} == kw_rows
    got = Counter((r.reviewId, r.keyword) for r in keywords.review_keywords_vocab_query(spark, data_dir).collect())
    assert got == with_null


def test_place_keyword_rankings(spark, expected):
    data_dir, _, kw_rows, _, review_place, _ = expected
    counts = Counter((review_place[rid], kw) for rid, kw in kw_rows if review_place.get(rid) is not None)
    per_place = defaultdict(list)
    for (place, kw), n in counts.items():
        per_place[place].append((-n, kw))
    top = {(place, rank + 1, kw, -neg) for place, lst in per_place.items()
           for rank, (neg, kw) in enumerate(sorted(lst)[:10])}
    got = {(r.placeId, r.rank, r.keyword, r.reviews) for r in keywords.place_top_keywords_query(spark, data_dir).collect()}
    assert got == top
    index = {(kw, place, n) for (place, kw), n in counts.items()}
    got_index = {(r.keyword, r.placeId, r.reviews) for r in keywords.keyword_place_index_query(spark, data_dir).collect()}
    assert got_index == index


def test_heavy_hitters_within_bounds(spark, expected):
    data_dir, _, kw_rows, *_ = expected
    exact = Counter(kw for _, kw in kw_rows)
    n = sum(exact.values())
    got = keywords.keyword_heavy_hitters_query(spark, data_dir).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.count_est - exact[r.keyword]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {k for k, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.keyword for r in got}


def test_distinct_reviewers_within_bounds(spark, expected):
    data_dir, *_, con = expected
    exact = dict(con.sql(_with(RECORDS_CTE, OCCURRENCES_CTE) +
                         "SELECT placeId, count(DISTINCT reviewerId) FROM occurrences "
                         "WHERE placeId IS NOT NULL AND reviewerId IS NOT NULL GROUP BY placeId").fetchall())
    got = {r.placeId: r.reviewers_est for r in review_stats.place_distinct_reviewers_approx_query(spark, data_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    assert close >= 0.95 * len(exact)


def test_length_quantiles_within_rank_bounds(spark, expected):
    data_dir, *_, con = expected
    rows = con.sql(_with(RECORDS_CTE, reviews_sql.PLACE_ROWS_CTE, reviews_sql.PLACES_CTE, OCCURRENCES_CTE,
                         REVIEWS_CTE, PROCESSED_CTE) +
                   " SELECT pl.countryCode, length(p.processed) FROM processed p "
                   "LEFT JOIN places pl ON pl.placeId = p.placeId AND pl.placeId IS NOT NULL "
                   "WHERE p.processed IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for country, n in rows:
        groups[country].append(n)
    got = review_stats.review_length_quantiles_approx_query(spark, data_dir).collect()
    assert {(r.countryCode, r.q) for r in got} == {(c, q) for c in groups for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(groups[r.countryCode])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.length_q]
        # Ranks are whole numbers, so when 0.01 * n < 0.5 the closest any answer
        # can be to q * n is half a rank.
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= max(0.01 * n, 0.5)
