"""Reference SQL (DuckDB dialect) for keyword candidates, vocabulary
similarity, token sets and the seed-word topic scores."""

from hawkerlens.plans.reviews_sql import (OCCURRENCES_CTE, PLACE_ROWS_CTE, PLACES_CTE, PROCESSED_CTE, RECORDS_CTE,
                                          REVIEWS_CTE, _with)

CANDIDATES_CTE = r"""
candidates AS (
  SELECT DISTINCT w.reviewId, w.term FROM (
    SELECT reviewId, unnest(regexp_extract_all(lower(processed), '[\p{L}\p{N}_]{2,}')) AS term FROM with_text
  ) w
  WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.is_stop AND v.term = w.term)
)"""

SIMILARITY_CTE = r"""
participating AS (
  SELECT c.reviewId, c.term, CAST(v.vector AS DOUBLE[]) AS vec
  FROM candidates c JOIN vocab v ON v.term = c.term
),
components AS (
  SELECT reviewId, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM participating
),
docs AS (
  SELECT reviewId, list(s ORDER BY i) AS doc FROM (
    SELECT reviewId, i, sum(x) AS s FROM components GROUP BY reviewId, i) GROUP BY reviewId
),
similarity AS (
  SELECT p.reviewId, p.term,
    CASE WHEN sqrt(list_dot_product(p.vec, p.vec)) * sqrt(list_dot_product(d.doc, d.doc)) > 0
      THEN list_dot_product(p.vec, d.doc) / (sqrt(list_dot_product(p.vec, p.vec)) * sqrt(list_dot_product(d.doc, d.doc)))
    END AS similarity
  FROM participating p JOIN docs d USING (reviewId)
)"""

_BASE = (RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE)

KEYWORD_CANDIDATES_SQL = _with(*_BASE, CANDIDATES_CTE) + "SELECT reviewId, term FROM candidates"

KEYWORD_SIMILARITY_SQL = _with(*_BASE, CANDIDATES_CTE, SIMILARITY_CTE) + \
    "SELECT reviewId, term, similarity FROM similarity"

REVIEW_TOKEN_SETS_SQL = _with(*_BASE) + r"""
SELECT reviewId,
  coalesce(list_sort(list_distinct(regexp_extract_all(
    lower(replace(replace(processed, '''', ''), '’', '')), '[\p{L}\p{N}_]+'))), []) AS tokens
FROM with_text"""

SEEDED_TOPICS_CTE = r"""
scorable AS (SELECT * FROM with_text WHERE regexp_matches(processed, '\S')),
labels AS (SELECT label, min(label_order) AS ord FROM topic_seeds GROUP BY label),
hits AS (
  SELECT c.reviewId, s.label, count(DISTINCT s.seed_word) AS n
  FROM candidates c JOIN topic_seeds s ON s.seed_word = c.term
  WHERE c.reviewId IN (SELECT reviewId FROM scorable)
  GROUP BY c.reviewId, s.label
),
logits AS (
  SELECT r.reviewId, l.label, l.ord, CAST(coalesce(h.n, 0) AS DOUBLE) AS logit
  FROM scorable r CROSS JOIN labels l LEFT JOIN hits h ON h.reviewId = r.reviewId AND h.label = l.label
),
shifted AS (
  SELECT reviewId, label, ord, exp(logit - max(logit) OVER (PARTITION BY reviewId)) AS e FROM logits
),
scored AS (
  SELECT reviewId, label, ord, e / sum(e) OVER (PARTITION BY reviewId) AS score FROM shifted
),
topics AS (
  SELECT reviewId, label AS labels, score AS scores,
    CAST(row_number() OVER (PARTITION BY reviewId ORDER BY score DESC, ord, label) AS INTEGER) AS rank
  FROM scored
)"""

REVIEW_TOPICS_SEEDED_SQL = _with(*_BASE, CANDIDATES_CTE, SEEDED_TOPICS_CTE) + "SELECT * FROM topics"

PLACE_TOPIC_SHARE_SQL = _with(*_BASE, CANDIDATES_CTE, SEEDED_TOPICS_CTE) + r"""
SELECT r.placeId, t.labels AS label, count(DISTINCT t.reviewId) AS reviews,
       count(*) FILTER (WHERE t.rank = 1) / count(DISTINCT t.reviewId) AS share
FROM topics t JOIN reviews r ON r.reviewId = t.reviewId
WHERE r.placeId IS NOT NULL GROUP BY r.placeId, t.labels"""

TOPIC_SHARE_BY_COUNTRY_MONTH_SQL = _with(*_BASE, PLACE_ROWS_CTE, PLACES_CTE, CANDIDATES_CTE, SEEDED_TOPICS_CTE) + r"""
SELECT p.countryCode, CAST(date_trunc('month', r.publishedDate) AS DATE) AS month, t.labels AS label,
       count(DISTINCT t.reviewId) AS reviews,
       count(*) FILTER (WHERE t.rank = 1) / count(DISTINCT t.reviewId) AS share
FROM topics t JOIN reviews r ON r.reviewId = t.reviewId
LEFT JOIN places p ON p.placeId = r.placeId AND p.placeId IS NOT NULL
WHERE r.publishedDate IS NOT NULL
GROUP BY ALL"""
