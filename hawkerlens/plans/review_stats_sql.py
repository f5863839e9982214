"""Reference SQL (DuckDB dialect) for the review analytics and quality reports."""

from hawkerlens.plans.reviews_sql import (MATCHED_CTE, OCCURRENCES_CTE, PLACE_ROWS_CTE, PLACES_CTE,
                                          PROCESSED_CTE, RECORDS_CTE, REVIEWERS_CTE, REVIEWS_CTE, _with)

_ALL = (RECORDS_CTE, PLACE_ROWS_CTE, PLACES_CTE, OCCURRENCES_CTE, REVIEWS_CTE)

PLACE_REVIEW_MENTIONS_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE) + r"""
SELECT placeId, count(*) AS reviews, count(*) FILTER (WHERE contains(lower(text), 'chicken rice')) AS mentions,
       count(*) FILTER (WHERE contains(lower(text), 'chicken rice')) > 0 AS any_mention
FROM reviews WHERE placeId IS NOT NULL AND text IS NOT NULL AND text <> 'None'
GROUP BY placeId"""

PLACE_REVIEW_COVERAGE_SQL = _with(*_ALL) + r"""
, crawled AS (SELECT placeId, count(*) AS n FROM reviews WHERE placeId IS NOT NULL GROUP BY placeId)
SELECT p.placeId, p.reviewsCount AS declared, CAST(coalesce(c.n, 0) AS BIGINT) AS crawled,
       CASE WHEN p.reviewsCount IS NULL THEN NULL ELSE greatest(p.reviewsCount - coalesce(c.n, 0), 0) END AS missing
FROM places p LEFT JOIN crawled c USING (placeId) WHERE p.placeId IS NOT NULL"""

PLACE_RATING_SUMMARY_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE) + r"""
SELECT placeId, count(*) AS reviews, count(stars) AS rated, avg(stars) AS avg_stars,
  count(*) FILTER (WHERE stars = 1) AS star_1, count(*) FILTER (WHERE stars = 2) AS star_2,
  count(*) FILTER (WHERE stars = 3) AS star_3, count(*) FILTER (WHERE stars = 4) AS star_4,
  count(*) FILTER (WHERE stars = 5) AS star_5
FROM reviews WHERE placeId IS NOT NULL GROUP BY placeId"""

MATCHED_PLACE_RANKING_SQL = _with(*_ALL, MATCHED_CTE) + r"""
, stats AS (SELECT placeId, count(*) AS reviews, avg(stars) AS avg_stars FROM reviews
            WHERE placeId IS NOT NULL GROUP BY placeId)
SELECT m.placeId, m.title, CAST(coalesce(s.reviews, 0) AS BIGINT) AS reviews, s.avg_stars,
  row_number() OVER (ORDER BY s.avg_stars DESC NULLS LAST, coalesce(s.reviews, 0) DESC, m.placeId ASC) AS rank
FROM matched m LEFT JOIN stats s USING (placeId) WHERE m.matched"""

REVIEWER_ACTIVITY_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE) + r"""
SELECT reviewerId, count(*) AS reviews, count(DISTINCT placeId) AS places, min(publishedDate) AS first_review,
       max(publishedDate) AS last_review, avg(stars) AS avg_stars
FROM reviews WHERE reviewerId IS NOT NULL GROUP BY reviewerId"""

PLACE_MONTHLY_REVIEWS_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE) + r"""
SELECT placeId, CAST(date_trunc('month', publishedDate) AS DATE) AS month, count(*) AS reviews,
       avg(stars) AS avg_stars
FROM reviews WHERE placeId IS NOT NULL AND publishedDate IS NOT NULL GROUP BY ALL"""

LOCAL_GUIDE_SHARE_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, REVIEWERS_CTE) + r"""
SELECT r.placeId, count(*) AS reviews, count(*) FILTER (WHERE g.isLocalGuide) AS guide_reviews,
       count(*) FILTER (WHERE g.isLocalGuide) / count(*) AS guide_share
FROM reviews r LEFT JOIN reviewers g ON g.reviewerId = r.reviewerId
WHERE r.placeId IS NOT NULL AND r.reviewerId IS NOT NULL GROUP BY r.placeId"""

MATCHED_PLACE_REVIEWS_SQL = _with(*_ALL, MATCHED_CTE, PROCESSED_CTE) + r"""
SELECT p.placeId, m.title, p.reviewId, p.publishedDate, p.stars, p.processed
FROM processed p JOIN matched m ON m.placeId = p.placeId WHERE m.matched"""

REVIEW_PHRASE_SEARCH_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE) + r"""
SELECT reviewId, placeId, processed FROM processed
WHERE regexp_matches(lower(processed), '(^|[^\p{L}\p{N}])chicken\s+rice([^\p{L}\p{N}]|$)')
  AND regexp_matches(lower(processed), '(^|[^\p{L}\p{N}])(cheap|price|expensive)([^\p{L}\p{N}]|$)')"""

# Quality reports -----------------------------------------------------------------

CRAWL_FIELD_PROFILE_SQL = _with(RECORDS_CTE) + r""",
objs AS (SELECT src FROM records WHERE json_type(src) = 'OBJECT'),
elems AS (
  SELECT json_extract(src, '$.reviews[' || i || ']') AS e
  FROM records, LATERAL (SELECT unnest(range(CAST(
    CASE WHEN json_type(src, '$.reviews') = 'ARRAY' THEN json_array_length(src, '$.reviews') ELSE 0 END
    AS BIGINT))) AS i)
),
review_objs AS (SELECT e AS src FROM elems WHERE json_type(e) = 'OBJECT'),
top_keys AS (
  SELECT k AS field, json_type(src, '$."' || k || '"') AS t FROM objs, LATERAL (SELECT unnest(json_keys(src)) AS k)
),
review_keys AS (
  SELECT 'reviews[].' || k AS field, json_type(src, '$."' || k || '"') AS t
  FROM review_objs, LATERAL (SELECT unnest(json_keys(src)) AS k)
),
counted AS (
  SELECT field, (SELECT count(*) FROM objs) AS records, count(*) FILTER (WHERE t <> 'NULL') AS present,
         count(*) FILTER (WHERE t = 'NULL') AS nulls FROM top_keys GROUP BY field
  UNION ALL
  SELECT field, (SELECT count(*) FROM review_objs), count(*) FILTER (WHERE t <> 'NULL'),
         count(*) FILTER (WHERE t = 'NULL') FROM review_keys GROUP BY field
)
SELECT field, records, present, nulls, records - present - nulls AS missing FROM counted"""

_WHOLE_OK = ("(t IN ('BIGINT', 'UBIGINT') OR (t = 'VARCHAR' AND regexp_full_match(json_extract_string(src, p), '[0-9]+')))")

CRAWL_TYPE_VIOLATIONS_SQL = _with(RECORDS_CTE) + r""",
place_checks AS (
  SELECT file_name, line_no, elem_pos, CAST(NULL AS INTEGER) AS review_pos, f AS field, p, rule, src,
         json_type(src, p) AS t
  FROM records, (VALUES ('postalCode', '$.postalCode', 'whole'), ('reviewsCount', '$.reviewsCount', 'whole'),
                        ('location.lat', '$.location.lat', 'number'), ('location.lng', '$.location.lng', 'number'))
                AS c(f, p, rule)
  WHERE json_type(src) = 'OBJECT'
),
elems AS (
  SELECT file_name, line_no, elem_pos, CAST(i AS INTEGER) AS review_pos,
         json_extract(src, '$.reviews[' || i || ']') AS e
  FROM records, LATERAL (SELECT unnest(range(CAST(
    CASE WHEN json_type(src, '$.reviews') = 'ARRAY' THEN json_array_length(src, '$.reviews') ELSE 0 END
    AS BIGINT))) AS i)
),
review_checks AS (
  SELECT file_name, line_no, elem_pos, review_pos, 'reviews[].' || f AS field, p, rule, e AS src,
         json_type(e, p) AS t
  FROM elems, (VALUES ('stars', '$.stars', 'whole'), ('likesCount', '$.likesCount', 'whole'),
                      ('reviewerNumberOfReviews', '$.reviewerNumberOfReviews', 'whole'),
                      ('isLocalGuide', '$.isLocalGuide', 'boolean'),
                      ('publishedAtDate', '$.publishedAtDate', 'time')) AS c(f, p, rule)
  WHERE json_type(e) = 'OBJECT'
),
checks AS (SELECT * FROM place_checks UNION ALL SELECT * FROM review_checks)
SELECT file_name, line_no, elem_pos, review_pos, field, CAST(json_extract(src, p) AS VARCHAR) AS value
FROM checks
WHERE t IS NOT NULL AND t <> 'NULL' AND NOT (
  CASE rule
    WHEN 'whole' THEN """ + _WHOLE_OK + r"""
    WHEN 'number' THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN 'boolean' THEN t = 'BOOLEAN'
    ELSE t = 'VARCHAR' AND regexp_full_match(json_extract_string(src, p),
                                             '\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d\.\d{3}Z')
         AND try_strptime(json_extract_string(src, p), '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
  END)"""

PLACE_CONFLICTS_SQL = _with(RECORDS_CTE, PLACE_ROWS_CTE) + r""",
typed AS (
  SELECT placeId, title, categoryName, city, countryCode, address,
         CAST(postalCode AS VARCHAR) AS postalCode, CAST(latitude AS VARCHAR) AS latitude,
         CAST(longitude AS VARCHAR) AS longitude, phone, url
  FROM place_rows WHERE placeId IS NOT NULL
),
long AS (
  SELECT * FROM typed UNPIVOT INCLUDE NULLS (v FOR column_name IN
    (title, categoryName, city, countryCode, address, postalCode, latitude, longitude, phone, url))
)
SELECT placeId, column_name, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) AS distinct_values,
       count(*) AS records
FROM long GROUP BY placeId, column_name HAVING count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1"""

REVIEW_DEDUP_CONFLICTS_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE) + r""",
s AS (
  SELECT reviewId, count(*) AS occurrences,
    count(DISTINCT placeId) + max(CAST(placeId IS NULL AS INTEGER)) > 1 AS placeId_varies,
    count(DISTINCT text) + max(CAST(text IS NULL AS INTEGER)) > 1 AS text_varies,
    count(DISTINCT stars) + max(CAST(stars IS NULL AS INTEGER)) > 1 AS stars_varies,
    count(DISTINCT reviewerId) + max(CAST(reviewerId IS NULL AS INTEGER)) > 1 AS reviewerId_varies
  FROM occurrences WHERE reviewId IS NOT NULL GROUP BY reviewId
)
SELECT * FROM s WHERE placeId_varies OR text_varies OR stars_varies OR reviewerId_varies"""

PLACE_TITLE_HISTORY_SQL = _with(RECORDS_CTE, PLACE_ROWS_CTE) + r"""
SELECT placeId, title, count(*) AS records, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM place_rows WHERE placeId IS NOT NULL GROUP BY placeId, title"""
