"""Reference SQL (DuckDB dialect) for the crawl and review tables.

Each ``*_SQL`` constant states, over views named after the landed tables,
what the job of the same name returns; the tests compare the Spark jobs with
it. Shared steps are the ``*_CTE`` constants. Arbitrary picks use the same
rule as the jobs: the newest crawl position wins.
"""

# Lines, file verdicts and records of accepted files.
RECORDS_CTE = r"""
lines AS (
  SELECT file_name, line_no, landed_at, body, coalesce(json_valid(body), false) AS ok
  FROM crawl_lines
),
bad_files AS (SELECT DISTINCT file_name FROM lines WHERE NOT ok),
good_lines AS (
  SELECT l.* FROM lines l WHERE NOT EXISTS (SELECT 1 FROM bad_files b WHERE b.file_name = l.file_name)
),
line_values AS (
  SELECT file_name, line_no, landed_at, body::JSON AS v,
         CAST(CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END AS BIGINT) AS n
  FROM good_lines
),
records AS (
  SELECT file_name, line_no, landed_at, CAST(i AS INTEGER) AS elem_pos,
         CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[' || i || ']') ELSE v END AS src
  FROM line_values, LATERAL (SELECT unnest(range(CAST(n AS BIGINT))) AS i)
)"""

# Typed place rows, one per record.
PLACE_ROWS_CTE = r"""
place_rows AS (
  SELECT landed_at, file_name, line_no, elem_pos,
    json_extract_string(src, '$.placeId') AS placeId,
    json_extract_string(src, '$.title') AS title,
    json_extract_string(src, '$.categoryName') AS categoryName,
    json_extract_string(src, '$.city') AS city,
    json_extract_string(src, '$.countryCode') AS countryCode,
    json_extract_string(src, '$.address') AS address,
    json_extract_string(src, '$.locatedIn') AS locatedIn,
    json_extract_string(src, '$.neighborhood') AS neighborhood,
    json_extract_string(src, '$.street') AS street,
    CASE WHEN json_type(src, '$.postalCode') <> 'BOOLEAN' THEN
      TRY_CAST(TRY_CAST(json_extract_string(src, '$.postalCode') AS DECIMAL(38,0)) AS BIGINT) END AS postalCode,
    TRY_CAST(json_extract_string(src, '$.location.lat') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(src, '$.location.lng') AS DOUBLE) AS longitude,
    replace(json_extract_string(src, '$.phone'), ' ', '') AS phone,
    CASE WHEN json_type(src, '$.reviewsCount') <> 'BOOLEAN' THEN
      TRY_CAST(TRY_CAST(json_extract_string(src, '$.reviewsCount') AS DECIMAL(38,0)) AS BIGINT) END AS reviewsCount,
    json_extract_string(src, '$.url') AS url
  FROM records
)"""

PLACES_CTE = r"""
places AS (
  SELECT placeId, title, categoryName, city, countryCode, address, locatedIn, neighborhood, street,
         postalCode, latitude, longitude, phone, reviewsCount, url
  FROM (SELECT *, row_number() OVER (PARTITION BY placeId
          ORDER BY landed_at DESC, file_name DESC, line_no DESC, elem_pos DESC) AS rn FROM place_rows)
  WHERE rn = 1
)"""

# Every review element with its record's position and placeId.
OCCURRENCES_CTE = r"""
review_elems AS (
  SELECT landed_at, file_name, line_no, elem_pos, json_extract_string(src, '$.placeId') AS placeId,
         CAST(i AS INTEGER) AS review_pos, json_extract(src, '$.reviews[' || i || ']') AS r
  FROM records, LATERAL (SELECT unnest(range(CAST(
    CASE WHEN json_type(src, '$.reviews') = 'ARRAY' THEN json_array_length(src, '$.reviews') ELSE 0 END AS BIGINT))) AS i)
),
occurrences AS (
  SELECT landed_at, file_name, line_no, elem_pos, review_pos, placeId,
    json_extract_string(r, '$.reviewId') AS reviewId,
    json_extract_string(r, '$.reviewerId') AS reviewerId,
    json_extract_string(r, '$.text') AS text,
    CASE WHEN json_type(r, '$.stars') <> 'BOOLEAN' THEN
      TRY_CAST(TRY_CAST(json_extract_string(r, '$.stars') AS DECIMAL(38,0)) AS BIGINT) END AS stars,
    CASE WHEN json_type(r, '$.reviewerNumberOfReviews') <> 'BOOLEAN' THEN
      TRY_CAST(TRY_CAST(json_extract_string(r, '$.reviewerNumberOfReviews') AS DECIMAL(38,0)) AS BIGINT) END
      AS reviewerNumberOfReviews,
    CASE WHEN json_type(r, '$.isLocalGuide') = 'BOOLEAN' THEN
      CAST(json_extract_string(r, '$.isLocalGuide') AS BOOLEAN) END AS isLocalGuide,
    CASE WHEN regexp_full_match(json_extract_string(r, '$.publishedAtDate'),
                                '\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d\.\d{3}Z')
      THEN try_strptime(json_extract_string(r, '$.publishedAtDate'), '%Y-%m-%dT%H:%M:%S.%gZ') END
      AS publishedDate,
    CASE WHEN json_type(r, '$.likesCount') <> 'BOOLEAN' THEN
      TRY_CAST(TRY_CAST(json_extract_string(r, '$.likesCount') AS DECIMAL(38,0)) AS BIGINT) END AS likesCount
  FROM review_elems
)"""

WINNER_ORDER = ("(reviewerNumberOfReviews IS NULL) DESC, coalesce(reviewerNumberOfReviews, -4611686018427387904) DESC, "
                "landed_at DESC, file_name DESC, line_no DESC, elem_pos DESC, review_pos DESC")

REVIEWS_CTE = r"""
reviews AS (
  SELECT placeId, reviewId, publishedDate, stars, text, likesCount, reviewerId
  FROM (SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY """ + WINNER_ORDER + r""") AS rn
        FROM occurrences)
  WHERE rn = 1
)"""

REVIEWERS_CTE = r"""
reviewers AS (
  SELECT reviewerId, isLocalGuide, reviewerNumberOfReviews
  FROM (SELECT *, row_number() OVER (PARTITION BY reviewerId ORDER BY """ + WINNER_ORDER + r""") AS rn
        FROM occurrences)
  WHERE rn = 1
)"""

MATCHED_CTE = r"""
review_flags AS (
  SELECT placeId, bool_or(contains(lower(text), 'chicken rice')) AS any_review
  FROM reviews WHERE placeId IS NOT NULL AND text IS NOT NULL AND text <> 'None'
  GROUP BY placeId
),
matched AS (
  SELECT p.*, (coalesce(contains(lower(p.title), 'chicken') AND contains(lower(p.title), 'rice'), false)
               OR coalesce(f.any_review, false)) AS matched
  FROM places p LEFT JOIN review_flags f USING (placeId)
  WHERE p.placeId IS NOT NULL
)"""

PROCESSED_CTE = r"""
processed AS (
  SELECT placeId, reviewId,
    timezone('Asia/Singapore', publishedDate) AS publishedDate,
    stars, text, likesCount, reviewerId,
    CASE WHEN starts_with(text, '(Tran') THEN
      CASE WHEN strpos(substr(text, 24), chr(10) || chr(10) || '(Original)') > 0
        THEN substr(substr(text, 24), 1, strpos(substr(text, 24), chr(10) || chr(10) || '(Original)') - 1)
        ELSE substr(substr(text, 24), 1, greatest(length(substr(text, 24)) - 1, 0)) END
      ELSE text END AS processed
  FROM reviews
),
with_text AS (
  SELECT reviewId, processed FROM processed WHERE processed IS NOT NULL AND processed <> 'None'
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CRAWL_INGEST_SQL = _with(RECORDS_CTE) + r"""
SELECT file_name, line_no, elem_pos,
  CASE WHEN json_type(src, '$.placeId') = 'VARCHAR' THEN json_extract_string(src, '$.placeId') END AS place_id,
  CAST(CASE WHEN json_type(src, '$.reviews') = 'ARRAY' THEN json_array_length(src, '$.reviews') END AS INTEGER)
    AS review_count,
  CAST(src AS VARCHAR) AS src
FROM records"""

CRAWL_REJECTED_FILES_SQL = r"""
WITH lines AS (SELECT *, coalesce(json_valid(body), false) AS ok FROM crawl_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines,
       CAST(min(line_no) FILTER (WHERE NOT ok) AS INTEGER) AS first_bad_line, max(landed_at) AS landed_at
FROM lines GROUP BY file_name HAVING count(*) FILTER (WHERE NOT ok) > 0"""

CRAWL_FILE_STATS_SQL = _with(RECORDS_CTE) + r""",
per_file AS (
  SELECT file_name, count(*) AS lines, bool_and(ok) AS accepted, max(landed_at) AS landed_at
  FROM lines GROUP BY file_name
),
rec AS (
  SELECT file_name, count(*) AS records,
    sum(CASE WHEN json_type(src, '$.reviews') = 'ARRAY' THEN json_array_length(src, '$.reviews') ELSE 0 END)
      AS review_occurrences
  FROM records GROUP BY file_name
)
SELECT f.file_name, f.lines, f.accepted, CAST(coalesce(r.records, 0) AS BIGINT) AS records,
       CAST(coalesce(r.review_occurrences, 0) AS BIGINT) AS review_occurrences, f.landed_at
FROM per_file f LEFT JOIN rec r USING (file_name)"""

PLACE_TABLE_SQL = _with(RECORDS_CTE, PLACE_ROWS_CTE, PLACES_CTE) + "SELECT * FROM places"

REVIEWER_TABLE_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWERS_CTE) + "SELECT * FROM reviewers"

REVIEW_TABLE_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE) + "SELECT * FROM reviews"

REVIEW_OCCURRENCES_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE) + r"""
SELECT file_name, line_no, elem_pos, review_pos, placeId, reviewId, reviewerId, text, stars,
       reviewerNumberOfReviews, isLocalGuide
FROM occurrences"""

PLACE_MATCHED_SQL = _with(RECORDS_CTE, PLACE_ROWS_CTE, PLACES_CTE, OCCURRENCES_CTE, REVIEWS_CTE,
                          MATCHED_CTE) + "SELECT * FROM matched"

PLACE_DISH_MATCH_SQL = _with(RECORDS_CTE, PLACE_ROWS_CTE, PLACES_CTE, OCCURRENCES_CTE, REVIEWS_CTE,
                             MATCHED_CTE) + "SELECT placeId, title, matched FROM matched"

REVIEW_PROCESSED_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE) + \
    "SELECT * FROM processed"

REVIEWS_WITH_TEXT_SQL = _with(RECORDS_CTE, OCCURRENCES_CTE, REVIEWS_CTE, PROCESSED_CTE) + \
    "SELECT * FROM with_text"
