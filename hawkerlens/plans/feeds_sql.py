"""Reference SQL (DuckDB dialect) for the trend, news and video reports.

The moment a report is as of is the latest fetch in the landed feed tables.
"""

TREND_AS_OF = "(SELECT max(fetched_at) FROM trend_points)"
FEEDS_AS_OF = ("(SELECT max(t) FROM (SELECT max(fetched_at) AS t FROM trend_points UNION ALL "
               "SELECT max(fetched_at) FROM news_landed UNION ALL SELECT max(fetched_at) FROM video_landed))")

LATEST_SERIES_CTE = r"""
latest AS (
  SELECT keyword, geo, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM points GROUP BY keyword, geo
),
series AS (
  SELECT DISTINCT ON (p.fetch_id, p.day) p.keyword, p.geo, p.day, p.interest, p.is_partial, p.fetch_id
  FROM points p JOIN latest l ON l.keyword = p.keyword AND l.geo = p.geo AND l.fetch_id = p.fetch_id
)"""

TREND_SERIES_SQL = "WITH points AS (SELECT * FROM trend_points)," + LATEST_SERIES_CTE + "\nSELECT * FROM series"

TREND_REPORT_CTE = r"""
points AS (
  SELECT * FROM trend_points
  WHERE keyword = 'chicken rice' AND geo IN ('SG', 'MY') AND fetched_at <= """ + TREND_AS_OF + r"""
),""" + LATEST_SERIES_CTE + r""",
report AS (
  SELECT day AS date, interest, is_partial AS ispartial, geo AS country FROM series
  WHERE day >= DATE '2022-06-01'
    AND day <= CAST(timezone('Asia/Singapore', """ + TREND_AS_OF + r""") AS DATE)
)"""

TREND_REPORT_SQL = "WITH " + TREND_REPORT_CTE + "\nSELECT * FROM report"

TREND_WEEKLY_AVERAGE_SQL = "WITH points AS (SELECT * FROM trend_points)," + LATEST_SERIES_CTE + r"""
SELECT keyword, geo, CAST(date_trunc('week', day) AS DATE) AS week,
  count(*) FILTER (WHERE interest IS NOT NULL AND NOT is_partial) AS days,
  avg(interest) FILTER (WHERE interest IS NOT NULL AND NOT is_partial) AS avg_interest
FROM series GROUP BY ALL"""

ARTICLES_CTE = r"""
articles AS (
  SELECT poll_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos, a.source.name AS source, a.author, a.title,
         a.description, a.url, a.urlToImage, a.publishedAt, a.content
  FROM (SELECT poll_id, fetched_at, unnest(articles) AS a, generate_subscripts(articles, 1) AS i
        FROM news_landed WHERE articles IS NOT NULL)
)"""

NEWS_ARTICLES_FLAT_SQL = "WITH " + ARTICLES_CTE + "\nSELECT * FROM articles"

NEWS_SEARCH_SQL = "WITH " + ARTICLES_CTE + r"""
SELECT * FROM articles
WHERE regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
                     '(^|[^\p{L}\p{N}])malaysia\s+chicken([^\p{L}\p{N}]|$)')
  AND regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
                     '(^|[^\p{L}\p{N}])export([^\p{L}\p{N}]|$)')"""

MERGED_CTE = ARTICLES_CTE + r""",
history AS (SELECT *, row_number() OVER () AS row_pos FROM news_history),
tagged AS (
  SELECT source, author, title, description, url, urlToImage, publishedAt, content,
         0 AS from_history, fetched_at, poll_id, pos AS p FROM articles
  UNION ALL
  SELECT source, author, title, description, url, urlToImage, publishedAt, content,
         1, NULL, NULL, row_pos FROM history
),
merged AS (
  SELECT source, author, title, description, url, urlToImage, publishedAt, content FROM (
    SELECT *, row_number() OVER (
      PARTITION BY coalesce(source, ''), coalesce(title, ''), coalesce(description, '')
      ORDER BY from_history, fetched_at DESC, poll_id DESC, p) AS rn
    FROM tagged)
  WHERE rn = 1
)"""

NEWS_RANK = ("row_number() OVER (ORDER BY publishedAt DESC NULLS LAST, coalesce(source, ''), "
             "coalesce(title, ''), coalesce(description, ''))")

NEWS_MERGE_SQL = "WITH " + MERGED_CTE + "\nSELECT " + NEWS_RANK + \
    " AS rank, source, author, title, description, url, urlToImage, publishedAt, content FROM merged"

DAILY_CTE = r""",
daily AS (
  SELECT CAST(substr(publishedAt, 1, 10) AS DATE) AS day, source, count(*) AS stories FROM merged
  WHERE regexp_full_match(substr(publishedAt, 1, 10), '\d{4}-\d{2}-\d{2}')
    AND try_strptime(substr(publishedAt, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
)"""

NEWS_DAILY_COUNTS_SQL = "WITH " + MERGED_CTE + DAILY_CTE + "\nSELECT * FROM daily"

NEWS_LATEST_PER_SOURCE_SQL = "WITH " + MERGED_CTE + r"""
SELECT source, pos, title, description, url, publishedAt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY publishedAt DESC NULLS LAST,
    coalesce(title, ''), coalesce(description, '')) AS INTEGER) AS pos FROM merged)
WHERE pos <= 5"""

NEWS_DUPLICATE_AUDIT_SQL = "WITH " + ARTICLES_CTE + r""",
s AS (
  SELECT coalesce(source, '') AS source, coalesce(title, '') AS title, coalesce(description, '') AS description,
    count(*) AS copies, count(DISTINCT poll_id) AS polls,
    coalesce(bool_or(description IS NULL) AND bool_or(description = ''), false) AS null_and_empty,
    count(*) > count(DISTINCT poll_id) AS within_poll_repeat,
    count(DISTINCT url) AS urls, count(DISTINCT url) > 1 AS several_urls
  FROM articles GROUP BY ALL
)
SELECT * FROM s WHERE null_and_empty OR within_poll_repeat OR several_urls"""

NEWS_TREND_DAILY_SQL = "WITH " + TREND_REPORT_CTE + "," + MERGED_CTE + DAILY_CTE + r"""
SELECT r.country, r.date, r.interest, r.ispartial, CAST(coalesce(t.stories, 0) AS BIGINT) AS stories
FROM report r LEFT JOIN (SELECT day, sum(stories) AS stories FROM daily GROUP BY day) t ON t.day = r.date"""

ITEMS_CTE = r"""
items AS (
  SELECT request_id, channel_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos, it.id.kind AS kind,
    it.id.videoId AS videoId, it.snippet.publishedAt AS publishedAt, it.snippet.channelId AS channelId,
    it.snippet.title AS title, it.snippet.description AS description, it.snippet.channelTitle AS channelTitle,
    it.snippet.liveBroadcastContent AS liveBroadcastContent, it.snippet.publishTime AS publishTime
  FROM (SELECT request_id, channel_id, fetched_at, unnest(response.items) AS it,
               generate_subscripts(response.items, 1) AS i
        FROM video_landed WHERE response.items IS NOT NULL)
)"""

VIDEO_ITEMS_FLAT_SQL = "WITH " + ITEMS_CTE + "\nSELECT * FROM items"

MATCHING_VIDEOS_CTE = ITEMS_CTE + r""",
matching AS (
  SELECT videoId, publishedAt, channelId, title, description, channelTitle, liveBroadcastContent, publishTime
  FROM (
    SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY fetched_at DESC, request_id DESC, pos) AS rn
    FROM items
    WHERE kind = 'vsearch#video' AND publishedAt >= '2022-06-01T00:00:00Z'
      AND channelId IN (SELECT channel_id FROM watch_channels WHERE active)
      AND regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
                         '(^|[^\p{L}\p{N}])chicken([^\p{L}\p{N}]|$)')
      AND regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
                         '(^|[^\p{L}\p{N}])(ban|export|price)([^\p{L}\p{N}]|$)'))
  WHERE rn = 1
)"""

VIDEO_REPORT_SQL = "WITH " + MATCHING_VIDEOS_CTE + r"""
SELECT videoId, publishedAt, channelId, title, description, channelTitle, liveBroadcastContent, publishTime
FROM (SELECT *, row_number() OVER (PARTITION BY channelId ORDER BY publishedAt DESC, videoId) AS r FROM matching)
WHERE r <= 50"""

VIDEO_CHANNEL_SUMMARY_SQL = "WITH " + MATCHING_VIDEOS_CTE + r"""
SELECT w.channel_id, w.channel_title, count(DISTINCT m.videoId) AS videos, max(m.publishedAt) AS latest_published
FROM watch_channels w LEFT JOIN matching m ON m.channelId = w.channel_id
WHERE w.active GROUP BY w.channel_id, w.channel_title"""

FEED_REFRESH_SQL = ("SELECT strftime(timezone('Asia/Singapore', " + FEEDS_AS_OF +
                    "), '%Y-%m-%d %H:%M:%S') AS stamp")

NEWS_STORY_LIFETIME_SQL = "WITH " + ARTICLES_CTE + r"""
SELECT coalesce(source, '') AS source, coalesce(title, '') AS title, coalesce(description, '') AS description,
  min(fetched_at) AS first_polled, max(fetched_at) AS last_polled, count(DISTINCT poll_id) AS polls,
  count(DISTINCT url) AS urls,
  (epoch_us(min(fetched_at)) - epoch_us(min(try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ)))
    / 3600000000.0 AS hours_to_first_poll
FROM articles GROUP BY ALL"""
