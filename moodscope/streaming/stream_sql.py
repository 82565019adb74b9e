"""Expected-result SQL (DuckDB dialect) for the final results of the feed streams."""

from moodscope.plans.feed_sql import MARGINS_CTE
from moodscope.plans.log_sql import PARSED_LOG_CTE

DEDUPE_FEED_STREAM_SQL = """
SELECT DISTINCT msg_id, received_at, posted_at, author, text FROM tweet_feed
"""

FEED_SENTIMENT_PER_WINDOW_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, received_at, text AS txt
  FROM (SELECT DISTINCT msg_id, received_at, text FROM tweet_feed)
)
""" + MARGINS_CTE + """
SELECT make_timestamptz(epoch_us(i.received_at) - epoch_us(i.received_at) % 1200000000) AS window_start,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE m.prediction = 1.0)::BIGINT AS n_positive,
       count(*) FILTER (WHERE m.prediction = 0.0)::BIGINT AS n_negative
FROM margins m JOIN scored_input i USING (rid) WHERE m.model = 'svc'
GROUP BY 1
"""

DAILY_TOP_FEED_WORDS_STREAM_SQL = """
WITH w AS (
  SELECT CAST(to_timestamp((epoch_us(received_at) - epoch_us(received_at) % 86400000000) / 1000000)
              AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word
  FROM tweet_feed
), c AS (
  SELECT day, word, count(*)::BIGINT AS n FROM w
  WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY day, word
)
SELECT day, rank, word, n FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, word COLLATE "C")::INTEGER AS rank, word, n
  FROM c) WHERE rank <= 10
"""

AUTHOR_SESSIONS_STREAM_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, author, coalesce(posted_at, received_at) AS posted, text AS txt
  FROM (SELECT DISTINCT ON (msg_id) * FROM tweet_feed) WHERE author IS NOT NULL
)
""" + MARGINS_CTE + """
, post AS (
  SELECT i.author, i.posted, m.prediction, i.rid,
         coalesce(i.posted - lag(i.posted) OVER (PARTITION BY i.author ORDER BY i.posted, i.rid) > INTERVAL 20 MINUTE, true) AS opens
  FROM margins m JOIN scored_input i USING (rid) WHERE m.model = 'svc'
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY author ORDER BY posted, rid) AS session FROM post
)
SELECT author, min(posted) AS started_at, max(posted) AS ended_at, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS n_positive
FROM numbered GROUP BY author, session
"""

AWAIT_REVIEWS_STREAM_SQL = PARSED_LOG_CTE + """
, timely AS (
  SELECT p.part_file, p.line_no, CAST(r.answer AS INTEGER) AS ours, r.answered_at,
         row_number() OVER (PARTITION BY p.part_file, p.line_no ORDER BY r.answered_at, r.answer DESC) AS place
  FROM parsed p JOIN reviews r USING (part_file, line_no)
  WHERE r.answer IN ('0', '1') AND r.answered_at BETWEEN p.scored_at AND p.scored_at + INTERVAL 336 HOUR
)
SELECT p.part_file, p.line_no, p.sink, p.scored_at, p.prediction, t.ours, t.answered_at
FROM parsed p LEFT JOIN timely t ON t.part_file = p.part_file AND t.line_no = p.line_no AND t.place = 1
"""
