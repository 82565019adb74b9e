"""Expected-result SQL (DuckDB dialect) for the feed and fixed-model jobs."""

from moodscope.plans.log_sql import PARSED_LOG_CTE

_STOP = "(SELECT list(word) AS sw FROM stop_words)"

_FEED_WORDS_CTE = """
WITH feed_words AS (
  SELECT word FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM tweet_feed)
  WHERE word NOT IN (SELECT word FROM stop_words)
), counts AS (SELECT word, count(*)::BIGINT AS n FROM feed_words GROUP BY word)
"""

FEED_WORD_COUNTS_SQL = _FEED_WORDS_CTE + "SELECT word, n FROM counts"

TOP_FEED_WORDS_SQL = _FEED_WORDS_CTE + """
, top AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word COLLATE "C")::INTEGER AS rank
          FROM counts QUALIFY rank <= 10)
SELECT rank, word, n, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 10 AS pct FROM top
"""

TOP_ENGLISH_DOCUMENT_WORDS_SQL = """
WITH w AS (
  SELECT word FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word
                    FROM documents WHERE lang = 'en')
  WHERE word NOT IN (SELECT word FROM stop_words)
), c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word),
top AS (SELECT word, n FROM c ORDER BY n DESC, word COLLATE "C" LIMIT 10)
SELECT word, n, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 10 AS pct FROM top
"""

# Margins of every row of `scored_input(rid, txt, ...)` under every model.
MARGINS_CTE = f"""
, _toks AS (
  SELECT rid, list_filter(regexp_extract_all(lower(coalesce(txt, '')), '[a-z0-9_!?]+'),
                          lambda x: NOT list_contains(sw, x)) AS toks
  FROM scored_input, {_STOP} s
), _tw AS (SELECT DISTINCT model, term, weight FROM term_weights
), _models AS (SELECT DISTINCT model FROM _tw
), _bias AS (SELECT model, weight AS bias FROM _tw WHERE term IS NULL
), _sums AS (
  SELECT w.model, t.rid, sum(w.weight) AS s
  FROM (SELECT rid, unnest(toks) AS tok FROM _toks) t JOIN _tw w ON w.term = t.tok
  GROUP BY w.model, t.rid
), margins AS (
  SELECT m.model, i.rid, coalesce(b.bias, 0) + coalesce(s.s, 0) AS margin,
         CASE WHEN coalesce(b.bias, 0) + coalesce(s.s, 0) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
  FROM scored_input i CROSS JOIN _models m
  LEFT JOIN _bias b ON b.model = m.model
  LEFT JOIN _sums s ON s.model = m.model AND s.rid = i.rid
)
"""

SCORE_FEED_BATCH_SQL = """
WITH scored_input AS (SELECT row_number() OVER () AS rid, msg_id, text AS txt FROM tweet_feed)
""" + MARGINS_CTE + """
SELECT m.model, i.msg_id, i.txt AS text, m.margin, m.prediction
FROM margins m JOIN scored_input i USING (rid)
"""

AUTHOR_POSITIVE_SHARE_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, msg_id, author, text AS txt
  FROM (SELECT DISTINCT ON (msg_id) * FROM tweet_feed)
)
""" + MARGINS_CTE + """
SELECT i.author, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE m.prediction = 1.0)::BIGINT AS n_positive,
       (count(*) FILTER (WHERE m.prediction = 1.0))::DOUBLE / count(*) AS share
FROM margins m JOIN scored_input i USING (rid) WHERE m.model = 'svc'
GROUP BY i.author
"""

FIXED_MODEL_ACCURACY_BY_CORPUS_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, corpus, CAST(sentiment AS INTEGER) AS label, text AS txt
  FROM review_sentences WHERE sentiment IN ('0', '1') AND text IS NOT NULL
)
""" + MARGINS_CTE + """
SELECT m.model, i.corpus, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE m.prediction = i.label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE m.prediction = i.label))::DOUBLE / count(*) AS accuracy
FROM margins m JOIN scored_input i USING (rid) GROUP BY m.model, i.corpus
"""

MARGIN_AUC_ON_TRAINING_CSV_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, CAST(sentiment AS INTEGER) AS label, sentiment_text AS txt
  FROM tweet_labels WHERE sentiment IN ('0', '1') AND sentiment_text IS NOT NULL
)
""" + MARGINS_CTE + """
, per_score AS (
  SELECT m.model, m.margin AS s, count(*) FILTER (WHERE i.label = 1) AS pos,
         count(*) FILTER (WHERE i.label = 0) AS neg
  FROM margins m JOIN scored_input i USING (rid) GROUP BY m.model, m.margin
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT model, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) * sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END::DOUBLE AS auc
FROM ranked GROUP BY model
"""

QUARANTINE_REPORT_SQL = PARSED_LOG_CTE + """
, r AS (
  SELECT 'review_sentences' AS source,
         CASE WHEN sentiment IS NULL OR sentiment NOT IN ('0', '1') THEN 'bad_label'
              WHEN text IS NULL THEN 'null_text' END AS reason
  FROM review_sentences
  UNION ALL
  SELECT 'tweet_labels',
         CASE WHEN sentiment IS NULL OR sentiment NOT IN ('0', '1') THEN 'bad_label'
              WHEN sentiment_text IS NULL THEN 'null_text' END
  FROM tweet_labels
  UNION ALL
  SELECT 'scored_lines', CASE WHEN line = '' THEN 'empty_line' WHEN NOT ok THEN 'malformed' END
  FROM parsed_all
  UNION ALL
  SELECT 'reviews',
         CASE WHEN answer IS NULL OR answer NOT IN ('0', '1') THEN 'bad_answer'
              WHEN NOT EXISTS (SELECT 1 FROM parsed p WHERE p.part_file = rv.part_file
                                                      AND p.line_no = rv.line_no) THEN 'unknown_line' END
  FROM reviews rv
)
SELECT source, reason, count(*)::BIGINT AS n FROM r WHERE reason IS NOT NULL GROUP BY source, reason
"""

AUTHOR_DAILY_TONE_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, msg_id, author, received_at, text AS txt
  FROM (SELECT DISTINCT ON (msg_id) * FROM tweet_feed)
)
""" + MARGINS_CTE + """
SELECT i.author,
       CAST(to_timestamp((epoch_us(i.received_at) - epoch_us(i.received_at) % 86400000000) / 1000000)
            AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE m.prediction = 1.0)::BIGINT AS n_positive,
       (count(*) FILTER (WHERE m.prediction = 1.0))::DOUBLE / count(*) AS share
FROM margins m JOIN scored_input i USING (rid) WHERE m.model = 'svc'
GROUP BY 1, 2
"""

TOPIC_SENTIMENT_SQL = """
WITH scored_input AS (
  SELECT row_number() OVER () AS rid, msg_id, received_at, text AS txt
  FROM (SELECT DISTINCT ON (msg_id) * FROM tweet_feed)
)
""" + MARGINS_CTE + """
, topics AS (
  SELECT DISTINCT rid, received_at, lower(topic) AS topic FROM (
    SELECT rid, received_at, unnest(regexp_extract_all(txt, '(^|[^A-Za-z0-9_&])([#@][A-Za-z0-9_]+)', 2)) AS topic FROM scored_input)
)
SELECT CAST(to_timestamp((epoch_us(t.received_at) - epoch_us(t.received_at) % 86400000000) / 1000000)
            AT TIME ZONE 'UTC' AS DATE) AS day,
       t.topic, count(*)::BIGINT AS n_posts, count(*) FILTER (WHERE m.prediction = 1.0)::BIGINT AS n_positive,
       (count(*) FILTER (WHERE m.prediction = 1.0))::DOUBLE / count(*) AS share
FROM topics t JOIN margins m USING (rid) WHERE m.model = 'svc'
GROUP BY 1, 2
"""

REJECTED_ROWS_SQL = PARSED_LOG_CTE + """
, r AS (
  SELECT 'review_sentences' AS source,
         CASE WHEN sentiment IS NULL OR sentiment NOT IN ('0', '1') THEN 'bad_label' WHEN text IS NULL THEN 'null_text' END AS reason,
         corpus AS origin, line_no::BIGINT AS line_no, sentiment AS label, text AS content, NULL::VARCHAR AS reviewer,
         NULL::TIMESTAMPTZ AS answered_at
  FROM review_sentences
  UNION ALL
  SELECT 'tweet_labels',
         CASE WHEN sentiment IS NULL OR sentiment NOT IN ('0', '1') THEN 'bad_label' WHEN sentiment_text IS NULL THEN 'null_text' END,
         item_id, NULL, sentiment, sentiment_text, NULL, NULL
  FROM tweet_labels
  UNION ALL
  SELECT 'scored_lines', CASE WHEN line = '' THEN 'empty_line' WHEN NOT ok THEN 'malformed' END,
         part_file, line_no, NULL, line, NULL, NULL
  FROM parsed_all
  UNION ALL
  SELECT 'reviews',
         CASE WHEN answer IS NULL OR answer NOT IN ('0', '1') THEN 'bad_answer'
              WHEN NOT EXISTS (SELECT 1 FROM parsed p WHERE p.part_file = v.part_file AND p.line_no = v.line_no) THEN 'unknown_line' END,
         part_file, line_no, answer, NULL, reviewer, answered_at
  FROM reviews v
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# A pair is cut out at each place where a word, some spaces and another word begin.
FEED_PHRASES_SQL = """
WITH stretch AS (
  SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_ ]+')) AS s FROM (SELECT DISTINCT ON (msg_id) * FROM tweet_feed)
), words AS (SELECT regexp_extract_all(s, '[a-z0-9_]+') AS w FROM stretch
), pair AS (
  SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words)
), kept AS (
  SELECT * FROM pair WHERE first_word NOT IN (SELECT word FROM stop_words) AND second_word NOT IN (SELECT word FROM stop_words)
), c AS (
  SELECT first_word, second_word, count(*)::DOUBLE AS n,
         sum(count(*)) OVER (PARTITION BY first_word)::DOUBLE AS a, sum(count(*)) OVER (PARTITION BY second_word)::DOUBLE AS b,
         sum(count(*)) OVER ()::DOUBLE AS t
  FROM kept GROUP BY first_word, second_word
)
SELECT first_word, second_word, n::BIGINT AS n, a * b / t AS expected,
       round(2 * (n * ln(n / (a * b / t)) + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
             + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
             + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END), 3) AS score
FROM c
"""
