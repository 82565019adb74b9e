"""Expected-result SQL (DuckDB dialect) stating what the scored-log jobs return.

Each constant reads the input tables as views named after them
(``scored_lines``, ``reviews``, ``stop_words``) and returns the same columns
as the job it is named after; the tests compare the two.
"""

# Parse each raw log line into its three fields; ``ok`` marks well-formed ones.
PARSED_LOG_CTE = r"""
WITH _f AS (
  SELECT sink, part_file, line_no, line,
         split_part(line, ',', 1) AS f1,
         regexp_extract(line, '[^,]*$') AS f3
  FROM scored_lines
), _m AS (
  SELECT *, length(line) - length(f1) - length(f3) - 2 AS n_mid FROM _f
), _g AS (
  SELECT *, CASE WHEN n_mid >= 0 THEN substr(line, length(f1) + 2, n_mid) ELSE '' END AS mid
  FROM _m
), _q AS (
  SELECT *, regexp_full_match(mid, '"([^"\\]|\\.)*"', 's') AS quoted FROM _g
), parsed_all AS (
  SELECT sink, part_file, line_no, line,
         (n_mid >= 0
          AND regexp_full_match(f1, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
          AND try_cast(f1 AS TIMESTAMPTZ) IS NOT NULL
          AND f3 IN ('0.0', '1.0')
          AND (quoted OR regexp_full_match(mid, '([^,"][^,]*)?'))) AS ok,
         try_cast(f1 AS TIMESTAMPTZ) AS scored_at,
         CASE WHEN quoted THEN regexp_replace(substr(mid, 2, length(mid) - 2), '\\(.)', '\1', 'gs')
              WHEN mid = '' THEN NULL ELSE mid END AS text,
         CAST(try_cast(f3 AS DOUBLE) AS DOUBLE) AS prediction
  FROM _q
), parsed AS (
  SELECT sink, part_file, line_no, scored_at, text, prediction FROM parsed_all WHERE ok
)
"""

# Latest valid answer per line, ties to the larger answer.
ATTACHED_CTE = PARSED_LOG_CTE + r""",
_valid AS (
  SELECT part_file, line_no, reviewer, answered_at, CAST(answer AS INTEGER) AS ours
  FROM reviews WHERE answer IN ('0', '1')
), _latest AS (
  SELECT part_file, line_no, ours FROM (
    SELECT *, row_number() OVER (PARTITION BY part_file, line_no
                                 ORDER BY answered_at DESC, ours DESC) AS rn
    FROM _valid) WHERE rn = 1
), attached AS (
  SELECT p.sink, p.part_file, p.line_no, p.scored_at, p.text, p.prediction, l.ours
  FROM parsed p LEFT JOIN _latest l USING (part_file, line_no)
)
"""

PARSE_SCORED_LOG_SQL = PARSED_LOG_CTE + "SELECT * FROM parsed"

LOG_ROWS_PER_MODEL_SQL = PARSED_LOG_CTE + """
SELECT sink, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE ok)::BIGINT AS n_well_formed,
       count(*) FILTER (WHERE line <> '' AND NOT ok)::BIGINT AS n_malformed
FROM parsed_all GROUP BY sink
"""

LOG_BATCH_SIZES_SQL = PARSED_LOG_CTE + """
SELECT sink, scored_at, count(*)::BIGINT AS n_rows, count(DISTINCT part_file)::BIGINT AS n_files,
       count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS n_positive
FROM parsed GROUP BY sink, scored_at
"""

BATCH_STAMP_LAG_SQL = PARSED_LOG_CTE + """
SELECT sink, scored_at,
       make_timestamptz(epoch_us(scored_at) - epoch_us(scored_at) % 1200000000) AS mark,
       ((epoch_us(scored_at) % 1200000000) // 1000)::BIGINT AS lag_ms
FROM (SELECT DISTINCT sink, scored_at FROM parsed)
"""

HOURLY_POSITIVE_SHARE_SQL = PARSED_LOG_CTE + """
SELECT sink, make_timestamptz(epoch_us(scored_at) - epoch_us(scored_at) % 3600000000) AS hour,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS n_positive,
       (count(*) FILTER (WHERE prediction = 1.0))::DOUBLE / count(*) AS share
FROM parsed GROUP BY 1, 2
"""

PREVIEW_FIRST_PREDICTIONS_SQL = PARSED_LOG_CTE + """
SELECT sink, part_file, line_no, scored_at, text, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY sink ORDER BY scored_at, part_file, line_no) AS rn
  FROM parsed) WHERE rn <= 100
"""

BUILD_ANNOTATION_QUEUE_SQL = PARSED_LOG_CTE + """
SELECT part_file, line_no, sink, scored_at, text, prediction, CAST(NULL AS INTEGER) AS ours
FROM parsed
"""

ATTACH_REVIEWS_SQL = ATTACHED_CTE + "SELECT * FROM attached"

ANNOTATED_LOG_ROUNDTRIP_SQL = ATTACHED_CTE + """
SELECT part_file, line_no, scored_at, text, prediction, ours FROM attached
"""

AGREEMENT_WITH_REVIEWERS_SQL = ATTACHED_CTE + """
SELECT sink, count(*)::BIGINT AS n,
       count(ours)::BIGINT AS n_reviewed,
       count(*) FILTER (WHERE ours IS NOT NULL AND prediction = ours)::BIGINT AS n_agree,
       CASE WHEN count(ours) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE ours IS NOT NULL AND prediction = ours))::DOUBLE / count(ours)
       END AS rate
FROM attached GROUP BY sink
"""

_CONFUSION_CTE = ATTACHED_CTE + """,
_cm AS (
  SELECT sink,
         count(*) FILTER (WHERE ours = 0 AND prediction = 0.0)::BIGINT AS tn,
         count(*) FILTER (WHERE ours = 0 AND prediction = 1.0)::BIGINT AS fp,
         count(*) FILTER (WHERE ours = 1 AND prediction = 0.0)::BIGINT AS fn,
         count(*) FILTER (WHERE ours = 1 AND prediction = 1.0)::BIGINT AS tp
  FROM attached WHERE ours IS NOT NULL GROUP BY sink
)
"""

REVIEW_CONFUSION_MATRIX_SQL = _CONFUSION_CTE + """
SELECT sink, 0 AS label, 0 AS prediction, tn AS n FROM _cm
UNION ALL SELECT sink, 0, 1, fp FROM _cm
UNION ALL SELECT sink, 1, 0, fn FROM _cm
UNION ALL SELECT sink, 1, 1, tp FROM _cm
"""

REVIEW_F1_BY_CLASS_SQL = _CONFUSION_CTE + """
SELECT sink, 0 AS label,
       CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE (2 * tn)::DOUBLE / (2 * tn + fn + fp) END AS f1
FROM _cm
UNION ALL
SELECT sink, 1,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END
FROM _cm
"""

MAJORITY_BASELINE_ACCURACY_SQL = _CONFUSION_CTE + """
SELECT sink, (tn + fp + fn + tp)::BIGINT AS n_reviewed,
       (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN fn + tp >= tn + fp THEN 1 ELSE 0 END AS majority,
       (CASE WHEN fn + tp >= tn + fp THEN fn + tp ELSE tn + fp END)::DOUBLE / (tn + fp + fn + tp)
         AS majority_accuracy
FROM _cm
"""

COMPARE_MODELS_ON_REVIEWS_SQL = ATTACHED_CTE + """
, _c AS (
  SELECT sink, count(*)::BIGINT AS n, count(ours)::BIGINT AS n_reviewed,
         count(*) FILTER (WHERE ours = 0 AND prediction = 0.0)::BIGINT AS tn,
         count(*) FILTER (WHERE ours = 0 AND prediction = 1.0)::BIGINT AS fp,
         count(*) FILTER (WHERE ours = 1 AND prediction = 0.0)::BIGINT AS fn,
         count(*) FILTER (WHERE ours = 1 AND prediction = 1.0)::BIGINT AS tp
  FROM attached GROUP BY sink
)
SELECT sink, n, n_reviewed, tn, fp, fn, tp,
       CASE WHEN n_reviewed = 0 THEN NULL ELSE (tn + tp)::DOUBLE / n_reviewed END AS rate,
       CASE WHEN n_reviewed = 0 THEN NULL WHEN 2 * tn + fn + fp = 0 THEN 0.0
            ELSE (2 * tn)::DOUBLE / (2 * tn + fn + fp) END AS f1_0,
       CASE WHEN n_reviewed = 0 THEN NULL WHEN 2 * tp + fp + fn = 0 THEN 0.0
            ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END AS f1_1
FROM _c
"""

# Tokens of a raw line in the raw-line compatibility mode. The stop
# word pattern is assembled from the stop_words table.
COMPAT_TOKENS_CTE = r"""
WITH _sw AS (
  SELECT '\b(' || string_agg(regexp_replace(word, '([^A-Za-z0-9_])', '\\\1', 'g'), '|') || ')\W' AS pat
  FROM stop_words
), _c AS (
  SELECT sink, part_file, line_no,
         regexp_replace(
           regexp_replace(
             CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE line END,
             '[^a-zA-Z2-9_ ]+', '', 'g'),
           (SELECT pat FROM _sw), '', 'g') AS cleaned
  FROM scored_lines
), compat AS (
  SELECT sink, part_file, line_no,
         CASE WHEN cleaned = '' THEN ['']
              WHEN rtrim(cleaned, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(cleaned, ' '), ' ') END AS tokens
  FROM _c
)
"""

LOG_TOKENS_COMPAT_SQL = COMPAT_TOKENS_CTE + "SELECT part_file, line_no, tokens FROM compat"

LOG_WORD_COUNTS_COMPAT_SQL = COMPAT_TOKENS_CTE + """
SELECT sink, word, count(*)::BIGINT AS n
FROM (SELECT sink, unnest(tokens) AS word FROM compat) GROUP BY sink, word
"""

_TOP_COMPAT_CTE = COMPAT_TOKENS_CTE + """,
_counts AS (
  SELECT sink, word, count(*)::BIGINT AS n
  FROM (SELECT sink, unnest(tokens) AS word FROM compat) GROUP BY sink, word
), top_compat AS (
  SELECT sink, word, n FROM (
    SELECT *, row_number() OVER (PARTITION BY sink ORDER BY n DESC, word COLLATE "C" ASC) AS rn
    FROM _counts) WHERE rn <= 10
)
"""

TOP_WORDS_FROM_LOG_SQL = _TOP_COMPAT_CTE + "SELECT sink, word, n FROM top_compat"

PARSE_WORD_COUNT_LINES_SQL = TOP_WORDS_FROM_LOG_SQL

TOP_WORD_SHARES_SQL = _TOP_COMPAT_CTE + """
SELECT sink, word, n,
       ((2000 * n + sum(n) OVER (PARTITION BY sink)) // (2 * sum(n) OVER (PARTITION BY sink)))::DOUBLE
         / 10 AS pct
FROM top_compat
"""

_CLEAN_LOG_WORDS_CTE = PARSED_LOG_CTE + r""",
_w AS (
  SELECT sink, prediction, unnest(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')) AS word
  FROM parsed
), clean_words AS (
  SELECT * FROM _w WHERE word NOT IN (SELECT word FROM stop_words)
)
"""

TOP_WORDS_FROM_LOG_DEFAULT_SQL = _CLEAN_LOG_WORDS_CTE + """
, _n AS (SELECT sink, word, count(*)::BIGINT AS n FROM clean_words GROUP BY sink, word)
, _t AS (
  SELECT sink, word, n FROM (
    SELECT *, row_number() OVER (PARTITION BY sink ORDER BY n DESC, word COLLATE "C") AS rn FROM _n)
  WHERE rn <= 10
)
SELECT sink, word, n,
       ((2000 * n + sum(n) OVER (PARTITION BY sink)) // (2 * sum(n) OVER (PARTITION BY sink)))::DOUBLE
         / 10 AS pct
FROM _t
"""

TOP_LOG_WORDS_BY_PREDICTION_SQL = _CLEAN_LOG_WORDS_CTE + """
, _n AS (SELECT sink, prediction, word, count(*)::BIGINT AS n FROM clean_words GROUP BY 1, 2, 3)
SELECT sink, prediction, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY sink, prediction ORDER BY n DESC, word COLLATE "C") AS rn
  FROM _n) WHERE rn <= 10
"""
