"""Expected-result SQL (DuckDB dialect) for the review jobs not covered in ``log_sql``."""

from moodscope.plans.log_sql import ATTACHED_CTE, PARSED_LOG_CTE
from moodscope.plans.feed_sql import MARGINS_CTE

VALIDATE_REVIEW_ANSWERS_SQL = """
SELECT part_file, line_no, reviewer, answered_at, CAST(answer AS INTEGER) AS ours
FROM reviews WHERE answer IN ('0', '1')
"""

UPSERT_REVIEW_ANSWERS_SQL = PARSED_LOG_CTE + """,
_v AS (
  SELECT DISTINCT r.part_file, r.line_no, r.reviewer, r.answered_at, CAST(r.answer AS INTEGER) AS ours
  FROM reviews r SEMI JOIN parsed p ON r.part_file = p.part_file AND r.line_no = p.line_no
  WHERE r.answer IN ('0', '1')
), _l AS (
  SELECT part_file, line_no, ours, reviewer, answered_at,
         count(*) OVER (PARTITION BY part_file, line_no) AS n_answers,
         row_number() OVER (PARTITION BY part_file, line_no
                            ORDER BY answered_at DESC, ours DESC, reviewer DESC) AS rn
  FROM _v
)
SELECT p.part_file, p.line_no, l.ours, l.reviewer, l.answered_at, coalesce(l.n_answers, 0)::BIGINT AS n_answers
FROM (SELECT DISTINCT part_file, line_no FROM parsed) p
LEFT JOIN (SELECT * FROM _l WHERE rn = 1) l USING (part_file, line_no)
"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewer, count(*)::BIGINT AS n_answers,
       count(*) FILTER (WHERE answer IN ('0', '1'))::BIGINT AS n_valid,
       count(DISTINCT CASE WHEN answer IN ('0', '1') THEN (part_file, line_no) END)::BIGINT AS n_lines,
       min(answered_at) AS first_at, max(answered_at) AS last_at
FROM reviews GROUP BY reviewer
"""

REVIEWER_DISAGREEMENT_SQL = """
WITH v AS (
  SELECT DISTINCT part_file, line_no, reviewer, answered_at, CAST(answer AS INTEGER) AS ours
  FROM reviews WHERE answer IN ('0', '1')
), g AS (
  SELECT part_file, line_no,
         count(*) FILTER (WHERE ours = 0)::BIGINT AS n_zero,
         count(*) FILTER (WHERE ours = 1)::BIGINT AS n_one,
         count(DISTINCT reviewer)::BIGINT AS n_reviewers,
         arg_max(ours, (answered_at, ours)) AS latest
  FROM v GROUP BY part_file, line_no
)
SELECT * FROM g WHERE n_zero > 0 AND n_one > 0
"""

REVIEW_DRIFT_BY_DAY_SQL = PARSED_LOG_CTE + """,
_v AS (
  SELECT part_file, line_no, CAST(answer AS INTEGER) AS ours, answered_at
  FROM reviews WHERE answer IN ('0', '1')
), _l AS (
  SELECT part_file, line_no, ours FROM (
    SELECT *, row_number() OVER (PARTITION BY part_file, line_no ORDER BY answered_at DESC, ours DESC) AS rn
    FROM _v) WHERE rn = 1
), r AS (
  SELECT p.sink, CAST(to_timestamp((epoch_us(p.scored_at) - epoch_us(p.scored_at) % 86400000000) / 1000000)
                      AT TIME ZONE 'UTC' AS DATE) AS day,
         l.ours, p.prediction
  FROM parsed p JOIN _l l USING (part_file, line_no)
)
SELECT sink, day, count(*)::BIGINT AS n_reviewed,
       avg(CASE WHEN ours = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS human_positive_share,
       avg(CASE WHEN prediction = 1.0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS model_positive_share,
       (avg(CASE WHEN prediction = 1.0 THEN 1.0 ELSE 0.0 END)
        - avg(CASE WHEN ours = 1 THEN 1.0 ELSE 0.0 END))::DOUBLE AS gap
FROM r GROUP BY sink, day
"""

REVIEW_KAPPA_SQL = PARSED_LOG_CTE + """,
_v AS (
  SELECT part_file, line_no, CAST(answer AS INTEGER) AS ours, answered_at
  FROM reviews WHERE answer IN ('0', '1')
), _l AS (
  SELECT part_file, line_no, ours FROM (
    SELECT *, row_number() OVER (PARTITION BY part_file, line_no ORDER BY answered_at DESC, ours DESC) AS rn
    FROM _v) WHERE rn = 1
), c AS (
  SELECT p.sink,
         count(*) FILTER (WHERE l.ours = 0 AND p.prediction = 0.0)::DOUBLE AS tn,
         count(*) FILTER (WHERE l.ours = 0 AND p.prediction = 1.0)::DOUBLE AS fp,
         count(*) FILTER (WHERE l.ours = 1 AND p.prediction = 0.0)::DOUBLE AS fn,
         count(*) FILTER (WHERE l.ours = 1 AND p.prediction = 1.0)::DOUBLE AS tp
  FROM parsed p JOIN _l l USING (part_file, line_no) GROUP BY p.sink
), k AS (
  SELECT sink, tn + fp + fn + tp AS n, (tn + tp) / (tn + fp + fn + tp) AS observed,
         ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / ((tn + fp + fn + tp) * (tn + fp + fn + tp)) AS expected
  FROM c
)
SELECT sink, n::BIGINT AS n_reviewed, observed, expected,
       CASE WHEN expected = 1.0 THEN NULL ELSE (observed - expected) / (1.0 - expected) END AS kappa
FROM k
"""

REVIEW_COVERAGE_BY_BATCH_SQL = ATTACHED_CTE + """
SELECT sink, scored_at, count(*)::BIGINT AS n_rows, count(ours)::BIGINT AS n_reviewed, count(ours)::DOUBLE / count(*) AS share
FROM attached GROUP BY sink, scored_at
"""

_REVIEWED_MARGINS_CTE = ATTACHED_CTE + """
, scored_input AS (SELECT row_number() OVER () AS rid, text AS txt, ours FROM attached WHERE ours IS NOT NULL)
""" + MARGINS_CTE

PAIRED_MODEL_COMPARISON_SQL = _REVIEWED_MARGINS_CTE + """
, r AS (
  SELECT i.ours, a.prediction = i.ours AS svc, b.prediction = i.ours AS logreg
  FROM scored_input i JOIN margins a ON a.rid = i.rid AND a.model = 'svc' JOIN margins b ON b.rid = i.rid AND b.model = 'logreg'
)
SELECT label, count(ours)::BIGINT AS n, count(*) FILTER (WHERE svc AND logreg)::BIGINT AS n_both,
       count(*) FILTER (WHERE svc AND NOT logreg)::BIGINT AS n_svc_only,
       count(*) FILTER (WHERE logreg AND NOT svc)::BIGINT AS n_logreg_only,
       count(*) FILTER (WHERE NOT svc AND NOT logreg)::BIGINT AS n_neither
FROM (VALUES (0), (1)) l(label) LEFT JOIN r ON r.ours = l.label GROUP BY label
"""

# Every candidate threshold is tried on every reviewed row.
CALIBRATE_THRESHOLDS_SQL = _REVIEWED_MARGINS_CTE + """
, rows_ AS (SELECT m.model, m.margin, i.ours FROM margins m JOIN scored_input i USING (rid)
), options AS (
  SELECT model, 0.0 AS t FROM rows_ UNION SELECT model, margin FROM rows_ UNION SELECT model, min(margin) - 1 FROM rows_ GROUP BY model
), tried AS (
  SELECT o.model, o.t, count(*) FILTER (WHERE (r.margin > o.t) = (r.ours = 1)) AS agree, count(*) AS n
  FROM options o JOIN rows_ r USING (model) GROUP BY o.model, o.t
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY agree DESC, abs(t), t DESC) AS place FROM tried
)
SELECT m.model, coalesce(max(n), 0)::BIGINT AS n, coalesce(max(agree) FILTER (WHERE t = 0), 0)::BIGINT AS n_agree_at_zero,
       coalesce(max(t) FILTER (WHERE place = 1), 0)::DOUBLE AS threshold,
       coalesce(max(agree) FILTER (WHERE place = 1), 0)::BIGINT AS n_agree
FROM _models m LEFT JOIN ranked USING (model) GROUP BY m.model
"""
