"""Expected-result SQL (DuckDB dialect) for the jobs of ``quality_jobs`` with an exact result."""

from moodscope.plans.feed_sql import MARGINS_CTE
from moodscope.plans.log_sql import ATTACHED_CTE

REVIEW_QUEUE_BY_VALUE_SQL = ATTACHED_CTE + """
, scored_input AS (
  SELECT row_number() OVER () AS rid, part_file, line_no, sink, prediction AS logged, text AS txt FROM attached WHERE ours IS NULL
)
""" + MARGINS_CTE + """
, drawn AS (
  SELECT i.*, m.margin, (('0x' || left(md5(part_file || ':' || line_no), 8))::BIGINT + 1) / 4294967296 AS u
  FROM scored_input i JOIN margins m ON m.rid = i.rid AND i.sink = 'output_' || m.model
)
SELECT row_number() OVER (ORDER BY -ln(u) * (1 + abs(margin)), part_file COLLATE "C", line_no) AS place,
       part_file, line_no, sink, txt AS text, logged AS prediction, margin
FROM drawn
"""

HARMFUL_TERMS_SQL = ATTACHED_CTE + """
, scored_input AS (SELECT row_number() OVER () AS rid, ours, text AS txt FROM attached WHERE ours IS NOT NULL)
""" + MARGINS_CTE + """
, used AS (SELECT rid, term, count(*) AS times FROM (SELECT rid, unnest(toks) AS term FROM _toks) GROUP BY rid, term
), judged AS (
  SELECT w.model, w.term, (m.margin > 0) = (i.ours = 1) AS kept, (m.margin - u.times * w.weight > 0) = (i.ours = 1) AS dropped
  FROM used u JOIN _tw w ON w.term = u.term JOIN margins m ON m.rid = u.rid AND m.model = w.model JOIN scored_input i ON i.rid = u.rid
)
SELECT w.model, w.term, w.weight, count(j.kept)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT j.kept AND j.dropped)::BIGINT AS n_spoiled, count(*) FILTER (WHERE j.kept AND NOT j.dropped)::BIGINT AS n_saved
FROM _tw w LEFT JOIN judged j ON j.model = w.model AND j.term = w.term
WHERE w.term IS NOT NULL GROUP BY w.model, w.term, w.weight
"""
