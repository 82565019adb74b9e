"""Expected-result SQL (DuckDB dialect) for the corpus and feature jobs."""

# Stop list as one list value, to filter token lists in order.
_STOP = "(SELECT list(word) AS sw FROM stop_words)"

LABEL_INDEX_SQL = """
SELECT sentiment, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment COLLATE "C") - 1)::DOUBLE AS idx
FROM tweet_labels WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

CLASS_BALANCE_SQL = """
SELECT corpus, sentiment, count(*)::BIGINT AS n, coalesce(sentiment IN ('0', '1'), false) AS valid
FROM review_sentences GROUP BY corpus, sentiment
"""

LOAD_LABELLED_SENTENCES_SQL = """
SELECT corpus, line_no, text, CAST(sentiment AS INTEGER) AS label
FROM review_sentences WHERE sentiment IN ('0', '1') AND text IS NOT NULL
"""

LOAD_TWEET_TRAINING_CSV_SQL = """
SELECT item_id, sentiment_text AS text, CAST(sentiment AS INTEGER) AS label
FROM tweet_labels WHERE sentiment IN ('0', '1') AND sentiment_text IS NOT NULL
"""

UNION_SENTENCE_CORPORA_SQL = """
SELECT text, sentiment FROM review_sentences WHERE corpus = 'shop'
UNION ALL SELECT text, sentiment FROM review_sentences WHERE corpus = 'diner'
UNION ALL SELECT text, sentiment FROM review_sentences WHERE corpus = 'cinema'
"""

_SPLIT_CTE = """
WITH split_rows AS (
  SELECT corpus, line_no, text, CAST(sentiment AS INTEGER) AS label,
         CASE WHEN ('0x' || substr(md5('0:' || text), 1, 8))::BIGINT % 100 < 80
              THEN 'train' ELSE 'test' END AS split
  FROM review_sentences WHERE sentiment IN ('0', '1') AND text IS NOT NULL
)
"""

KEYED_TRAIN_TEST_SPLIT_SQL = _SPLIT_CTE + "SELECT * FROM split_rows"

SENTENCE_TOKENS_SQL = f"""
WITH t AS (
  SELECT corpus, line_no, regexp_extract_all(lower(text), '[a-z0-9_!?]+') AS words
  FROM review_sentences WHERE text IS NOT NULL
)
SELECT corpus, line_no, words, list_filter(words, lambda x: NOT list_contains(sw, x)) AS filtered
FROM t, {_STOP} s
"""

TWEET_TOKENS_SQL = """
SELECT item_id, regexp_extract_all(lower(sentiment_text), '[a-z0-9_]+') AS tokens
FROM tweet_labels WHERE sentiment_text IS NOT NULL
"""

_FEATURES_CTE = _SPLIT_CTE + f""",
filtered_rows AS (
  SELECT row_number() OVER () AS rid, corpus, line_no, split,
         list_filter(regexp_extract_all(lower(text), '[a-z0-9_!?]+'), lambda x: NOT list_contains(sw, x)) AS filtered
  FROM split_rows, {_STOP} s
), vocab AS (
  SELECT (row_number() OVER (ORDER BY n DESC, term COLLATE "C") - 1)::INTEGER AS idx, term, n
  FROM (SELECT term, count(*)::BIGINT AS n
        FROM (SELECT unnest(filtered) AS term FROM filtered_rows WHERE split = 'train')
        GROUP BY term)
  QUALIFY idx < 72000
), idf AS (
  SELECT v.term, coalesce(d.df, 0)::BIGINT AS df,
         CASE WHEN coalesce(d.df, 0) >= 5
              THEN ln(((SELECT count(*) FROM filtered_rows WHERE split = 'train') + 1.0) / (d.df + 1.0))
              ELSE 0.0 END::DOUBLE AS idf
  FROM vocab v LEFT JOIN (
    SELECT term, count(*) AS df
    FROM (SELECT unnest(list_distinct(filtered)) AS term FROM filtered_rows WHERE split = 'train')
    GROUP BY term) d USING (term)
)
"""

TRAINING_VOCABULARY_SQL = _FEATURES_CTE + "SELECT idx, term, n FROM vocab"

IDF_WEIGHTS_SQL = _FEATURES_CTE + "SELECT term, df, idf FROM idf"

TFIDF_LONG_SQL = _FEATURES_CTE + """
SELECT r.corpus, r.line_no, r.split, t.term, count(*)::BIGINT AS tf, (count(*) * any_value(i.idf))::DOUBLE AS tfidf
FROM (SELECT rid, unnest(filtered) AS term FROM filtered_rows) t
JOIN filtered_rows r USING (rid) JOIN idf i ON i.term = t.term
GROUP BY r.rid, r.corpus, r.line_no, r.split, t.term
"""

CORPUS_OVERLAP_SQL = """
SELECT text, count(*)::BIGINT AS n_rows, count(DISTINCT corpus)::BIGINT AS n_corpora,
       count(*) FILTER (WHERE sentiment = '1')::BIGINT AS n_pos,
       count(*) FILTER (WHERE sentiment = '0')::BIGINT AS n_neg
FROM review_sentences WHERE sentiment IN ('0', '1') AND text IS NOT NULL
GROUP BY text
HAVING count(DISTINCT corpus) > 1 OR (count(*) FILTER (WHERE sentiment = '1') > 0
                                      AND count(*) FILTER (WHERE sentiment = '0') > 0)
"""
