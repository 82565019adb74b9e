"""Scored-log jobs against their expected-result SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from moodscope.plans import log_jobs, log_sql

from conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

CASES = [
    ("parse_scored_log", log_jobs.parse_scored_log, log_sql.PARSE_SCORED_LOG_SQL),
    ("log_rows_per_model", log_jobs.log_rows_per_model, log_sql.LOG_ROWS_PER_MODEL_SQL),
    ("log_batch_sizes", log_jobs.log_batch_sizes, log_sql.LOG_BATCH_SIZES_SQL),
    ("batch_stamp_lag", log_jobs.batch_stamp_lag, log_sql.BATCH_STAMP_LAG_SQL),
    ("hourly_positive_share", log_jobs.hourly_positive_share, log_sql.HOURLY_POSITIVE_SHARE_SQL),
    ("preview_first_predictions", log_jobs.preview_first_predictions, log_sql.PREVIEW_FIRST_PREDICTIONS_SQL),
    ("build_annotation_queue", log_jobs.build_annotation_queue, log_sql.BUILD_ANNOTATION_QUEUE_SQL),
    ("attach_reviews", log_jobs.attach_reviews, log_sql.ATTACH_REVIEWS_SQL),
    ("annotated_log_roundtrip", log_jobs.annotated_log_roundtrip, log_sql.ANNOTATED_LOG_ROUNDTRIP_SQL),
    ("merge_log_parts", log_jobs.merge_log_parts, log_sql.PARSE_SCORED_LOG_SQL),
    ("incremental_log_compaction", log_jobs.incremental_log_compaction, log_sql.PARSE_SCORED_LOG_SQL),
    ("log_tokens_compat", log_jobs.log_tokens_compat, log_sql.LOG_TOKENS_COMPAT_SQL),
    ("log_word_counts_compat", log_jobs.log_word_counts_compat, log_sql.LOG_WORD_COUNTS_COMPAT_SQL),
    ("top_words_from_log", log_jobs.top_words_from_log, log_sql.TOP_WORDS_FROM_LOG_SQL),
    ("parse_word_count_lines", log_jobs.parse_word_count_lines, log_sql.PARSE_WORD_COUNT_LINES_SQL),
    ("top_word_shares", log_jobs.top_word_shares, log_sql.TOP_WORD_SHARES_SQL),
    ("top_words_from_log_default", log_jobs.top_words_from_log_default, log_sql.TOP_WORDS_FROM_LOG_DEFAULT_SQL),
    ("top_log_words_by_prediction", log_jobs.top_log_words_by_prediction, log_sql.TOP_LOG_WORDS_BY_PREDICTION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_log_job_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))
