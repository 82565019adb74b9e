"""Review jobs against their expected-result SQL, and the upsert's idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moodscope.operators.upsert import add_lines, merge_answers, read_annotated_lines
from moodscope.operators.compaction import read_rejected
from moodscope.plans import feed_jobs, log_jobs, log_sql, review_jobs, review_sql

from conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

CASES = [
    ("validate_review_answers", review_jobs.validate_review_answers, review_sql.VALIDATE_REVIEW_ANSWERS_SQL),
    ("review_confusion_matrix", review_jobs.review_confusion_matrix, log_sql.REVIEW_CONFUSION_MATRIX_SQL),
    ("review_f1_by_class", review_jobs.review_f1_by_class, log_sql.REVIEW_F1_BY_CLASS_SQL),
    ("majority_baseline_accuracy", review_jobs.majority_baseline_accuracy, log_sql.MAJORITY_BASELINE_ACCURACY_SQL),
    ("compare_models_on_reviews", review_jobs.compare_models_on_reviews, log_sql.COMPARE_MODELS_ON_REVIEWS_SQL),
    ("agreement_with_reviewers", review_jobs.agreement_with_reviewers, log_sql.AGREEMENT_WITH_REVIEWERS_SQL),
    ("upsert_review_answers", review_jobs.upsert_review_answers, review_sql.UPSERT_REVIEW_ANSWERS_SQL),
    ("reviewer_activity", review_jobs.reviewer_activity, review_sql.REVIEWER_ACTIVITY_SQL),
    ("reviewer_disagreement", review_jobs.reviewer_disagreement, review_sql.REVIEWER_DISAGREEMENT_SQL),
    ("review_drift_by_day", review_jobs.review_drift_by_day, review_sql.REVIEW_DRIFT_BY_DAY_SQL),
    ("review_kappa", review_jobs.review_kappa, review_sql.REVIEW_KAPPA_SQL),
    ("review_coverage_by_batch", review_jobs.review_coverage_by_batch, review_sql.REVIEW_COVERAGE_BY_BATCH_SQL),
    ("paired_model_comparison", review_jobs.paired_model_comparison, review_sql.PAIRED_MODEL_COMPARISON_SQL),
    ("calibrate_thresholds", review_jobs.calibrate_thresholds, review_sql.CALIBRATE_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_review_job_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))


def _ts(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 20, 12, minute, tzinfo=dt.timezone.utc)


def test_upsert_is_order_and_batch_free(spark, tmp_path):
    log = spark.createDataFrame([("a/p1.csv", 1), ("a/p1.csv", 2), ("a/p1.csv", 3), ("a/p2.csv", 1)], "part_file string, line_no long")
    rows = [
        ("a/p1.csv", 1, "rv01", "1", _ts(1)),
        ("a/p1.csv", 1, "rv02", "0", _ts(2)),
        ("a/p1.csv", 1, "rv02", "0", _ts(2)),  # exact repeat
        ("a/p1.csv", 2, "rv01", "1", _ts(3)),
        ("a/p1.csv", 2, "rv03", "0", _ts(3)),  # same time: the larger answer wins
        ("a/p1.csv", 2, "rv03", "2", _ts(9)),  # invalid
        ("a/p1.csv", 9, "rv01", "1", _ts(4)),  # not in the log
    ]
    schema = "part_file string, line_no long, reviewer string, answer string, answered_at timestamp"
    everything = spark.createDataFrame(rows, schema)
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    assert merge_answers(spark, everything, t1) == 0  # there are no lines yet
    assert add_lines(spark, log, t1) == 2 and merge_answers(spark, everything, t1) == 1  # of the two buckets, one changes
    one_go = spark_rows(read_annotated_lines(spark, t1))
    add_lines(spark, log.where("part_file = 'a/p1.csv'"), t2, buckets=3)
    merge_answers(spark, spark.createDataFrame(rows[3:], schema), t2)
    add_lines(spark, log, t2)
    merge_answers(spark, spark.createDataFrame(rows[:3], schema), t2)
    written = sorted(os.listdir(t2))
    assert add_lines(spark, log, t2) == merge_answers(spark, everything, t2) == 0
    assert sorted(os.listdir(t2)) == written and spark_rows(read_annotated_lines(spark, t2)) == one_go
    by_line = {(r[0], r[1]): r for r in one_go}
    assert by_line[("a/p1.csv", 1)][2] == 0 and by_line[("a/p1.csv", 1)][5] == 2
    assert by_line[("a/p1.csv", 2)][2] == 1 and by_line[("a/p1.csv", 2)][5] == 2
    assert by_line[("a/p1.csv", 3)][2] is None and by_line[("a/p1.csv", 3)][5] == 0


def test_loads_run_again_with_the_same_folders(spark, tmp_path):
    root = data_root("odd")
    log, reviews = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("scored_lines", "reviews"))
    files = [r[0] for r in log.select("part_file").distinct().orderBy("part_file").collect()]
    table, merged, rejected = (str(tmp_path / name) for name in ("compacted", "annotated", "rejected"))
    for step, seen in enumerate((files[:-1], files, files)):
        now = str(tmp_path / f"tables-{step}")
        log.where(F.col("part_file").isin(seen)).write.parquet(f"{now}/scored_lines.parquet")
        reviews.where(F.col("part_file").isin(seen)).write.parquet(f"{now}/reviews.parquet")
        rows = log_jobs.incremental_log_compaction(spark, now, table)
        state = review_jobs.upsert_review_answers(spark, now, merged, rejected)
    assert_same_rows(spark_rows(rows), duckdb_rows(log_sql.PARSE_SCORED_LOG_SQL, root))
    assert_same_rows(spark_rows(state), duckdb_rows(review_sql.UPSERT_REVIEW_ANSWERS_SQL, root))
    report = {(r.source, r.reason): r.n for r in feed_jobs.quarantine_report(spark, root).collect() if r.source in ("scored_lines", "reviews")}
    kept = {("scored_lines", r.reason): r["count"] for r in read_rejected(spark, table).groupBy("reason").count().collect()}
    kept |= {("reviews", r.reason): r["count"] for r in spark.read.parquet(rejected).groupBy("reason").count().collect()}
    assert kept == report


def test_line_ids_are_sorted_and_not_held_in_memory(spark):
    from moodscope.plans.rejects import rejected_answers

    reviews = spark.createDataFrame([("a", 1, "r", "1", None), ("a", 2, "r", "0", None), ("a", 1, "r", "x", None)],
                                    "part_file string, line_no long, reviewer string, answer string, answered_at timestamp")
    log = spark.createDataFrame([("a", 1)], "part_file string, line_no long")
    bad = rejected_answers(reviews, log)
    assert "BroadcastHashJoin" not in bad._jdf.queryExecution().toString()
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(1, "bad_answer"), (2, "unknown_line")]
