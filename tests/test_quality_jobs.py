"""Reviewer reliability, metric intervals, the review queue, harmful terms and phrases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodscope.operators.intervals import metric_intervals
from moodscope.operators.metrics import exact_auc
from moodscope.operators.reliability import rate_raters
from moodscope.plans import feed_jobs, feed_sql, quality_jobs, quality_sql

from conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

CASES = [
    ("review_queue_by_value", quality_jobs.review_queue_by_value, quality_sql.REVIEW_QUEUE_BY_VALUE_SQL),
    ("harmful_terms", quality_jobs.harmful_terms, quality_sql.HARMFUL_TERMS_SQL),
    ("feed_phrases", feed_jobs.feed_phrases, feed_sql.FEED_PHRASES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))


def _rates_in_memory(answers: list[tuple], rounds: int) -> tuple[dict, dict]:
    by_item, by_rater = defaultdict(list), defaultdict(list)
    for item, rater, ours in answers:
        by_item[item].append((rater, ours))
        by_rater[rater].append((item, ours))
    q = {i: sum(o for _, o in a) / len(a) for i, a in by_item.items()}
    for _ in range(rounds):
        prior = sum(q.values()) / len(q)
        rates = {r: ((1 + sum(q[i] for i, o in a if o)) / (2 + sum(q[i] for i, _ in a)),
                     (1 + sum(1 - q[i] for i, o in a if not o)) / (2 + sum(1 - q[i] for i, _ in a))) for r, a in by_rater.items()}
        for i, a in by_item.items():
            p, n = prior, 1 - prior
            for r, o in a:
                hit, clear = rates[r]
                p, n = p * (hit if o else 1 - hit), n * (1 - clear if o else clear)
            q[i] = p / (p + n)
    return rates, q


def test_reliability_finds_planted_error_rates(spark):
    """Made-up reviewers, each wrong at a rate of their own; one of them nearly always says 1."""
    rng = random.Random(5)
    skill = {"ann": (0.95, 0.95), "bob": (0.8, 0.9), "cy": (0.7, 0.6), "dee": (0.98, 0.2), "eve": (0.9, 0.85)}
    truth = {i: int(rng.random() < 0.4) for i in range(4000)}
    answers = [(i, r, t if rng.random() < skill[r][1 - t] else 1 - t) for i, t in truth.items() for r in skill if rng.random() < 0.7]
    rates, items = rate_raters(spark.createDataFrame(answers, "item long, rater string, ours int"), ["item"])
    got, q = {r.rater: (r.hit_rate, r.clear_rate) for r in rates.collect()}, {r.item: r.q for r in items.collect()}
    want, want_q = _rates_in_memory(answers, 50)
    assert all(got[r] == pytest.approx(want[r], abs=1e-9) for r in skill) and all(q[i] == pytest.approx(want_q[i], abs=1e-9) for i in q)
    assert all(got[r] == pytest.approx(skill[r], abs=0.05) for r in skill)
    assert sum((q[i] > 0.5) == (truth[i] == 1) for i in q) > 0.9 * len(q)


def test_reliability_when_all_agree_or_nobody_answers(spark):
    one = spark.createDataFrame([(1, "ann", 1), (2, "ann", 1), (2, "bob", 1)], "item long, rater string, ours int")
    rates, items = rate_raters(one, ["item"])
    assert {r.q for r in items.collect()} == {1.0} and {(r.rater, r.n, r.hit_rate) for r in rates.collect()} == {("ann", 2, 0.75), ("bob", 1, 2 / 3)}
    rates, items = rate_raters(one.where("false"), ["item"])
    assert rates.count() == items.count() == 0


def test_reliability_job_covers_reviewers_and_models(spark, tmp_path):
    rates = quality_jobs.reviewer_reliability(spark, data_root("odd"), str(tmp_path / "q")).collect()
    assert {"output_svc", "output_logreg", "rv01"} <= {r.rater for r in rates}
    lines = spark.read.parquet(str(tmp_path / "q"))
    assert lines.count() == sum(r.n for r in rates if r.rater.startswith("output_")) and lines.where("q < 0 OR q > 1 OR q IS NULL").isEmpty()


def test_about_95_percent_of_intervals_hold_the_true_value(spark):
    """Made-up scores: both classes are normal, 1 apart, so the true AUC is 0.7602 and the true accuracy 0.6915."""
    rng, held, n_sets = random.Random(1), defaultdict(int), 25
    for _ in range(n_sets):
        rows = [(i, m, rng.gauss(i % 2 - 0.5, 1), i % 2) for i in range(300) for m in ("a", "b")]
        scored = spark.createDataFrame(rows, "item long, model string, margin double, label int")
        for r in metric_intervals(scored, ["item"], ("a", "b"), resamples=400).collect():
            true = 0.0 if r.model == "difference" else {"auc": 0.7602, "accuracy": 0.6915}[r.metric]
            held[r.metric] += r.lower <= true <= r.upper
    assert all(0.87 * 3 * n_sets <= n for n in held.values())


def test_interval_estimates_are_the_metrics_themselves(spark):
    root = data_root("odd")
    got = {(r.metric, r.model): r for r in quality_jobs.model_metric_intervals(spark, root).collect()}
    scored = quality_jobs.scored_reviews(spark, root, ["ours"])
    auc = {r.model: r.auc for r in exact_auc(scored, "margin", "ours", ["model"]).collect()}
    accuracy = {r.model: r.a for r in scored.groupBy("model").agg(F.avg((F.col("prediction") == F.col("ours")).cast("int")).alias("a")).collect()}
    for model in ("svc", "logreg"):
        assert got["auc", model].estimate == pytest.approx(auc[model]) and got["accuracy", model].estimate == pytest.approx(accuracy[model])
    assert len(got) == 6 and all(r.lower <= r.estimate <= r.upper for r in got.values())


def test_intervals_without_a_class_are_null_for_auc(spark):
    rows = spark.createDataFrame([(i, m, float(i), 1) for i in range(9) for m in ("a", "b")], "item long, model string, margin double, label int")
    got = {(r.metric, r.model): r.estimate for r in metric_intervals(rows, ["item"], ("a", "b"), 50).collect()}
    assert got["accuracy", "a"] == 8 / 9 and got["auc", "a"] is got["auc", "difference"] is None
