"""Laws of the jobs that compare, retrain and publish models."""

from __future__ import annotations

import pytest

from moodscope.functions.text import drop_words, emphasis_tokens
from moodscope.models.pipelines import fit_tfidf_classifiers, linear_terms, positive_score
from moodscope.operators.linear import score_with_term_weights
from moodscope.plans import corpus_jobs, model_jobs, training_jobs
from moodscope.operators.split import keyed_split
from moodscope.streaming.versions import published_versions

from conftest import data_root


def test_linear_terms_give_the_models_own_margin(spark):
    rows = corpus_jobs.split_sentences(spark, data_root("odd"))
    stop = ["the", "a"]
    for model in fit_tfidf_classifiers(rows.where("split = 'train'"), stop, [("svm", 0.0), ("logistic", 0.01)]):
        terms = linear_terms(model)
        weights = spark.createDataFrame([("m", *t) for t in terms], "model string, term string, weight double")
        scored = model.transform(rows).select("text", positive_score("rawPrediction").alias("own"))
        tokens = scored.withColumn("tokens", drop_words(emphasis_tokens("text"), stop))
        both = score_with_term_weights(tokens, "tokens", weights, ["own"]).collect()
        scale = sum(abs(w) for _, w in terms)
        assert both and all(abs(r.margin - r.own) <= 1e-9 * scale for r in both)


def test_published_weights_cover_the_vocabulary(spark):
    root = data_root("odd")
    got = model_jobs.publish_model_weights(spark, root).toPandas()
    vocabulary = {r.term for r in corpus_jobs.training_vocabulary(spark, root).collect()}
    for name in ("svc", "logreg"):
        terms = got[got.model == name].term
        assert terms.isna().sum() == 1 and set(terms.dropna()) == vocabulary and len(terms) == len(vocabulary) + 1
    assert got.weight.abs().max() < float("inf")


def test_retraining_measures_both_models_on_the_same_rows(spark):
    got = {(r.model, r.test_set): r for r in model_jobs.retrain_with_reviews(spark, data_root("odd")).collect()}
    assert set(got) == {(m, t) for m in ("base", "adapted") for t in ("corpus", "reviewed")}
    for test_set in ("corpus", "reviewed"):
        base, adapted = got["base", test_set], got["adapted", test_set]
        assert base.n_test == adapted.n_test and base.n_train <= adapted.n_train
        assert (base.accuracy is None) == (base.n_test == 0)


def test_selection_compares_three_models_and_picks_the_most_accurate(spark):
    root = data_root("odd")
    got = model_jobs.select_sentiment_model(spark, root).toPandas().set_index("model")
    posts = keyed_split(training_jobs.valid_posts(spark, root), "text")
    test = posts.where("split = 'test'")
    assert sorted(got.index) == ["logreg", "network", "svc"] and got.chosen.sum() == 1
    assert got.accuracy[got.chosen].iloc[0] == got.accuracy.max()
    assert (got.tn + got.fp == test.where("label = 0").count()).all()
    assert (got.fn + got.tp == test.where("label = 1").count()).all()
    assert (got.n_train == posts.where("split = 'train'").count()).all()


def test_cross_validation_predicts_every_training_row_once(spark):
    root = data_root("odd")
    got = model_jobs.tune_regularisation(spark, root).toPandas().sort_values("strength")
    n_train = corpus_jobs.split_sentences(spark, root).where("split = 'train'").count()
    assert list(got.strength) == [0.0, 0.01, 0.1] and (got.n_valid == n_train).all()
    assert got.chosen.sum() == 1 and got.n_correct[got.chosen].iloc[0] == got.n_correct.max()
    assert got.test_accuracy[got.chosen].iloc[0] == pytest.approx(0.5, abs=0.5) and got.test_accuracy[~got.chosen].isna().all()


def test_release_keeps_the_better_weights(spark, tmp_path):
    got = {r["model"]: r for r in model_jobs.release_trained_model(spark, data_root("sf0.001"), str(tmp_path / "weights")).collect()}
    assert set(got) == {"svc", "logreg"}
    for name, r in got.items():
        assert r["released"] == (r["n_right_trained"] > r["n_right_present"]) and (r["released"] or r["n_changed"] == 0)
        versions = published_versions(spark, str(tmp_path / "weights" / name))
        assert versions == ([1, 2] if r["released"] else [1]) and r["n_positive"] <= r["n_posts"] > 0


def test_training_sources_are_tested_on_every_source(spark):
    root = data_root("odd")
    got = {(r.trained_on, r.tested_on): r for r in model_jobs.compare_training_sources(spark, root).collect()}
    tests = ("shop", "diner", "cinema", "posts")
    assert set(got) == {(m, t) for m in ("reviews", "posts", "both") for t in tests}
    posts = keyed_split(training_jobs.valid_posts(spark, root), "text")
    for t in tests:
        assert got["both", t].n_train == got["reviews", t].n_train + got["posts", t].n_train
        assert got["posts", t].n_train == posts.where("split = 'train'").count()
        assert len({got[m, t].n_test for m in ("reviews", "posts", "both")}) == 1
        assert (got["both", t].accuracy is None) == (got["both", t].n_test == 0)
    assert got["both", "posts"].n_test == posts.where("split = 'test'").count()


def test_label_audit_doubts_wrong_labels(spark, tmp_path):
    """Made-up posts whose tone is plain; a few carry the wrong label, some are repeated, one has both labels."""
    posts = [(str(i), str(i % 2), f"{'lovely great' if i % 2 else 'awful bad'} day number{i}") for i in range(300)]
    wrong = [(f"w{i}", str(1 - i % 2), f"{'lovely great' if i % 2 else 'awful bad'} evening number{i}") for i in range(10)]
    odd = [(None, "1", posts[1][2]), ("x", "0", posts[1][2]), ("y", "2", "no label"), ("z", "1", None), ("e", "1", "")]
    spark.createDataFrame(posts + wrong + odd, "item_id string, sentiment string, sentiment_text string").write.parquet(f"{tmp_path}/tweet_labels.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    got = model_jobs.audit_training_labels(spark, str(tmp_path)).collect()
    assert len(got) == 313 and all(0 <= r.support <= 1 for r in got)
    doubted = {r.item_id for r in got if r.support < 0.5 and r.text}
    assert doubted == {f"w{i}" for i in range(10)} | {"x"}
    both = sorted((r.label, r.n_same, r.n_opposed, r.support) for r in got if r.text == posts[1][2])
    assert [r[:3] for r in both] == [(0, 1, 2), (1, 2, 1), (1, 2, 1)]
    assert both[1] == both[2] and both[0][3] + both[1][3] == pytest.approx(1)
