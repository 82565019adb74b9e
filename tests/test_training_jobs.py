"""Laws of the trained-model jobs (their values are not fixed)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from moodscope.plans import corpus_jobs, training_jobs

from conftest import data_root


def _metrics(df):
    return {(r["split"], r["metric"]): r["value"] for r in df.collect()}


def test_svm_and_logistic_metric_laws(spark):
    root = data_root("odd")
    split = corpus_jobs.keyed_train_test_split(spark, root)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    for job, has_auc in ((training_jobs.train_svm_sentiment, False), (training_jobs.train_logistic_sentiment, True)):
        m = _metrics(job(spark, root))
        for s in ("train", "test"):
            cells = sum(m[(s, c)] for c in ("tn", "fp", "fn", "tp"))
            assert cells == sizes[s]
            assert math.isclose(m[(s, "accuracy")], (m[(s, "tn")] + m[(s, "tp")]) / cells)
            assert ((s, "auc") in m) == has_auc


def test_svm_test_auc_counts_follow_the_split(spark):
    root = data_root("odd")
    test = corpus_jobs.keyed_train_test_split(spark, root).where(F.col("split") == "test")
    r = training_jobs.svm_test_margin_auc(spark, root).first()
    assert r["n_pos"] == test.where(F.col("label") == 1).count()
    assert r["n_neg"] == test.where(F.col("label") == 0).count()
    assert 0.0 <= r["auc"] <= 1.0


def test_trained_model_scores_every_feed_row(spark):
    root = data_root("sf0.001")
    scored = training_jobs.score_feed_with_trained_model(spark, root)
    feed = spark.read.parquet(f"{root}/tweet_feed.parquet")
    assert scored.count() == feed.count()
    bad = scored.where(
        (F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
        | (F.col("predicted_label") != F.when(F.col("prediction") == 1.0, "1").otherwise("0"))
    )
    assert bad.count() == 0
    per_text = scored.groupBy("text").agg(F.countDistinct("probability").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0


def test_word_vectors_and_embeddings(spark):
    root = data_root("sf0.001")
    vecs = training_jobs.word_vectors(spark, root)
    tokens = corpus_jobs.tweet_tokens(spark, root)
    posts = corpus_jobs.load_tweet_training_csv(spark, root)
    from moodscope.functions.text import word_tokens

    expected = posts.select(F.explode(word_tokens("text")).alias("word")).distinct()
    assert vecs.count() == expected.count()
    assert vecs.join(expected, "word", "left_anti").count() == 0
    assert vecs.where(F.size("vector") != 100).count() == 0
    emb = training_jobs.embed_documents(spark, root)
    assert emb.count() == tokens.count()
    assert emb.where(F.size("embedding") != 100).count() == 0
    # A one-token post embeds to exactly that token's vector.
    one = (
        tokens.where(F.size("tokens") == 1).select("item_id", F.col("tokens")[0].alias("word"))
        .join(vecs, "word").join(emb, "item_id").first()
    )
    if one is not None:
        assert all(abs(a - b) < 1e-6 for a, b in zip(one["vector"], one["embedding"]))


def test_embedding_network_exports_test_rows(spark):
    root = data_root("sf0.001")
    out = training_jobs.train_embedding_network(spark, root)
    posts = corpus_jobs.load_tweet_training_csv(spark, root)
    from moodscope.operators.split import keyed_split

    test = keyed_split(posts, "text").where(F.col("split") == "test")
    assert out.count() == test.count()
    assert out.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0
