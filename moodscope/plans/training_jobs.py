"""Training, evaluation and scoring jobs for the learned sentiment models.

Each trainer splits its valid rows with the keyed md5 rule (rows with equal
text share a side), fits on the training side only, reports metrics for
both sides as ``split, metric, value`` rows, writes them next to the model
and saves the fitted model to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.text import word_tokens
from moodscope.models.pipelines import (
    fit_embedding_network, fit_tfidf_classifier, fit_word_vectors, load_model, positive_score, save_model,
)
from moodscope.operators.metrics import confusion_counts, exact_auc, with_rates
from moodscope.operators.split import deal_evenly, keyed_split
from moodscope.plans.corpus_jobs import load_labelled_sentences, load_tweet_training_csv, valid_sentences
from moodscope.sources.labelled import labelled_posts
from moodscope.sources.scored_log import export_csv
from moodscope.sources.tables import load_table, scratch_path
from moodscope.sources.vocab import stop_word_list

METRICS = ("tn", "fp", "fn", "tp", "accuracy", "f1_0", "f1_1")


def metrics_table(scored: DataFrame, score_col: str | None = None) -> DataFrame:
    """``split, metric, value`` from rows with ``split, label, prediction``.

    With ``score_col`` an exact ROC AUC per split is added as ``auc``.
    """
    rated = with_rates(confusion_counts(scored, "label", "prediction", by=["split"]))
    long = rated.select(
        "split",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
        ])),
    )
    if score_col is None:
        return long
    auc = exact_auc(scored, score=score_col, label="label", by=["split"]).select(
        "split", F.lit("auc").alias("metric"), F.col("auc").alias("value")
    )
    return long.unionByName(auc)


def _fit_tfidf(spark: SparkSession, root: str, split: DataFrame, classifier: str, label: str):
    """Fit on the training side of ``split`` and save; returns (model path, model)."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    model = fit_tfidf_classifier(split.where(F.col("split") == "train"), stop, classifier=classifier)
    path = scratch_path(spark, f"model_{label}")
    save_model(model, path)
    return path, model


def _evaluate(spark: SparkSession, scored: DataFrame, path: str, score_col: str | None) -> DataFrame:
    """Write the metrics table next to the model and return it as written."""
    cols = ["split", F.col("label").cast("double").alias("label"), "prediction"]
    if score_col:
        cols.append(score_col)
    metrics = metrics_table(scored.select(*cols), "_score" if score_col else None)
    metrics.write.mode("errorifexists").parquet(f"{path}_metrics")
    return spark.read.parquet(f"{path}_metrics")


def _train_and_evaluate(spark: SparkSession, root: str, rows: DataFrame, classifier: str, label: str) -> DataFrame:
    split = keyed_split(rows, "text").persist()
    try:
        path, model = _fit_tfidf(spark, root, split, classifier, label)
        scored = model.transform(split)
        if classifier == "logistic":
            return _evaluate(spark, scored.withColumn("_score", positive_score("probability")), path, "_score")
        return _evaluate(spark, scored, path, None)
    finally:
        split.unpersist()


def train_svm_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Fit the TF-IDF linear SVM on the review corpora; metrics per split."""
    return _train_and_evaluate(spark, root, load_labelled_sentences(spark, root), "svm", "svm")


def train_logistic_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Fit the TF-IDF logistic regression on the review corpora; metrics per split."""
    return _train_and_evaluate(spark, root, load_labelled_sentences(spark, root), "logistic", "logistic")


def svm_test_margin_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the trained SVM's class-1 margin on the test split."""
    split = keyed_split(valid_sentences(spark, root), "text")
    _, model = _fit_tfidf(spark, root, split, "svm", "svm")
    test = model.transform(split.where(F.col("split") == "test")).select(
        "label", positive_score("rawPrediction").alias("score")
    )
    return exact_auc(test, "score", "label").select("n_pos", "n_neg", "auc")


def score_feed_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the logistic model, load it once, score every feed post."""
    split = keyed_split(valid_sentences(spark, root), "text")
    path, _ = _fit_tfidf(spark, root, split, "logistic", "logistic")
    model = load_model(path)
    feed = load_table(spark, root, "tweet_feed").select("msg_id", "text")
    return model.transform(feed).select(
        "msg_id", "text", positive_score("probability").alias("probability"), "prediction", "predicted_label"
    )


def document_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The TF-IDF logistic model on the shared documents and their quality labels."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    labels = load_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = docs.join(labels, "doc_id").where(F.col("label").isNotNull()).select("text", "label")
    return _train_and_evaluate(spark, root, rows, "logistic", "document_quality")


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled posts: item_id, text, label."""
    good, _ = labelled_posts(load_table(spark, root, "tweet_labels"))
    return good


def train_embedding_network(spark: SparkSession, root: str) -> DataFrame:
    """Word vectors plus a neural network on the labelled posts.

    Exports the test split's ``label,prediction`` pairs as one CSV file and
    writes hold-out ``auc`` and ``accuracy`` as separately named figures.
    Returns the test rows: item_id, label, prediction.
    """
    split = deal_evenly(keyed_split(load_tweet_training_csv(spark, root), "text")).persist()
    base = scratch_path(spark, "embedding_network")
    try:
        model = fit_embedding_network(split.where(F.col("split") == "train"))
        save_model(model, f"{base}/model")
        model.transform(split.where(F.col("split") == "test")).select(
            "item_id", F.col("label").cast("double").alias("label"), "prediction",
            positive_score("probability").alias("_score"),
        ).write.mode("errorifexists").parquet(f"{base}/test")
    finally:
        split.unpersist()
    test = spark.read.parquet(f"{base}/test")
    export_csv(test.select("label", "prediction"), f"{base}/predictions", n_files=1)
    auc = exact_auc(test, "_score", "label").select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("value")).select(
        F.lit("accuracy").alias("metric"), "value"
    )
    auc.unionByName(acc).write.mode("errorifexists").parquet(f"{base}/metrics")
    return test.select("item_id", "label", "prediction")


def _post_tokens(spark: SparkSession, root: str) -> DataFrame:
    return valid_posts(spark, root).select(word_tokens("text").alias("tokens"))


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A 100-dimensional skip-gram vector for every token of the valid posts."""
    from pyspark.ml.functions import vector_to_array

    model = fit_word_vectors(_post_tokens(spark, root))
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled post (non-null text) as the average of its word vectors."""
    from pyspark.ml.functions import vector_to_array

    model = fit_word_vectors(_post_tokens(spark, root))
    posts = load_table(spark, root, "tweet_labels").where(F.col("sentiment_text").isNotNull())
    tokens = posts.select("item_id", word_tokens("sentiment_text").alias("tokens"))
    return model.transform(tokens).select("item_id", vector_to_array("features").alias("embedding"))


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "train_svm_sentiment",
    "train_logistic_sentiment",
    "svm_test_margin_auc",
    "score_feed_with_trained_model",
    "document_quality_classifier",
    "train_embedding_network",
    "word_vectors",
    "embed_documents",
)
