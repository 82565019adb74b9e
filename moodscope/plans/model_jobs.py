"""Choosing, retraining and publishing the learned sentiment models.

All jobs split their rows with the keyed rule of the trainers, so equal texts share
a side and no model is measured on a text it learned from. Every job saves the
model it settles on; the figures it returns have one row per model compared.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.models.pipelines import (
    fit_embedding_network, fit_tfidf_classifier, fit_tfidf_classifiers, linear_terms, positive_score, save_model,
)
from moodscope.operators.linear import load_linear_models
from moodscope.operators.metrics import exact_auc
from moodscope.operators.split import deal_evenly, keyed_split, split_bucket
from moodscope.plans.corpus_jobs import split_sentences, valid_sentences
from moodscope.plans.feed_jobs import with_score_tokens
from moodscope.plans.log_jobs import attached_log
from moodscope.plans.training_jobs import valid_posts
from moodscope.sources.tables import load_table, scratch_path, shared_dir
from moodscope.sources.vocab import stop_word_list
from moodscope.streaming.versions import publish_weights, published_versions, read_version

RELEASED = ("svc", "logreg")
FOLDS = 4
STRENGTHS = (0.0, 0.01, 0.1)
AUDIT_FOLDS = 5
AUDIT_STRENGTH = 0.01  # an unpenalised model is too sure of itself to grade its doubts
CORPORA = ("shop", "diner", "cinema")


def publish_model_weights(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The trained SVM and logistic models as ``model, term, weight`` rows, in the form of ``term_weights``.

    The table is written to ``path`` (by default a new folder in shared storage), where
    the batch and stream scorers can read it in place of the fixed models.
    """
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    train = split_sentences(spark, root).where("split = 'train'")
    svc, logreg = fit_tfidf_classifiers(train, stop, [("svm", 0.0), ("logistic", 0.0)])
    rows = [(name, *term) for name, model in (("svc", svc), ("logreg", logreg)) for term in linear_terms(model)]
    path = path or scratch_path(spark, "published_weights")
    spark.createDataFrame(rows, "model string, term string, weight double").write.parquet(path)
    return spark.read.parquet(path)


def release_trained_model(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Release newly trained weights where they agree better with reviewers, and score the feed with the outcome.

    Below ``table``, each model has its weights in numbered versions. The newest is in force, and earlier
    ones stay, so a release can be undone by publishing the former version again.
    """
    table = table or scratch_path(spark, "released_weights")
    weights = {"present": load_table(spark, root, "term_weights"), "trained": publish_model_weights(spark, root)}
    models = {origin: {m.name: m for m in load_linear_models(rows, RELEASED)} for origin, rows in weights.items()}
    reviewed = with_score_tokens(spark, root, attached_log(spark, root).where("ours IS NOT NULL"), "text")
    right = lambda m: F.count_if((m.margin("_tokens") > 0) == (F.col("ours") == 1))
    judged = reviewed.agg(F.count("*").alias("n"), *(right(m).alias(f"{origin}_{name}") for origin, of in models.items() for name, m in of.items())).first()
    in_force = {}
    for name in RELEASED:
        path = f"{table}/{name}"
        if not published_versions(spark, path):
            publish_weights(weights["present"].where(F.col("model") == name), path)
        if judged[f"trained_{name}"] > judged[f"present_{name}"]:
            publish_weights(weights["trained"].where(F.col("model") == name), path)
        in_force[name] = read_version(spark, path, published_versions(spark, path)[-1])
    feed = with_score_tokens(spark, root, load_table(spark, root, "tweet_feed"), "text")
    verdicts = [F.struct(F.lit(name).alias("model"), (in_force[name].margin("_tokens") > 0).alias("now"),
                         (models["present"][name].margin("_tokens") > 0).alias("before")) for name in RELEASED]
    scored = feed.select("msg_id", F.inline(F.array(*verdicts))).dropDuplicates(["msg_id", "model"]).groupBy("model").agg(
        F.count("*").alias("n_posts"), F.count_if("now").alias("n_positive"), F.count_if(F.col("now") != F.col("before")).alias("n_changed"))
    rows = [(name, judged["n"], judged[f"present_{name}"], judged[f"trained_{name}"], judged[f"trained_{name}"] > judged[f"present_{name}"]) for name in RELEASED]
    schema = "model string, n_reviewed long, n_right_present long, n_right_trained long, released boolean"
    return spark.createDataFrame(rows, schema).join(scored, "model", "left").fillna(0)


def _scored(model: PipelineModel, name: str, rows: DataFrame, score: str, *keep: str) -> DataFrame:
    return model.transform(rows).select(
        F.lit(name).alias("model"), *keep, "label", "prediction", positive_score(score).alias("score"))


def retrain_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Does the logistic model gain from human-reviewed posts? Accuracy and AUC with and without them.

    ``base`` learns from the review corpora, ``adapted`` from the reviewed log rows too. Both
    are measured on the held-out rows of either source.
    """
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    corpus = valid_sentences(spark, root).select("text", "label", F.lit("corpus").alias("test_set"))
    reviewed = attached_log(spark, root).where("ours IS NOT NULL AND text IS NOT NULL").select(
        "text", F.col("ours").alias("label"), F.lit("reviewed").alias("test_set"))
    rows = keyed_split(corpus.union(reviewed), "text").persist()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        learned_from = {"base": train.where("test_set = 'corpus'"), "adapted": train}
        models = {name: fit_tfidf_classifier(part, stop) for name, part in learned_from.items()}
        path = scratch_path(spark, "retrained")
        save_model(models["adapted"], f"{path}/model")
        base, adapted = (_scored(model, name, test, "probability", "test_set") for name, model in models.items())
        base.union(adapted).write.parquet(f"{path}/test")
        sizes = [(name, test_set, part.count()) for name, part in learned_from.items() for test_set in ("corpus", "reviewed")]
    finally:
        rows.unpersist()
    scored, by = spark.read.parquet(f"{path}/test"), ["model", "test_set"]
    hits = scored.groupBy(*by).agg(F.count("*").alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    compared = spark.createDataFrame(sizes, "model string, test_set string, n_train long")
    return compared.join(hits, by, "left").join(exact_auc(scored, by=by), by, "left").select(
        *by, "n_train", F.coalesce("n", F.lit(0)).alias("n_test"), "accuracy", "auc")


def select_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train SVM, logistic regression and neural network on the labelled posts; save the most accurate.

    One row per model with its confusion counts, accuracy and AUC on the same held-out posts.
    """
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    rows = deal_evenly(keyed_split(valid_posts(spark, root).select("text", "label"), "text")).persist()
    path = scratch_path(spark, "selected")
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        svc, logreg = fit_tfidf_classifiers(train, stop, [("svm", 0.0), ("logistic", 0.0)])
        models = {"svc": svc, "logreg": logreg, "network": fit_embedding_network(train)}
        for name, model in models.items():
            score = "rawPrediction" if name == "svc" else "probability"
            _scored(model, name, test, score).write.mode("append").parquet(f"{path}/test")
        n_train = train.count()
    finally:
        rows.unpersist()
    scored = spark.read.parquet(f"{path}/test")
    cell = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
    counts = scored.groupBy("model").agg(
        F.count("*").alias("n_test"), cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))
    best = counts.orderBy(F.desc(F.col("tn") + F.col("tp")), "model").first()["model"]
    save_model(models[best], f"{path}/model")
    return counts.join(exact_auc(scored, by=["model"]), "model").select(
        "model", F.lit(n_train).cast("long").alias("n_train"), "n_test", "tn", "fp", "fn", "tp",
        ((F.col("tn") + F.col("tp")) / F.col("n_test")).alias("accuracy"), "auc", (F.col("model") == best).alias("chosen"))


def tune_regularisation(spark: SparkSession, root: str) -> DataFrame:
    """Choose the logistic model's L2 penalty by cross-validation, and save the model refitted with it.

    Folds follow the texts, so equal texts share one. Each fold is predicted by models
    whose vocabulary and document frequencies come from the other folds alone.
    """
    shared_dir(spark)
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    rows = split_sentences(spark, root).select("text", "label", "split", (split_bucket("text") % FOLDS).alias("fold")).persist()
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        hit = (F.col("label") == F.col("prediction")).cast("long")
        folds = None
        for fold in range(FOLDS):
            models = fit_tfidf_classifiers(train.where(F.col("fold") != fold), stop, [("logistic", s) for s in STRENGTHS])
            for strength, model in zip(STRENGTHS, models):
                part = model.transform(train.where(F.col("fold") == fold)).select(F.lit(strength).alias("strength"), hit.alias("hit"))
                folds = part if folds is None else folds.union(part)
        found = folds.groupBy("strength").agg(F.count("*").alias("n_valid"), F.sum("hit").alias("n_correct")).checkpoint()
        best = found.orderBy(F.desc("n_correct"), "strength").first()["strength"]
        model = fit_tfidf_classifier(train, stop, reg_param=best)
        save_model(model, scratch_path(spark, "regularised"))
        accuracy = model.transform(test).agg(F.avg(hit)).first()[0]
    finally:
        rows.unpersist()
    chosen = F.col("strength") == best
    return found.select("*", chosen.alias("chosen"), F.when(chosen, F.lit(accuracy).cast("double")).alias("test_accuracy"))


def compare_training_sources(spark: SparkSession, root: str) -> DataFrame:
    """Should the feed's model learn from review sentences, labelled posts or both? Each choice tested on every source.

    One row per training source and test source. The rows of all sources are split by
    text, so no test text is trained on, whichever source has it. Each model is saved.
    """
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    sentences = valid_sentences(spark, root).where(F.col("corpus").isin(*CORPORA)).select("text", "label", F.col("corpus").alias("tested_on"))
    posts = valid_posts(spark, root).select("text", "label", F.lit("posts").alias("tested_on"))
    rows = keyed_split(sentences.union(posts), "text").persist()
    path = scratch_path(spark, "training_sources")
    try:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        learned_from = {"reviews": train.where("tested_on <> 'posts'"), "posts": train.where("tested_on = 'posts'"), "both": train}
        for name, part in learned_from.items():
            model = fit_tfidf_classifier(part, stop)
            save_model(model, f"{path}/{name}")
            _scored(model, name, test, "probability", "tested_on").write.mode("append").parquet(f"{path}/test")
        sizes = [(name, tested_on, n) for name, part in learned_from.items() for n in [part.count()] for tested_on in (*CORPORA, "posts")]
    finally:
        rows.unpersist()
    scored, by = spark.read.parquet(f"{path}/test").withColumnRenamed("model", "trained_on"), ["trained_on", "tested_on"]
    hits = scored.groupBy(*by).agg(F.count("*").alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    compared = spark.createDataFrame(sizes, "trained_on string, tested_on string, n_train long")
    return compared.join(hits, by, "left").join(exact_auc(scored, by=by), by, "left").select(
        *by, "n_train", F.coalesce("n", F.lit(0)).alias("n_test"), "accuracy", "auc")


def audit_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """How well each labelled post's label is supported by a model that never saw its text.

    ``support`` is the model's probability of the row's own label; the lowest ones are
    worth a second look. ``n_same`` and ``n_opposed`` count the rows with this text that
    have the same label and the other one. Texts are dealt into folds, each judged by a
    model of the others, so copies of a text never vouch for each other.
    """
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    posts = valid_posts(spark, root).select("item_id", "text", "label")
    rows = posts.withColumn("fold", split_bucket("text") % AUDIT_FOLDS).persist()
    path = scratch_path(spark, "label_audit")
    try:
        texts = rows.groupBy("text", "fold").agg(F.count_if(F.col("label") == 0).alias("n_0"), F.count_if(F.col("label") == 1).alias("n_1"))
        for fold in range(AUDIT_FOLDS):
            model = fit_tfidf_classifier(rows.where(F.col("fold") != fold), stop, reg_param=AUDIT_STRENGTH)
            model.transform(texts.where(F.col("fold") == fold)).select(
                "text", "n_0", "n_1", positive_score("probability").alias("positive")).write.mode("append").parquet(f"{path}/texts")
    finally:
        rows.unpersist()
    own = lambda if_1, if_0: F.when(F.col("label") == 1, if_1).otherwise(if_0)
    return posts.join(spark.read.parquet(f"{path}/texts"), "text").select(
        "item_id", "text", "label", own(F.col("n_1"), F.col("n_0")).alias("n_same"), own(F.col("n_0"), F.col("n_1")).alias("n_opposed"),
        own(F.col("positive"), 1 - F.col("positive")).alias("support"))


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = ("publish_model_weights", "release_trained_model", "retrain_with_reviews", "select_sentiment_model", "tune_regularisation",
        "compare_training_sources", "audit_training_labels")
