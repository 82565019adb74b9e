"""Jobs that weigh reviewers, models and single terms against each other, and say what to review next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.intervals import metric_intervals
from moodscope.operators.linear import prediction_from_margin, score_with_term_weights
from moodscope.operators.ranking import global_row_number
from moodscope.operators.reliability import rate_raters
from moodscope.operators.reviews import LINE_ID, valid_answers
from moodscope.plans.feed_jobs import with_score_tokens
from moodscope.plans.log_jobs import attached_log, parsed_log
from moodscope.sources.tables import load_table, scratch_path


def reviewer_reliability(spark: SparkSession, root: str, consensus: str | None = None) -> DataFrame:
    """How often each reviewer and each logged model is right, judged by all answers together.

    A reviewer's latest answer for a line counts, and the logged prediction is one more answer. The
    probability ``q`` that a line deserves a 1 is written to the folder ``consensus``.
    """
    answers, _ = valid_answers(load_table(spark, root, "reviews"))
    latest = answers.groupBy(*LINE_ID, F.col("reviewer").alias("rater")).agg(F.max(F.struct("answered_at", "ours"))["ours"].alias("ours"))
    log = parsed_log(spark, root)
    given = latest.join(log.select(*LINE_ID), LINE_ID, "left_semi")
    logged = log.join(given.select(*LINE_ID).distinct(), LINE_ID, "left_semi").select(
        *LINE_ID, F.col("sink").alias("rater"), F.col("prediction").cast("int").alias("ours"))
    rates, lines = rate_raters(given.union(logged), LINE_ID)
    lines.write.parquet(consensus or scratch_path(spark, "consensus"))
    return rates


def scored_reviews(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    """Every reviewed line scored by every fixed model."""
    reviewed = with_score_tokens(spark, root, attached_log(spark, root).where(F.col("ours").isNotNull()), "text")
    return score_with_term_weights(reviewed, "_tokens", load_table(spark, root, "term_weights"), keep=keep)


def model_metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% intervals of both fixed models' accuracy and AUC on reviewed posts, and of their difference."""
    path = scratch_path(spark, "scored_reviews")
    scored_reviews(spark, root, [*LINE_ID, "ours"]).withColumnRenamed("ours", "label").write.parquet(path)
    scored, models = spark.read.parquet(path), ("svc", "logreg")
    n = scored.where(F.col("model") == models[0]).count()
    rows = [(metric, model, n) for metric in ("accuracy", "auc") for model in (*models, "difference")]
    return spark.createDataFrame(rows, "metric string, model string, n long").join(
        metric_intervals(scored, LINE_ID, models), ["metric", "model"], "left").select("metric", "model", "n", "estimate", "lower", "upper")


def review_queue_by_value(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """All unreviewed predictions in an order that favours those with a margin near 0.

    The order is a weighted draw without replacement, so any first part of it is a fair sample for its
    weights. Chance comes from a hash of the line's id, which makes the order the same on any
    cluster. The queue is written to the folder ``queue`` in this order.
    """
    open_lines = with_score_tokens(spark, root, attached_log(spark, root).where(F.col("ours").isNull()), "text")
    scored = score_with_term_weights(open_lines.withColumnRenamed("prediction", "logged"), "_tokens",
                                     load_table(spark, root, "term_weights"), keep=[*LINE_ID, "sink", "text", "logged"])
    digest = F.md5(F.concat_ws(":", *LINE_ID).cast("binary"))
    u = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 1) / float(1 << 32)
    drawn = scored.where(F.col("sink") == F.concat(F.lit("output_"), "model")).withColumn("_key", -F.ln(u) * (1 + F.abs("margin")))
    placed = global_row_number(drawn, [F.col("_key"), *map(F.col, LINE_ID)], "place")
    path = queue or scratch_path(spark, "review_queue")
    placed.select("place", *LINE_ID, "sink", "text", F.col("logged").alias("prediction"), "margin").orderBy("place").write.parquet(path)
    return spark.read.parquet(path)


def harmful_terms(spark: SparkSession, root: str) -> DataFrame:
    """For each weighted term, how many reviewed predictions it spoils and how many it saves.

    A term spoils a prediction that is wrong and would be right without the term's weight.
    """
    weights = load_table(spark, root, "term_weights").where(F.col("term").isNotNull()).dropDuplicates()
    scored = scored_reviews(spark, root, ["ours", "_tokens"])
    found = scored.select("model", "ours", "margin", "_tokens", F.explode(F.array_distinct("_tokens")).alias("term")).join(weights, ["model", "term"])
    times = F.size(F.filter("_tokens", lambda t: t == F.col("term")))
    right = lambda margin: prediction_from_margin(margin) == F.col("ours")
    judged = found.withColumn("_with", right(F.col("margin"))).withColumn("_without", right(F.col("margin") - times * F.col("weight")))
    counts = judged.groupBy("model", "term").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("_with") & F.col("_without")).alias("n_spoiled"),
        F.count_if(F.col("_with") & ~F.col("_without")).alias("n_saved"))
    return weights.join(counts, ["model", "term"], "left").fillna(0, ["n_rows", "n_spoiled", "n_saved"]).select(
        "model", "term", "weight", "n_rows", "n_spoiled", "n_saved")


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = ("reviewer_reliability", "model_metric_intervals", "review_queue_by_value", "harmful_terms")
