"""Keeping what input validation rejects, so that it can be inspected and repaired.

Every load writes the rows it turns away to a folder of its own, in one shape for
all inputs: where the row came from, why it was rejected, and what it held.
Accepted rows are not copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.reviews import LINE_ID, valid_answers
from moodscope.sources.fs import exists
from moodscope.sources.labelled import labelled_posts, labelled_sentences
from moodscope.sources.scored_log import parse_scored_lines
from moodscope.sources.tables import load_table, scratch_path

REJECT_COLUMNS = {
    "origin": "string", "line_no": "long", "label": "string", "content": "string", "reviewer": "string",
    "answered_at": "timestamp",
}


def _shaped(bad: DataFrame, source: str, **found: str) -> DataFrame:
    """``bad`` in the common shape; ``found`` names the column that fills each part."""
    parts = [(F.col(found[c]) if c in found else F.lit(None)).cast(t).alias(c) for c, t in REJECT_COLUMNS.items()]
    return bad.select(F.lit(source).alias("source"), "reason", *parts)


def rejected_sentences(sentences: DataFrame) -> DataFrame:
    """Review sentences with a bad label or without text."""
    _, bad = labelled_sentences(sentences)
    return _shaped(bad, "review_sentences", origin="corpus", line_no="line_no", label="sentiment", content="text")


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Labelled posts with a bad label or without text."""
    _, bad = labelled_posts(posts)
    return _shaped(bad, "tweet_labels", origin="item_id", label="sentiment", content="sentiment_text")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Empty and malformed log lines."""
    _, bad = parse_scored_lines(lines)
    return _shaped(bad, "scored_lines", origin="part_file", line_no="line_no", content="line")


def rejected_answers(reviews: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Answers other than ``0`` and ``1`` and, given the ``log``, answers for lines it lacks."""
    good, bad = valid_answers(reviews)
    if log is not None:
        unknown = good.join(log.select(*LINE_ID).hint("merge"), LINE_ID, "left_anti").select(
            *LINE_ID, "reviewer", F.col("ours").cast("string").alias("answer"), "answered_at", F.lit("unknown_line").alias("reason"))
        bad = bad.select(*unknown.columns).union(unknown)
    return _shaped(bad, "reviews", origin="part_file", line_no="line_no", label="answer", reviewer="reviewer",
                   answered_at="answered_at")


def keep_rejects(rejects: DataFrame, path: str | None = None) -> str:
    """Write rejected rows to ``path`` (by default a new folder in shared storage); returns the path.

    A folder that holds rejects from earlier loads gets only those that it lacks, so a
    load can be repeated with the same folder.
    """
    spark = rejects.sparkSession
    path = path or scratch_path(spark, "rejected")
    if exists(spark, f"{path}/_SUCCESS"):
        rejects = rejects.exceptAll(spark.read.schema(rejects.schema).parquet(path))
    rejects.write.mode("append").parquet(path)
    return path


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that an input validation rejects, with its reason, origin and content."""
    lines = load_table(spark, root, "scored_lines")
    log, _ = parse_scored_lines(lines)
    rejects = reduce(DataFrame.union, [
        rejected_sentences(load_table(spark, root, "review_sentences")),
        rejected_posts(load_table(spark, root, "tweet_labels")),
        rejected_lines(lines),
        rejected_answers(load_table(spark, root, "reviews"), log),
    ])
    return spark.read.parquet(keep_rejects(rejects))


JOBS = ("rejected_rows",)
