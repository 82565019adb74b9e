"""Human review of logged predictions: answers, joins and agreement.

Answers are keyed by the log line id (part_file, line_no), never by text or
row position. A line's current answer is its latest valid one; the choice
is an aggregate (max over (answered_at, answer)), so it is exact however
answers are ordered or batched and a busy line is reduced inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.operators.validate import is_valid_label, quarantine

LINE_ID = ["part_file", "line_no"]


def valid_answers(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers ``0``/``1`` typed as ``ours`` int, rejected rows with reason)."""
    good, bad = quarantine(reviews, [("bad_answer", is_valid_label("answer"))])
    good = good.select(
        "part_file", "line_no", "reviewer", "answered_at", F.col("answer").cast("int").alias("ours")
    )
    return good, bad


def latest_answers(answers: DataFrame) -> DataFrame:
    """Per line: ``ours``, ``reviewer``, ``answered_at`` of the latest answer.

    Ties on time go to the larger answer (then the larger reviewer code, so
    the pick is deterministic). ``n_answers`` counts distinct answer rows.
    """
    pick = F.max(F.struct("answered_at", "ours", "reviewer")).alias("_latest")
    distinct = answers.dropDuplicates(["part_file", "line_no", "reviewer", "answered_at", "ours"])
    return distinct.groupBy(*LINE_ID).agg(pick, F.count(F.lit(1)).alias("n_answers")).select(
        *LINE_ID,
        F.col("_latest.ours").alias("ours"),
        F.col("_latest.reviewer").alias("reviewer"),
        F.col("_latest.answered_at").alias("answered_at"),
        "n_answers",
    )


def attach_answers(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Each log row with its current answer ``ours`` (null when unreviewed).

    A left join on the line id: answers for lines missing from ``log`` drop
    out, and every log row appears once because ``latest`` has one row per
    line.
    """
    return log.join(latest.select(*LINE_ID, "ours"), LINE_ID, "left")


def agreement(attached: DataFrame) -> DataFrame:
    """Per sink: ``n``, ``n_reviewed``, ``n_agree``, ``rate`` (over reviewed rows)."""
    reviewed = F.col("ours").isNotNull()
    agree = reviewed & (F.col("prediction") == F.col("ours").cast("double"))
    agg = attached.groupBy("sink").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(reviewed).alias("n_reviewed"),
        F.count_if(agree).alias("n_agree"),
    )
    return agg.withColumn(
        "rate",
        F.when(F.col("n_reviewed") == 0, F.lit(None))
        .otherwise(F.col("n_agree") / F.col("n_reviewed"))
        .cast("double"),
    )
