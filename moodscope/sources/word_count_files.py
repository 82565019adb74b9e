"""Ranked ``(count,word)`` text files, one folder per sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.validate import quarantine
from moodscope.sources.fs import list_dirs

# A saved line: "(", decimal digits, ",", the word (any text), ")".
WORD_COUNT_LINE = r"^\((\d+),(.*)\)$"


def write_word_count_lines(top: DataFrame, base: str) -> None:
    """Write ``sink, word, n`` as ``(n,word)`` lines below ``base/sink=<sink>``.

    Lines are ranked by count descending (ties by word). The write fails if
    ``base`` already exists.
    """
    lines = top.select(
        "sink", F.col("n"), F.col("word"),
        F.format_string("(%d,%s)", F.col("n"), F.col("word")).alias("value"),
    )
    (
        lines.repartition(1)
        .sortWithinPartitions("sink", F.col("n").desc(), F.col("word").asc())
        .select("sink", "value")
        .write.mode("errorifexists")
        .partitionBy("sink")
        .text(base)
    )


def read_word_count_lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Parse every part file below ``base``: (``sink, word, n``, rejected lines)."""
    if list_dirs(spark, base):
        raw = spark.read.schema("value string, sink string").text(base).select("sink", F.col("value").alias("line"))
    else:
        raw = spark.createDataFrame([], "sink string, line string")
    ok = F.col("line").rlike(WORD_COUNT_LINE)
    good, bad = quarantine(raw, [("not_a_count_line", ok)])
    good = good.select(
        "sink",
        F.regexp_extract("line", WORD_COUNT_LINE, 2).alias("word"),
        F.regexp_extract("line", WORD_COUNT_LINE, 1).try_cast("long").alias("n"),
    )
    return good, bad
