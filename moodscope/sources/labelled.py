"""Labelled training text: tab-separated review corpora and the header CSV of posts.

Every column is read as a string with a declared schema; labels are then
validated (only ``0`` and ``1``) and failing rows quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.operators.validate import is_valid_label, quarantine
from moodscope.sources.scored_log import read_numbered_lines

TSV_SCHEMA = T.StructType([T.StructField("text", T.StringType()), T.StructField("sentiment", T.StringType())])

# Quoting off: a sentence that opens with an unclosed quote keeps its label.
TSV_OPTIONS = {"sep": "\t", "header": "false", "quote": "", "escape": "", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_labelled_tsv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Headerless ``text<TAB>sentiment`` files as ``text, sentiment`` strings."""
    return spark.read.schema(TSV_SCHEMA).options(**TSV_OPTIONS).csv(paths)


def read_review_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Every ``<corpus>.tsv`` below ``root`` as ``corpus, line_no, text, sentiment``.

    Quotes have no meaning. A line without a tab has a null sentiment.
    """
    parts = F.split("line", "\t")
    return read_numbered_lines(spark, root, "*.tsv").select(
        F.regexp_extract("file", r"([^/]*)\.tsv$", 1).alias("corpus"), "line_no", F.get(parts, F.lit(0)).alias("text"),
        F.get(parts, F.lit(1)).alias("sentiment"))


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """UNION ALL of corpora by column name; duplicates stay."""
    out = corpora[0]
    for df in corpora[1:]:
        out = out.unionByName(df)
    return out


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every column read as a string, named from the header."""
    return (
        spark.read.option("header", "true").option("inferSchema", "false")
        .option("multiLine", "true").option("escape", '"').csv(path)
    )


def labelled_sentences(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid sentences (``label`` int) and the quarantined rows.

    Rejected: sentiment not exactly ``0``/``1`` (``bad_label``), else null
    text (``null_text``). Text is kept byte for byte.
    """
    good, bad = quarantine(df, [("bad_label", is_valid_label("sentiment")), ("null_text", F.col("text").isNotNull())])
    return good.withColumn("label", F.col("sentiment").cast("int")).drop("sentiment"), bad


def labelled_posts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid posts from the header CSV, normalised to ``item_id, text, label``.

    Columns are picked by header name (``item_id``, ``sentiment``,
    ``sentiment_text``), never by position.
    """
    good, bad = quarantine(
        df,
        [("bad_label", is_valid_label("sentiment")), ("null_text", F.col("sentiment_text").isNotNull())],
    )
    good = good.select("item_id", F.col("sentiment_text").alias("text"), F.col("sentiment").cast("int").alias("label"))
    return good, bad
