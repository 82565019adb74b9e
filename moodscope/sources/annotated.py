"""The annotated (human-reviewed) log as header CSV with doubled quotes.

The file is read back by header name, never by position, so a file whose
columns are shifted or reordered is caught instead of silently misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.validate import quarantine

# Spark's reader would turn a quoted "" into null, as it does an empty field; it reads as this instead.
EMPTY_MARKER = "\u0001"
ANNOTATED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Shared by writer and reader: header, doubled quotes, no trimming, null as
# an empty field and the empty string as "".
ANNOTATED_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": ANNOTATED_TIME_FORMAT,
}


def write_annotated(df: DataFrame, path: str) -> None:
    """Write the annotated log (with its row id columns) as header CSV."""
    df.write.mode("errorifexists").options(**ANNOTATED_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_annotated(spark: SparkSession, path: str, with_sink: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read the annotated log by column name: (typed rows, rejected rows).

    Every column is read as a string first and cast by name; rows whose
    prediction is missing or not 0.0/1.0, or whose id or time do not parse
    (the signs of shifted columns), are rejected.
    """
    raw = (
        spark.read.options(**ANNOTATED_CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARKER)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    typed = raw.select(
        *([F.col("sink")] if with_sink else []),
        F.col("part_file"),
        F.col("line_no").try_cast("long").alias("line_no"),
        F.try_to_timestamp(F.col("scored_at"), F.lit(ANNOTATED_TIME_FORMAT)).alias("scored_at"),
        F.when(F.col("text") == EMPTY_MARKER, F.lit("")).otherwise(F.col("text")).alias("text"),
        F.col("prediction").alias("_prediction"),
        F.col("ours").alias("_ours"),
    )
    checks = [
        ("no_prediction", F.col("_prediction").isNotNull()),
        ("shifted", F.col("_prediction").isin("0.0", "1.0")),
        ("shifted", F.col("line_no").isNotNull() & F.col("scored_at").isNotNull()),
        ("shifted", F.col("_ours").isNull() | F.col("_ours").isin("0", "1")),
    ]
    good, bad = quarantine(typed, checks)
    good = good.withColumn("prediction", F.col("_prediction").cast("double")).withColumn(
        "ours", F.col("_ours").cast("int")
    )
    cols = (["sink"] if with_sink else []) + ["part_file", "line_no", "scored_at", "text", "prediction", "ours"]
    return good.select(*cols), bad
