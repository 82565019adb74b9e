"""Logged predictions and their human answers, paired as both arrive in streams of their own.

What arrives is laid down by UTC day: lines by when they were scored, answers by when they were given. A
line's wait is over 14 days after it was scored. Once both streams have passed that day by a
stated lateness, all lines of the day leave together, each with its first answer or without one.
At the end of the streams the rest leave too. A line that comes after its day was
closed leaves with the next closing, so none is lost and none leaves twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.timeutil import MICROS_PER_DAY, utc_date
from moodscope.operators.reviews import LINE_ID, valid_answers
from moodscope.sources.fs import exists, list_dirs
from moodscope.sources.scored_log import parse_scored_lines
from moodscope.sources.tables import scratch_path, stream_table
from moodscope.streaming.stores import run_stream

WAIT_DAYS = 14
BEFORE_ALL = dt.date(1000, 1, 1)
PAIR_SCHEMA = "part_file string, line_no long, sink string, scored_at timestamp, prediction double, ours int, answered_at timestamp"


def _days(spark: SparkSession, folder: str) -> list[dt.date]:
    return [dt.date.fromisoformat(d.rsplit("day=", 1)[1]) for d in list_dirs(spark, folder)]


def _arrived(spark: SparkSession, base: str) -> DataFrame:
    # The last three columns come from the folder names.
    return spark.read.schema(f"{PAIR_SCHEMA}, kind string, day date, batch long").parquet(f"{base}/arrived")


def close_days(spark: SparkSession, base: str, batch_id: int, up_to: dt.date) -> None:
    """Let the lines scored up to the day ``up_to`` leave that arrived by micro-batch ``batch_id`` and have not left yet.

    A closing's folder is named for both, so the latest one tells what has left. Once the
    streams have ended, ``up_to`` stays at the end of time, and lines that still come leave at once.
    """
    closed = [d.rsplit("/", 1)[1].split("_") for d in list_dirs(spark, f"{base}/out") if exists(spark, f"{d}/_SUCCESS")]
    before = [(int(batch), dt.date.fromisoformat(day)) for batch, day in closed]
    last_batch, last_day = max((c for c in before if c < (batch_id, up_to)), default=(-1, BEFORE_ALL))
    up_to = max(up_to, last_day)
    if (last_batch, last_day) == (batch_id, up_to):
        return
    arrived = _arrived(spark, base).where(F.col("batch") <= batch_id)
    lines = arrived.where((F.col("kind") == "line") & (F.col("day") <= F.lit(up_to)) & (
        (F.col("day") > F.lit(last_day)) | (F.col("batch") > last_batch))).select("day", *LINE_ID, "sink", "scored_at", "prediction")
    begin, end = lines.agg(F.min("day"), F.max("day")).first()
    if begin is None:
        return
    answers = arrived.where((F.col("kind") == "answer") & F.col("day").between(F.lit(begin), F.lit(end + dt.timedelta(days=WAIT_DAYS + 1))))
    until = F.timestamp_micros(F.unix_micros("scored_at") + WAIT_DAYS * MICROS_PER_DAY)
    in_time = answers.select(*LINE_ID, "ours", "answered_at").join(lines.select(*LINE_ID, "scored_at"), LINE_ID).where(
        F.col("answered_at").between(F.col("scored_at"), until))
    # Of answers given at the same time, the larger one counts.
    first = in_time.groupBy(*LINE_ID).agg(F.min(F.struct("answered_at", (-F.col("ours")).alias("minus_ours"))).alias("a")).select(
        *LINE_ID, (-F.col("a.minus_ours")).alias("ours"), "a.answered_at")
    lines.drop("day").join(first, LINE_ID, "left").write.mode("overwrite").parquet(f"{base}/out/{batch_id:012d}_{up_to}")


def await_reviews_stream(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None,
                         late_days: int | None = None) -> DataFrame:
    """Each streamed prediction once, with the first valid answer of the 14 days after it, or without one.

    With ``late_days``, lines leave while the streams still run, once both are so many days past the end of their
    wait. Without, they leave when both streams have been read, and the order of arrival does not matter.
    """
    base = base or scratch_path(spark, "awaited_reviews")
    lines, _ = parse_scored_lines(stream_table(spark, root, "scored_lines", max_files=max_files))
    answers, _ = valid_answers(stream_table(spark, root, "reviews", max_files=max_files))
    arrivals = lines.drop("text").withColumn("kind", F.lit("line")).unionByName(
        answers.drop("reviewer").withColumn("kind", F.lit("answer")), allowMissingColumns=True).withColumn(
        "day", utc_date(F.coalesce("scored_at", "answered_at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("kind", "day", "batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(f"{base}/arrived")
        seen = [_days(spark, f"{base}/arrived/kind={kind}") for kind in ("line", "answer")]
        if late_days is not None and all(seen):
            close_days(spark, base, batch_id, min(map(max, seen)) - dt.timedelta(days=WAIT_DAYS + 1 + late_days))

    run_stream(arrivals, write, f"{base}/checkpoint")
    if exists(spark, f"{base}/arrived"):
        close_days(spark, base, _arrived(spark, base).agg(F.max("batch")).first()[0] or 0, dt.date.max)
    out = f"{base}/out"
    return spark.read.schema(PAIR_SCHEMA).option("recursiveFileLookup", "true").parquet(out) if exists(spark, out) else spark.createDataFrame([], PAIR_SCHEMA)


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = ("await_reviews_stream",)
