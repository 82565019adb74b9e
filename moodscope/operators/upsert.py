"""The annotated log as a stored table, into which human answers are merged.

The table has a row per log line with its current answer. Rows lie in buckets by part
file, and a manifest names the folder that holds each bucket's present files. A merge reads the
buckets that new answers fall into, rewrites those that change, and commits them
with a new manifest, so its cost follows the answers and not the log. A merge that
brings nothing new writes nothing. One that stops half way leaves the old manifest in force.

Beside the lines, a bucket keeps the answers it was given. A line's current answer is
an aggregate over them (latest time, then larger answer), so any order or batching of
merges gives the same table. One writer at a time may merge into a table.

Line ids take far less room on disk than in memory, so joins on them are told to sort:
by the size of the files, Spark would hold all of them in each task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.reviews import LINE_ID, latest_answers, valid_answers
from moodscope.sources.fs import exists, list_dirs

ANSWER_COLUMNS = ["part_file", "line_no", "reviewer", "answered_at", "ours"]
STATE_COLUMNS = [*LINE_ID, "ours", "reviewer", "answered_at", "n_answers"]
STATE_SCHEMA = "part_file string, line_no long, ours int, reviewer string, answered_at timestamp, n_answers long"
BUCKETS = 64  # of a new table; the manifest remembers them


def _manifest(spark: SparkSession, table: str) -> dict[int, str | None]:
    """The folder of each bucket (None while it is empty), as the latest committed manifest says."""
    committed = [d for d in list_dirs(spark, f"{table}/manifests") if exists(spark, f"{d}/_SUCCESS")]
    return {r.bucket: r.folder for r in spark.read.parquet(committed[-1]).collect()} if committed else {}


def _read_buckets(spark: SparkSession, table: str, folders: dict[int, str | None]) -> DataFrame:
    """State rows and, with a null ``n_answers``, answer rows of the given buckets."""
    paths = [f"{table}/{folder}/bucket={bucket}" for bucket, folder in folders.items() if folder]
    reader = spark.read.schema(STATE_SCHEMA)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("part_file"), F.lit(n_buckets)).cast("int")


def _buckets_of(rows: DataFrame, n_buckets: int) -> list[int]:
    return [r[0] for r in rows.select(_bucket(n_buckets)).distinct().collect()]


def _rewrite(spark: SparkSession, table: str, manifest: dict[int, str | None], changed: list[int], lines: DataFrame, answers: DataFrame) -> None:
    """Write the ``changed`` buckets anew from their lines and answers, and commit them."""
    state = lines.select(*LINE_ID).join(latest_answers(answers).hint("merge"), LINE_ID, "left").withColumn(
        "n_answers", F.coalesce("n_answers", F.lit(0)).cast("long"))
    rows = state.select(*STATE_COLUMNS).unionByName(answers.select(*ANSWER_COLUMNS), allowMissingColumns=True)
    # Manifests sort by name: a running number, then a random part.
    name = f"{len(list_dirs(spark, f'{table}/manifests')):08d}-{uuid.uuid4().hex[:8]}"
    bucket = _bucket(len(manifest)).alias("bucket")
    rows.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/data-{name}")
    new = manifest | dict.fromkeys(changed, f"data-{name}")
    spark.createDataFrame(list(new.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{table}/manifests/{name}")


def read_annotated_lines(spark: SparkSession, table: str) -> DataFrame:
    """``part_file, line_no, ours, reviewer, answered_at, n_answers`` of every line in ``table``."""
    return _read_buckets(spark, table, _manifest(spark, table)).where(F.col("n_answers").isNotNull())


def add_lines(spark: SparkSession, log: DataFrame, table: str, buckets: int = BUCKETS) -> int:
    """Add the lines of part files that ``table`` does not hold yet; returns the buckets rewritten.

    A part file must be complete when its first line is added. ``buckets`` counts for a new table.
    """
    manifest = _manifest(spark, table) or dict.fromkeys(range(buckets))
    known = _read_buckets(spark, table, manifest).select("part_file").distinct()
    new = log.select(*LINE_ID).join(known, "part_file", "left_anti").dropDuplicates(LINE_ID)
    changed = _buckets_of(new, len(manifest))
    if changed:
        old = _read_buckets(spark, table, {b: manifest[b] for b in changed})
        lines = old.where(F.col("n_answers").isNotNull()).select(*LINE_ID).union(new)
        _rewrite(spark, table, manifest, changed, lines, old.where(F.col("n_answers").isNull()))
    return len(changed)


def merge_answers(spark: SparkSession, reviews: DataFrame, table: str) -> int:
    """Merge the valid answers of ``reviews`` for known lines into ``table``; returns the buckets rewritten."""
    manifest = _manifest(spark, table)
    if not manifest:
        return 0
    good, _ = valid_answers(reviews)
    incoming = good.select(*ANSWER_COLUMNS).dropDuplicates(ANSWER_COLUMNS)
    touched = _read_buckets(spark, table, {b: manifest[b] for b in _buckets_of(incoming, len(manifest))})
    lines, applied = touched.where(F.col("n_answers").isNotNull()), touched.where(F.col("n_answers").isNull())
    # A set difference takes nulls for equal, which a join on the columns would not.
    new = incoming.join(lines.select(*LINE_ID).hint("merge"), LINE_ID, "left_semi").select(*ANSWER_COLUMNS).subtract(applied.select(*ANSWER_COLUMNS))
    changed = _buckets_of(new, len(manifest))
    if changed:
        old = _read_buckets(spark, table, {b: manifest[b] for b in changed})
        answers = old.where(F.col("n_answers").isNull()).select(*ANSWER_COLUMNS).union(new)
        _rewrite(spark, table, manifest, changed, old.where(F.col("n_answers").isNotNull()), answers)
    return len(changed)
