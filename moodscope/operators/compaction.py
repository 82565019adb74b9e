"""Incremental compaction of the scored log into one typed table.

The table is a folder of committed batches. Each batch is written by one
Spark job that holds the parsed rows of the part files it adds, the lines of theirs
that do not parse, and a manifest row for each of those files, so all three become visible
together when the job commits (its ``_SUCCESS`` marker). Batches without
the marker (a run that stopped half way) are ignored by readers and by the
next run, so a rerun after a stop adds no line twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.csvline import parse_log_line
from moodscope.operators.validate import first_failure
from moodscope.sources.fs import exists, list_dirs
from moodscope.sources.scored_log import LOG_COLUMNS, MERGED_LOG_SCHEMA

# What a row of a batch is: a log row, a line that was turned away, or a file that was read.
ROW, REJECT, FILE = "row", "reject", "file"
REJECT_SCHEMA = "sink string, part_file string, line_no long, line string, reason string"


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """Paths of the batches of ``table`` whose write job committed."""
    return [d for d in list_dirs(spark, f"{table}/batches") if exists(spark, f"{d}/_SUCCESS")]


def _read_batches(spark: SparkSession, table: str, kind: str) -> DataFrame | None:
    paths = committed_batches(spark, table)
    return spark.read.parquet(*paths).where(F.col("_kind") == kind) if paths else None


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The compacted rows (none before the first batch): sink, part_file, line_no, scored_at, text, prediction."""
    rows = _read_batches(spark, table, ROW)
    return spark.createDataFrame([], MERGED_LOG_SCHEMA) if rows is None else rows.select(*LOG_COLUMNS)


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """The empty and malformed lines of the compacted files, each once: sink, part_file, line_no, line, reason."""
    bad = _read_batches(spark, table, REJECT)
    return spark.createDataFrame([], REJECT_SCHEMA) if bad is None else bad.select(
        "sink", "part_file", "line_no", F.col("text").alias("line"), "reason")


def compact_new_parts(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Add the lines of part files not yet in ``table``; returns files added.

    ``lines`` holds raw log lines (sink, part_file, line_no, line). Files
    already in the manifest are skipped with an anti join on part_file
    (the manifest is one row per file, far smaller than the lines).
    Lines go straight from the parser to the
    table; their ids are unique in the log, so nothing is shuffled but file names.
    """
    loaded = _read_batches(spark, table, FILE)
    offered = lines.select("sink", "part_file", "line_no", "line")
    if loaded is not None:
        offered = offered.join(loaded.select("part_file"), "part_file", "left_anti")
    files = offered.select("sink", "part_file").distinct()
    n_files = files.count()
    if n_files == 0:
        return 0
    checks = [("empty_line", F.col("line") != ""), ("malformed", F.col("_p").isNotNull())]
    parsed = offered.withColumn("_p", parse_log_line("line")).withColumn("reason", first_failure(checks))
    rows = parsed.select(
        "sink", "part_file", "line_no", "_p.scored_at", F.when(F.col("reason").isNull(), F.col("_p.text")).otherwise(F.col("line")).alias("text"),
        "_p.prediction", "reason", F.when(F.col("reason").isNull(), F.lit(ROW)).otherwise(F.lit(REJECT)).alias("_kind"))
    manifest = files.withColumn("_kind", F.lit(FILE))
    rows.unionByName(manifest, allowMissingColumns=True).write.mode("errorifexists").parquet(f"{table}/batches/batch-{uuid.uuid4().hex}")
    return n_files
