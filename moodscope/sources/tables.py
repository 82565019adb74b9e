"""Loading the input tables and choosing where jobs write their own files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodscope.sources.fs import is_dir

BATCH_BYTES = 64 << 30

# Columns each input table is read with. Selecting them up front keeps the
# parquet scan pruned to what the jobs use, whatever else the files hold.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "tweet_feed": ("msg_id", "received_at", "posted_at", "author", "text"),
    "tweet_labels": ("item_id", "sentiment", "sentiment_text"),
    "review_sentences": ("corpus", "line_no", "text", "sentiment"),
    "scored_lines": ("sink", "part_file", "line_no", "line"),
    "reviews": ("part_file", "line_no", "reviewer", "answer", "answered_at"),
    "stop_words": ("word",),
    "term_weights": ("model", "term", "weight"),
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table from ``root``, keeping its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a parquet table as a stream of files, in file order.

    The table may be a folder of part files (new files are picked up as
    they arrive) or a single file; a single file is read through a glob
    filter on its folder because a file stream source needs a directory.
    A micro-batch takes in ``max_files`` files, or about ``BATCH_BYTES`` by default.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path) or "."
        )
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs may write to: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach. When it is unset (a local session, as in tests) a fresh local
    folder is made and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="moodscope-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/moodscope/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
