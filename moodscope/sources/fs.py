"""Listing folders through Hadoop's FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system it belongs to."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def url_path(spark: SparkSession, path: str) -> str:
    """``path`` made absolute, without scheme and host, encoded as in file addresses."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.makeQualified(jpath).toUri().getRawPath().rstrip("/")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the sub-folders of ``path`` (empty when it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())
