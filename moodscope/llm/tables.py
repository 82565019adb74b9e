"""Tables that an operator writes for itself, and places within their groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.sources.tables import scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to shared storage and read back, so that it is computed once.

    Spark knows the size of the files and picks the joins over them by it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def place_in_group(rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "place") -> DataFrame:
    """Add ``name``: the place of each row, from 0, among the rows of its ``group`` in ``order``.

    Rows are dealt into ranges, so that a large group spreads over many tasks. Only the
    first group of a range can have begun in an earlier one, so a table with one row
    per range carries all that a range has to know about the others.
    """
    n_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*group)
    ranged = written(rows.repartitionByRange(n_ranges, *group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("_range", key.alias("_group")).agg(F.count("*").alias("n"))
    edges = counts.groupBy("_range").agg(F.min("_group").alias("_group"), F.max(F.struct("_group", "n")).alias("last"))
    one_by_one = Window.orderBy("_range")  # one row per range
    so_far = F.sum("last.n").over(Window.partitionBy("last._group").orderBy("_range"))
    carried = edges.withColumn("so_far", so_far).select(
        "_range", "_group", F.lag(F.struct("last._group", "so_far")).over(one_by_one).alias("left")).select(
        "_range", "_group", F.when(F.col("left._group") == F.col("_group"), F.col("left.so_far")).otherwise(0).alias("_carried"))
    inside = Window.partitionBy("_range", *group).orderBy(*order)
    return ranged.withColumn("_place", F.row_number().over(inside) - 1).withColumn("_group", key).join(
        F.broadcast(carried), ["_range", "_group"], "left").select(
        *rows.columns, (F.col("_place") + F.coalesce("_carried", F.lit(0))).cast("long").alias(name))
