"""Exact global row numbers without moving all rows to one task.

``Window.orderBy(...)`` without ``partitionBy`` sorts every row on a single
task. Here rows are range-partitioned on the ordering columns, numbered
inside each range, and shifted by the row counts of the earlier ranges
(one small row per range), so the work stays spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.sources.tables import shared_dir


def sums_before(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str], n_ranges: int | None = None) -> DataFrame:
    """Add ``<value>_before``: its sum over the group's rows with a smaller ``order``.

    ``order`` must be unique within a group. Rows are range-partitioned, so a large
    group spreads over many tasks; a table with one row per group and range
    carries each range's start. The ranged rows are checkpointed because they
    are read twice and range bounds come from sampling.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n_ranges, *by, order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*by, "_range").agg(*(F.sum(v).alias(v) for v in values)).select(
        *by, "_range", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_start_{v}") for v in values))
    inside = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_local_{v}") for v in values))
    return local.join(F.broadcast(starts), [*by, "_range"]).select(
        *df.columns, *((F.col(f"_start_{v}") + F.col(f"_local_{v}")).cast("long").alias(f"{v}_before") for v in values))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a unique column) for
    the numbering to be deterministic. The ranged rows are checkpointed
    because they are read twice (range counts and in-range numbers) and
    range bounds come from sampling.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(inside))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_offset", "_local")
    )
