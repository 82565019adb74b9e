"""Bounded-memory sketches over token streams.

Both are Spark aggregate functions with mergeable partial states, so each
task summarises its own rows and only the small sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items the frequent-items sketch tracks. Its count error is at most about
# 3.5 / HEAVY_HITTER_SLOTS of all tokens (about 0.0002 T here).
HEAVY_HITTER_SLOTS = 16_384
SKETCH_GROUPS = 500


def heavy_hitters(words: DataFrame, word: str = "word", min_share: float = 0.01,
                  slack: float = 0.001, slots: int = HEAVY_HITTER_SLOTS) -> DataFrame:
    """Words whose share of all tokens reaches ``min_share``, with estimated counts.

    Uses Spark's ``approx_top_k`` (a frequent-items sketch). With the error
    of the sketch well below ``slack * T / 2``, reporting the words whose
    estimate reaches ``(min_share - slack / 2) * T`` returns every word at
    ``min_share`` and none below ``min_share - slack``.
    """
    max_items = int(1.0 / max(min_share - slack, 1e-9)) + 1
    k = min(slots, max(max_items * 2, 10))
    # Tasks merge their sketches in groups, so no single task receives one from each of them.
    grouped = words.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(`{word}`, {slots})").alias("_sketch"), F.count(F.col(word)).alias("_n"))
    summary = grouped.agg(
        F.expr(f"approx_top_k_combine(_sketch, {slots})").alias("_sketch"), F.sum("_n").alias("_total"),
    ).select(F.expr(f"approx_top_k_estimate(_sketch, {k})").alias("_top"), "_total")
    items = summary.select("_total", F.explode("_top").alias("_it"))
    threshold = (min_share - slack / 2.0) * F.col("_total")
    return items.select(
        F.col("_it.item").alias("word"), F.col("_it.count").cast("long").alias("n_est"), "_total"
    ).where(F.col("n_est") >= threshold).drop("_total")


def approx_distinct(df: DataFrame, value: Column | str, by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*by).agg(F.approx_count_distinct(v, rsd).cast("long").alias("n_distinct_est"))
