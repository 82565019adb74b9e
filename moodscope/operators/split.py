"""A train/test split that gives the same answer on any cluster.

``DataFrame.randomSplit`` depends on partitioning, so rows can change side
between runs. Hashing a key instead makes the side a pure function of the
row: rows with equal keys (exact copies) always land together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col


def split_bucket(key: Column | str, seed: int = 0) -> Column:
    """Bucket 0-99: first 8 hex digits of md5("<seed>:<key>") mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(key)))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def keyed_split(
    df: DataFrame, key: Column | str, train_percent: int = 80, seed: int = 0
) -> DataFrame:
    """Add ``split``: ``train`` when the key's bucket is below ``train_percent``."""
    return df.withColumn(
        "split",
        F.when(split_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test")),
    )


def train_test_split(
    df: DataFrame, train: float = 0.8, seed: int = 0, key: Column | str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, test) about ``train`` / ``1 - train`` of the rows.

    With ``key`` the side is a hash of the key (stable on any cluster,
    copies together); without one Spark's ``randomSplit`` is used, whose
    membership depends on partitioning.
    """
    if key is None:
        a, b = df.randomSplit([train, 1.0 - train], seed=seed)
        return a, b
    tagged = keyed_split(df, key, int(round(train * 100)), seed)
    return (
        tagged.where(F.col("split") == "train").drop("split"),
        tagged.where(F.col("split") == "test").drop("split"),
    )


def deal_evenly(df: DataFrame) -> DataFrame:
    """The same rows in parts of equal size, two per core.

    A few large input files would otherwise leave most cores idle in every iteration of a solver.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)
