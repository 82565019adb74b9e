"""Tables that joins may copy to every task, behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.sources.tables import shared_dir

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 128 << 20  # as JSON, which is longer than what Spark sends


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """``df``, computed once; broadcast in joins if it has few rows and they are short, shuffled otherwise."""
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    if df.count() > BROADCAST_ROWS:
        return df
    n_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if n_bytes <= BROADCAST_BYTES else df
