"""Input validation with quarantine: split rows into accepted and rejected.

Every check returns the accepted rows and the rejected rows with the first
failing reason, so a job can keep going on good rows while the rejected
ones stay visible (``quarantine_report`` counts them per table and reason).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col

# The only label strings accepted in training data and human answers.
VALID_LABELS = ("0", "1")


def is_valid_label(c: Column | str) -> Column:
    """True only for the exact strings ``0`` and ``1`` (no trimming)."""
    return F.coalesce(as_col(c).isin(*VALID_LABELS), F.lit(False))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true, else null."""
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def quarantine(
    df: DataFrame, checks: Sequence[tuple[str, Column]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (accepted rows, rejected rows plus ``reason``)."""
    tagged = df.withColumn("_reason", first_failure(checks))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def count_rejects(bad: DataFrame, source: str) -> DataFrame:
    """Rejected rows counted per reason, tagged with the source table name."""
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(source).alias("source"), "reason", "n"
    )
