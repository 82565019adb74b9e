"""Word counting, top-k ranking and pie-chart shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col


def explode_tokens(df: DataFrame, tokens: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (``word``), carrying the ``keep`` columns."""
    return df.select(*keep, F.explode(as_col(tokens)).alias("word"))


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each ``word`` per group: ``by..., word, n``.

    A hash aggregate with a map-side partial step, so a word that makes up
    a third of all tokens is summed inside each task before the shuffle.
    """
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(
    counts: DataFrame,
    k: int,
    by: Sequence[str] = (),
    order: str = "n",
    tie: str = "word",
    rank_col: str | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest ``order`` per group, ties to the smaller ``tie``.

    Without groups this is ``orderBy().limit()``, which Spark runs as a
    per-partition top-k merged on one task (at most k rows per partition
    move). With groups, ``row_number() <= k`` lets Spark put a per-partition
    group limit in front of the shuffle, so a hot group never ships more
    than k rows per input partition.
    """
    if not by:
        top = counts.orderBy(F.col(order).desc(), F.col(tie).asc()).limit(k)
        if rank_col:
            w = Window.orderBy(F.col(order).desc(), F.col(tie).asc())
            top = top.withColumn(rank_col, F.row_number().over(w))
        return top
    w = Window.partitionBy(*by).orderBy(F.col(order).desc(), F.col(tie).asc())
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def pct_half_up(n: Column | str, total: Column | str) -> Column:
    """100 * n / total rounded half up to one decimal, in exact integer math."""
    n, total = as_col(n).cast("long"), as_col(total).cast("long")
    x, y = n * 2000 + total, total * 2
    tenths = ((x - F.pmod(x, y)) / y).cast("long")
    return (tenths / F.lit(10.0)).cast("double")


def with_shares(top: DataFrame, by: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Add ``pct``: each row's share of its group's total ``n`` (top-k sized)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return top.withColumn("pct", pct_half_up(F.col(n), F.sum(n).over(w)))


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
