"""Binary classification metrics as DataFrame aggregations.

Confusion counts come from one aggregation pass with conditional sums, so
the four cells (zeros included) exist for every group without a grid join.
F1 and accuracy derive from those counts. The area under the ROC curve is
exact: it ranks distinct scores with a distributed prefix sum rather than
binning them or sorting everything on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col
from moodscope.operators.ranking import sums_before


def _cell(label: Column, prediction: Column, l: int, p: int) -> Column:
    return F.sum(F.when((label == l) & (prediction == p), 1).otherwise(0)).cast("long")


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """``by..., tn, fp, fn, tp`` with 1 as the positive class."""
    lab, pred = as_col(label), as_col(prediction)
    return df.groupBy(*by).agg(
        _cell(lab, pred, 0, 0).alias("tn"),
        _cell(lab, pred, 0, 1).alias("fp"),
        _cell(lab, pred, 1, 0).alias("fn"),
        _cell(lab, pred, 1, 1).alias("tp"),
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long form of ``confusion_counts``: ``by..., label, prediction, n``."""
    return counts.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
                F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
                F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
                F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
            )
        ),
    )


def f1(tp: Column | str, fp: Column | str, fn: Column | str) -> Column:
    """2TP / (2TP + FP + FN), 0 when the denominator is 0."""
    tp, fp, fn = as_col(tp), as_col(fp), as_col(fn)
    den = tp * 2 + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((tp * 2) / den).cast("double")


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``rows``, ``accuracy``, ``f1_0`` and ``f1_1`` to confusion counts."""
    rows = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return (
        counts.withColumn("rows", rows)
        .withColumn(
            "accuracy",
            F.when(rows == 0, F.lit(None)).otherwise((F.col("tn") + F.col("tp")) / rows).cast("double"),
        )
        # Class 0 as positive: its TP is tn, its FP is fn, its FN is fp.
        .withColumn("f1_0", f1("tn", "fn", "fp"))
        .withColumn("f1_1", f1("tp", "fp", "fn"))
    )


def exact_auc(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    n_ranges: int | None = None,
) -> DataFrame:
    """Area under the ROC curve from exact ranks: ``by..., n_pos, n_neg, auc``.

    auc = sum over positives of (negatives with a smaller score + half the
    negatives with an equal score) / (P * N); null when P or N is 0.

    Rows are first reduced to one row per distinct score; the negatives below
    each score are a running sum over ranges of scores.
    """
    lab = as_col(label).cast("int")
    per_score = df.groupBy(*by, as_col(score).alias("_s")).agg(
        F.sum(F.when(lab == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(lab == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    joined = sums_before(per_score, by, "_s", ["_neg"], n_ranges)
    contrib = F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)
    agg = joined.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum(contrib).alias("_u"),
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg")
    return agg.select(
        *by, "n_pos", "n_neg",
        F.when(den == 0, F.lit(None)).otherwise(F.col("_u") / den).cast("double").alias("auc"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label: one row, ``accuracy``."""
    hit = (as_col(label).cast("double") == as_col(prediction).cast("double")).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"))


def class_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """The distinct actual labels."""
    return df.select(label).distinct()
