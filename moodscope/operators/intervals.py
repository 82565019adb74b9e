"""Confidence intervals of accuracy and AUC by a Poisson bootstrap.

A resample counts every row as often as a Poisson number says, which a hash of the row and
the resample gives. All resamples are thus summed up in one pass, and every model is
measured on the same ones. The AUC is a sum too, once each row knows which share of the
other class it stands on the right side of.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.operators.ranking import sums_before

RESAMPLES = 1000
# Chances that a Poisson number of mean 1 is at most 0, 1, 2, ...; more than 12 never comes up in practice.
POISSON_STEPS = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def poisson_weight(*row: Column | str) -> Column:
    """A number with Poisson distribution of mean 1, the same for equal values on any cluster."""
    u = F.shiftrightunsigned(F.xxhash64(*row), 11) / float(1 << 53)
    return sum((u >= step).cast("int") for step in POISSON_STEPS)


def placed_scores(scored: DataFrame) -> DataFrame:
    """Add ``placed`` to ``scored(model, margin, label)``: the share of the other class that a row is ranked rightly to.

    Ties count half. Its mean over either class is the AUC.
    """
    ones, zeros = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    per_margin = scored.groupBy("model", "margin").agg(ones.alias("ones"), zeros.alias("zeros"))
    totals = scored.groupBy("model").agg(ones.alias("all_ones"), zeros.alias("all_zeros"))
    below = sums_before(per_margin, ["model"], "margin", ["ones", "zeros"]).join(totals, "model")
    of_one = F.try_divide(F.col("zeros_before") + F.col("zeros") / 2, F.col("all_zeros"))
    of_zero = F.try_divide(F.col("all_ones") - F.col("ones_before") - F.col("ones") / 2, F.col("all_ones"))
    shares = below.select("model", "margin", of_one.alias("_of_one"), of_zero.alias("_of_zero"))
    return scored.join(shares, ["model", "margin"]).withColumn(
        "placed", F.when(F.col("label") == 1, F.col("_of_one")).otherwise(F.col("_of_zero"))).drop("_of_one", "_of_zero")


def metric_intervals(scored: DataFrame, row: Sequence[str], models: tuple[str, str], resamples: int = RESAMPLES) -> DataFrame:
    """``metric, model, estimate, lower, upper``: accuracy and AUC of two models and of their ``difference``.

    ``scored`` has a row per ``model`` and item with its ``margin`` and true ``label``; the columns ``row`` tell items
    apart. Between ``lower`` and ``upper`` lie the middle 95% of the resamples. Resample 0 is the rows themselves.
    """
    right = ((F.col("margin") > 0) == (F.col("label") == 1)).cast("double")
    facts = placed_scores(scored).select(*row, "model", "label", right.alias("right"), "placed")
    drawn = facts.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))).withColumn(
        "w", F.when(F.col("resample") == 0, 1).otherwise(poisson_weight(*row, "resample")))
    w, one = F.col("w"), F.col("label") == 1
    mean = lambda value, among: F.try_divide(F.sum(F.when(among, w * value)), F.sum(F.when(among, w)))
    sums = drawn.groupBy("resample", "model").agg(
        mean(F.col("right"), F.lit(True)).alias("accuracy"), mean(F.col("placed"), one).alias("ones"), mean(F.col("placed"), ~one).alias("zeros"))
    # Each class is drawn anew, and either mean moves the AUC by what it departs from its own value.
    whole = sums.where("resample = 0").select("model", F.col("ones").alias("auc_of_all"))
    values = sums.join(F.broadcast(whole), "model").withColumn("auc", F.col("ones") + F.col("zeros") - F.col("auc_of_all"))
    first, second = models
    pick = lambda metric, model: F.max(F.when(F.col("model") == model, F.col(metric)))
    results = values.groupBy("resample").agg(*(pick(m, model).alias(f"{m}_{i}") for m in ("accuracy", "auc") for i, model in enumerate(models)))
    cell = lambda metric, model, value: F.struct(F.lit(metric).alias("metric"), F.lit(model).alias("model"), value.alias("value"))
    cells = [c for m in ("accuracy", "auc") for c in (
        cell(m, first, F.col(f"{m}_0")), cell(m, second, F.col(f"{m}_1")), cell(m, "difference", F.col(f"{m}_0") - F.col(f"{m}_1")))]
    long = results.select("resample", F.inline(F.array(*cells)))
    again = F.when(F.col("resample") > 0, F.col("value"))
    return long.groupBy("metric", "model").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("estimate"),
        F.percentile(again, F.lit(0.025)).alias("lower"), F.percentile(again, F.lit(0.975)).alias("upper"))
