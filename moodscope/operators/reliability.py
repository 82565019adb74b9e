"""How often each rater is right, when nobody knows the right answers.

Expectation maximisation takes turns: given how reliable the raters are, each item's answers say
how likely its true answer is 1; given that, each rater's answers say how reliable they are. Items with the
same answers from the same raters have the same probability, so they are worked out as one. The
only thing a round hands to the next is two rates per rater.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.sources.tables import scratch_path
from moodscope.sources.vocab import collect_bounded

ROUNDS = 50
RATES_SCHEMA = "rater string, n long, hit_rate double, clear_rate double"


def _log_ratio(a: float, b: float) -> float:
    return math.inf if b == 0 else -math.inf if a == 0 else math.log(a / b)


def _probability(codes: str, prior: float, evidence: Sequence[float]) -> Column:
    """Probability of 1 from an item's answer codes (twice the rater's number, plus the answer)."""
    table = F.array(*map(F.lit, evidence))
    odds = F.aggregate(codes, F.lit(_log_ratio(prior, 1 - prior)), lambda total, code: total + F.get(table, code))
    return 1 / (1 + F.exp(-odds))


def rate_raters(answers: DataFrame, item: Sequence[str], rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``rater, n, hit_rate, clear_rate`` per rater, and the ``item`` columns with ``q`` per item.

    ``answers`` holds the item's columns, ``rater`` and ``ours`` (0 or 1), one answer per rater and item.
    ``hit_rate`` is how often a rater answers 1 where 1 is right, ``clear_rate`` the same for 0, each
    started off with one right and one wrong answer. ``q`` is the probability that 1 is right.
    """
    spark = answers.sparkSession
    raters = sorted(r.rater for r in collect_bounded(answers.select("rater").distinct()))
    if not raters:
        return spark.createDataFrame([], RATES_SCHEMA), answers.select(*item, F.lit(0.5).alias("q"))
    numbers = spark.createDataFrame(list(enumerate(raters)), "number int, rater string")
    path = scratch_path(spark, "rated-items")
    answers.join(F.broadcast(numbers), "rater").groupBy(*item).agg(
        F.sort_array(F.collect_list((F.col("number") * 2 + F.col("ours")).cast("int"))).alias("codes")).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    items.groupBy("codes").agg(F.count("*").alias("n")).write.parquet(f"{path}/patterns")
    patterns = spark.read.parquet(f"{path}/patterns")

    q = F.aggregate("codes", F.lit(0), lambda ones, code: ones + code % 2) / F.size("codes")
    for _ in range(rounds):
        # Code -1 stands for the item itself.
        per_code = patterns.select("n", q.alias("q"), F.explode(F.concat("codes", F.array(F.lit(-1)))).alias("code")).groupBy("code").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("q")).alias("q"), F.sum(F.col("n") * (1 - F.col("q"))).alias("not_q"))
        sums = {r.code: r for r in per_code.collect()}  # two rows per rater
        get = lambda code, part: getattr(sums[code], part) if code in sums else 0
        rates = []
        for i in range(len(raters)):
            zero, one = 2 * i, 2 * i + 1
            rates.append(((1 + get(one, "q")) / (2 + get(zero, "q") + get(one, "q")),
                          (1 + get(zero, "not_q")) / (2 + get(zero, "not_q") + get(one, "not_q"))))
        evidence = [x for hit, clear in rates for x in (_log_ratio(1 - hit, clear), _log_ratio(hit, 1 - clear))]
        q = _probability("codes", sums[-1].q / sums[-1].n, evidence)
    rated = [(rater, get(2 * i, "n") + get(2 * i + 1, "n"), *rates[i]) for i, rater in enumerate(raters)]
    return spark.createDataFrame(rated, RATES_SCHEMA), items.select(*item, q.alias("q"))
