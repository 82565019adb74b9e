"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.sources.tables import shared_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Long chains
    shrink by about half each round. A hub with a large part of all links is
    reduced inside each task first, and adaptive execution splits its join.
    Links with a null end, self links and repeated links are ignored.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        pairs = _smallest_neighbour(larger)
        links = pairs.select("a", F.col("low").alias("b")).union(
            pairs.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
