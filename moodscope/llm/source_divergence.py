"""How far the sources of a language differ in their words, and in which.

Every source has a smoothed share of each of the language's terms. The distance of two
sources adds up a price per term that depends only on how often each has it, so it is
enough to know how many terms each pair of counts has. Those joint tables are matrix
products: a matrix has a row per term and an indicator column per source and count level, and
its transpose times itself holds the joint tables of all pairs of sources. The terms are
dealt into blocks of equal size, each block's product is exact, and its priced sums add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.llm.tables import place_in_group, written
from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table

LEAST_DOCUMENTS = 10  # a term must be in so many documents of a language
SCALE = 1_000_000_000  # shares are whole billionths
TOP_TERMS = 10
BLOCK_TERMS = 256
BLOCK_COLUMNS = 1024  # columns of the indicator matrix that are multiplied at a time
HELD_TERMS = 200_000  # counts that a task gathers before it passes them on

# Letters of any script make up terms, and only A-Z have their case changed.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n long, n_docs long"


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, summed up within a task.

    Every group also gets a row without a term, so that groups of wordless texts are known.
    """
    names = [field.split()[0] for field in COUNTS.split(", ")]
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def batch() -> pa.RecordBatch:
        rows = [(lang, source, None, 0, 0) for lang, source in held]
        rows += [(*group, term.decode("utf-8"), n, found[term]) for group, (total, found) in held.items() for term, n in total.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()] * 2)], names)

    for rows in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in rows.columns)):
            total, found = held.setdefault((lang, source), (Counter(), Counter()))
            words = text.translate(LETTERS).split()
            total.update(words)
            found.update(set(words))
        if sum(len(total) for total, _ in held.values()) > HELD_TERMS:
            yield batch()
            held.clear()
    if held:
        yield batch()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs`` of whole texts, and a row with a null ``term`` for every group."""
    import_path_for_workers(documents.sparkSession)
    or_empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    facts = documents.select(or_empty("lang"), or_empty("source"), or_empty("text").cast("binary").alias("text"))
    return facts.mapInArrow(count_batches, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column | str, total: Column | str, n_terms: Column | str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in whole billionths and never 0."""
    n, total, n_terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, n_terms))
    # Decimals hold the product however often a term occurs.
    return (1 + F.call_function("div", (n + 2).cast("decimal(25,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                (total + 2 * n_terms).cast("decimal(25,0)"))).cast("long")


def price(p: Column, q: Column) -> Column:
    """What two shares of one term add to the distance."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def price_block(rows: pd.DataFrame) -> pd.DataFrame:
    """``source, item, value`` for all pairs of sources over one block of terms.

    ``rows`` holds ``source, term, level, share``. A row without a term (-1) names a source and its
    share of terms it lacks; the others say which terms it has, and how often.
    """
    rows = rows.assign(source=rows["source"].astype("category"))
    source, names = rows["source"].cat.codes.to_numpy(), rows["source"].cat.categories
    n_terms = int(rows["n_terms"].iloc[0])
    columns, column = np.unique(np.stack([source.astype(np.int64), rows["level"].to_numpy()]), axis=1, return_inverse=True)
    column, shares = column.ravel(), np.zeros(columns.shape[1], np.int64)
    shares[column] = rows["share"].to_numpy()
    ones = np.zeros((n_terms, len(shares)), np.float32)  # products count at most a block's terms, which is exact
    term = rows["term"].to_numpy()
    ones[term[term >= 0], column[term >= 0]] = 1
    owner = columns[0]
    starts = np.searchsorted(owner, np.arange(len(names)))  # level 0 comes first in each source
    ones[:, starts] = 1 - np.add.reduceat(ones, starts, axis=1)
    value = np.zeros((len(names), len(names)), np.int64)
    stripes = range(0, len(shares), BLOCK_COLUMNS)
    for i in stripes:
        for j in stripes:
            a, b = slice(i, i + BLOCK_COLUMNS), slice(j, j + BLOCK_COLUMNS)
            joint = (ones[:, a].T @ ones[:, b]).astype(np.int64)
            p, q = shares[a, None], shares[None, b]
            (first, at), (second, beside) = (np.unique(owner[part], return_index=True) for part in (a, b))
            sums = np.add.reduceat(np.add.reduceat(joint * ((p - q) ** 2 // (p + q)), at, axis=0), beside, axis=1)
            value[np.ix_(first, second)] += sums
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"source": names[left], "item": names[right], "value": value[left, right]})


def divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Part ``pair`` ranks all other sources of the language by distance. Part ``term`` ranks
    the ``top_terms`` terms that the source uses more than the language as a whole. Terms found in
    fewer than ``least_documents`` documents of a language are left out; without any, all
    distances are 0. Null fields count as empty. Ties go by item. Repeated rows count each time,
    and a table without rows gives none.
    """
    counts = written(term_counts(documents), "term-counts")
    groups = counts.where("term IS NULL").select("lang", "source")
    known = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(
        F.col("n_docs") >= least_documents).drop("n_docs")
    # Terms that are about equally common have few different counts, which keeps a block's matrix narrow.
    terms = written(place_in_group(known, ["lang"], ["lang_n", "term"]), "terms")
    langs = groups.select("lang").distinct().join(
        terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total")), "lang", "left").fillna(0)
    cells = written(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "place"), "cells")
    totals = groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0).join(langs, "lang")
    totals = written(totals, "totals")  # one row per source
    priced = cells.join(totals, ["lang", "source"]).withColumn("share", share("n", "total", "v"))

    block_of = F.expr(f"place div {BLOCK_TERMS}")
    blocks = totals.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"greatest(v - 1, 0) div {BLOCK_TERMS}"))))
    n_terms = F.least(F.col("v") - F.col("block") * BLOCK_TERMS, F.lit(BLOCK_TERMS)).cast("long").alias("n_terms")
    absent = F.when(F.col("v") > 0, share(F.lit(0), "total", F.greatest("v", F.lit(1)))).otherwise(1)
    rows = blocks.select("lang", "block", n_terms, "source", F.lit(-1).cast("long").alias("term"), F.lit(0).cast("long").alias("level"), absent.alias("share")).union(
        priced.withColumn("block", block_of).select(
            "lang", "block", n_terms, "source", (F.col("place") % BLOCK_TERMS).alias("term"), F.col("n").alias("level"), "share"))

    def price_terms(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return price_block(block).assign(lang=key[0])

    sums = rows.groupBy("lang", "block").applyInPandas(price_terms, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    p, q = F.col("share"), share("lang_n", "lang_total", "v")
    telling = priced.withColumn("q", q).where(p > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"), price(p, F.col("q")).alias("value"), F.lit("term").alias("part"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best))
    return ranked(pairs).unionByName(ranked(telling).where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of all documents lie apart, and the words that tell them from their language."""
    return divergence(load_table(spark, root, "documents"))
