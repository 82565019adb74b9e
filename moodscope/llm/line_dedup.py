"""Deleting passages that a document shares with an earlier one, line by line.

Lines are compared by hash. A passage is telling once it has ``TELLING_WORDS`` words, in
one line or in several that follow each other. Such a run of lines is rare enough to link
a document to the first document that has it, so a run shared by many documents gives
each of them one link, never all pairs. Linked documents are aligned with patience diff:
lines that occur once in both are matched in order, and the matches grow over equal
neighbours. Runs that this leaves out, because they are repeated or stand in another
order, are matched with any early copy. Common blocks of ``TELLING_WORDS`` words are
deleted from the later document, and the first copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.tables import written
from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table, shared_dir

TELLING_WORDS = 8
# Scripts that put no spaces between words; two characters count as one word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}"
HASH_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def line_words(line: Column) -> Column:
    """Number of words of a trimmed line."""
    unspaced = F.when(F.octet_length(line) > F.length(line), F.regexp_count(line, F.lit(UNSPACED))).otherwise(0)
    return F.when(line == "", 0).otherwise(F.size(F.split(line, " ")) + unspaced)


def telling_runs(lines: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs of lines with ``least`` words, one from each line that has words.

    Equal runs have equal hashes wherever they stand.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    starts = np.flatnonzero(words > 0)
    ends = np.searchsorted(before, before[starts] + least)
    starts, ends = starts[ends < len(before)], ends[ends < len(before)]
    powers = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(len(lines), base, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(lines.astype(np.int64).view(np.uint64) * powers(HASH_BASE)[:-1])]
    hashes = (sums[ends] - sums[starts]) * powers(pow(HASH_BASE, -1, 2**64))[starts]
    return starts, ends, hashes.view(np.int64)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (sorted by first) whose second parts rise."""
    tops, ends, back = [], [], [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back[k] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matched positions of two line lists by patience diff, in order."""
    matches, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_rising([(i, where[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in where])
        if anchors:
            ends = [*anchors, (a1, b1)]
            open_parts.append((a0, ends[0][0], b0, ends[0][1]))
            open_parts += [(i, k, j, m) for (i, j), (k, m) in zip(ends, ends[1:])]
    return sorted(matches)


def repeated_lines(early: list[int], late: list[int], words: list[int], least: int = TELLING_WORDS) -> list[int]:
    """Positions in ``late`` of common blocks of ``least`` words; ``words`` counts those of each line of ``late``.

    No such run of lines that ``early`` has is left out, however often and in whatever
    order the two have it.
    """
    found, block = set(), []
    for i, j in [*align(early, late), (-1, -1)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(words[at] for _, at in block) >= least:
                found.update(at for _, at in block)
            block = []
        block.append((i, j))
    words_of = dict(zip(late, words))
    early_words = [words_of.get(line, least) for line in early]  # a line that only one side has ends every run
    places: dict[int, list[int]] = {}
    starts, _, hashes = telling_runs(np.array(early, np.int64), np.array(early_words, np.int64), least)
    for i, run in zip(starts.tolist(), hashes.tolist()):
        places.setdefault(run, []).append(i)
    for j, end, run in zip(*(of.tolist() for of in telling_runs(np.array(late, np.int64), np.array(words, np.int64), least))):
        if run not in places or found.issuperset(range(j, end)):
            continue
        for step in (1, -1):  # grow over the neighbours that any of the early copies has too
            at, copies = j, places[run]
            while copies:
                found.add(at)
                at += step
                copies = [i + step for i in copies if 0 <= i + step < len(early) and 0 <= at < len(late) and early[i + step] == late[at]]
    return sorted(found)


def drop_repeated_lines(documents: DataFrame, telling_words: int = TELLING_WORDS) -> DataFrame:
    """``doc_id, n_lines, removed, text`` of every row: its text without repeated passages.

    ``removed`` lists the deleted lines, counted from 0. The document with the smaller
    ``doc_id`` is the earlier one (null comes first, ties go by text). Surrounding
    white space is ignored when lines are compared. Words are counted between spaces, and by
    pairs of characters in scripts that have none. A null text stays null, has no
    lines and loses none; identical rows keep identical results.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    import_path_for_workers(spark)
    key = F.struct("doc_id", F.xxhash64("doc_id", "text").alias("text_id"))
    lines = F.transform(F.split("text", "\n"), lambda x: F.trim(x))
    hashed = documents.where("text IS NOT NULL").select(
        key.alias("doc"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, line_words).alias("words"),
    ).checkpoint()

    @F.pandas_udf("array<long>")
    def runs(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([np.unique(telling_runs(a, w, telling_words)[2]) for a, w in zip(lines, words)])

    @F.pandas_udf("array<int>")
    def repeated(early: pd.Series, late: pd.Series, words: pd.Series) -> pd.Series:
        rows = zip(early, late, words)
        return pd.Series([np.array(repeated_lines(a.tolist(), b.tolist(), w.tolist(), telling_words), np.int32) for a, b, w in rows])

    held = written(hashed.select("doc", F.explode(runs("lines", "words")).alias("run")), "runs")
    holders = held.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first <> last")
    links = held.join(holders.select("run", "first"), "run").where("first <> doc").select("first", "doc").distinct()

    once = hashed.dropDuplicates(["doc"])
    pairs = links.join(once.select(F.col("doc").alias("first"), F.col("lines").alias("early")), "first").join(once, "doc")
    removed = pairs.select(F.col("doc.text_id").alias("text_id"), F.explode(repeated("early", "lines", "words")).alias("at")).groupBy(
        "text_id").agg(F.sort_array(F.collect_set("at")).alias("removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id")).join(
        removed.hint("merge"), "text_id", "left"  # grows with the documents, so it is never sent to every task
    ).select(
        "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return drop_repeated_lines(load_table(spark, root, "documents"))
