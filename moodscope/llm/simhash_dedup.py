"""Near-duplicate groups by SimHash fingerprints and vantage-point search.

Two fingerprints that differ in at most ``max_bits`` bits agree on at least two
of ``max_bits + 2`` bit blocks, so each pair of blocks gives one way of dealing
fingerprints out, and every close pair meets in at least one of them. Within a
deal, shards are shells of Hamming distance around a vantage point. Distances
to it differ by at most the distance between two fingerprints (the triangle
inequality), so a fingerprint within ``max_bits`` below a shell's edge also
joins the next shell, and no pair is lost at a boundary. Large shards are
searched with a vantage-point tree that prunes by the same inequality.

Distances between unrelated fingerprints crowd around half of the bits, so
shells alone would leave nearly everything in one shard; the blocks do the
bulk of the separating.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.components import connected_components
from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table, shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
VANTAGE = 0x5555_5555_5555_5555
LEAF = 2048
SMALL_SHARD = 32


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A bit is 1
    if more than half of the shingles' XXH64 hashes have it. A text with fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), 50_000):  # bounds the memory a long text needs
        part = range(at, min(at + 50_000, len(ends)))
        hashes = np.array([xxh64_intdigest(joined[starts[i]:ends[i]], HASH_SEED) for i in part], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (the SimHash as a signed long) of every row."""
    import_path_for_workers(documents.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.select("doc_id", fp("text").alias("fp"))


def shards(fps: DataFrame, max_bits: int) -> DataFrame:
    """``shard, fp``: every shard each distinct fingerprint must be searched in."""
    blocks = max_bits + 2
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    width = max(8, 2 * max_bits)
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(VANTAGE)))
    shells = F.array_distinct(F.array((distance / width).cast("int"), ((distance + max_bits) / width).cast("int")))
    deals = F.array(*(
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(a | b))))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ))
    return fps.select("fp", F.explode(shells).alias("shell"), deals.alias("deals")).select(
        "fp", "shell", F.explode("deals").alias("deal")
    ).select(F.xxhash64("deal", "shell").alias("shard"), "fp")


class VantageTree:
    """Hamming-distance search in an array of 64-bit fingerprints."""

    def __init__(self, fps: np.ndarray, rows: np.ndarray | None = None):
        self.fps = fps
        self.rows = np.arange(len(fps)) if rows is None else rows
        self.inner = self.outer = None
        if len(self.rows) <= LEAF:
            return
        self.vantage = fps[self.rows[0]]
        distance = np.bitwise_count(fps[self.rows] ^ self.vantage)
        self.edge = int(np.median(distance))
        inside = distance <= self.edge
        if not inside.all():
            self.inner = VantageTree(fps, self.rows[inside])
            self.outer = VantageTree(fps, self.rows[~inside])

    def within(self, fp: np.uint64, radius: int, seen: np.ndarray) -> list[np.ndarray]:
        """Rows not yet ``seen`` at most ``radius`` bits from ``fp``."""
        if self.inner is None:
            rows = self.rows[~seen[self.rows]]
            return [rows[np.bitwise_count(self.fps[rows] ^ fp) <= radius]]
        distance, found = int(np.bitwise_count(fp ^ self.vantage)), []
        if distance - radius <= self.edge:
            found += self.inner.within(fp, radius, seen)
        if distance + radius > self.edge:
            found += self.outer.within(fp, radius, seen)
        return found


def spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what close pairs connect, fewer than one per fingerprint."""
    tree, seen, links = VantageTree(fps), np.zeros(len(fps), bool), []
    for start in range(len(fps)):
        if seen[start]:
            continue
        seen[start], reached = True, [start]
        while reached:
            row = reached.pop()
            near = np.concatenate(tree.within(fps[row], radius, seen))
            seen[near] = True
            reached += near.tolist()
            links += [(row, other) for other in near.tolist()]
    return links


def _shard_links(shard: np.ndarray, fps: np.ndarray, radius: int) -> pd.DataFrame:
    """Links within each run of equal ``shard`` values."""
    starts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    sizes = np.diff(np.append(starts, len(shard)))
    a, b = [], []
    close = np.zeros(len(starts), bool)  # shards with at least one close pair
    run = np.repeat(np.arange(len(starts)), sizes)
    small = (sizes <= SMALL_SHARD)[run]
    for lag in range(1, SMALL_SHARD):
        first = np.flatnonzero((run[lag:] == run[:-lag]) & small[lag:])
        if not len(first):
            break
        first = first[np.bitwise_count(fps[first] ^ fps[first + lag]) <= radius]
        close[run[first]] = True
    for k in np.flatnonzero(close | (sizes > SMALL_SHARD)):
        own = fps[starts[k]:starts[k] + sizes[k]]
        for i, j in spanning_links(own, radius):
            a.append(own[i])
            b.append(own[j])
    return pd.DataFrame({"a": np.array(a, np.uint64).view(np.int64), "b": np.array(b, np.uint64).view(np.int64)})


def close_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``fps`` holds distinct fingerprints in a column ``fp``. A group of close
    fingerprints gets a spanning set of links, not all its pairs.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last shard of a batch may go on in the next
        for batch in batches:
            if not len(batch):
                continue
            rest = batch if rest is None else pd.concat([rest, batch])
            shard = rest["shard"].to_numpy()
            last = int(np.searchsorted(shard, shard[-1]))
            if last:
                yield _shard_links(shard[:last], rest["fp"].to_numpy()[:last].view(np.uint64), max_bits)
                rest = rest.iloc[last:]
        if rest is not None:
            yield _shard_links(rest["shard"].to_numpy(), rest["fp"].to_numpy().view(np.uint64), max_bits)

    import_path_for_workers(fps.sparkSession)
    dealt = shards(fps, max_bits).repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` of every row of ``documents``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included. Null and empty texts have fingerprint 0 and link like any
    other. Repeated rows stay; a null ``doc_id`` is kept but never names a
    component, which is null if it has no other.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    members = connected_components(close_links(distinct.select("fp"), max_bits))
    linked = distinct.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    found = near_duplicates(load_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
