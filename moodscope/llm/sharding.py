"""Dealing linked documents into equal shards by balanced label propagation.

Documents that share a link (equal texts, by default) should land in one shard.
Links with more documents than an eighth of a shard are few; they get a shard first,
and only one that no shard has room for is split. Everyone else starts in a shard
drawn from their own id, by the room that is left. In each round a link pulls its documents towards the shard that
already holds most of them, and a shard admits only as many as its quota leaves room
for; in the last round all follow. Documents without links take the room that is left, which makes the shards'
document counts differ by at most one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.ranking import global_row_number
from moodscope.sources.tables import load_table, shared_dir

N_SHARDS = 16
ROUNDS = 4
PIECES_PER_SHARD = 8
SLACK = 1.1  # quotas while documents still move; the final cut makes the counts equal


def pack_pieces(large: list[tuple[int, list[int]]], n_shards: int, capacity: int) -> tuple[list[tuple[int, int]], list[int]]:
    """``(piece, shard)`` for the pieces of large links, given as ``(documents, pieces)``, and each shard's room left.

    The largest link goes first, into the fullest shard that can take it whole. A link
    that fits nowhere fills the emptiest shards.
    """
    room, homes = [float(capacity)] * n_shards, []
    for n, pieces in sorted(large, reverse=True):
        each = n / len(pieces)
        while pieces:
            fits = [s for s in range(n_shards) if room[s] + 0.5 > each * len(pieces)]
            shard = min(fits, key=room.__getitem__) if fits else max(range(n_shards), key=room.__getitem__)
            take = len(pieces) if fits else max(1, int((room[shard] + 0.5) / each))
            homes += [(piece, shard) for piece in pieces[:take]]
            room[shard] -= each * take
            pieces = pieces[take:]
    return homes, [max(0, round(r)) for r in room]


def _link_pieces(links: DataFrame, n_shards: int, capacity: int) -> tuple[DataFrame, list[int]]:
    """``doc_id, link, home`` for links of two documents or more, large ones cut in pieces; and each shard's room left.

    Pieces are cut before links are joined, so no join meets a large link whole.
    ``home`` is the shard of a large link's piece, null for other links.
    """
    large = links.groupBy("link").agg(F.count("*").alias("n")).where(F.col("n") * PIECES_PER_SHARD > capacity).where("n > 1").select(
        "link", "n", F.ceil(F.col("n") * PIECES_PER_SHARD / capacity).alias("pieces")).checkpoint()
    # So large a link takes its share of all rows, so there are few: a fixed number per shard.
    cut = links.join(F.broadcast(large), "link", "left").select(
        "doc_id", F.xxhash64("link", F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.coalesce("pieces", F.lit(1)))).alias("link"))
    pieces = large.select("n", F.expr("transform(sequence(0L, pieces - 1), p -> xxhash64(link, p))").alias("pieces")).collect()
    packed, room = pack_pieces([(r["n"], r["pieces"]) for r in pieces], n_shards, capacity)
    homes = links.sparkSession.createDataFrame(packed, "link long, home int")
    shared = cut.groupBy("link").count().join(F.broadcast(homes), "link", "left").where("count > 1 OR home IS NOT NULL")
    return cut.join(shared.select("link"), "link", "left_semi").join(F.broadcast(homes), "link", "left"), room


def propagate_labels(links: DataFrame, n_shards: int, capacity: int, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, link, large, label``: the shard each linked document settles in.

    ``links`` has a row for each document and link (``doc_id, link``); a
    document with several links follows the one that pulls hardest.
    """
    members, left = _link_pieces(links, n_shards, max(1, capacity))
    members = members.checkpoint()
    ends = [*accumulate(left if any(left) else [1] * n_shards)]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(ends[-1]))
    labels = members.groupBy("doc_id").agg(F.min("home").alias("home")).select(
        "doc_id", F.coalesce("home", F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= drawn))).alias("label")).checkpoint()
    for turn in range(rounds):
        held = members.join(labels, "doc_id").groupBy("link", "label").agg(F.count("*").alias("n"))
        # A tie goes to a shard drawn anew in each round, so a link that a full shard turned away tries another.
        tie = F.xxhash64("link", "label", F.lit(turn))
        pull = held.groupBy("link").agg(F.max(F.struct("n", tie, "label")).alias("top"))
        wishes = members.join(pull, "link").groupBy("doc_id").agg(
            F.max(F.struct("top.n", "link", "top.label")).alias("top")
        ).join(labels, "doc_id").select("doc_id", "label", "top.link", F.col("top.label").alias("wish")).checkpoint()
        stays = F.col("wish") == F.col("label")
        room = {
            r["wish"]: (SLACK * capacity - r["stay"]) / r["come"]
            for r in wishes.groupBy("wish").agg(F.count_if(stays).alias("stay"), F.count_if(~stays).alias("come")).collect()
            if r["come"]
        }
        if not room:
            break
        quota = F.element_at(F.create_map(*(F.lit(x) for item in room.items() for x in item)), F.col("wish"))
        draw = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        # A link turned away now would stay scattered, while the cut that evens out the shards moves whole links.
        admitted = draw < quota if turn < rounds - 1 else F.lit(True)
        labels = wishes.select(
            "doc_id", F.when(stays | admitted, F.col("wish")).otherwise(F.col("label")).alias("label")).checkpoint()
    first_link = members.groupBy("doc_id").agg(
        F.min("link").alias("link"), F.max(F.col("home").isNotNull()).alias("large"))
    return labels.join(first_link, "doc_id")


def balanced_shards(documents: DataFrame, n_shards: int = N_SHARDS, links: DataFrame | None = None,
                    rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``documents``.

    Shards hold equal numbers of rows, give or take one, and ``slot`` counts
    each shard's rows from 0. ``links(doc_id, link)`` says which documents belong
    together; without it, those with equal texts do. ``size`` is the text's UTF-8
    bytes plus 1. Null text counts as empty. Repeated rows get slots of their
    own; rows with a null ``doc_id`` are placed as documents without links.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    facts = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    total = facts.count()
    if links is None:
        links = facts.select("doc_id", F.xxhash64("text_hash", "text_crc32", "size").alias("link"))
    links = links.select("doc_id", "link").where("doc_id IS NOT NULL AND link IS NOT NULL").checkpoint()
    labels = propagate_labels(links, n_shards, total // n_shards, rounds)
    placed = facts.drop("text_hash").join(labels, "doc_id", "left").select(
        "doc_id", "size", "text_crc32", "link", F.coalesce("label", F.lit(n_shards)).alias("label"),
        F.coalesce(~F.col("large"), F.lit(True)).alias("small"), F.xxhash64("doc_id", F.lit("fill")).alias("drawn")).checkpoint()
    # Each label's documents fill its own shard. Those beyond its size, and then those without links, fill the room left.
    linked = {r["label"]: r["count"] for r in placed.groupBy("label").count().collect()}
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)] + [0]
    counts = [linked.get(s, 0) for s in range(n_shards + 1)]
    own = [min(n, size) for n, size in zip(counts, sizes)]
    starts, spilled, rooms = ([0, *accumulate(x)] for x in (
        counts, [n - o for n, o in zip(counts, own)], [size - o for size, o in zip(sizes, own)]))
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    order = [F.col(c) for c in ("label", "small", "link", "drawn", "doc_id", "text_crc32", "size")]
    at = F.col("_place") - 1 - F.get(longs(starts), F.col("label"))
    ranked = global_row_number(placed, order, "_place").withColumn("_at", at).withColumn(
        "_spill", F.col("_at") - F.get(longs(own), F.col("label"))).withColumn(
        "_rest", F.col("_spill") + F.get(longs(spilled), F.col("label"))).withColumn(
        "shard", F.when(F.col("_spill") < 0, F.col("label")).otherwise(
            F.size(F.filter(longs(rooms[1:]), lambda end: end <= F.col("_rest")))))
    return ranked.select(
        "doc_id", "size", "text_crc32", "shard", F.when(F.col("_spill") < 0, F.col("_at")).otherwise(
            F.get(longs(own), F.col("shard")) + F.col("_rest") - F.get(longs(rooms), F.col("shard"))).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of a text kept together."""
    placed = balanced_shards(load_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
