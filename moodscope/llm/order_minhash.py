"""Order MinHash fingerprints: signatures that follow edit distance.

A text's k-mers (runs of ``KMER`` words) are numbered by occurrence, so repeats
count. Every slot of the signature looks at the k-mers in an order of its own,
takes the two smallest, puts them back into text order, and hashes that pair.
Two texts agree on a slot only if they share both k-mers in the same order, so
moving text about lowers the likeness, unlike with plain MinHash.

One hash per k-mer serves all slots: hashes lie on a ring, and slot ``i`` starts
reading ``i`` 64ths of the way round. The work is a few passes over arrays inside
the row that holds the text; no k-mer leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.sources.tables import load_table

KMER = 3
SLOTS = 64
# A k-mer is one long: the hash above, its place in the text in the low 24 bits.
PLACE = (1 << 24) - 1


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text``: four hex digits for each slot.

    Words are separated by spaces and line breaks. Equal texts have equal
    fingerprints. A text with fewer words than a k-mer, or none, is one k-mer.
    """
    following = ", ".join(f"get(_hashes, i + {k})" for k in range(1, KMER))
    slot_of = lambda item: f"(shiftright({item}, 58) + {SLOTS // 2})"
    steps = {
        "_hashes": f"transform(split(replace(coalesce({text}, ''), '\\n', ' '), ' '), w -> xxhash64(w))",
        # equal k-mers stand together, in text order
        "_sorted": f"sort_array(transform(_hashes, (h, i) -> (xxhash64(h, {following}) & {~PLACE}L) | (i & {PLACE})))",
        "_runs": "filter(sequence(0, size(_sorted) - 1), i -> i = 0 OR shiftright(_sorted[i], 24) <> shiftright(_sorted[i - 1], 24))",
        "_ring": f"""sort_array(flatten(transform(_runs, (first, r) -> transform(
            sequence(0, coalesce(get(_runs, r + 1), size(_sorted)) - first - 1), nth -> coalesce(
                (xxhash64(shiftright(_sorted[first + nth], 24), nth) & {~PLACE}L) | (_sorted[first + nth] & {PLACE}), 0L)))))""",
        "_starts": f"filter(sequence(0, size(_ring) - 1), i -> i = 0 OR {slot_of('_ring[i]')} <> {slot_of('_ring[i - 1]')})",
        "_pairs": f"""transform(_starts, i -> transform(
            array(named_struct('a', _ring[i], 'b', _ring[(i + 1) % size(_ring)])), p -> lpad(hex(65535L &
                if((p.a & {PLACE}) <= (p.b & {PLACE}), xxhash64(shiftright(p.a, 24), shiftright(p.b, 24)),
                   xxhash64(shiftright(p.b, 24), shiftright(p.a, 24)))), 4, '0'))[0])""",
        # a slot without k-mers of its own reads on to the next that has some
        name: f"""concat(
            array_join(transform(_starts, (i, n) -> repeat(_pairs[n], int({slot_of('_ring[i]')} -
                if(n = 0, -1, {slot_of('_ring[_starts[n - 1]]')})))), ''),
            repeat(_pairs[0], int({SLOTS - 1} - {slot_of('_ring[element_at(_starts, -1)]')})))""",
    }
    kept = list(rows.columns)
    for column, step in steps.items():
        rows = rows.withColumn(column, F.expr(step))
    return rows.select(*kept, name)


def likeness(a: str, b: str) -> Column:
    """Share of slots on which two fingerprint columns agree (0 to 1)."""
    return F.expr(
        f"size(filter(sequence(0, {SLOTS - 1}), i -> substr({a}, 4 * i + 1, 4) = substr({b}, 4 * i + 1, 4))) / {SLOTS}D")


def with_next_row(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in the order of ``key``; the last is followed by the first.

    Rows are dealt into stretches of ``key``, and each stretch also gets a copy of
    the row that opens the next one, so every task finds its last row's follower
    without a sort of the whole table. A null key comes first.
    """
    low = -(1 << 63)
    keyed = rows.withColumn("_key", F.coalesce(F.col(key), F.lit(low)))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = keyed.agg(
        F.min("_key").alias("first"), F.percentile_approx("_key", [i / n for i in range(1, n)] or [0.5], 10 * n).alias("cuts")).first()
    if quantiles["first"] is None:
        return rows.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = sorted({quantiles["first"], *quantiles["cuts"]})
    step = max(1, round(len(bounds) ** 0.5))
    groups = F.array(*(F.array(*map(F.lit, bounds[i:i + step])) for i in range(0, len(bounds), step)))
    at = F.size(F.filter(groups, lambda g: g[0] <= F.col("_key"))) - 1  # two short searches instead of one long
    stretch = at * step + F.size(F.filter(groups[at], lambda b: b <= F.col("_key"))) - 1
    placed = keyed.withColumn("_stretch", stretch)
    opens = F.col("_key").isin(bounds)
    before = F.pmod(F.col("_stretch") - 1, F.lit(len(bounds)))
    spots = F.when(opens, F.array(
        F.struct(F.col("_stretch").alias("at"), F.lit(False).alias("copy")),
        F.struct(before.alias("at"), F.lit(True).alias("copy")),
    )).otherwise(F.array(F.struct(F.col("_stretch").alias("at"), F.lit(False).alias("copy"))))
    inside = Window.partitionBy("_spot.at").orderBy("_spot.copy", "_key", *columns)
    return placed.select("*", F.explode(spots).alias("_spot")).select(
        *rows.columns, "_spot", *(F.lead(c).over(inside).alias(f"next_{c}") for c in columns)
    ).where("NOT _spot.copy").drop("_spot")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    In the edited text, the second half is replaced by the start of the next
    document's text (as many characters, or all of it). ``near_edited`` and
    ``near_next`` compare a document's fingerprint with its edited text's and
    with the next document's. Null text counts as empty. Repeated ids follow each
    other in the order of their texts.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = with_next_row(with_fingerprint(texts, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = followed.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text and with the next document."""
    return fingerprint_edits(load_table(spark, root, "documents"))
