"""Finding personal data by its shape, and by the company it keeps.

Fixed patterns find mail and network addresses, card and phone numbers. These are the seeds of
a bootstrapped extraction: the words around a seed make lexical patterns such as "call me at _",
and what else stands in these patterns is probably the same kind of thing, however it is
spelled. Patterns and the identifiers in them form a graph. In each round a pattern is
scored by how many of its identifiers are trusted, and an identifier in a pattern with a high
score becomes trusted itself, which lends support to its other patterns.

Everything is a column expression or a join. Loops in the patterns are possessive and
start where a run of characters starts, so a long run is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.llm.tables import written
from moodscope.sources.tables import load_table

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
LIKELY = tuple(f"likely_{kind}" for kind in KINDS)
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be an identifier: a name at a host, or groups of digits and letters that begin with a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
    r"|(?<![A-Za-z0-9])(?:\((?=[0-9]++\)[\x20-]?[0-9]))?[A-Za-z]{0,4}[0-9][A-Za-z0-9]*+(?:\)?[\x20./-]?\(?[0-9][A-Za-z0-9]*+)*+"
)
CANDIDATE_DIGITS = 6  # fewer digits are years, prices and counts
SEEN_AROUND = 48  # characters on each side in which a pattern's words are looked for
ROUNDS = 3
LEAST_SCORE = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a text of the right shape can be what it looks like."""
    n_digits = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"))
        .when(kind == "card", n_digits.between(14, 19) & F.call_function("luhn_check", _digits(value)))
        .when(kind == "phone", n_digits.between(10, 15))
        .when(kind == "candidate", value.contains("@") | (n_digits >= CANDIDATE_DIGITS))
        .otherwise(True))


def _pieces(kind: str, shape: str) -> Column:
    """The text cut at each match: the match, the length of what stands before it, and that text's two ends."""
    cut = lambda piece, value: F.struct(
        F.lit(kind).alias("kind"), F.length(piece).alias("gap"), F.left(piece, F.lit(SEEN_AROUND)).alias("head"),
        F.right(piece, F.lit(SEEN_AROUND)).alias("tail"), value.alias("value"))
    return F.zip_with(F.split("text", shape), F.regexp_extract_all("text", F.lit(shape), F.lit(0)), cut)


def mentions(texts: DataFrame) -> DataFrame:
    """``key, kind, start, end, value, head, tail`` of all valid matches in ``texts(key, text)``.

    ``tail`` ends right before the match and ``head`` begins right after it. The matches of one text
    are put in their places by a running sum, so a text may have any number of them.
    """
    shapes = SHAPES | {"candidate": CANDIDATE}
    cuts = F.concat(*(_pieces(kind, shape) for kind, shape in shapes.items()))
    # Rows that repeat each other stay apart by their number until their places are known.
    rows = texts.where(F.col("text").rlike("[0-9@]")).withColumn("row", F.monotonically_increasing_id())
    pieces = rows.select("key", "row", F.posexplode(cuts).alias("at", "m")).select("key", "row", "at", "m.*").where(
        "value IS NOT NULL OR head <> ''")
    in_text = Window.partitionBy("row", "kind").orderBy("at")
    length = F.coalesce(F.length("value"), F.lit(0))
    placed = pieces.withColumn("end", F.sum(F.col("gap") + length).over(in_text)).withColumn(
        "start", F.col("end") - length).withColumn("head", F.lead("head", 1, "").over(in_text))
    return placed.where(F.col("value").isNotNull() & is_valid(F.col("kind"), F.col("value"))).select(
        "key", "kind", "start", "end", "value", "head", "tail").dropDuplicates(["key", "kind", "start"])


def lexical_patterns(tail: Column, head: Column) -> Column:
    """The patterns that a place in a text belongs to: two words before it, and one on each side."""
    before = F.regexp_extract_all(F.lower(tail), F.lit(r"\p{L}++"), F.lit(0))
    after = F.regexp_extract(F.lower(head), r"^[^\p{L}]*+(\p{L}++)", 1)
    n = F.size(before)
    left = F.when(n > 1, F.concat_ws(" ", F.slice(before, n - 1, F.lit(2)), F.lit("_")))
    around = F.when((n > 0) & (after != ""), F.concat_ws(" ", F.get(before, n - 1), F.lit("_"), after))
    return F.array_compact(F.array(left, around))


def trusted_identifiers(found: DataFrame, rounds: int = ROUNDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """``value, kind`` of the identifiers that patterns with a high score lead to.

    A pattern's score for a kind is the trust in its different identifiers of that kind over
    their number plus one, so copies of a text lend it no support, and one that is mostly filled
    by other things scores low. Seeds are trusted fully, others as much as their best pattern.
    """
    patterns = F.explode(lexical_patterns(F.col("tail"), F.col("head")))
    edges = written(found.select("value", patterns.alias("pattern")).distinct(), "pattern-edges")
    seeds = written(found.where("kind <> 'candidate'").groupBy("value").agg(F.min("kind").alias("kind")), "pattern-seeds")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    trust = seeds.withColumn("trust", F.lit(1.0))
    for _ in range(rounds):
        scores = edges.join(trust, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("trust")).join(sizes, "pattern").select(
            "pattern", "kind", (F.col("trust") / (F.col("n") + 1)).alias("score")).where(F.col("score") >= least_score)
        reached = edges.join(scores, "pattern").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).join(
            seeds, "value", "left_anti").select("value", "best.kind", F.col("best.score").alias("trust"))
        trust = written(seeds.withColumn("trust", F.lit(1.0)).union(reached), "pattern-trust")
    return trust.join(seeds, "value", "left_anti").select("value", F.concat(F.lit("likely_"), "kind").alias("kind"))


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id, findings`` of every row; ``findings`` lists start, order, kind, end and value by place.

    Positions are code points, ends exclusive. The kinds named ``likely_...`` are identifiers that only
    their surroundings gave away; they never overlap a match of the fixed patterns. Null and empty
    texts have an empty list. Repeated rows and null ids stay, each with the same result.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n_chars"))
    found = written(mentions(documents.select(key.alias("key"), "text")), "mentions")
    # A candidate that overlaps a seed is the same thing, or a part of it.
    earlier = Window.partitionBy("key").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("key").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seed = lambda place: F.when(F.col("kind") != "candidate", F.col(place))
    apart = found.withColumn("_end", F.max(seed("end")).over(earlier)).withColumn("_start", F.min(seed("start")).over(later)).where(
        (F.col("kind") != "candidate") | ((F.coalesce("_end", F.lit(0)) <= F.col("start")) & (F.coalesce("_start", "end") >= F.col("end"))))
    apart = written(apart.drop("_start", "_end"), "mentions")
    likely = apart.where("kind = 'candidate'").drop("kind").join(trusted_identifiers(apart, rounds, least_score), "value")
    spans = apart.where("kind <> 'candidate'").unionByName(likely.select(*apart.columns))
    order = F.array_position(F.array(*map(F.lit, KINDS + LIKELY)), F.col("kind")).alias("order")
    listed = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", order, "kind", "end", "value"))).alias("findings"))
    # Struct keys would not match where a part is null.
    flat = listed.select(F.hash("key").alias("_hash"), F.col("key").alias("_key"), "findings")
    rows = documents.select("doc_id", key.alias("key")).withColumn("_hash", F.hash("key"))
    same = (rows["_hash"] == flat["_hash"]) & rows["key"].eqNullSafe(flat["_key"])
    none = F.array().cast(listed.schema["findings"].dataType)
    return rows.join(flat, same, "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the plain matches, and all spans."""
    found = find_personal_data(load_table(spark, root, "documents"))
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(of(*KINDS)), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
