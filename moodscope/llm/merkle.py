"""A hash tree over a table: proof that rows are the ones that were signed off.

Every row is a leaf. The leaves of a source form a tree, and the sources' roots form
another one above them. At each level nodes meet their siblings in equijoins of the
level with itself: a node knows its siblings' places from its own, by exclusive or in a
binary tree and by offsets of its slot in a wider one. The nodes in slot zero then
hash their run into the parent. What a node's siblings say is its step of the proof;
steps are handed down from the root, so no level is joined to all rows but the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.tables import place_in_group, written
from moodscope.sources.tables import load_table, scratch_path

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field_bytes(value: Column) -> Column:
    """A value with its length in front, so that neighbouring fields cannot run into each other; ``-`` for null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def sibling_place(place: Column, shift: int, arity: int) -> Column:
    """The place of the sibling ``shift`` slots on, counted around the run."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + shift) % arity


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``: the joined digests of a node's siblings on either side."""
    others = nodes.select("tree", F.col("place").alias("_at"), F.col("digest").alias("_other"))
    for shift in range(1, arity):
        nodes = nodes.withColumn("_at", sibling_place(F.col("place"), shift, arity)).join(
            others, ["tree", "_at"], "left").withColumnsRenamed({"_at": f"_at_{shift}", "_other": f"_other_{shift}"})
    side = lambda earlier: F.concat_ws("", *(
        F.when((F.col(f"_at_{s}") < F.col("place")) == earlier, F.col(f"_other_{s}")) for s in range(1, arity)))
    return nodes.withColumns({"before": side(True), "after": side(False)}).drop(
        *(f"_{what}_{s}" for what in ("at", "other") for s in range(1, arity)))


def hash_trees(leaves: DataFrame, arity: int = ARITY) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``path`` to the root, and ``tree, root`` of every tree.

    ``leaves`` holds ``tree, place, size, digest``: places count from 0 within a tree of
    ``size`` leaves. Other columns are kept. A path lists for each level what stands
    before and after the node in its run. It is empty for a lone leaf, which is its own root.
    """
    spark = leaves.sparkSession
    folder, levels, nodes = scratch_path(spark, "hash-trees"), [], leaves
    width = leaves.agg(F.max("size")).first()[0] or 0
    parent = _digest("digest", "after")
    while not levels or width > 1:
        linked = with_siblings(nodes, arity)
        linked.write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(spark.read.schema(linked.schema).parquet(f"{folder}/level-{len(levels)}"))
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("place") % arity == 0)).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            parent.alias("digest")).where("size > 1")
        width = -(-width // arity)
    roots = [level.where(f"place = 0 AND size <= {arity}").select(
        "tree", F.when(F.col("size") == 1, F.col("digest")).otherwise(parent).alias("root")) for level in levels]
    step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    paths = None
    for level in reversed(levels):
        here = level.withColumn("path", step)
        if paths is not None:
            above = paths.select("tree", F.col("place").alias("_above"), F.col("path").alias("_rest"))
            here = here.withColumn("_above", F.expr(f"place div {arity}")).join(above, ["tree", "_above"], "left").withColumn(
                "path", F.concat("path", F.coalesce("_rest", F.array().cast("array<struct<before:string,after:string>>")))).drop("_above", "_rest")
        paths = here
    all_roots = roots[0]
    for more in roots[1:]:
        all_roots = all_roots.union(more)
    return paths.drop("before", "after"), all_roots


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: _digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, leaf: Column, seen: Column, group: str, order: str, arity: int = ARITY) -> DataFrame:
    """``order, leaf, subroot, root, path, folded_root`` of every row.

    ``leaf`` is the digest that a row was signed off with and ``seen`` the digest of what is there
    now; ``folded_root`` is what the proof makes of the latter and equals ``root`` only if nothing
    changed. Each ``group`` has a tree of its own with its rows in ascending ``order`` (null
    first, ties by leaf). The groups' roots are ordered by group, null first. Repeated rows are
    leaves of their own, and a table without rows has no root and gives no rows.
    """
    # Marked this way a null group sorts before all others, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(F.col(order).alias("id"), tree.alias("tree"), leaf.alias("digest"), seen.alias("seen"))
    placed = written(place_in_group(leaves, ["tree"], ["id", "digest", "seen"]), "leaves")
    # Written tables have a known size, so a few trees go to the leaves instead of the leaves to them.
    sizes = written(placed.groupBy("tree").agg((F.max("place") + 1).alias("size")), "tree-sizes")
    proofs, subroots = hash_trees(written(placed.join(sizes, "tree"), "leaves"), arity)
    tops = place_in_group(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["tree"], ["name"])
    tops = written(tops, "subroots")
    upper, root = hash_trees(tops.withColumn("size", F.lit(tops.count())), arity)
    top = root.first()
    upper = written(upper.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_upper")), "subroots")
    found = proofs.join(upper, "tree").withColumn("path", F.concat("path", "_upper"))
    return found.select(
        F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(top and top["root"]).cast("string").alias("root"), "path",
        fold(F.col("seen"), F.col("path")).alias("folded_root"))


def row_digest(text: Column | str = "text") -> Column:
    """Digest of a document's fields, with ``text`` as its text."""
    values = [F.col(name) for name in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return _digest(*(field_bytes(value) for value in values))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof, and whether a changed copy of the table still passes.

    The copy has lost the line breaks of about half of its documents, as careless
    cleaning leaves it. Documents without line breaks must pass, the others must not.
    """
    documents = load_table(spark, root, "documents")
    hit = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaf = row_digest()
    seen = F.when(hit, row_digest(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    found = manifest(documents, leaf, seen, "source", "doc_id")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
