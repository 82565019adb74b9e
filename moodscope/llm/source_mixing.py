"""Interleaving sources to target weights by Pfair scheduling.

Each source is cut into blocks of equal size. On a common clock, a source of weight ``w``
may place block ``j`` from ``j / w`` on and must have placed it by ``(j + 1) / w``. Giving every
slot to the released block with the earliest deadline meets all deadlines, so at any
point of the mix each source is within one block of its share. The clock runs faster
once a source is used up, which leaves its slots to the others by their weights.

The schedule's state is one counter per source, so stretches of it are worked out side by
side. Each starts from the state that its place on the clock suggests. The few whose
predecessor ends in another state are worked out again, until every stretch follows on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.llm.tables import written
from moodscope.operators.ranking import global_row_number
from moodscope.sources.tables import load_table, shared_dir

STRETCH = 1000  # slots that are worked out in one go
BLOCK_BYTES = 64 * 1024
TEMPERATURE = 0.7
LEAST_WEIGHT = 1e-9  # of the largest weight, for sources that have none
# Fractions of a block below this are rounding errors.
NOTHING = "1e-9D"


def source_weights(sizes: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """Add ``weight`` to ``sizes(source, bytes, blocks)``; the weights add up to 1.

    Without ``weights`` a source weighs its bytes to the power 0.7, which lifts small
    sources above their share. Sources that ``weights`` leaves out, or gives no weight,
    come after all others.
    """
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(TEMPERATURE))
    else:
        given = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else F.create_map()
        weight = F.coalesce(F.try_element_at(given.cast("map<string,double>"), F.col("source")), F.lit(0.0))
    everyone = Window.partitionBy()  # one row per source
    largest = F.max("weight").over(everyone)
    some = F.when(largest > 0, F.greatest("weight", largest * LEAST_WEIGHT)).otherwise(1.0)
    return sizes.withColumn("weight", weight).withColumn("weight", some).withColumn("weight", F.col("weight") / F.sum("weight").over(everyone))


def schedule_plan(sources: DataFrame) -> DataFrame:
    """One row for ``sources(source, weight, blocks)``: ``sources``, ``clock``, ``n_slots`` and ``n_full``.

    ``clock`` lists when sources end, as the time ``v``, the slots ``t`` filled by then and the weight
    ``r`` that is left. All sources take part in the first ``n_full`` slots.
    """
    until = Window.orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # one row per source
    after = Window.orderBy(F.desc("v"))
    ends = sources.withColumn("v", F.col("blocks") / F.col("weight")).withColumn("used", F.sum("blocks").over(until)).withColumn(
        "r", F.sum("weight").over(after.rangeBetween(Window.unboundedPreceding, Window.currentRow)) - F.sum("weight").over(
            Window.partitionBy("v"))).withColumn("r", F.when(F.max("v").over(Window.partitionBy()) > F.col("v"), F.col("r")).otherwise(0.0))
    point = F.struct("v", (F.col("used") + F.col("v") * F.col("r")).alias("t"), "r")
    begin = F.array(F.struct(F.lit(0.0).alias("v"), F.lit(0.0).alias("t"), F.lit(1.0).alias("r")))
    return ends.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("source", "weight", "blocks"))).alias("sources"),
        F.concat(begin, F.collect_set(F.when(F.col("r") > 0, point))).alias("clock"),
        F.sum("blocks").alias("n_slots"), F.min(point)["t"].alias("n_full"))


def _time(slots: str) -> str:
    """SQL for the clock's time after so many slots: the latest of what its straight parts say, as it only speeds up."""
    return f"array_max(transform(clock, part -> part.v + ({slots} - part.t) / part.r))"


def likely_state(plan: DataFrame, stretch: int) -> DataFrame:
    """A row per stretch with ``begin`` and ``used``, the blocks that each source has probably placed by then.

    All blocks that are due are placed, and of those under way the ones with the earliest deadlines.
    """
    begun = plan.where("n_slots > 0").withColumn("begin", F.explode(F.expr(f"sequence(0L, n_slots - 1, {stretch}L)"))).repartition("begin")
    shares = begun.withColumn("now", F.expr(_time("begin"))).withColumn(
        "share", F.expr("transform(sources, s -> least(s.weight * now, double(s.blocks)))")).withColumn(
        "due", F.expr(f"transform(share, x -> bigint(floor(x + {NOTHING})))"))
    under_way = f"""slice(array_sort(filter(transform(sources, (s, i) ->
        named_struct('deadline', (due[i] + 1) / s.weight, 'at', i)), x -> share[x.at] - due[x.at] > {NOTHING})),
        1, greatest(int(begin - aggregate(due, 0L, (n, x) -> n + x)), 0)).at"""
    return shares.withColumn("early", F.expr(under_way)).select(
        "begin", F.expr("transform(due, (n, i) -> n + if(array_contains(early, i), 1L, 0L))").alias("used"), "sources", "clock", "n_slots")


def fill_stretches(states: DataFrame, stretch: int) -> DataFrame:
    """``begin, used, after, slots`` of each stretch: its state before and after, and what each slot gets."""
    filled = F.expr(f"""aggregate(
        sequence(begin, least(begin + {stretch}, n_slots) - 1),
        named_struct('used', used, 'slots', cast(array() as array<struct<slot: bigint, at: int, turn: bigint>>)),
        (state, slot) -> element_at(transform(array({_time('slot + 1')}), now ->
            element_at(transform(array(array_min(transform(sources, (s, i) -> if(state.used[i] < s.blocks, named_struct(
                    'early', s.weight * now - state.used[i] <= {NOTHING}, 'deadline', (state.used[i] + 1) / s.weight, 'at', i), null)))),
                pick -> named_struct(
                    'used', transform(state.used, (n, i) -> if(i = pick.at, n + 1, n)),
                    'slots', concat(state.slots, array(named_struct('slot', slot, 'at', pick.at, 'turn', state.used[pick.at]))))
            ), 1)), 1))""")
    return states.withColumn("filled", filled).select("begin", "used", F.col("filled.used").alias("after"), "filled.slots")


def block_slots(sources: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``source, block, slot, on_target`` for all blocks of ``sources(source, weight, blocks)``.

    Each slot from 0 on gets one block. ``on_target`` is false once a source has run out.
    """
    plan = written(schedule_plan(sources), "mix-plan")
    states = written(likely_state(plan, stretch), "mix-states")
    stretches = written(fill_stretches(states, stretch), "mix-stretches")
    while True:
        follows = stretches.select((F.col("begin") + stretch).alias("begin"), F.col("after").alias("true_state"))
        wrong = written(stretches.select("begin", "used").join(follows, "begin").where("used <> true_state").select("begin", "true_state"), "mix-wrong")
        if wrong.isEmpty():
            break
        again = states.join(wrong, "begin").withColumn("used", F.col("true_state")).drop("true_state")
        stretches = written(stretches.join(wrong, "begin", "left_anti").unionByName(fill_stretches(again, stretch)), "mix-stretches")
    names = plan.select(F.posexplode("sources").alias("at", "s"), "n_full").select("at", "s.source", "n_full")
    return stretches.select(F.explode("slots").alias("s")).select("s.*").join(names, "at").select(
        "source", F.col("turn").alias("block"), "slot", (F.col("slot") + 1 <= F.col("n_full") + F.expr(NOTHING)).alias("on_target"))


def _byte_offsets(facts: DataFrame) -> DataFrame:
    """Add ``start``: the bytes of the same source that come before each row.

    Rows are range-partitioned, so that a source with most of the data spreads
    over many tasks, and each range adds the total of the ranges before it.
    """
    n_ranges = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = facts.repartitionByRange(n_ranges, "source", "drawn", "doc_id").withColumn(
        "stretch", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("source", "stretch").agg(F.sum("size").alias("n")).withColumn(
        "offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy("source", "stretch").orderBy("drawn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return ranged.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["source", "stretch"]).withColumn("start", F.col("offset") + F.col("within"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None,
                block_bytes: int = BLOCK_BYTES, stretch: int = STRETCH) -> DataFrame:
    """``doc_id, source, block, slot, on_target, position`` of every row of ``documents``.

    ``position`` (from 0) is the reading order of the mix. Within a source the
    order is drawn from ``doc_id``; a document belongs to the block in which its
    first byte falls. Every document appears once: when a source runs out, the
    others share its slots, and ``on_target`` is false from there on. A null source
    counts as the source ``''``, null text as empty (every row counts one byte
    besides its text). Repeated rows stay. Any number of sources can take part; each
    task holds one counter per source.
    """
    shared_dir(documents.sparkSession)
    facts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("doc_id").alias("drawn"),
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"))
    placed = written(_byte_offsets(facts).withColumn("block", F.expr(f"start div {block_bytes}")).select(
        "doc_id", "source", "start", "block", "size"), "mix-blocks")
    sizes = written(placed.groupBy("source").agg(F.sum("size").alias("bytes"), (F.max("block") + 1).alias("blocks")), "mix-sources")
    slots = written(block_slots(source_weights(sizes, weights), stretch), "mix-slots")
    ordered = global_row_number(placed.join(slots, ["source", "block"]), [F.col(c) for c in ("slot", "start", "doc_id")], "position")
    return ordered.select("doc_id", "source", "block", "slot", "on_target", (F.col("position") - 1).alias("position"))


def mixed_document_order(spark: SparkSession, root: str) -> DataFrame:
    """The reading order that mixes all documents' sources to their target weights."""
    return mix_sources(load_table(spark, root, "documents"))
