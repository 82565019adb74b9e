"""From raw documents to a training corpus: the stages and their order.

Each stage takes ``(spark, docs, root)`` and returns what it keeps. ``run`` writes every
stage's result as Parquet to shared storage and hands the written table on, so a
lost executor costs one stage's work at most. All stages but the last return the
columns they were given. Rows are told apart by their id and text together, so
repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import decontamination, language_id, order_minhash, sharding, simhash_dedup, source_mixing
from moodscope.llm.lookups import small_or_shuffled
from moodscope.operators.ranking import global_row_number
from moodscope.sources.tables import scratch_path, table_path


NEAR_WORDS = 8  # of a benchmark window's ten, all different; fewer may meet by chance
LIKENESS_LINKS = 16  # of a document
SLOTS_PER_LINK = 4  # fingerprint slots that texts with a common link agree on


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys(key)``."""
    keys = keys.distinct()
    return docs.join(small_or_shuffled(keys), row_key(docs) == keys["key"], "left_anti")


def with_decision(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``row, decision``: each row of ``docs`` beside its row of ``decisions(doc_id, ...)``, whose ``doc_id`` is a row key."""
    decisions = decisions.dropDuplicates(["doc_id"])
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("doc_id"))
    return rows.join(decisions.select("doc_id", F.struct("*").alias("decision")), "doc_id").select("row", "decision")


def keyed(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with the row key as ``doc_id``."""
    return docs.select(row_key(docs).alias("doc_id"), "text", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in no known language (empty or letterless texts, noise)."""
    rows = docs.select(row_key(docs).alias("id"), "text", "lang", "source")
    found = language_id.identify_languages(language_id.document_evidence(rows), language_id.train_trigrams(docs))
    return without(docs, found.where("NOT identified").select(F.col("id").alias("key")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    key = row_key(docs).alias("key")
    found = simhash_dedup.near_duplicates(docs.select(F.struct("doc_id", key).alias("doc_id"), "text")).select(
        F.col("doc_id.key").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("first")).checkpoint()
    repeats = found.where("first").groupBy("key").count().where("count > 1").select("key").checkpoint()
    kept = without(docs, found.where("NOT first").select("key").union(repeats))
    if repeats.isEmpty():
        return kept
    again = docs.join(repeats, row_key(docs) == repeats["key"], "left_semi")
    return kept.union(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, also if a word of it was changed.

    A changed passage must keep ``NEAR_WORDS`` different words of a window of the benchmark.
    """
    found = decontamination.contamination(docs, spark.read.parquet(table_path(root, "benchmark")))
    leaks = found.where((F.col("n_hit") > 0) | (F.col("near_words") >= NEAR_WORDS))
    return without(docs, leaks.select(F.col("text_id").alias("key")))


def order_by_source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in the order that mixes their sources to target weights."""
    mixed = with_decision(docs, source_mixing.mix_sources(keyed(docs)))
    return mixed.orderBy("decision.position").select("row.*")


def likeness_links(docs: DataFrame) -> DataFrame:
    """``doc_id, link``: the more alike two texts are in wording, the more links they share."""
    step = 4 * SLOTS_PER_LINK  # four hex digits for each slot
    links = F.array(*(F.xxhash64(F.lit(i), F.substring("marks", i * step + 1, step)) for i in range(LIKENESS_LINKS)))
    return order_minhash.with_fingerprint(docs, "text", "marks").select("doc_id", F.explode(links).alias("link"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's ``shard`` and its place in it, ``slot``.

    Near duplicates are gone by now, but reworked versions of a text may be left. They
    share a shard, so a shard that is held out for tests has no kin among the others.
    Slots follow the order in which ``docs`` was written, so ``docs`` must be a Parquet
    table as Spark reads it. Its part files are numbered in the order of their rows.
    """
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"part-(\d+)", 1).try_cast("long")
    written = docs.select(row_key(docs).alias("doc_id"), F.struct(
        part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row")).alias("at")).groupBy("doc_id").agg(F.min("at").alias("at"))
    shards = sharding.balanced_shards(keyed(docs), links=likeness_links(keyed(docs))).select("doc_id", "shard").dropDuplicates(["doc_id"])
    numbered = global_row_number(shards.join(written, "doc_id"), [F.col("shard"), F.col("at")], "place")
    starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))  # one row per shard
    decisions = numbered.join(F.broadcast(starts), "shard").select("doc_id", "shard", (F.col("place") - F.col("start")).alias("slot"))
    return with_decision(docs.drop("shard", "slot"), decisions).select("row.*", "decision.shard", "decision.slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", order_by_source_mix),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns the sharded corpus."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = scratch_path(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{at}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
