"""Model weights that change while a stream runs.

Weights are published as numbered versions of a table. A scoring stream looks for the newest
one whenever a micro-batch starts, notes its choice, and scores the whole batch with it. A
batch that is repeated after a stop finds the note and uses the same weights again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.text import drop_words, emphasis_tokens
from moodscope.operators.linear import LinearModel, load_linear_models, prediction_from_margin
from moodscope.sources.fs import exists, list_dirs

VERSION = "version="


def published_versions(spark: SparkSession, table: str) -> list[int]:
    """The versions of the weights at ``table``, in order."""
    done = [d for d in list_dirs(spark, table) if exists(spark, f"{d}/_SUCCESS")]
    return sorted(int(d.rsplit(VERSION, 1)[1]) for d in done if VERSION in d)


def publish_weights(weights: DataFrame, table: str) -> int:
    """Publish one model's ``term, weight`` rows as the next version of ``table``; returns its number.

    Earlier versions stay. To go back to one, publish its rows again.
    """
    version = max(published_versions(weights.sparkSession, table), default=0) + 1
    weights.select("term", "weight").write.mode("overwrite").parquet(f"{table}/{VERSION}{version}")
    return version


def read_version(spark: SparkSession, table: str, version: int) -> LinearModel:
    """The model that was published as ``version``."""
    rows = spark.read.schema("term string, weight double").parquet(f"{table}/{VERSION}{version}")
    (model,) = load_linear_models(rows.withColumn("model", F.lit(str(version))))
    return model


def version_of_batch(spark: SparkSession, table: str, notes: str, batch_id: int) -> int:
    """The version that scores this micro-batch: the one noted at its first start, or now the newest."""
    note = f"{notes}/{batch_id:012d}"
    if exists(spark, f"{note}/_SUCCESS"):
        return spark.read.schema("version int").parquet(note).first().version
    version = published_versions(spark, table)[-1]
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("overwrite").parquet(note)
    return version


def start_versioned_scoring(spark: SparkSession, feed: DataFrame, table: str, stop_words: list[str], base: str,
                            interval: str = "1200 seconds", available_now: bool = False) -> StreamingQuery:
    """Start scoring ``feed`` with the weights published at ``table``, whatever is the newest version.

    Each micro-batch goes to ``<base>/result/batch_id=...`` with a ``version`` and a ``prediction`` for
    every row. At least one version must be published.
    """
    if not published_versions(spark, table):
        raise ValueError(f"no weights are published at {table}")
    models: dict[int, LinearModel] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        version = version_of_batch(spark, table, f"{base}/versions", batch_id)
        if version not in models:
            models.clear()
            models[version] = read_version(spark, table, version)
        tokens = drop_words(emphasis_tokens("text", null_as_empty=True), stop_words)
        scored = batch.withColumn("_tokens", tokens).withColumn("version", F.lit(version)).withColumn(
            "prediction", prediction_from_margin(models[version].margin("_tokens"))).drop("_tokens")
        scored.write.mode("overwrite").parquet(f"{base}/result/batch_id={batch_id:012d}")

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
