"""What a stream keeps between its micro-batches, as plain tables.

Spark's own streaming state holds every key that may come again, for as long as late rows
count. These tables grow with the feed as well, but a micro-batch touches only a part of them:

- Admitted rows lie in folders by UTC day of arrival. A micro-batch reads the days that
  its rows are from, so its work does not depend on how long the stream has run.
- Results that can be merged, such as counts, are kept as one small part per
  micro-batch. Now and then all parts so far are folded into one.

A micro-batch that is repeated after a stop writes the same folders again and never
reads what it wrote before, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.timeutil import utc_date
from moodscope.sources.fs import exists, list_dirs

FOLD_EVERY = 50  # micro-batches

Merge = Callable[[DataFrame], DataFrame]


def run_stream(stream: DataFrame, write: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Hand every micro-batch and its number to ``write`` until the stream has read all there is."""
    stream.writeStream.foreachBatch(lambda batch, batch_id: write(batch, batch_id) and None).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def admit_new(batch: DataFrame, batch_id: int, store: str, keys: Sequence[str], at: str = "received_at") -> DataFrame:
    """Add the rows whose ``keys`` are not in ``store`` yet; returns them.

    Rows with equal keys must share the UTC day of ``at``, as copies do.
    """
    spark = batch.sparkSession
    dated = batch.withColumn("day", F.coalesce(utc_date(at), F.lit("1970-01-01").cast("date")))
    days = [f"{store}/day={r.day}" for r in dated.select("day").distinct().collect()]
    new = dated.dropDuplicates(list(keys))
    known = [day for day in days if exists(spark, day)]
    if known:
        schema = T.StructType([*(batch.schema[key] for key in keys), T.StructField("batch", T.LongType())])
        earlier = spark.read.schema(schema).option("basePath", store).parquet(*known)
        new = new.join(earlier.where(F.col("batch") != batch_id).select(*keys), list(keys), "left_anti")
    new.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("day", "batch").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(store)
    mine = [f"{day}/batch={batch_id}" for day in days if exists(spark, f"{day}/batch={batch_id}")]
    return spark.read.schema(batch.schema).parquet(*mine).select(*batch.columns) if mine else spark.createDataFrame([], batch.schema)


def read_admitted(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """All admitted rows, with the columns of ``like`` (none before the first micro-batch)."""
    return spark.read.schema(like.schema).parquet(store).select(*like.columns) if exists(spark, store) else spark.createDataFrame([], like.schema)


def _since_fold(spark: SparkSession, path: str, before: str) -> list[str]:
    """The folders that together hold all parts older than ``before``."""
    name = lambda folder: folder.rsplit("/", 1)[1]
    done = lambda kind: [d for d in list_dirs(spark, f"{path}/{kind}") if name(d) < before and exists(spark, f"{d}/_SUCCESS")]
    fold = done("folds")[-1:]
    return fold + [part for part in done("parts") if not fold or name(part) > name(fold[0])]


def add_part(part: DataFrame, batch_id: int, path: str, merge: Merge, fold_every: int = FOLD_EVERY) -> None:
    """Store what a micro-batch adds to the result at ``path``."""
    name = f"{batch_id:012d}"
    part.write.mode("overwrite").parquet(f"{path}/parts/{name}")
    if batch_id % fold_every == fold_every - 1:
        spark = part.sparkSession
        parts = spark.read.schema(part.schema).parquet(*_since_fold(spark, path, name), f"{path}/parts/{name}")
        merge(parts).select(*part.columns).write.mode("overwrite").parquet(f"{path}/folds/{name}")


def read_merged(spark: SparkSession, path: str, schema: str, merge: Merge) -> DataFrame:
    """The result so far: all parts at ``path``, merged."""
    folders = _since_fold(spark, path, "~")
    return merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
