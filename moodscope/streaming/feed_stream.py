"""Structured Streaming jobs over the live feed.

The feed is read as a stream of parquet files (``stream_table``); every
job keeps a checkpoint in its own folder, apart from models and outputs,
so a restart after a stop resumes from the last committed micro-batch.

Output contracts:

- Scored rows and deduplicated rows use sinks that are exactly-once:
  the parquet/CSV file sink, or ``foreachBatch`` writing each micro-batch
  to a folder named by its batch id in overwrite mode (a replayed batch
  rewrites the same folder instead of adding rows twice).
- Counts and deduplication keep what they need in the tables of ``stores``, so that
  rows count however late they come and a micro-batch's work does not grow with
  the age of the stream. ``start_window_counts`` uses Spark's own state and a
  watermark instead, for results that must be final when they are written.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from moodscope.functions.text import word_tokens
from moodscope.functions.timeutil import millis_between, utc_date
from moodscope.models.pipelines import fixed_weight_pipeline, load_model, save_model
from moodscope.operators.linear import load_linear_models
from moodscope.operators.words import top_k
from moodscope.sources.scored_log import LOG_CSV_OPTIONS
from moodscope.sources.tables import load_table, scratch_path, stream_table
from moodscope.sources.vocab import stop_word_list
from moodscope.streaming.stores import add_part, admit_new, read_admitted, read_merged, run_stream

# Trigger interval of the scoring stream.
DEFAULT_TRIGGER = "1200 seconds"


def _trigger(writer, interval: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or DEFAULT_TRIGGER)


def run_micro_batches(writer, interval: str = DEFAULT_TRIGGER, available_now: bool = False,
                      wait: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` on a fixed trigger.

    Fires every ``interval`` (or once over everything available with
    ``available_now``) and, with ``wait``, blocks until the query ends.
    """
    q = _trigger(writer, interval, available_now).start()
    if wait:
        q.awaitTermination()
    return q


def check_text_column(df: DataFrame, col: str = "text") -> None:
    """Fail before the stream starts when the input has no string ``col``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if col not in fields:
        raise ValueError(f"input stream has no column {col!r}; columns are {sorted(fields)}")
    if not isinstance(fields[col], T.StringType):
        raise ValueError(f"column {col!r} must be a string, not {fields[col].simpleString()}")


def read_text_stream(spark: SparkSession, source: str = "text", path: str | None = None, **options) -> DataFrame:
    """A stream of text lines as a ``text`` column.

    ``source="text"`` reads new files below ``path`` (replayable, so the
    sinks stay exactly-once); ``source="socket"`` connects as a TCP client
    (pass ``host`` and ``port``), which cannot replay after a failure.
    """
    reader = spark.readStream.format(source).options(**{k: str(v) for k, v in options.items()})
    df = reader.load(path) if path is not None else reader.load()
    return df.withColumnRenamed("value", "text")


def echo_stream(stream: DataFrame, n: int = 20, checkpoint: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Print up to ``n`` rows of every micro-batch to the console."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def save_fixed_model(spark: SparkSession, root: str, model_name: str, path: str) -> str:
    """Save the fixed term-weight model ``model_name`` as a pipeline at ``path``."""
    (m,) = load_linear_models(load_table(spark, root, "term_weights"), [model_name])
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    save_model(fixed_weight_pipeline(m.bias, m.weights, stop), path)
    return path


def _batch_writer(log_dir: str, result_dir: str, echo: int | None = None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            if echo:
                batch.select("msg_id", "text").show(echo, truncate=False)
                batch.show(echo, truncate=False)
            name = f"batch_id={batch_id:010d}"
            batch.select("scored_at", "text", "prediction").write.mode("overwrite").options(
                **LOG_CSV_OPTIONS
            ).csv(f"{log_dir}/{name}")
            batch.write.mode("overwrite").parquet(f"{result_dir}/{name}")
        finally:
            batch.unpersist()

    return write


def start_feed_scoring(
    spark: SparkSession,
    feed: DataFrame,
    model: PipelineModel,
    log_dir: str,
    result_dir: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    echo: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start scoring ``feed`` with a loaded ``model``; returns the running query.

    Each micro-batch is stamped with its processing time (``scored_at``,
    one value per batch, kept on replay), appended to ``log_dir`` as
    headerless ``timestamp,text,prediction`` CSV and to ``result_dir`` as
    parquet with the message id. Empty batches write nothing. ``echo``
    prints that many raw and scored rows of every batch.
    """
    check_text_column(feed)
    scored = model.transform(feed).select(
        "msg_id", F.current_timestamp().alias("scored_at"), "text", "prediction"
    )
    writer = (
        scored.writeStream.foreachBatch(_batch_writer(log_dir, result_dir, echo))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger, available_now).start()


def score_feed_stream(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score the streamed feed with the saved fixed svc model; return the scored rows.

    Model, checkpoint, CSV log and result live in separate folders below
    ``base``. The stream runs until it has read every file available.
    """
    base = base or scratch_path(spark, "feed_scoring")
    model_path = save_fixed_model(spark, root, "svc", f"{base}/model")
    model = load_model(model_path)
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files)
    q = start_feed_scoring(
        spark, feed, model, f"{base}/log", f"{base}/result", f"{base}/checkpoint", available_now=True
    )
    q.awaitTermination()
    return read_batches(spark, f"{base}/result", "msg_id bigint, scored_at timestamp, text string, prediction double")


def echo_scored_stream(spark: SparkSession, root: str, base: str | None = None, rows: int = 20) -> DataFrame:
    """Score the streamed feed while printing each batch's raw and scored rows.

    Returns per-batch volumes (batch stamp, rows, positives) of what was
    printed and logged.
    """
    base = base or scratch_path(spark, "feed_echo")
    model = load_model(save_fixed_model(spark, root, "svc", f"{base}/model"))
    feed = stream_table(spark, root, "tweet_feed")
    q = start_feed_scoring(
        spark, feed, model, f"{base}/log", f"{base}/result", f"{base}/checkpoint", available_now=True, echo=rows
    )
    q.awaitTermination()
    scored = read_batches(spark, f"{base}/result", "msg_id bigint, scored_at timestamp, text string, prediction double")
    return scored.groupBy("scored_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == 1.0).alias("n_positive")
    )


class BatchFigures(StreamingQueryListener):
    """Collects the progress records of the stream named ``name``: one short row per micro-batch."""

    def __init__(self, name: str):
        self.name, self.rows, self.ended = name, [], threading.Event()
        self.run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        p = event.progress
        taken = p.observedMetrics.get("taken_in")
        if p.name == self.name and taken is not None and taken["n_rows"]:
            self.rows.append((p.batchId, p.timestamp, taken["n_rows"], p.durationMs["triggerExecution"], taken["newest"]))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


def stream_batch_latency(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per micro-batch of the scoring stream: its rows, processing time and delay behind the newest arrival.

    The figures come from the stream's progress records, caught as they are
    published, because a query remembers only its latest ones.
    """
    base = base or scratch_path(spark, "feed_latency")
    model = load_model(save_fixed_model(spark, root, "svc", f"{base}/model"))
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files).observe(
        "taken_in", F.count(F.lit(1)).alias("n_rows"), F.max(F.unix_micros("received_at")).alias("newest"))
    figures = BatchFigures(f"latency-{uuid.uuid4().hex}")
    spark.streams.addListener(figures)
    try:
        start_feed_scoring(spark, feed, model, f"{base}/log", f"{base}/result", f"{base}/checkpoint",
                           available_now=True, name=figures.name).awaitTermination()
        if not figures.ended.wait(600):
            raise TimeoutError("the stream's progress records did not arrive")
    finally:
        spark.streams.removeListener(figures)
    rows = spark.createDataFrame(figures.rows, "batch_id long, started string, n_rows long, duration_ms long, newest long")
    started = F.to_timestamp("started")
    return rows.select(
        "batch_id", started.alias("started_at"), "n_rows", "duration_ms", F.timestamp_micros("newest").alias("newest_received_at"),
        (millis_between(started, F.timestamp_micros("newest")) + F.col("duration_ms")).alias("delay_ms"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by ``foreachBatch`` below ``path`` (empty if none yet)."""
    from moodscope.sources.fs import exists

    empty = spark.createDataFrame([], schema)
    if not exists(spark, path):
        return empty
    return spark.read.parquet(path).select(*empty.columns)


def dedupe_feed_stream(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pass each streamed message on once (re-sent copies dropped).

    Files may arrive in any order and at any time. A micro-batch compares its messages with those
    passed on earlier from the same days of arrival.
    """
    base = base or scratch_path(spark, "feed_dedupe")
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files)
    run_stream(feed, lambda batch, batch_id: admit_new(batch, batch_id, f"{base}/out", ["msg_id"]), f"{base}/checkpoint")
    return read_admitted(spark, f"{base}/out", feed)


def count_windows(unique: DataFrame, minutes: int = 20) -> DataFrame:
    """Positive and negative counts per arrival window of scored posts without copies."""
    return unique.groupBy(F.window("received_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        F.count_if(F.col("prediction") == 0.0).alias("n_negative"),
    ).select(F.col("w.start").alias("window_start"), "n", "n_positive", "n_negative")


def start_window_counts(
    feed: DataFrame,
    model: PipelineModel,
    out: str,
    checkpoint: str,
    delay: str = "1 hour",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Long-running form: each window's final counts are written once.

    Append mode emits a window when the watermark (newest arrival minus
    ``delay``) passes its end; the parquet file sink is exactly-once. A
    window still open when the stream stops is emitted by a later run.
    """
    check_text_column(feed)
    scored = model.transform(feed).select("msg_id", "received_at", "prediction")
    writer = (
        count_windows(scored.withWatermark("received_at", delay).dropDuplicates(["msg_id", "received_at"])).writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger, available_now).start()


def _summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up parts of counts: all columns but ``keys``."""
    return lambda parts: parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in keys))


def feed_sentiment_per_window(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming positive/negative counts per 20-minute arrival window (svc model)."""
    base = base or scratch_path(spark, "feed_windows")
    model = load_model(save_fixed_model(spark, root, "svc", f"{base}/model"))
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files)
    check_text_column(feed)
    # Score first (narrow), then deduplicate only the columns the counts
    # need: copies are exact, and the shuffle and the stored rows stay small.
    scored = model.transform(feed).select("msg_id", "received_at", "prediction")
    summed = _summed("window_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = admit_new(batch, batch_id, f"{base}/posts", ["msg_id"])
        add_part(count_windows(new), batch_id, f"{base}/counts", summed)

    run_stream(scored, write, f"{base}/checkpoint")
    return read_merged(spark, f"{base}/counts", "window_start timestamp, n long, n_positive long, n_negative long", summed)


def daily_top_feed_words_stream(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming word counts per UTC arrival day; the ten commonest per day, ranked."""
    base = base or scratch_path(spark, "feed_daily_words")
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files)
    check_text_column(feed)
    words = feed.select(utc_date("received_at").alias("day"), F.explode(word_tokens("text")).alias("word")).where(~F.col("word").isin(stop))
    summed = _summed("day", "word")
    count = lambda batch, batch_id: add_part(
        batch.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")), batch_id, f"{base}/counts", summed)
    run_stream(words, count, f"{base}/checkpoint")
    ranked = top_k(read_merged(spark, f"{base}/counts", "day date, word string, n long", summed), 10, by=["day"], rank_col="rank")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "word", "n")


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "score_feed_stream",
    "echo_scored_stream",
    "stream_batch_latency",
    "dedupe_feed_stream",
    "feed_sentiment_per_window",
    "daily_top_feed_words_stream",
)
