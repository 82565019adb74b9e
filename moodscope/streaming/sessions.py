"""Sessions of posts per author, from a stream whose posts may come late and in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions.timeutil import utc_hour
from moodscope.models.pipelines import load_model
from moodscope.sources.tables import scratch_path, stream_table
from moodscope.streaming.feed_stream import save_fixed_model
from moodscope.streaming.stores import add_part, admit_new, read_merged, run_stream

GAP = "20 minutes"
SESSION_SCHEMA = "author string, started_at timestamp, ended_at timestamp, n_posts long, n_positive long"


def _join_neighbours(sessions: DataFrame, by: list, gap: str) -> DataFrame:
    in_time = Window.partitionBy("author", *by).orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = (last_end.isNull() | (F.col("started_at") > last_end + F.expr(f"INTERVAL {gap}"))).cast("int")
    numbered = sessions.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_time))
    return numbered.groupBy("author", *by, "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_posts").alias("n_posts"), F.sum("n_positive").alias("n_positive")).drop("_session")


def merge_sessions(sessions: DataFrame, gap: str = GAP) -> DataFrame:
    """Join an author's sessions (or single posts) that lie at most ``gap`` apart.

    Each hour is joined first, so that only few rows are left where the whole life of a busy author
    meets in one task.
    """
    hourly = _join_neighbours(sessions.withColumn("_hour", utc_hour("started_at")), ["_hour"], gap).drop("_hour")
    return _join_neighbours(hourly, [], gap)


def author_sessions_stream(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each author's streamed posts in sessions, with their length and how many posts the svc model finds positive.

    A post counts at the time it was posted, however late it arrives: it can lengthen a session or
    join two. Each micro-batch adds the sessions among its own new posts.
    """
    base = base or scratch_path(spark, "author_sessions")
    model = load_model(save_fixed_model(spark, root, "svc", f"{base}/model"))
    feed = stream_table(spark, root, "tweet_feed", max_files=max_files).where("author IS NOT NULL")
    posts = model.transform(feed).select(
        "msg_id", "received_at", "author", F.coalesce("posted_at", "received_at").alias("at"), "prediction")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = admit_new(batch, batch_id, f"{base}/posts", ["msg_id"])
        single = new.select("author", F.col("at").alias("started_at"), F.col("at").alias("ended_at"), F.lit(1).cast("long").alias("n_posts"),
                            (F.col("prediction") == 1.0).cast("long").alias("n_positive"))
        add_part(merge_sessions(single), batch_id, f"{base}/sessions", merge_sessions)

    run_stream(posts, write, f"{base}/checkpoint")
    return read_merged(spark, f"{base}/sessions", SESSION_SCHEMA, merge_sessions)


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = ("author_sessions_stream",)
