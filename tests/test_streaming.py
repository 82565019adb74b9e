"""Feed streams: final results against SQL, restarts, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodscope.plans import feed_jobs
from moodscope.streaming import awaited, feed_stream, sessions, stores, stream_sql, versions

from conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

CASES = [
    ("dedupe_feed_stream", feed_stream.dedupe_feed_stream, stream_sql.DEDUPE_FEED_STREAM_SQL),
    ("feed_sentiment_per_window", feed_stream.feed_sentiment_per_window, stream_sql.FEED_SENTIMENT_PER_WINDOW_SQL),
    ("daily_top_feed_words_stream", feed_stream.daily_top_feed_words_stream,
     stream_sql.DAILY_TOP_FEED_WORDS_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result_matches_sql(spark, name, job, sql):
    root = data_root("odd")
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))


def _stage_feed(spark, root, folder, parts):
    """Write the feed as ``parts`` files ordered by arrival, one per chunk."""
    feed = spark.read.parquet(os.path.join(root, "tweet_feed.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy("received_at", "msg_id"))
    staged = feed.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tweet_feed.parquet/chunk={i:03d}")


def test_scoring_stream_matches_batch_and_restarts(spark, tmp_path):
    src = data_root("sf0.001")
    staged = str(tmp_path / "tables")
    _stage_feed(spark, src, staged, 3)
    for name in ("term_weights", "stop_words"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{staged}/{name}.parquet")
    base = str(tmp_path / "run")
    first = feed_stream.score_feed_stream(spark, staged, base=base, max_files=1)
    scored_at = first.groupBy("scored_at").count().collect()
    assert len(scored_at) == 3  # one stamp per micro-batch
    batch = feed_jobs.score_feed_rows(spark, src).where(F.col("model") == "svc").select("msg_id", "text", "prediction")
    assert spark_rows(first.select("msg_id", "text", "prediction")) == spark_rows(batch)
    again = feed_stream.score_feed_stream(spark, staged, base=base, max_files=1)
    assert again.count() == first.count()  # restart with nothing new adds nothing
    logged = spark.read.text(f"{base}/log").count()
    assert logged == first.count()


def test_text_column_is_checked_before_start(spark):
    df = spark.createDataFrame([(1, "x")], "msg_id long, value string")
    with pytest.raises(ValueError):
        feed_stream.check_text_column(df)


def test_restart_after_new_file_adds_only_its_rows(spark, tmp_path):
    src = data_root("sf0.001")
    staged = str(tmp_path / "tables")
    _stage_feed(spark, src, staged, 3)
    for name in ("term_weights", "stop_words"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{staged}/{name}.parquet")
    base = str(tmp_path / "run")
    first = feed_stream.score_feed_stream(spark, staged, base=base).count()
    extra = spark.read.parquet(os.path.join(src, "tweet_feed.parquet")).limit(25)
    extra.coalesce(1).write.parquet(f"{staged}/tweet_feed.parquet/chunk=999")
    second = feed_stream.score_feed_stream(spark, staged, base=base)
    assert second.count() == first + 25
    assert second.select("scored_at").distinct().count() == 2


def test_echo_prints_and_counts_every_row(spark, capfd):
    root = data_root("sf0.001")
    volumes = feed_stream.echo_scored_stream(spark, root, rows=3)
    total = sum(r["n_rows"] for r in volumes.collect())
    assert total == spark.read.parquet(os.path.join(root, "tweet_feed.parquet")).count()


def test_stream_scoring_on_odd_rows_equals_batch(spark):
    root = data_root("odd")
    streamed = feed_stream.score_feed_stream(spark, root).select("msg_id", "text", "prediction")
    batch = feed_jobs.score_feed_rows(spark, root).where(F.col("model") == "svc").select("msg_id", "text", "prediction")
    assert spark_rows(streamed) == spark_rows(batch)
    assert streamed.where(F.col("text").isNull()).count() == batch.where(F.col("text").isNull()).count() > 0


def test_stream_log_parses_back_to_the_streamed_rows(spark, tmp_path):
    from moodscope.sources.scored_log import parse_scored_lines, read_log_lines

    base = str(tmp_path / "run")
    streamed = feed_stream.score_feed_stream(spark, data_root("odd"), base=base)
    good, bad = parse_scored_lines(read_log_lines(spark, f"{base}/log"))
    assert bad.where(F.col("line") != "").count() == 0
    assert spark_rows(good.select("scored_at", "text", "prediction")) == spark_rows(
        streamed.select("scored_at", "text", "prediction")
    )


def test_append_window_counts_emit_final_counts_once(spark, tmp_path):
    from moodscope.streaming import stream_sql

    src = data_root("sf0.001")
    staged = str(tmp_path / "tables")
    _stage_feed(spark, src, staged, 3)
    for name in ("term_weights", "stop_words"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{staged}/{name}.parquet")
    base = str(tmp_path / "run")
    model = feed_stream.load_model(feed_stream.save_fixed_model(spark, staged, "svc", f"{base}/model"))
    feed = feed_stream.stream_table(spark, staged, "tweet_feed", max_files=1)
    q = feed_stream.start_window_counts(feed, model, f"{base}/out", f"{base}/ckpt", delay="1 hour", available_now=True)
    q.awaitTermination()
    emitted = spark_rows(spark.read.parquet(f"{base}/out"))
    exact = {r[0]: r for r in duckdb_rows(stream_sql.FEED_SENTIMENT_PER_WINDOW_SQL, src)}
    assert emitted, "closed windows are emitted"
    assert len({r[0] for r in emitted}) == len(emitted)
    assert all(exact[r[0]] == r for r in emitted)


def test_rows_that_arrive_late_still_count(spark, tmp_path):
    """The newer half of the feed comes first, the older half after a restart."""
    from moodscope.streaming import feed_stream

    root = data_root("sf0.001")
    feed = spark.read.parquet(f"{root}/tweet_feed.parquet")
    middle = feed.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    table = tmp_path / "tables" / "tweet_feed.parquet"
    for half in (feed.received_at >= middle, feed.received_at < middle):
        feed.where(half).coalesce(1).write.mode("append").parquet(str(table))
        got = feed_stream.dedupe_feed_stream(spark, str(tmp_path / "tables"), base=str(tmp_path / "run"))
    assert got.count() == feed.select("msg_id").distinct().count()


def test_every_micro_batch_reports_its_latency(spark, tmp_path):
    src = data_root("sf0.001")
    staged = str(tmp_path / "tables")
    _stage_feed(spark, src, staged, 3)
    for name in ("term_weights", "stop_words"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{staged}/{name}.parquet")
    got = feed_stream.stream_batch_latency(spark, staged, max_files=1).collect()
    feed = spark.read.parquet(os.path.join(src, "tweet_feed.parquet")).agg(F.count("*"), F.max("received_at")).first()
    assert len(got) == 3
    assert (sum(r["n_rows"] for r in got), max(r["newest_received_at"] for r in got)) == tuple(feed)
    assert all(r["duration_ms"] >= 0 for r in got)


def test_author_sessions_match_a_batch_calculation(spark, tmp_path):
    """Files come newest first, with a restart between them; some posts thus join sessions that were apart."""
    src = data_root("odd")
    staged = tmp_path / "tables"
    for name in ("term_weights", "stop_words"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{staged}/{name}.parquet")
    feed = spark.read.parquet(os.path.join(src, "tweet_feed.parquet")).withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("received_at"), "msg_id")))
    for part in (1, 2, 3):
        feed.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{staged}/tweet_feed.parquet")
        got = sessions.author_sessions_stream(spark, str(staged), base=str(tmp_path / "run"))
    again = sessions.author_sessions_stream(spark, str(staged), base=str(tmp_path / "run"))
    want = duckdb_rows(stream_sql.AUTHOR_SESSIONS_STREAM_SQL, src)
    assert_same_rows(spark_rows(got), want)
    assert_same_rows(spark_rows(again), want)


def test_parts_are_folded_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    path, summed = str(tmp_path / "counts"), lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n"))
    part = lambda i: spark.createDataFrame([(i % 2, 1), (7, i)], "k int, n long")
    for i in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        stores.add_part(part(i), i, path, summed, fold_every=3)
    assert sorted(os.listdir(f"{path}/folds")) == ["000000000002", "000000000005"]
    got = stores.read_merged(spark, path, "k int, n long", summed)
    assert sorted(map(tuple, got.collect())) == [(0, 4), (1, 3), (7, 21)]


def test_a_batch_reads_only_the_days_of_its_rows(spark, tmp_path):
    store = str(tmp_path / "seen")
    batch = lambda *rows: spark.createDataFrame(rows, "msg_id long, day_of string").select("msg_id", F.to_timestamp("day_of").alias("received_at"))
    first, second = batch((1, "2026-03-01 10:00:00"), (1, "2026-03-01 10:00:00"), (2, "2026-03-02 10:00:00")), batch((2, "2026-03-02 10:00:00"), (3, "2026-03-02 11:00:00"))
    ids = lambda df: sorted(r.msg_id for r in df.collect())
    assert ids(stores.admit_new(first, 0, store, ["msg_id"])) == [1, 2]
    for part in (tmp_path / "seen" / "day=2026-03-01").rglob("*.parquet"):
        part.write_bytes(b"not a table")  # reading this day would fail
    assert ids(stores.admit_new(second, 1, store, ["msg_id"])) == [3]
    assert ids(stores.admit_new(second, 1, store, ["msg_id"])) == [3]  # repeated after a stop


def test_new_weights_apply_from_the_next_batch_on(spark, tmp_path):
    weights = lambda w: spark.createDataFrame([("good", w), (None, 0.0)], "term string, weight double")
    table, base, arrived = (str(tmp_path / name) for name in ("weights", "run", "arrived"))
    posts = spark.createDataFrame([(1, "good"), (2, None)], "msg_id long, text string").coalesce(1)
    score = lambda: versions.start_versioned_scoring(
        spark, spark.readStream.schema(posts.schema).parquet(arrived), table, [], base, available_now=True).awaitTermination()
    for version, weight in ((1, 1.0), (2, -1.0)):
        assert versions.publish_weights(weights(weight), table) == version
        posts.write.mode("append").parquet(arrived)
        score()
    got = sorted((r.version, r.msg_id, r.prediction) for r in spark.read.parquet(f"{base}/result").collect())
    assert got == [(1, 1, 1.0), (1, 2, 0.0), (2, 1, 0.0), (2, 2, 0.0)]
    # A batch that did not finish is scored again with the version it had first.
    versions.publish_weights(weights(1.0), table)
    assert [versions.version_of_batch(spark, table, f"{base}/versions", i) for i in range(3)] == [1, 2, 3]


@pytest.mark.parametrize("late_days", [None, 3])
def test_awaited_reviews_match_sql_across_restarts(spark, tmp_path, late_days):
    """Answers arrive before or after their lines; with a stated lateness, both come in order of time."""
    src, staged = data_root("odd"), tmp_path / "tables"
    log, reviews = (spark.read.parquet(os.path.join(src, f"{name}.parquet")) for name in ("scored_lines", "reviews"))
    log = log.withColumn("_at", F.coalesce(F.try_to_timestamp(F.substring_index("line", ",", 1)), F.lit("2026-03-01").cast("timestamp")))
    tables = {"scored_lines": (log, "_at"), "reviews": (reviews, "answered_at")}
    for part in range(3):
        for name, (table, time) in tables.items():
            by = F.hash("part_file", "line_no") if late_days is None else time
            table.withColumn("_part", F.ntile(3).over(Window.orderBy(by))).where(F.col("_part") == part + 1).drop("_part", "_at").coalesce(1).write.mode(
                "append").parquet(f"{staged}/{name}.parquet")
    got = awaited.await_reviews_stream(spark, str(staged), base=str(tmp_path / "run"), max_files=1, late_days=late_days)
    want = duckdb_rows(stream_sql.AWAIT_REVIEWS_STREAM_SQL, src)
    assert_same_rows(spark_rows(got), want)
    again = awaited.await_reviews_stream(spark, str(staged), base=str(tmp_path / "run"), max_files=1, late_days=late_days)
    assert_same_rows(spark_rows(again), want)


def test_lines_leave_day_by_day_and_late_ones_with_the_next_closing(spark, tmp_path):
    base, day = str(tmp_path / "run"), lambda n: f"2026-03-{n:02} 12:00:00"
    line, answer = (lambda n, no: ("p", no, day(n), None, None)), (lambda n, no, ours: ("p", no, None, ours, day(n)))

    def arrive(batch: int, *rows: tuple) -> None:
        df = spark.createDataFrame(rows, "part_file string, line_no long, s string, ours int, a string").selectExpr(
            "part_file", "line_no", "'x' AS sink", "timestamp(s) AS scored_at", "1.0D AS prediction", "ours", "timestamp(a) AS answered_at",
            "IF(s IS NULL, 'answer', 'line') AS kind", "date(coalesce(s, a)) AS day", f"{batch}L AS batch")
        df.write.partitionBy("kind", "day", "batch").mode("append").parquet(f"{base}/arrived")

    left = lambda: sorted((r.line_no, r.ours) for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/out").collect())
    arrive(0, line(1, 1), line(5, 2), answer(3, 1, 0), answer(4, 1, 1), answer(20, 2, 1))
    awaited.close_days(spark, base, 0, dt.date(2026, 3, 2))
    assert left() == [(1, 0)]
    arrive(1, line(1, 3), answer(2, 3, 1))
    for _ in range(2):  # a repeated micro-batch closes the same days again
        awaited.close_days(spark, base, 1, dt.date(2026, 3, 3))
        assert left() == [(1, 0), (3, 1)]
    awaited.close_days(spark, base, 1, dt.date.max)
    assert left() == [(1, 0), (2, None), (3, 1)]
