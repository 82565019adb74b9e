"""Smaller building blocks: splits, label indexing, previews, text streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodscope.models.pipelines import index_labels
from moodscope.operators.metrics import accuracy, class_labels
from moodscope.operators.split import train_test_split
from moodscope.operators.words import preview, top_k
from moodscope.plans import corpus_jobs
from moodscope.streaming.feed_stream import read_text_stream

from conftest import data_root


def test_train_test_split_with_and_without_key(spark):
    df = spark.createDataFrame([(i, f"t{i % 40}") for i in range(500)], "id int, text string")
    for key in (None, "text"):
        train, test = train_test_split(df, 0.8, seed=3, key=key)
        ids_train = {r[0] for r in train.collect()}
        ids_test = {r[0] for r in test.collect()}
        assert not ids_train & ids_test and len(ids_train | ids_test) == 500


def test_index_labels_agrees_with_label_index(spark):
    root = data_root("odd")
    labels = spark.read.parquet(f"{root}/tweet_labels.parquet").where(F.col("sentiment").isNotNull())
    model = index_labels(labels, "sentiment")
    want = [r["sentiment"] for r in corpus_jobs.label_index(spark, root).orderBy("idx").collect()]
    assert list(model.labels) == want


def test_accuracy_class_labels_preview_and_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (1, 1.0), (0, 0.0)], "label int, prediction double")
    assert accuracy(df).first()["accuracy"] == 0.75
    assert sorted(r[0] for r in class_labels(df).collect()) == [0, 1]
    assert [r["label"] for r in preview(df, 2, ["prediction", "label"]).collect()] == [0, 0]
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 3), ("d", 9)], "word string, n long")
    assert [r["word"] for r in top_k(counts, 3).collect()] == ["d", "a", "b"]
    grouped = counts.withColumn("g", F.lit(1))
    assert sorted(r["word"] for r in top_k(grouped, 2, by=["g"]).collect()) == ["a", "d"]


def test_text_stream_reads_new_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("first line\nsecond line\n")
    stream = read_text_stream(spark, "text", str(src))
    q = stream.writeStream.format("memory").queryName("text_stream_test").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r[0] for r in spark.sql("SELECT text FROM text_stream_test").collect()) == ["first line", "second line"]


def test_large_models_score_alike_in_batch_and_saved_pipelines(spark):
    from moodscope.models.pipelines import fixed_weight_pipeline
    from moodscope.operators.linear import LinearModel, score_all_models

    weights = {f"w{i}": (i % 17 - 8) / 8 for i in range(72_000)} | {"it's": 0.5, "$" + "{x}": 0.25, "back\\slash\n": 2.0, "é": 4.0}
    texts = [(i, " ".join(f"w{(i * 7919 + j * 31) % 80_000}" for j in range(20))) for i in range(200)]
    df = spark.createDataFrame(texts, "id int, text string").withColumn("toks", F.split("text", " "))
    want = {i: 0.5 + sum(weights.get(w, 0.0) for w in t.split()) for i, t in texts}
    batch = score_all_models(df, "toks", [LinearModel("m", 0.5, weights)], ["id"])
    assert {r["id"]: r["margin"] for r in batch.collect()} == want
    saved = fixed_weight_pipeline(0.5, weights, []).transform(df.drop("toks"))
    assert {r["id"]: r["margin"] for r in saved.collect()} == want
    odd = spark.createDataFrame([(1, list(weights)[-4:])], "id int, toks array<string>")
    assert score_all_models(odd, "toks", [LinearModel("m", 0.0, weights)], ["id"]).first()["margin"] == 6.75


def test_agreement_divides_by_reviewed_rows(spark):
    from moodscope.operators.reviews import agreement

    rows = [("s", 1.0, 1), ("s", 0.0, 0), ("s", 1.0, 0), ("s", 0.0, None)]
    df = spark.createDataFrame(rows, "sink string, prediction double, ours int")
    r = agreement(df).first()
    assert (r["n"], r["n_reviewed"], r["n_agree"]) == (4, 3, 2)
    assert abs(r["rate"] - 2 / 3) < 1e-12
    none = spark.createDataFrame([("t", 1.0, None)], "sink string, prediction double, ours int")
    assert agreement(none).first()["rate"] is None


def test_job_registry_is_complete():
    from moodscope.jobs import all_jobs

    jobs = all_jobs()
    assert len(jobs) == 86 and all(callable(f) for f in jobs.values())


def test_time_buckets_ignore_the_session_time_zone(spark):
    from moodscope.plans import feed_jobs, log_jobs

    root = data_root("odd")
    jobs = [log_jobs.hourly_positive_share, log_jobs.batch_stamp_lag, feed_jobs.approx_distinct_terms]
    utc = [sorted(tuple(r) for r in job(spark, root).collect()) for job in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            other = [sorted(tuple(r) for r in job(spark, root).collect()) for job in jobs]
            assert other == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stop_word_table_is_the_builtin_english_list(spark):
    from moodscope.sources.tables import load_table
    from moodscope.sources.vocab import default_stop_words, stop_word_list

    assert stop_word_list(load_table(spark, data_root("sf0.001"), "stop_words")) == default_stop_words()


def test_compaction_adds_each_line_once_across_waves_and_stops(spark, tmp_path):
    from moodscope.operators.compaction import compact_new_parts, read_compacted

    # Log lines made up for the test; one file has a malformed line.
    a = [("s", "s/a.csv", 1, "2026-03-05T14:20:00.161Z,one,1.0"), ("s", "s/a.csv", 2, "")]
    b = [("s", "s/b.csv", 1, "2026-03-05T14:40:00.161Z,\"two, quoted\",0.0"),
         ("s", "s/b.csv", 2, "2026-03-05T14:40:00.161Z,cut")]
    schema = "sink string, part_file string, line_no long, line string"
    table = str(tmp_path / "table")
    assert compact_new_parts(spark, spark.createDataFrame(a, schema), table) == 1
    # A run that stopped half way leaves a folder without a commit marker.
    spark.createDataFrame([("s", "s/z.csv", 1, None, "junk", 1.0, False)],
                          "sink string, part_file string, line_no long, scored_at timestamp, text string, "
                          "prediction double, _manifest boolean").write.parquet(f"{table}/batches/batch-stopped")
    import os
    os.remove(f"{table}/batches/batch-stopped/_SUCCESS")
    assert compact_new_parts(spark, spark.createDataFrame(a + b, schema), table) == 1
    assert compact_new_parts(spark, spark.createDataFrame(a + b, schema), table) == 0
    rows = sorted((r["part_file"], r["line_no"], r["text"]) for r in read_compacted(spark, table).collect())
    assert rows == [("s/a.csv", 1, "one"), ("s/b.csv", 1, "two, quoted")]


def test_term_frequencies_match_a_brute_force_count(spark):
    from collections import Counter

    from moodscope.operators.features import term_frequencies

    rows = [(["b", "a", "b", "c", "b"],), ([],), (["x"],), (["a", "a"],), (None,), (["", "", "z"],)]
    df = spark.createDataFrame(rows, "t array<string>")
    got = [r[0] for r in df.select(term_frequencies("t")).collect()]
    for (toks,), tf in zip(rows, got):
        want = Counter(toks or [])
        assert {(x["term"], x["tf"]) for x in (tf or [])} == set(want.items())
    long_doc = spark.createDataFrame([([f"w{i % 997}" for i in range(20000)],)], "t array<string>")
    tf = long_doc.select(term_frequencies("t")).first()[0]
    assert len(tf) == 997 and sum(x["tf"] for x in tf) == 20000


def test_log_lines_are_numbered_exactly_across_file_splits(spark, tmp_path):
    from moodscope.sources.scored_log import read_log_lines

    root = tmp_path / "log" / "a b+c" / "log"  # the root's own name occurs above it
    (root / "output_a").mkdir(parents=True)
    # Lines made up for the test, including empty ones.
    lines = [f"2026-03-05T14:20:00.161Z,line {i} {'x' * (i % 37)},1.0" if i % 11 else "" for i in range(1, 400)]
    (root / "output_a" / "part-00000.csv").write_text("\n".join(lines) + "\n")
    (root / "output_a" / "part-00001.csv").write_text("only,0.0\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_log_lines(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_id = {(r["part_file"], r["line_no"]): r["line"] for r in got}
    assert len(by_id) == len(got) == len(lines) + 1
    assert all(by_id[("output_a/part-00000.csv", i + 1)] == line for i, line in enumerate(lines))
    assert by_id[("output_a/part-00001.csv", 1)] == "only,0.0"
    assert {r["sink"] for r in got} == {"output_a"}


def test_global_row_number_matches_a_sort(spark):
    from moodscope.operators.ranking import global_row_number

    rows = [(i % 17, f"k{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "n int, k string")
    got = global_row_number(df, [F.col("n").desc(), F.col("k").asc()], "pos", n_ranges=6).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["n"], r["k"]) for r in sorted(got, key=lambda r: r["pos"])] == want
    assert sorted(r["pos"] for r in got) == list(range(1, 701))


def test_export_csv_writes_one_file(spark, tmp_path):
    import glob

    from moodscope.sources.scored_log import export_csv

    df = spark.range(0, 500, numPartitions=7).select(
        F.col("id").cast("double").alias("label"), (F.col("id") % 2).cast("double").alias("prediction")
    )
    out = str(tmp_path / "pairs")
    export_csv(df, out, n_files=1)
    files = glob.glob(f"{out}/part-*.csv")
    assert len(files) == 1
    back = spark.read.schema("label double, prediction double").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_run_micro_batches_processes_available_files(spark, tmp_path):
    from moodscope.streaming.feed_stream import read_text_stream, run_micro_batches

    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("one\ntwo\nthree\n")
    writer = (
        read_text_stream(spark, "text", str(src)).writeStream.format("parquet")
        .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt"))
    )
    run_micro_batches(writer, available_now=True)
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["one", "three", "two"]
