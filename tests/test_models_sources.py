"""Models, sketches and file round trips on rows built here."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from moodscope.models.pipelines import fit_tfidf_classifier, load_model, save_model, tokenizer_stage
from moodscope.functions.text import EMPHASIS_TOKEN
from moodscope.operators.features import document_frequency, idf_table, term_counts, top_terms
from moodscope.operators.sketches import approx_distinct, heavy_hitters
from moodscope.plans import feed_jobs
from moodscope.sources import scored_log
from moodscope.sources.annotated import read_annotated, write_annotated
from moodscope.sources.labelled import labelled_sentences, read_labelled_tsv
from moodscope.sources.scored_log import LOG_FILE_SCHEMA, read_log_csv, read_log_lines, write_log_csv
from moodscope.sources.vocab import default_stop_words
from moodscope.sources.word_count_files import read_word_count_lines, write_word_count_lines

from conftest import data_root


def test_idf_fixture(spark):
    texts = ["Great phone, great battery!", "great food", "The plot is great", "GREAT value", "not great",
             "bad battery", "It isn't bad", "the of and"]
    stop = default_stop_words()
    from moodscope.functions.text import drop_words, emphasis_tokens

    df = spark.createDataFrame([(t,) for t in texts], "text string").select(
        drop_words(emphasis_tokens("text"), stop).alias("f")
    )
    vocab = top_terms(term_counts(df, "f"))
    assert vocab.count() == 9
    idf = {r["term"]: r["idf"] for r in idf_table(vocab, document_frequency(df, "f"), 8).collect()}
    assert math.isclose(idf["great"], math.log(9 / 6))
    assert all(v == 0.0 for k, v in idf.items() if k != "great")


def test_trained_model_scores_unlabelled_text_after_reload(spark, tmp_path):
    pos = [f"great fun day {i}" for i in range(30)] + [f"love it {i}" for i in range(30)]
    neg = [f"awful bad day {i}" for i in range(30)] + [f"hate it {i}" for i in range(30)]
    train = spark.createDataFrame([(t, 1) for t in pos] + [(t, 0) for t in neg], "text string, label int")
    model = fit_tfidf_classifier(train, default_stop_words(), classifier="logistic", reg_param=0.01)
    path = str(tmp_path / "model")
    save_model(model, path)
    save_model(model, path)  # replaces an earlier model
    unlabelled = spark.createDataFrame([("great fun",), ("hate awful",), (None,), ("",)], "text string")
    before = [tuple(r) for r in model.transform(unlabelled).select("prediction", "predicted_label").collect()]
    after = [tuple(r) for r in load_model(path).transform(unlabelled).select("prediction", "predicted_label").collect()]
    assert before == after
    assert after[0] == (1.0, "1") and after[1] == (0.0, "0")
    assert after[2] == after[3]  # null text scores as the empty string
    svm = fit_tfidf_classifier(train, default_stop_words(), classifier="svm")
    assert svm.transform(unlabelled).count() == 4


def test_heavy_hitters_and_distinct_against_exact(spark):
    root = data_root("sf0.01")
    exact = {r["word"]: r["n"] for r in feed_jobs.feed_word_counts(spark, root).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in feed_jobs.approx_top_words(spark, root).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
    words = spark.createDataFrame([("d1", f"w{i}") for i in range(5000)] + [("d2", None)], "day string, word string")
    est = {r["day"]: r["n_distinct_est"] for r in approx_distinct(words, "word", ["day"]).collect()}
    assert abs(est["d1"] - 5000) <= 250 and est["d2"] == 0


def test_log_csv_round_trip(spark, tmp_path):
    # Texts made up for the test: quotes, commas, backslashes, outer spaces, empty and null.
    texts = ['plain', 'a, b', 'say "hi"', 'back\\slash', '  padded  ', '', None, 'end\\']
    df = spark.createDataFrame(
        [(i, t, float(i % 2)) for i, t in enumerate(texts)], "i int, text string, prediction double"
    ).select(F.to_timestamp(F.lit("2026-03-05 11:20:00.161")).alias("scored_at"), "text", "prediction", "i")
    path = str(tmp_path / "log" / "output_svc")
    write_log_csv(df.select("scored_at", "text", "prediction"), path, mode="append", n_files=1)
    back = read_log_csv(spark, str(tmp_path / "log"), LOG_FILE_SCHEMA)
    assert sorted((r["text"] is None, r["text"] or "") for r in back.collect()) == sorted(
        (t is None, t or "") for t in texts
    )
    lines = read_log_lines(spark, str(tmp_path / "log"))
    from moodscope.sources.scored_log import parse_scored_lines

    good, bad = parse_scored_lines(lines)
    assert bad.count() == 0
    assert sorted((r["text"] is None, r["text"] or "") for r in good.collect()) == sorted(
        (t is None, t or "") for t in texts
    )
    assert {r["sink"] for r in lines.collect()} == {"output_svc"}


@pytest.mark.parametrize("split_bytes", [150, 128 << 20])
def test_log_texts_with_line_breaks_come_back_unchanged(spark, tmp_path, split_bytes):
    # Texts made up for the test: line breaks of every kind, control characters, and what looks like log lines.
    texts = [None, "", "a\nb", "a\rb", "a\r\nb", "\n", "\r", "\r\n", "\u0001", "\u0001x", " x ", "x,y", 'q"q', '"', "\\", 'a\\\nb"c\n"', "a\\",
             "2026-01-01T00:00:00.000Z,x,1.0\n2026-01-01T00:00:00.000Z,y,0.0", "line\n" * 200, '""', '",\n,"', "a\n\n\nb", "é😀\u2028\u0085\n"]
    stamped = spark.createDataFrame([(t,) for t in texts], "text string").select(
        F.to_timestamp(F.lit("2026-03-05 11:20:00.161")).alias("scored_at"), "text", F.lit(1.0).alias("prediction"))
    write_log_csv(stamped, str(tmp_path / "log" / "one model"), n_files=2)
    with_splits = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in with_splits}
    try:
        for name, value in with_splits.items():
            spark.conf.set(name, value)
        back = read_log_csv(spark, str(tmp_path / "log"), file="file").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    key = lambda t: (t is None, t or "")
    assert sorted((r.text for r in back), key=key) == sorted(texts, key=key)
    assert all(r.file.startswith("one model/part-") and r.prediction == 1.0 and r.scored_at is not None for r in back)


def test_log_texts_are_read_back_without_sorting_them(spark, tmp_path, monkeypatch):
    # Runs of a few lines, so that records begin, go on and end in different ones. Texts made up for the test.
    monkeypatch.setattr(scored_log, "RUN_BYTES", 60)
    texts = ["short", 'a "quoted"\nline\\\n' * 30, "plain", "\n\n", "x" * 100, "one\ntwo", "", '",0.0\n"'] * 3
    stamped = spark.createDataFrame([(t,) for t in texts], "text string").select(
        F.to_timestamp(F.lit("2026-03-05 11:20:00.161")).alias("scored_at"), "text", F.lit(1.0).alias("prediction"))
    write_log_csv(stamped, str(tmp_path), n_files=1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the log were large
    try:
        back = read_log_csv(spark, str(tmp_path))
        assert "SortMergeJoin" not in back._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in back.collect()) == sorted(texts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_log_texts_are_read_and_cut_once(spark, tmp_path, monkeypatch):
    # Runs and splits of a few lines; one record spans many of them. Texts made up for the test, with bytes that are no UTF-8 in the file.
    monkeypatch.setattr(scored_log, "RUN_BYTES", 40)
    stamp = b"2026-03-05T11:20:00.161Z"
    texts = [b"a\nb\xc3\n", b"one\nline\n" * 60, b"\n", b"x"]
    (tmp_path / "part-0.csv").write_bytes(b"".join(stamp + b',"' + text + b'",1.0\n' for text in texts) + stamp + b",,0.0\n\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 130)
    try:
        back = read_log_csv(spark, str(tmp_path))
        plan = back._jdf.queryExecution().executedPlan().toString()
        rows = back.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(re.findall(r"FileScan parquet \[[^]]*\b_text#", plan)) == 1
    want = [*(text.decode(errors="replace") for text in texts), None, None]
    assert sorted(r.text or "" for r in rows) == sorted(text or "" for text in want)
    assert sorted(str(r.prediction) for r in rows) == ["0.0", *["1.0"] * 4, "None"]


def test_documents_come_back_from_their_logs(spark):
    root = data_root("odd")
    texts = spark.read.parquet(f"{root}/documents.parquet").groupBy("text").count().collect()
    logged = feed_jobs.document_log_roundtrip(spark, root)
    for model in ("logreg", "svc"):
        assert {(r.text, r["count"]) for r in logged.where(F.col("model") == model).groupBy("text").count().collect()} == {tuple(r) for r in texts}
    assert logged.select("scored_at").distinct().count() == 1


def test_tsv_keeps_label_after_unclosed_quote(spark, tmp_path):
    p = tmp_path / "shop.txt"
    # Sentences made up for the test.
    p.write_text('"Opens a quote and never closes it\t1\nfine sentence  \t0\nbad label\t 1\n\t1\n')
    good, bad = labelled_sentences(read_labelled_tsv(spark, str(p)))
    rows = sorted((r["text"], r["label"]) for r in good.collect())
    assert rows == [('"Opens a quote and never closes it', 1), ("fine sentence  ", 0)]
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_label", "null_text"]


def test_annotated_rejects_shifted_columns(spark, tmp_path):
    good_rows = spark.createDataFrame(
        [("a/p.csv", 1, "x, \"y\"", 1.0, 1), ("a/p.csv", 2, "", 0.0, None)],
        "part_file string, line_no long, text string, prediction double, ours int",
    ).select("part_file", "line_no", F.to_timestamp(F.lit("2026-03-05 11:20:00.161")).alias("scored_at"),
             "text", "prediction", "ours")
    path = str(tmp_path / "ann")
    write_annotated(good_rows, path)
    good, bad = read_annotated(spark, path)
    assert sorted((r["line_no"], r["text"], r["ours"]) for r in good.collect()) == [(1, 'x, "y"', 1), (2, "", None)]
    assert bad.count() == 0
    shifted = tmp_path / "shifted"
    shifted.mkdir()
    (shifted / "part-0.csv").write_text(
        "part_file,line_no,scored_at,text,prediction,ours\n"
        "a/p.csv,3,2026-03-05T11:20:00.161000Z,1.0,,1\n"
    )
    good, bad = read_annotated(spark, str(shifted))
    assert good.count() == 0 and bad.count() == 1


def test_word_count_lines_round_trip(spark, tmp_path):
    top = spark.createDataFrame(
        [("s1", "dog", 5), ("s1", "", 9), ("s1", "a,b", 2), ("s2", "cat)", 1)], "sink string, word string, n long"
    )
    base = str(tmp_path / "top")
    write_word_count_lines(top, base)
    with open(os.path.join(base, "stray.txt"), "w") as f:
        f.write("not a count line\n")
    good, bad = read_word_count_lines(spark, base)
    assert sorted(tuple(r) for r in good.collect()) == sorted(tuple(r) for r in top.collect())
    first_lines = open(next(p for p in __import__("glob").glob(f"{base}/sink=s1/*.txt"))).read().splitlines()
    assert first_lines == ["(9,)", "(5,dog)", "(2,a,b)"]
