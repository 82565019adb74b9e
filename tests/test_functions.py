"""Column functions and operators on small rows built here, odd ones included."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodscope.functions.csvline import parse_log_line
from moodscope.functions.text import (
    compat_log_tokens, drop_stop_pieces, drop_words, emphasis_tokens, strip_stop_words, word_tokens,
)
from moodscope.operators.metrics import confusion_counts, exact_auc, with_rates
from moodscope.operators.split import keyed_split
from moodscope.operators.words import pct_half_up
from moodscope.sources.vocab import default_stop_words

_STOP: list[str] = []


def stop_list() -> list[str]:
    """Spark's English stop list (needs a running session, so loaded lazily)."""
    if not _STOP:
        _STOP.extend(default_stop_words())
    return _STOP


def test_tokenizers(spark):
    df = spark.createDataFrame(
        [("It isn't GREAT! Great, great?",), ("@ann_b not bad &amp; 100% café",), ("the of and",), ("",), (None,)],
        "text string",
    )
    rows = df.select(
        emphasis_tokens("text").alias("e"), drop_words(emphasis_tokens("text"), stop_list()).alias("f"),
        word_tokens("text").alias("w"),
    ).collect()
    assert rows[0]["e"] == ["it", "isn", "t", "great!", "great", "great?"]
    assert rows[0]["f"] == ["isn", "great!", "great", "great?"]
    assert rows[0]["w"] == ["it", "isn", "t", "great", "great", "great"]
    assert rows[1]["e"] == ["ann_b", "not", "bad", "amp", "100", "caf"]
    assert rows[1]["f"] == ["ann_b", "bad", "amp", "100", "caf"]
    assert rows[2]["f"] == []
    assert rows[3]["e"] == []
    assert rows[4]["e"] is None


def test_compat_tokens_fixed_cases(spark):
    lines = [
        ("T,I'm in the  park 2019,1.0", ["Im", "", "park", "29"]),
        ("T,The dog likes me,0.0", ["The", "dog", "likes", "me"]),
        ("T,good dog !,1.0", ["good", "dog"]),
        ("T,!,0.0", [""]),
        ("T,! !,0.0", []),
        ("plain words", ["plain", "words"]),
        ("", [""]),
    ]
    df = spark.createDataFrame([(l,) for l, _ in lines], "line string")
    got = [r[0] for r in df.select(compat_log_tokens("line", stop_list())).collect()]
    assert got == [want for _, want in lines]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["the", "a", "i", "me", "dog", "Im", "", "x_2", "an", "and", "THE"]), max_size=12))
def test_piece_removal_equals_regex(spark_session_for_hypothesis, words):
    text = " ".join(words)
    df = spark_session_for_hypothesis.createDataFrame([(text,)], "t string")
    a, b = df.select(drop_stop_pieces("t", stop_list()), strip_stop_words("t", stop_list())).first()
    assert a == b, text


def test_parse_log_line(spark):
    # Lines made up for the test, covering each field form and broken shapes.
    cases = [
        ('2026-03-05T14:20:00.161+03:00,hello there,1.0', ("2026-03-05T11:20:00.161", "hello there", 1.0)),
        ('2026-03-05T14:20:00.161Z,"a, b \\"q\\" \\\\ end",0.0', ("2026-03-05T14:20:00.161", 'a, b "q" \\ end', 0.0)),
        ('2026-03-05T14:20:00.161Z,"",0.0', ("2026-03-05T14:20:00.161", "", 0.0)),
        ('2026-03-05T14:20:00.161Z,,0.0', ("2026-03-05T14:20:00.161", None, 0.0)),
        ('2026-03-05T14:20:00.161Z,"  padded ",1.0', ("2026-03-05T14:20:00.161", "  padded ", 1.0)),
        ("", None),
        ('2026-03-05T14:20:00.161Z,"cut short', None),
        ("2026-03-05T14:20:00.161Z,1.0,,1", None),
        ("2026-03-05T14:20:00.161Z,a,b,1.0", None),
        ("2026-03-05T14:20:00.161,text,1.0", None),
        ("2026-13-05T14:20:00.161Z,text,1.0", None),
        ("2026-03-05T14:20:00.161Z,text,1", None),
        ('2026-03-05T14:20:00.161Z,"a"b",1.0', None),
    ]
    df = spark.createDataFrame([(l,) for l, _ in cases], "line string")
    got = df.select(parse_log_line("line").alias("p")).collect()
    for (line, want), row in zip(cases, got):
        p = row["p"]
        if want is None:
            assert p is None, line
        else:
            assert p is not None, line
            assert p["scored_at"].isoformat(timespec="milliseconds") == want[0], line
            assert (p["text"], p["prediction"]) == want[1:], line


def test_metrics_fixtures(spark):
    for (tn, fp, fn, tp), acc, f0, f1 in [((20, 6, 16, 17), 0.627119, 0.645161, 0.607143),
                                          ((30, 10, 41, 34), 0.556522, 0.540541, 0.571429)]:
        rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
        df = spark.createDataFrame(rows, "label int, prediction int")
        r = with_rates(confusion_counts(df)).first()
        assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (tn, fp, fn, tp)
        assert math.isclose(r["accuracy"], acc, abs_tol=1e-6)
        assert math.isclose(r["f1_0"], f0, abs_tol=1e-6)
        assert math.isclose(r["f1_1"], f1, abs_tol=1e-6)
    never = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    r = with_rates(confusion_counts(never)).first()
    assert r["f1_1"] == 0.0 and r["tp"] == 0


def test_auc_with_tie_and_against_brute_force(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 1), (0.1, 0)], "score double, label int")
    r = exact_auc(df, n_ranges=3).first()
    assert (r["n_pos"], r["n_neg"]) == (3, 2) and math.isclose(r["auc"], 0.75)
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), rnd.randint(0, 1)) for _ in range(400)]
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    brute = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    got = exact_auc(spark.createDataFrame(rows, "score double, label int"), n_ranges=7).first()["auc"]
    assert math.isclose(got, brute, abs_tol=1e-12)
    one_class = spark.createDataFrame([(0.5, 1)], "score double, label int")
    assert exact_auc(one_class).first()["auc"] is None


def test_keyed_split_is_a_function_of_the_text(spark):
    df = spark.createDataFrame([(f"text {i % 50}",) for i in range(400)], "text string")
    a = {tuple(r) for r in keyed_split(df.repartition(7), "text").distinct().collect()}
    b = {tuple(r) for r in keyed_split(df.repartition(2), "text").distinct().collect()}
    assert a == b and len(a) == 50
    share = keyed_split(df, "text").where(F.col("split") == "train").count() / 400
    assert 0.6 < share < 0.95


def test_pct_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (5, 40)], "n long, t long")
    got = [r[0] for r in df.select(pct_half_up("n", "t")).collect()]
    assert got == [12.5, 33.3, 66.7, 12.5]
