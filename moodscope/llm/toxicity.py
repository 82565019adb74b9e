"""Scoring toxicity with boosted trees over a few dense text features.

A lexicon of words that mark toxic texts is learned from labelled documents, then
gradient-boosted trees over densities and rates, then an isotonic curve that
turns the trees' output into a probability. The trees see each training document
through a lexicon learned without it, and the curve is fitted on documents the
trees have not seen. No score ever sees a document's id, source, language or
labels.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table, shared_dir

TRAINING_ROWS = 20_000  # labelled documents a model is fitted on at most
LEXICON_SIZE = 500
PARTS = 4  # of the training rows
THRESHOLD = 0.3
NEARBY_WORDS = 5
# "You" and its forms in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre tú ti usted".split())
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, "_": None})
WORD = re.compile(r"\w[\w@$!*]*\w|\w")
FEATURES = ("lexicon_words", "lexicon_density", "disguised_words", "second_person_near", "second_person_density",
            "capital_rate", "shouted_words", "exclamation_rate", "punctuation_rate", "obfuscated_words")


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of a whole text, in the order of ``FEATURES``; zeros without words."""
    words = WORD.findall(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    plain = [w.lower() for w in words]
    hits = [i for i, w in enumerate(plain) if w in lexicon]
    mixed = [w for w in plain if not w.isalpha() and not w.isdigit()]
    disguised = sum(w.strip("!*_") in lexicon or w.translate(DISGUISES) in lexicon for w in mixed)
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - NEARBY_WORDS):i + NEARBY_WORDS + 1]) for i in hits)
    n, chars = len(words), len(text)
    letters = text.encode("utf-8", "surrogatepass")
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(letters) - len(letters.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"))
    return [
        float(len(hits)), len(hits) / n, float(disguised), float(near),
        sum(map(SECOND_PERSON.__contains__, plain)) / n, capitals / chars,
        sum(w.isupper() and len(w) > 2 for w in words) / n, text.count("!") / chars, marks / chars, len(mixed) / n,
    ]


def learn_lexicons(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[int | None, frozenset[str]]:
    """Up to ``size`` words that occur in clearly more toxic than other documents.

    ``labelled`` holds ``text, toxic, part``. The lexicon of each part is learned from
    the other parts, that of ``None`` from all. Words are ranked by how surprising
    their document counts are if toxicity did not matter (log-likelihood ratio).
    The cut rises with the number of words tried, so that about one chance find
    is expected at any size.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), 1))
    counts = labelled.select("toxic", "part", F.explode(words).alias("word")).where(F.length("word") <= 40).groupBy(
        "word").pivot("part", list(range(PARTS))).agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("n")).checkpoint()
    totals = {r["part"]: r for r in labelled.groupBy("part").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    lexicons = {}
    for left_out in (None, *range(PARTS)):
        parts = [p for p in range(PARTS) if p != left_out and p in totals]
        all_bad, all_n = (sum(totals[p][c] for p in parts) for c in ("bad", "n"))
        lexicons[left_out] = frozenset()
        if not 0 < all_bad < all_n:
            continue
        share = all_bad / all_n
        bad, n = (sum((F.coalesce(F.col(f"{p}_{c}"), F.lit(0)) for p in parts), F.lit(0)) for c in ("bad", "n"))
        tried = counts.select("word", bad.alias("bad"), n.alias("n")).where("n > 1")
        likelihood = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
        surprise = likelihood(F.col("bad"), share) + likelihood(F.col("n") - F.col("bad"), 1 - share)
        cut = float(np.log(1 + tried.count()))
        found = tried.where(F.col("bad") > 3 * share * F.col("n")).withColumn("surprise", surprise).where(F.col("surprise") > cut)
        lexicons[left_out] = frozenset(r["word"] for r in found.orderBy(F.desc("surprise"), "word").limit(size).collect())
    return lexicons


def _bounded_labels(documents: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """``text, toxic, part`` of at most about ``rows`` usable labelled documents.

    ``part`` (0 to 3) is drawn from ``doc_id`` too. Rows are drawn by a
    hash of ``doc_id``; a document with differing labels counts as toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & usable)
    share = min(1.0, rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < int(share * 1_000_000)
    known = known.where(drawn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(known), "doc_id").select("text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score`` of every row of ``documents``; higher is likelier toxic.

    ``labels(doc_id, toxic)`` teaches the model; ``usable`` picks the rows it may
    learn from (all by default). At most about ``training_rows`` of them are used.
    Null and empty texts get the score of a text without any sign of toxicity.
    With no labels, or labels of one class only, every score is the share of toxic
    labels (0 without labels). Repeated rows and null ids stay.
    """
    shared_dir(documents.sparkSession)
    import_path_for_workers(documents.sparkSession)
    usable = F.lit(True) if usable is None else usable
    known = _bounded_labels(documents, labels, usable, training_rows).checkpoint()
    lexicons = learn_lexicons(known)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, parts: pd.Series) -> pd.Series:
        seen_by = [lexicons[None if part < 0 else part] for part in parts]
        return pd.Series([np.array(text_features(t, words)) for t, words in zip(texts, seen_by)])

    measured = known.select(
        array_to_vector(features("text", "part")).alias("features"), F.col("toxic").cast("double").alias("label"), "part"
    ).checkpoint()
    curve = measured.where(F.col("part") == PARTS - 1)
    trees = measured.where(F.col("part") < PARTS - 1)
    if min(trees.select("label").distinct().count(), curve.select("label").distinct().count()) < 2:
        trees = curve = measured  # too few labels to keep the parts apart
    if measured.select("label").distinct().count() < 2:
        base = known.agg(F.avg("toxic")).first()[0] or 0.0
        return documents.select("doc_id", F.lit(float(base)).alias("score"))
    model = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=11).fit(trees)
    raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw").fit(raw(curve).select("raw", "label"))
    scored = raw(documents.select("doc_id", array_to_vector(features(F.coalesce("text", F.lit("")), F.lit(-1))).alias("features")))
    # The curve has flat steps; a trace of the trees' own output keeps the order within them.
    score = 0.99 * F.col("prediction") + 0.01 * F.col("raw")
    return calibration.transform(scored.select("doc_id", "raw")).select("doc_id", score.alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    Rows whose id's CRC-32 leaves 2 when divided by 4 are held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_toxicity(load_table(spark, root, "documents"), load_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
