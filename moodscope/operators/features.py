"""TF-IDF features in long form: vocabulary, document frequency, weights.

Long form (one row per document and term) keeps the work proportional to
the tokens present instead of materialising 72,000-slot vectors, and it is
what the SQL checks compare. The same vocabulary and IDF feed the
``pyspark.ml`` pipeline of the trained models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col, let

VOCAB_SIZE = 72_000
MIN_DOC_FREQ = 5


def term_counts(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Total occurrences of each term over all rows: ``term, n``."""
    return (
        df.select(F.explode(as_col(tokens)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_totals(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Occurrences and rows of each term, from one reading of the rows: ``term, n, df``."""
    return df.select(F.inline(term_frequencies(tokens))).groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df"))


def count_threshold(counts: DataFrame, size: int) -> int:
    """The largest count ``t`` with at least ``size`` terms at or above it (else 0).

    Works on the histogram of counts (one row per distinct count value, far
    fewer than terms), so only that small table is ranked on one task.
    """
    hist = counts.groupBy("n").agg(F.count(F.lit(1)).alias("terms"))
    w = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("terms").over(w))
    row = cum.where(F.col("cum") >= size).agg(F.max("n").alias("t")).first()
    return int(row["t"]) if row and row["t"] is not None else 0


def top_terms(counts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent terms, ties to the smaller term: ``idx, term, n``.

    Terms below the count threshold cannot make the cut, so they are
    filtered out first; the final ordered top-k then merges about ``size``
    candidate rows instead of ``size`` rows from every partition. The result
    is bounded by ``size`` rows, so numbering it with a window is cheap.
    """
    threshold = count_threshold(counts, size)
    candidates = counts.where(F.col("n") >= threshold)
    top = candidates.orderBy(F.col("n").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term", "n")


def document_frequency(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Rows containing each term at least once: ``term, df``."""
    return (
        df.select(F.explode(F.array_distinct(as_col(tokens))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def idf_table(vocabulary: DataFrame, doc_freq: DataFrame, n_docs: Column | int, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``term, df, idf`` for every vocabulary term.

    idf = ln((N + 1) / (df + 1)) when df >= ``min_doc_freq``, else 0.
    """
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    joined = vocabulary.select("term").join(doc_freq, "term", "left")
    dfc = F.coalesce(F.col("df"), F.lit(0)).cast("long")
    idf = F.when(dfc >= min_doc_freq, F.log((n + 1.0) / (dfc + 1.0))).otherwise(F.lit(0.0))
    return joined.select("term", dfc.alias("df"), idf.cast("double").alias("idf"))


def term_frequencies(tokens: Column | str) -> Column:
    """Array of ``struct(term, tf)``: each distinct token with its count in the row.

    Computed inside the row (no shuffle to regroup exploded tokens) in
    O(n log n): the tokens are sorted, the start of each run of equal
    tokens is found in one pass, and a run's length is the distance to the
    next start. Long documents stay cheap.
    """

    def runs(sorted_toks: Column) -> Column:
        n = F.size(sorted_toks)
        starts = F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i == 1) | (F.element_at(sorted_toks, i) != F.try_element_at(sorted_toks, i - 1)),
        )
        return let(
            starts,
            lambda st: F.transform(
                st,
                lambda s, k: F.struct(
                    F.element_at(sorted_toks, s).alias("term"),
                    (F.coalesce(F.try_element_at(st, k + 2), n + 1) - s).cast("long").alias("tf"),
                ),
            ),
        )

    toks = as_col(tokens)
    return F.when(F.size(toks) > 0, let(F.array_sort(toks), runs)).otherwise(
        F.array().cast("array<struct<term:string,tf:bigint>>")
    )


def tfidf_long(df: DataFrame, tokens: str, idf: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (input row, vocabulary term in it): ``keep..., term, tf, tfidf``.

    Terms outside the vocabulary drop out in the (broadcast) join with the
    IDF table; repeated input rows give repeated output rows.
    """
    per_row = df.select(*keep, F.inline(term_frequencies(tokens)))
    joined = per_row.join(F.broadcast(idf.select("term", "idf")), "term")
    return joined.select(*keep, "term", "tf", (F.col("tf") * F.col("idf")).cast("double").alias("tfidf"))
