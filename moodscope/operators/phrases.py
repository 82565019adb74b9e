"""Two-word phrases: pairs of neighbours that meet more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col
from moodscope.sources.tables import shared_dir


def word_pairs(text: Column | str) -> Column:
    """``first_word, second_word`` of each two successive words with only spaces between them."""
    stretches = F.split(F.lower(as_col(text)), "[^a-z0-9_ ]+")
    pairs = lambda words: F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                                     lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return F.flatten(F.transform(stretches, lambda s: pairs(F.regexp_extract_all(s, F.lit("[a-z0-9_]+"), F.lit(0)))))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """``first_word, second_word, n, expected, score`` of each distinct pair in ``pairs(first_word, second_word)``.

    ``score`` is the log-likelihood ratio of the two words' meetings against independence.
    """
    shared_dir(pairs.sparkSession)
    # Read four times below, so the pairs are counted once and kept.
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("b"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    n, a, b, all_pairs = F.col("n"), F.col("a").cast("double"), F.col("b").cast("double"), F.lit(float(total))

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (term(n, a * b / all_pairs) + term(a - n, a * (all_pairs - b) / all_pairs)
                 + term(b - n, (all_pairs - a) * b / all_pairs) + term(all_pairs - a - b + n, (all_pairs - a) * (all_pairs - b) / all_pairs))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "n", (a * b / all_pairs).alias("expected"), F.round(score, 3).alias("score"))
