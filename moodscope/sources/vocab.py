"""Small lookup tables a job needs on every task: stop words and models.

These tables are bounded by design (a stop list, a linear model's terms),
not by the data being processed. They are still size-checked before they
are pulled to the driver, so a mistaken input fails fast instead of
flooding the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows pulled to the driver as a literal lookup table.
MAX_LOOKUP_ROWS = 200_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Collect ``df`` only if it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows; refusing to collect it")
    return rows


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop words of a one-column ``word`` table, in table order."""
    return [r[0] for r in collect_bounded(stop_words.select("word").where(F.col("word").isNotNull()))]


def default_stop_words() -> list[str]:
    """Spark's built-in English stop list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))
