"""moodscope: text sentiment classification and scored-log analytics on Spark.

The package trains TF-IDF linear classifiers and a word-embedding network,
scores tables and live feeds with saved or fixed linear models, and analyses
the scored CSV log (top words, batch volumes, agreement with human reviewers).
Everything is expressed with DataFrames, ``pyspark.ml`` and Structured
Streaming, so the same code runs on a laptop and on a large cluster.

Layout:

- ``functions``: Column expressions (tokenizers, CSV-line parsing, UTC time).
- ``sources``: table loading, CSV/text readers and writers, scratch folders.
- ``operators``: DataFrame -> DataFrame building blocks (validation, split,
  word counts, top-k, metrics, review joins, fixed-model scoring, sketches).
- ``models``: ``pyspark.ml`` pipelines for the trained classifiers.
- ``plans``: the named jobs, each a function ``(spark, root) -> DataFrame``.
- ``streaming``: Structured Streaming jobs over the feed.
"""

__version__ = "0.1.0"
