"""Preparing text corpora for training language models.

Each module is one operator over a table of documents (``doc_id, text, ...``)
with a thin job ``(spark, root) -> DataFrame`` at its end. Operators read only
the columns they name, so extra columns in the input never clash with theirs.
"""
