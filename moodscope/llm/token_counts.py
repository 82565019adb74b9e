"""Exact token counts of whole documents for a sentencepiece model.

A sentencepiece BPE model without pieces that run from a word into the next
space tokenizes each pre-token (leading spaces and the characters up to the next
space or line break) independently of its neighbours. A document's count is
therefore the sum of its pre-tokens' lengths, and those repeat a lot. Lookups
have two tiers: a broadcast table holds the lengths of the corpus's frequent
pre-tokens, and each Python worker encodes the rest once and remembers them in a
bounded cache. No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table

PRE_TOKEN = r" *[^ \n]+| +|\n"
SPACE_MARK = "▁"  # the character that stands for a space inside pieces
CONTEXT_LIMIT = 4096
CACHE_SIZE = 800_000  # pre-tokens a worker remembers before it starts afresh
LONGEST_CACHED = 64


class PreTokenLengths(dict):
    """Number of tokens of each pre-token, encoded on first use."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = SentencePieceProcessor(model_proto=model)
        self.after_break = len(self.encoder.encode("\n"))

    def __missing__(self, token: str) -> int:
        # The encoder puts one space before every text, which stands in for the
        # pre-token's own first space; after a line break there is none to replace.
        if token[0] == " ":
            n = len(self.encoder.encode(token[1:])) if len(token) > 1 else 1
        else:
            n = len(self.encoder.encode("\n" + token)) - self.after_break
        if len(token) <= LONGEST_CACHED:
            if len(self) >= CACHE_SIZE + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[token] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, as the model's library counts them."""
        if not text:
            return 0
        tokens = re.findall(PRE_TOKEN, " " + text.replace(SPACE_MARK, " "))
        return sum(map(self.__getitem__, tokens))


_lengths_of_job: dict[str, PreTokenLengths] = {}


def check_model(model: bytes) -> None:
    """Refuse a model whose pieces or normalizer reach across pre-tokens."""
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    across = [p for p in pieces if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|[ \n]", p)]
    probe = " Aﬁ  é\t① "
    if across or encoder.normalize(probe) != SPACE_MARK + probe.replace(" ", SPACE_MARK):
        raise ValueError(f"the model does not tokenize pre-tokens independently: {across[:5]}")


def frequent_pre_tokens(documents: DataFrame, size: int, sample_rows: int) -> list[str]:
    """About the ``size`` commonest pre-tokens of a sample of ``sample_rows`` documents.

    The sample only decides what is looked up fast, never a count. Each task
    sends one sketch of its sampled rows.
    """
    share = min(1.0, sample_rows / max(1, documents.count()))
    tokens = documents.sample(share, seed=7).select(
        F.explode(F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(f"({PRE_TOKEN})"), 0)).alias("token")
    ).where(F.length("token") <= LONGEST_CACHED)
    top = tokens.agg(F.expr(f"approx_top_k(token, {size}, {4 * size})").alias("top")).first()
    return [r["item"] for r in (top["top"] or ())]


def count_tokens(documents: DataFrame, model_path: str, context_limit: int = CONTEXT_LIMIT,
                 frequent_size: int = 20_000, sample_rows: int = 2_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``documents``.

    ``model_path`` is a sentencepiece model file readable by the driver, which
    sends it to the workers. Nothing is truncated and no begin, end or other
    special token is added; special strings inside a text are ordinary text.
    Null text counts as empty: no bytes, no tokens. Repeated rows stay, and a
    null ``doc_id`` is kept. ``over_limit`` tells texts of more than
    ``context_limit`` tokens.
    """
    import_path_for_workers(documents.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()
    check_model(model)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoder = PreTokenLengths(model, {})
    frequent = {t: encoder[t] for t in frequent_pre_tokens(rows, frequent_size, sample_rows)}
    shared = documents.sparkSession.sparkContext.broadcast((model, frequent))
    job = uuid.uuid4().hex

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if job not in _lengths_of_job:
            _lengths_of_job.clear()
            _lengths_of_job[job] = PreTokenLengths(*shared.value)
        lengths = _lengths_of_job[job]
        for texts in batches:
            yield texts.map(lengths.count).astype("int64")

    return rows.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > context_limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(load_table(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
