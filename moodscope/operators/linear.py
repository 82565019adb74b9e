"""Scoring text with fixed linear term-weight models.

A model is a set of ``(term, weight)`` rows plus one bias row (null term).
margin = bias + sum of the weights of the text's tokens (a token twice
counts twice; unknown tokens add 0); prediction = 1.0 when margin > 0.

The model is small and fixed in size (it does not grow with the text being
scored), so it travels to every task inside the expression. A map literal is
searched from end to end, so the terms are dealt into many small maps by a
hash, and each token looks into one. Scoring is a narrow, per-row projection
with no join and no shuffle, whatever the size of the model or of the table.
Batch jobs, saved pipelines and streams share the same expression.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col
from moodscope.sources.vocab import MAX_LOOKUP_ROWS

TERMS_PER_MAP = 4


def weight_sum_sql(tokens: str, weights: Mapping[str, float]) -> str:
    """SQL expression: the summed weights of the token array column ``tokens``."""
    if not weights:
        return "0D"
    maps: list[dict[str, float]] = [{} for _ in range(len(weights) // TERMS_PER_MAP + 1)]
    for term, weight in weights.items():
        maps[zlib.crc32(term.encode("utf-8")) % len(maps)][term] = float(weight)
    # JSON keeps the parser's work to one string; "$" would start a variable there.
    table = json.dumps(maps).replace("$", "\\u0024").replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"aggregate({tokens}, 0D, (total, t) -> total + coalesce(try_element_at(get("
        f"from_json('{table}', 'array<map<string,double>>'), int(crc32(t) % {len(maps)})), t), 0D))"
    )


@dataclass(frozen=True)
class LinearModel:
    """A fixed linear model: its name, bias and term weights."""

    name: str
    bias: float
    weights: dict[str, float]

    def margin(self, tokens: str) -> Column:
        """bias + sum of the weights of column ``tokens``, as a double Column."""
        return F.lit(float(self.bias)) + F.expr(weight_sum_sql(tokens, self.weights))


def prediction_from_margin(margin: Column | str) -> Column:
    """1.0 when the margin is positive, else 0.0."""
    return F.when(as_col(margin) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def load_linear_models(term_weights: DataFrame, names: Sequence[str] | None = None) -> list[LinearModel]:
    """Read ``model, term, weight`` rows into models (bias = the null-term row).

    Exact repeated rows are dropped first. Each model's number of rows is checked
    before they are collected, so any number of models may share a table.
    """
    tw = term_weights.select("model", "term", "weight").dropDuplicates()
    if names is not None:
        tw = tw.where(F.col("model").isin(list(names)))
    sizes = {r["model"]: r["count"] for r in tw.groupBy("model").count().collect()}
    too_large = sorted(str(name) for name, n in sizes.items() if n > MAX_LOOKUP_ROWS)
    if too_large:
        raise ValueError(f"models {too_large} have more than {MAX_LOOKUP_ROWS} weights; refusing to collect them")
    rows = tw.collect()
    models: dict[str, dict] = {}
    for r in rows:
        m = models.setdefault(r["model"], {"bias": 0.0, "weights": {}})
        if r["term"] is None:
            m["bias"] = float(r["weight"])
        else:
            m["weights"][r["term"]] = float(r["weight"])
    out = [LinearModel(name, m["bias"], m["weights"]) for name, m in sorted(models.items())]
    if names is not None:
        missing = set(names) - {m.name for m in out}
        if missing:
            raise ValueError(f"no term weights for model(s) {sorted(missing)}")
    return out


def score_all_models(df: DataFrame, tokens: str, models: Sequence[LinearModel], keep: Sequence[str]) -> DataFrame:
    """One row per (model, input row): ``model, keep..., margin, prediction``.

    Tokens are computed once per row; the per-model margins are built as an
    array and exploded, so the input is scanned once for all models.
    """
    per_model = F.array(
        *[F.struct(F.lit(m.name).alias("model"), m.margin(tokens).alias("margin")) for m in models]
    )
    scored = df.select(*keep, F.explode(per_model).alias("_m"))
    return scored.select(
        F.col("_m.model").alias("model"),
        *keep,
        F.col("_m.margin").alias("margin"),
        prediction_from_margin("_m.margin").alias("prediction"),
    )


def score_with_term_weights(
    df: DataFrame, tokens: str, term_weights: DataFrame, keep: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Score ``df`` with every model in ``term_weights``: model, keep..., margin, prediction."""
    return score_all_models(df, tokens, load_linear_models(term_weights, names), keep)
