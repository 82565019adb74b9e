"""``pyspark.ml`` pipelines for the trained sentiment classifiers.

The saved models use only stock stages (``SQLTransformer`` for the
tokenizer), so they load without this package. Two choices make them
safe to reuse on unlabelled text:

- Labels are the integers 0/1 cast to double *before* the pipeline, so no
  label indexer is saved inside the model (a saved indexer would demand a
  label column when scoring), and prediction 1.0 always means label ``1``.
- The vocabulary is chosen by count with ties broken by term, so it does
  not depend on how the training data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import (
    IDF, CountVectorizerModel, IndexToString, SQLTransformer, StopWordsRemover, Word2Vec,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.text import EMPHASIS_TOKEN, WORD_TOKEN
from moodscope.models.network import fit_network
from moodscope.operators.features import MIN_DOC_FREQ, VOCAB_SIZE, term_counts, top_terms
from moodscope.operators.linear import weight_sum_sql
from moodscope.sources.vocab import collect_bounded

# The class names in label order: prediction 0.0 is "0", 1.0 is "1".
CLASS_LABELS = ["0", "1"]
WORD_VECTOR_TASKS = 8  # at least
ROWS_PER_VECTOR_TASK = 200_000


def tokenizer_stage(pattern: str, input_col: str = "text", output_col: str = "words") -> SQLTransformer:
    """Lower-case and extract runs of ``pattern``; null text scores as empty."""
    return SQLTransformer(
        statement=(
            f"SELECT *, regexp_extract_all(lower(coalesce({input_col}, '')), '{pattern}', 0) "
            f"AS {output_col} FROM __THIS__"
        )
    )


def fit_vocabulary(train_tokens: DataFrame, col: str, size: int = VOCAB_SIZE) -> list[str]:
    """The ``size`` commonest terms of ``col`` in order (ties by term)."""
    top = top_terms(term_counts(train_tokens, col), size).orderBy("idx")
    return [r["term"] for r in collect_bounded(top.select("term"), size)]


def _classifier(kind: str, max_iter: int, reg_param: float):
    shared = dict(maxIter=max_iter, regParam=reg_param, featuresCol="features", labelCol="label")
    if kind == "svm":
        return LinearSVC(**shared)
    if kind == "logistic":
        return LogisticRegression(threshold=0.5, **shared)
    raise ValueError(f"unknown classifier {kind!r}")


def fit_tfidf_classifiers(
    train: DataFrame,
    stop_words: Sequence[str],
    classifiers: Sequence[tuple[str, float]],
    max_iter: int = 100,
    vocab_size: int = VOCAB_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> list[PipelineModel]:
    """Fit tokenizer, stop words, counts and IDF once, then each linear classifier on them.

    ``train`` has ``text`` and an integer ``label`` (0/1). ``classifiers`` lists
    kinds with their L2 penalty; a kind is ``logistic`` (probability threshold
    0.5) or ``svm`` (hinge loss, margin threshold 0). Returns one fitted pipeline
    for each, which ends with ``predicted_label`` decoded back to the label string.
    """
    estimators = [_classifier(kind, max_iter, reg_param) for kind, reg_param in classifiers]
    tok = tokenizer_stage(EMPHASIS_TOKEN)
    remover = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(stop_words), caseSensitive=True)
    tokens = remover.transform(tok.transform(train.select("text", F.col("label").cast("double").alias("label"))))
    tokens = tokens.persist()
    try:
        vocab = fit_vocabulary(tokens, "filtered", vocab_size)
        cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="filtered", outputCol="tf")
        counted = cv.transform(tokens)
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq).fit(counted)
        features = idf.transform(counted).select("features", "label").persist()
        try:
            fitted = [estimator.fit(features) for estimator in estimators]
        finally:
            features.unpersist()
    finally:
        tokens.unpersist()
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=CLASS_LABELS)
    return [PipelineModel(stages=[tok, remover, cv, idf, clf, decode]) for clf in fitted]


def fit_tfidf_classifier(
    train: DataFrame, stop_words: Sequence[str], classifier: str = "logistic", reg_param: float = 0.0, **options
) -> PipelineModel:
    """One model of ``fit_tfidf_classifiers``, which takes the same ``options``."""
    return fit_tfidf_classifiers(train, stop_words, [(classifier, reg_param)], **options)[0]


def linear_terms(model: PipelineModel) -> list[tuple[str | None, float]]:
    """``(term, weight)`` of every vocabulary term of a TF-IDF classifier, and its bias under ``None``.

    A weight is what one occurrence of the term adds to the margin for label
    ``1``, its inverse document frequency included. The vocabulary bounds the list.
    """
    _, _, counts, idf, classifier, _ = model.stages
    weights = classifier.coefficients.toArray() * idf.idf.toArray()
    return [(None, float(classifier.intercept)), *zip(counts.vocabulary, weights.tolist())]


def save_model(model: PipelineModel, path: str) -> None:
    """Save every fitted stage, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline once, before scoring."""
    return PipelineModel.load(path)


def positive_score(col: str) -> Column:
    """Element 1 of a probability or raw-prediction vector (class ``1``)."""
    return vector_to_array(F.col(col)).getItem(1)


def fit_word_vectors(tokens: DataFrame, col: str = "tokens", size: int = 100, min_count: int = 0,
                     window: int = 5, step: float = 0.025, max_iter: int = 1, seed: int = 42,
                     num_partitions: int | None = None):
    """Skip-gram word vectors for every token (``min_count=0`` keeps all).

    Training is spread over ``num_partitions`` tasks, each of which learns from its own part of the
    rows. Small parts give weaker vectors in one pass, so by default the number of tasks follows the
    rows and not the cluster. The vocabulary itself lives on the driver, as ``pyspark.ml`` keeps it.
    """
    num_partitions = num_partitions or max(WORD_VECTOR_TASKS, math.ceil(tokens.count() / ROWS_PER_VECTOR_TASK))
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, stepSize=step, maxIter=max_iter,
                   seed=seed, numPartitions=num_partitions, inputCol=col, outputCol="features")
    return w2v.fit(tokens)


def fit_embedding_network(train: DataFrame, hidden: Sequence[int] = (75, 10), max_iter: int = 100,
                          seed: int = 1234, w2v_seed: int = 42, num_partitions: int | None = None) -> PipelineModel:
    """Word tokens -> averaged word vectors -> multilayer perceptron.

    ``train`` has ``text`` and integer ``label``. Layers are 100 (vector
    size), ``hidden``, then 2 outputs; hidden layers are sigmoid and the
    output softmax.
    """
    tok = tokenizer_stage(WORD_TOKEN, output_col="tokens")
    tokens = tok.transform(train.select("text", F.col("label").cast("double").alias("label")))
    w2v = fit_word_vectors(tokens, seed=w2v_seed, num_partitions=num_partitions)
    net = fit_network(w2v.transform(tokens), [100, *hidden, 2], max_iter, seed)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=CLASS_LABELS)
    return PipelineModel(stages=[tok, w2v, net, decode])


def fixed_weight_pipeline(bias: float, weights: dict[str, float], stop_words: Sequence[str]) -> PipelineModel:
    """A saveable pipeline that scores text with fixed term weights.

    Stages: the emphasis tokenizer, stop-word removal, then a
    ``SQLTransformer`` adding ``margin`` (bias + summed token weights) and
    ``prediction`` (1.0 when the margin is positive). Only stock stages, so
    it saves, loads and scores a stream like any trained model.
    """
    tok = tokenizer_stage(EMPHASIS_TOKEN)
    remover = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(stop_words), caseSensitive=True)
    margin = SQLTransformer(
        statement=f"SELECT *, CAST({float(bias)!r} AS DOUBLE) + {weight_sum_sql('filtered', weights)} AS margin FROM __THIS__"
    )
    predict = SQLTransformer(
        statement=(
            "SELECT *, CASE WHEN margin > 0 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END "
            "AS prediction FROM __THIS__"
        )
    )
    return PipelineModel(stages=[tok, remover, margin, predict])


def index_labels(df: DataFrame, col: str = "sentiment", output_col: str = "label", invalid: str = "skip"):
    """Fit a frequency-ordered label indexer (commonest label -> 0.0).

    Ties go to the alphabetically earlier label. ``invalid`` is ``skip``
    (drop null or unseen labels), ``error`` or ``keep``. Use it for
    reporting; the trainers type 0/1 labels directly so that no indexer is
    saved inside a scoring model.
    """
    from pyspark.ml.feature import StringIndexer

    return StringIndexer(inputCol=col, outputCol=output_col, handleInvalid=invalid,
                         stringOrderType="frequencyDesc").fit(df)
