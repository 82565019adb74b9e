"""Training a multilayer perceptron on rows that stay in the tasks.

Every iteration sums the loss and its gradient over the rows' blocks as matrix products;
only the weights and their gradient travel. The result is the model of ``pyspark.ml``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.workers import import_path_for_workers

TOLERANCE = 1e-6  # of the first loss, as in pyspark.ml
BLOCK = 2_048  # rows multiplied at once, few enough for a core's cache


def unpack(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix (inputs by outputs) and bias of each layer, as views in the order of ``pyspark.ml``."""
    out, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        bias = at + n_in * n_out
        out.append((weights[at:bias].reshape(n_in, n_out), weights[bias:bias + n_out]))
        at = bias + n_out
    return out


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Cross-entropy of the classes ``y``, summed over the rows of ``x``, and its gradient."""
    steps, inputs = unpack(weights, layers), [x]
    for matrix, bias in steps[:-1]:
        inputs.append(0.5 + 0.5 * np.tanh(0.5 * (inputs[-1] @ matrix + bias)))
    matrix, bias = steps[-1]
    output = inputs[-1] @ matrix + bias
    output -= output.max(axis=1, keepdims=True)
    total = np.log(np.exp(output).sum(axis=1, keepdims=True))
    rows = np.arange(len(y))
    loss = float((total[:, 0] - output[rows, y]).sum(dtype=np.float64))
    error = np.exp(output - total)
    error[rows, y] -= 1
    gradient = np.empty_like(weights)
    slopes = unpack(gradient, layers)
    for k in reversed(range(len(steps))):
        slopes[k][0][:] = inputs[k].T @ error
        slopes[k][1][:] = error.sum(axis=0)
        if k:
            error = (error @ steps[k][0].T) * inputs[k] * (1 - inputs[k])
    return loss, gradient


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, memory: int = 10) -> np.ndarray:
    """L-BFGS with a line search for the weak Wolfe conditions."""
    value, slope = evaluate(x)
    first, values, moves = value, deque([value], maxlen=memory), deque(maxlen=memory)
    for _ in range(max_iter):
        direction, parts = -slope, []
        for s, y in reversed(moves):
            parts.append((s @ direction) / (s @ y))
            direction = direction - parts[-1] * y
        if moves:
            s, y = moves[-1]
            direction = direction * ((s @ y) / (y @ y))
        for s, y in moves:
            direction = direction + (parts.pop() - (y @ direction) / (s @ y)) * s
        fall = slope @ direction
        low, high, step = 0.0, np.inf, 1.0 if moves else 1 / max(1.0, float(np.linalg.norm(slope)))
        for _ in range(20):
            new_value, new_slope = evaluate(x + step * direction)
            if not new_value <= value + 1e-4 * step * fall:
                high = step
            elif new_slope @ direction < 0.9 * fall:
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * step
        else:
            return x  # no better point within the precision of the sums
        move, change = step * direction, new_slope - slope
        x, value, slope = x + move, new_value, new_slope
        if move @ change > 0:
            moves.append((move, change))
        values.append(value)
        if max(values) - value <= TOLERANCE * first:
            break
    return x


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, label = batch.column(0).flatten().to_numpy(), batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([features.tobytes()], pa.binary()), pa.array([label.tobytes()], pa.binary())], ["x", "y"])


def fit_network(rows: DataFrame, layers: Sequence[int], max_iter: int = 100, seed: int = 1234) -> MultilayerPerceptronClassificationModel:
    """Fit ``features`` to ``label`` (0, 1, ...): sigmoid hidden layers, softmax output, starting weights from ``seed``."""
    spark = rows.sparkSession
    import_path_for_workers(spark)
    settings = dict(layers=list(layers), seed=seed, featuresCol="features", labelCol="label")
    form = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), float(k)) for k in range(layers[-1])], ["features", "label"])
    start = MultilayerPerceptronClassifier(maxIter=0, **settings).fit(form).weights.toArray()
    packed = rows.select(vector_to_array("features", "float32"), F.col("label").cast("int")).mapInArrow(_blocks, "x binary, y binary")
    blocks = packed.rdd.map(lambda r: (np.frombuffer(r.x, np.float32).reshape(-1, layers[0]), np.frombuffer(r.y, np.int32)))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = blocks.map(lambda block: len(block[1])).sum()

        def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
            single = weights.astype(np.float32)

            def summed(part):
                loss, gradient = 0.0, np.zeros(len(single))
                for x, y in part:
                    for at in range(0, len(y), BLOCK):
                        more, slope = loss_and_gradient(single, layers, x[at:at + BLOCK], y[at:at + BLOCK])
                        loss += more
                        gradient += slope
                yield loss, gradient

            sums = blocks.mapPartitions(summed).collect()
            return sum(loss for loss, _ in sums) / n, sum(gradient for _, gradient in sums) / n

        weights = minimise(evaluate, start, max_iter)
    finally:
        blocks.unpersist()
    # Without iterations the stock classifier keeps the weights it is given.
    model = MultilayerPerceptronClassifier(maxIter=0, initialWeights=Vectors.dense(weights), **settings).fit(form)
    model.clear(model.initialWeights)
    model.set(model.maxIter, max_iter)
    return model
