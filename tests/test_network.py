"""The perceptron trainer: its gradient, its minimum, and the stock model it returns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from moodscope.models.network import fit_network, loss_and_gradient, minimise
from moodscope.operators.split import deal_evenly

LAYERS = [3, 4, 2]


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    weights, x, y = rng.normal(size=26), rng.normal(size=(7, 3)), np.array([0, 1, 1, 0, 1, 0, 0])
    _, gradient = loss_and_gradient(weights, LAYERS, x, y)
    for k, step in enumerate(1e-6 * np.eye(26)):
        up, down = (loss_and_gradient(weights + sign * step, LAYERS, x, y)[0] for sign in (1, -1))
        assert gradient[k] == pytest.approx((up - down) / 2e-6, abs=1e-5)


def test_minimise_finds_the_lowest_point():
    scale, target = np.array([1.0, 10.0, 100.0]), np.array([3.0, -2.0, 1.0])
    found = minimise(lambda x: (1 + float(scale @ (x - target) ** 2), 2 * scale * (x - target)), np.zeros(3), 100)
    assert found == pytest.approx(target, abs=1e-2)


def test_stock_model_holds_the_trained_weights(spark):
    # Class 1 lies where the first two features have different signs, which no linear model can tell.
    corners = [([a, b, 0.5], float(a != b)) for a in (-1.0, 1.0) for b in (-1.0, 1.0)] * 10
    rows = spark.createDataFrame([(Vectors.dense(x), y) for x, y in corners], ["features", "label"]).repartition(3)
    model = fit_network(rows, [3, 8, 2], seed=5)
    assert model.transform(rows).where("prediction <> label").count() == 0
    assert model.getMaxIter() == 100 and not model.isDefined(model.initialWeights)


def test_rows_of_one_large_part_are_dealt_over_all_cores(spark):
    dealt = deal_evenly(spark.range(8_000).coalesce(1))
    sizes = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sizes == [8_000 // len(sizes)] * (2 * spark.sparkContext.defaultParallelism)
