"""Logistic fits reach the optimum that damped Newton steps find."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from labelflow.operators import logistic
from labelflow.operators.logistic import fit_logistic
from tests.brute import newton


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 40)) * (draw.random((300, 40)) < 0.3) * np.logspace(-1, 1, 40)
    y = (x @ draw.normal(size=40) + draw.normal(size=300) > 0).astype(int)
    rows = [(i, Vectors.dense(a) if i % 2 else Vectors.sparse(40, np.flatnonzero(a).tolist(), a[a != 0].tolist()),
             int(b)) for i, (a, b) in enumerate(zip(x, y))]
    path = str(tmp_path_factory.mktemp("rows") / "t")
    spark.createDataFrame(rows, ["id", "features", "y"]).write.parquet(path)
    return x, y, spark.read.parquet(path)


def test_all_models_reach_their_optimum(table):
    x, y, rows = table
    folds = {f"fold{f}": F.when(F.col("id") % 3 != f, F.col("y")) for f in range(3)}
    found = fit_logistic(rows, {"all": "y", **folds}, 40, c=2.0)
    for k, name in enumerate(found.names):
        used = np.ones(300, bool) if name == "all" else np.arange(300) % 3 != int(name[-1])
        loss, best = newton(x[used], y[used], 2.0)
        weights = np.append(found.weights[k], found.intercepts[k])
        assert loss(weights) - loss(best) < 1e-6
        assert np.abs(weights - best).max() < 1e-2
    scores = {r.id: r["all"] for r in found.scores(rows, ["id"]).collect()}
    odds = x @ found.weights[0] + found.intercepts[0]
    assert np.allclose([scores[i] for i in range(300)], 1 / (1 + np.exp(-odds)))


def test_factors_weight_features_before_rows_are_scaled(table):
    x, y, rows = table
    factors = np.linspace(0, 3, 40)
    seen = x * factors
    seen /= np.maximum(np.linalg.norm(seen, axis=1), 1e-300)[:, None]
    found = fit_logistic(rows, {"plain": "y", "seen": "y"}, 40, factors={"plain": None, "seen": factors})
    for k, inputs in enumerate((x, seen)):
        loss, best = newton(inputs, y)
        assert loss(np.append(found.weights[k], found.intercepts[k])) - loss(best) < 1e-6


def test_one_class_and_no_rows(table):
    _, _, rows = table
    found = fit_logistic(rows, {"ones": F.lit(1), "zeros": F.lit(0), "none": F.lit(None).cast("int")}, 40)
    assert {tuple(r) for r in found.scores(rows, []).collect()} == {(1.0, 0.0, 0.5)}
    empty = fit_logistic(rows.limit(0), {"y": "y"}, 40)
    assert empty.scores(rows, []).first()["y"] == 0.5


def test_rare_and_frequent_features_take_few_passes(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(5)
    x = (draw.random((4000, 60)) < np.logspace(-2.5, -0.1, 60)).astype(float)
    y = (x @ draw.normal(size=60) / 3 + draw.normal(size=4000) > 0).astype(int)
    rows = [(Vectors.sparse(60, np.flatnonzero(a).tolist(), a[a != 0].tolist()), int(b)) for a, b in zip(x, y)]
    spark.createDataFrame(rows, ["features", "y"]).write.parquet(str(tmp_path / "t"))
    passes, add = [], logistic.vector_sum
    monkeypatch.setattr(logistic, "vector_sum", lambda *given: passes.append(1) or add(*given))
    found = fit_logistic(spark.read.parquet(str(tmp_path / "t")), {"y": "y"}, 60)
    loss, best = newton(x, y)
    assert loss(np.append(found.weights[0], found.intercepts[0])) - loss(best) < 1e-6
    assert len(passes) < 40, len(passes)
