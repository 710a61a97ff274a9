"""Logistic regressions, many at once, each an exact L2-regularised optimum.

All models share every pass over the data: a task reads its rows once and returns
the loss and gradient of each model on them, and the driver moves each model's weights
by L-BFGS.  A model ends when its gradient shows that the optimum is near enough, and
the passes end with the last model.  A first pass finds how strongly the loss bends along
each weight: frequent terms bend it far more than rare ones, and steps that allow for this
reach the optimum in a fraction of the passes.

Models may read the same stored features through different ``factors``, one weight
per feature, after which each row is scaled to length 1.  Training sets that weight terms
by their own document frequencies then need no feature tables of their own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.sums import vector_sum
from labelflow.session import materialize

#: Stored feature values, and rows, that a task expands at once.
_CHUNK_VALUES, _CHUNK_ROWS = 1 << 16, 1 << 8
#: The same for products that skip the zeros, and how many places a matrix may have per
#: value that isn't zero for products with all its places to be the faster ones.
_SPARSE_VALUES, _SPARSE_ROWS, _DENSE_PLACES = 1 << 15, 1 << 11, 12
#: Past steps from which L-BFGS estimates the curvature: the least and the most, and the
#: values that those of all models may take up before there are fewer.
_MEMORY, _LONG_MEMORY, _MEMORY_VALUES = 8, 40, 1 << 24


def sparse_columns(features: str) -> list[Column]:
    """Places and values of a vector column, dense vectors included."""
    vector = F.unwrap_udt(features)
    places = F.when(vector["type"] == 0, vector["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    return [places.alias("places"), vector["values"].alias("values")]


def with_sparse(table: DataFrame, features: str = "features") -> DataFrame:
    """The table with ``places`` and ``values`` in place of its vector column."""
    return table.select("*", *sparse_columns(features)).drop(features)


def _slices(batches: Iterator[pa.RecordBatch], values: int, most: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` rows and, but for single rows, of ``values`` values."""
    for batch in batches:
        at = batch.column("places").offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(at, at[start] + values, "right")) - 1
            end = min(max(end, start + 1), start + most, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def _entries(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns that occur in the rows; each value's row, its place among these columns, and itself."""
    places, values = (rows.column(c).flatten().to_numpy() for c in ("places", "values"))
    seen = np.zeros(size, bool)
    seen[places] = True
    row = np.repeat(np.arange(rows.num_rows), np.diff(rows.column("places").offsets.to_numpy()))
    return np.flatnonzero(seen), row, (np.cumsum(seen) - 1)[places], values


@dataclass(frozen=True)
class Rows:
    """A few rows of a sparse matrix, as a dense one of the ``columns`` that occur in them."""

    matrix: np.ndarray
    columns: np.ndarray

    @classmethod
    def chunks(cls, batches: Iterator[pa.RecordBatch], size: int,
               most: int = _CHUNK_ROWS) -> Iterator[tuple[Rows, pa.RecordBatch]]:
        """At most ``most`` rows of ``size`` columns, with the part of the batch that they come from."""
        for rows in _slices(batches, _CHUNK_VALUES, most):
            columns, row, place, values = _entries(rows, size)
            matrix = np.zeros((rows.num_rows, len(columns)))
            matrix[row, place] = values
            yield cls(matrix, columns), rows

    def scaled(self, factors: np.ndarray | None) -> np.ndarray:
        """The matrix times its columns' factors, each row scaled to length 1."""
        if factors is None:
            return self.matrix
        matrix = self.matrix * factors[self.columns]
        length = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(length > 0, length, 1)


class _Products:
    """Products of a few sparse rows, or of their squares, with a column per model."""

    def __init__(self, rows: pa.RecordBatch, size: int) -> None:
        self.columns, self.row, self.place, self.values = _entries(rows, size)
        self.rows, self.matrix = rows.num_rows, None
        if self.rows * len(self.columns) <= _DENSE_PLACES * len(self.values):
            self.matrix = np.zeros((self.rows, len(self.columns)))
            self.matrix[self.row, self.place] = self.values

    def squared(self) -> _Products:
        result = copy(self)
        result.values = self.values * self.values
        result.matrix = None if self.matrix is None else self.matrix * self.matrix
        return result

    def across(self, weights: np.ndarray) -> np.ndarray:
        """Per row, the sum of its values times the weights of their columns."""
        weights = weights.take(self.columns, 0)
        if self.matrix is not None:
            return self.matrix @ weights
        return self._sums(weights, self.place, self.row, self.rows)

    def down(self, shares: np.ndarray) -> np.ndarray:
        """Per column that occurs, the sum of its values times the shares of their rows."""
        if self.matrix is not None:
            return self.matrix.T @ shares
        return self._sums(shares, self.row, self.place, len(self.columns))

    def _sums(self, factors: np.ndarray, at: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(to, own.take(at) * self.values, size)
                         for own in np.ascontiguousarray(factors.T)], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class _Descent:
    """One minimisation by L-BFGS: proposes a ``trial`` point, and is told value and gradient there.

    ``bends`` are second derivatives along each axis, where they are known.
    """

    def __init__(self, start: np.ndarray, tolerance: float, bends: np.ndarray | float = 1.0,
                 memory: int = _MEMORY) -> None:
        self.trial, self.tolerance, self.bends = start, tolerance, bends
        self.point = self.value = None
        self.steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
        self.done = False

    def learn(self, value: float, gradient: np.ndarray) -> None:
        if self.point is None:
            self.stride = 1 / max(np.linalg.norm(gradient / self.bends), 1)
        elif value > self.value + 1e-4 * self.stride * self.slope:
            # Too far: go to the lowest point of the parabola through what is known.
            bend = value - self.value - self.stride * self.slope
            shorter = -self.slope * self.stride ** 2 / (2 * bend)
            self.stride = min(max(shorter, 0.1 * self.stride), 0.5 * self.stride)
            self.trial = self.point + self.stride * self.direction
            return
        else:
            step, change = self.trial - self.point, gradient - self.gradient
            if step @ change > 0:
                self.steps.append((step, change))
            self.stride = 1.0
        self.point, self.value, self.gradient = self.trial, value, gradient
        self.direction = -self._newton(gradient)
        self.slope = self.direction @ gradient
        # Half the slope is about what is left to gain; below rounding nothing is.
        self.done = np.linalg.norm(gradient) <= self.tolerance or -self.slope < 1e-14 * abs(value)
        self.trial = self.point + self.stride * self.direction
        if self.done:
            self.steps.clear()

    def _newton(self, gradient: np.ndarray) -> np.ndarray:
        result, shares = gradient.copy(), []
        for step, change in reversed(self.steps):
            share = step @ result / (step @ change)
            result -= share * change
            shares.append(share)
        result /= self.bends
        if self.steps:
            step, change = self.steps[-1]
            result *= step @ change / (change @ (change / self.bends))
        for (step, change), share in zip(self.steps, reversed(shares)):
            result += step * (share - change @ result / (step @ change))
        return result


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             tolerance: float) -> np.ndarray:
    """Where ``loss``, which gives value and gradient, has a gradient no longer than ``tolerance``.

    It ends earlier only where numbers of 64 bits can't show any more gain.
    """
    descent = _Descent(start, tolerance)
    while not descent.done:
        descent.learn(*loss(descent.trial))
    return descent.point


@dataclass(frozen=True)
class LogisticModels:
    """Fitted models by name: ``weights`` has a row for each, ``factors`` what each reads through."""

    names: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    factors: list[np.ndarray | None]

    def pick(self, names: list[str]) -> LogisticModels:
        at = [self.names.index(name) for name in names]
        return LogisticModels(names, self.weights[at], self.intercepts[at], [self.factors[k] for k in at])

    def coefficients(self, name: str) -> np.ndarray:
        return self.weights[self.names.index(name)]

    def scores(self, rows: DataFrame, keep: list, features: str = "features") -> DataFrame:
        """``keep``, then each model's probability that the label is 1, named as the model."""
        shared = rows.sparkSession.sparkContext.broadcast(self)

        def score(places: pa.Array, values: pa.Array) -> pa.Array:
            models = shared.value
            batch = pa.record_batch([places, values], ["places", "values"])
            parts = [np.empty((0, len(models.names)))]
            for chunk, _ in Rows.chunks(iter([batch]), models.weights.shape[1]):
                odds = np.empty((len(chunk.matrix), len(models.names)))
                for factors, members in _by_factors(models.factors):
                    weights = models.weights[np.ix_(members, chunk.columns)]
                    odds[:, members] = chunk.scaled(factors) @ weights.T + models.intercepts[members]
                parts.append(sigmoid(odds))
            found = np.concatenate(parts)
            return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(
                pa.list_(pa.float64()))

        scored = rows.withColumn("_scores", F.arrow_udf(score, "array<double>")(*sparse_columns(features)))
        return scored.select(*keep, *[F.col("_scores")[k].alias(name)
                                      for k, name in enumerate(self.names)])


def _by_factors(factors: list[np.ndarray | None]) -> list[tuple[np.ndarray | None, list[int]]]:
    """Models that read through the same factors."""
    groups: dict[int, tuple[np.ndarray | None, list[int]]] = {}
    for k, own in enumerate(factors):
        groups.setdefault(id(own), (own, []))[1].append(k)
    return list(groups.values())


def fit_logistic(table: DataFrame, targets: dict[str, Column | str], size: int, c: float = 1.0,
                 tolerance: float = 1e-3, factors: dict[str, np.ndarray] | None = None,
                 features: str = "features") -> LogisticModels:
    """For each target, the minimum of sum(log loss) + ||w||^2 / (2 c), the intercept free.

    ``table`` has vectors of ``size`` values.  A target is a column of
    1 and 0; rows where it is null do not train that model.  The fitted weights lie
    within ``tolerance`` of the optimum, as far as numbers of 64 bits allow.  A model
    that sees one class only gives 0 or 1 for every row, one without rows gives 1/2.
    """
    names = list(targets)
    columns = [F.col(t) if isinstance(t, str) else t for t in targets.values()]
    seen = table.agg(*[F.struct(F.count(t).alias("rows"), F.coalesce(F.sum(t.cast("double")), F.lit(0.0))
                                .alias("ones")).alias(f"t{k}") for k, t in enumerate(columns)]).first()
    ones, rows = (np.array([float(s[part]) for s in seen]) for part in ("ones", "rows"))
    with np.errstate(divide="ignore", invalid="ignore"):
        starts = np.where(rows > 0, np.log(ones) - np.log(rows - ones), 0.0)
    through = [factors[name] if factors else None for name in names]
    # Every pass reads this table, so its rows are dealt evenly over all cores.
    spark = table.sparkSession
    data = materialize(spark, table.select(
        *sparse_columns(features), F.array(*[t.cast("double") for t in columns]).alias("targets"))
        .repartition(spark.sparkContext.defaultParallelism), "logistic-rows")
    mixed = [k for k in range(len(names)) if 0 < ones[k] < rows[k]]
    descents = {}
    if mixed:
        groups = _by_factors([through[k] for k in mixed])
        shared = spark.sparkContext.broadcast((size, groups, mixed))
        squares = vector_sum(data, lambda batches: _squares(batches, *shared.value), len(mixed) * (size + 1))
        shared.destroy()
        memory = min(max(_MEMORY_VALUES // squares.size, _MEMORY), _LONG_MEMORY)
        for k, own in zip(mixed, squares.reshape(size + 1, -1).T):
            bends = own * (ones[k] / rows[k] * (1 - ones[k] / rows[k]))
            bends[:-1] += 1 / c
            descents[k] = _Descent(np.append(np.zeros(size), starts[k]), tolerance / c, bends, memory)
    while active := [k for k, descent in descents.items() if not descent.done]:
        trials = np.stack([descents[k].trial for k in active], axis=1)
        groups = _by_factors([through[k] for k in active])
        shared = spark.sparkContext.broadcast((trials, groups, active))
        totals = vector_sum(data, lambda batches: _losses(batches, *shared.value),
                            len(active) * (size + 2)).reshape(size + 2, len(active))
        shared.destroy()
        for k, trial, total in zip(active, trials.T, totals.T.copy()):
            value, gradient = total[0] + trial[:-1] @ trial[:-1] / (2 * c), total[1:]
            gradient[:-1] += trial[:-1] / c
            descents[k].learn(value, gradient)
    points = [descents[k].point if k in descents else np.append(np.zeros(size), starts[k])
              for k in range(len(names))]
    points = np.array(points).reshape(len(names), size + 1)
    return LogisticModels(names, points[:, :-1], points[:, -1], through)


def _chunks(batches: Iterator[pa.RecordBatch], size: int, groups: list[tuple[np.ndarray | None, list[int]]],
            active: list[int]) -> Iterator[tuple[_Products, np.ndarray, np.ndarray]]:
    """A few rows at a time, with their targets and, as each model reads them, their lengths."""
    scaled = [(factors * factors, members) for factors, members in groups if factors is not None]
    for rows in _slices(batches, _SPARSE_VALUES, _SPARSE_ROWS):
        chunk = _Products(rows, size)
        target = rows.column("targets").flatten().to_numpy(zero_copy_only=False)
        target = target.reshape(rows.num_rows, -1)[:, active]
        lengths = np.ones(target.shape)
        if scaled:
            found = np.sqrt(chunk.squared().across(np.stack([factors for factors, _ in scaled], axis=1)))
            for length, (_, members) in zip(found.T, scaled):
                lengths[:, members] = np.where(length > 0, length, 1)[:, None]
        yield chunk, target, lengths


def _squares(batches: Iterator[pa.RecordBatch], size: int,
             groups: list[tuple[np.ndarray | None, list[int]]], active: list[int]) -> np.ndarray:
    """Per model, the sum of squares of each feature over the rows that train it, then their number."""
    totals = np.zeros((size + 1, len(active)))
    for chunk, target, lengths in _chunks(batches, size, groups, active):
        known = ~np.isnan(target)
        totals[chunk.columns] += chunk.squared().down(known / (lengths * lengths))
        totals[-1] += known.sum(0)
    for factors, members in groups:
        if factors is not None:
            totals[:-1, members] *= (factors * factors)[:, None]
    return totals.ravel()


def _losses(batches: Iterator[pa.RecordBatch], trials: np.ndarray,
            groups: list[tuple[np.ndarray | None, list[int]]], active: list[int]) -> np.ndarray:
    """Per model its loss on these rows and the gradient, weights first, then the intercept.

    Models are columns.  Their factors are multiplied into the weights and the gradient, not
    into the rows, so that all models share one product with each chunk of rows.
    """
    weights, totals = trials[:-1].copy(), np.zeros((len(trials) + 1, len(active)))
    for factors, members in groups:
        if factors is not None:
            weights[:, members] *= factors[:, None]
    for chunk, target, lengths in _chunks(batches, len(weights), groups, active):
        known = ~np.isnan(target)
        odds = chunk.across(weights) / lengths + trials[-1]
        totals[0] += np.where(known, np.logaddexp(0, odds) - target * odds, 0).sum(0)
        slope = np.where(known, sigmoid(odds) - target, 0)
        totals[chunk.columns + 1] += chunk.down(slope / lengths)
        totals[-1] += slope.sum(0)
    for factors, members in groups:
        if factors is not None:
            totals[1:-1, members] *= factors[:, None]
    return totals.ravel()
