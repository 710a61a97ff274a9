"""Blend weights that are at least 0, add up to 1 and minimise the log loss.

The loss is convex in the weights.  Each Newton step needs only its slope and
curvature, a few sums over all rows, so every step is one aggregation; the small
quadratic problem that remains is solved on the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of a Newton step that are tried at once.
_STEPS = [0.5 ** i for i in range(12)]


def _loss(weights: Column, size: int) -> Column:
    mean = _mean(weights, size)
    return -F.log(F.when(F.col("y") == 1, mean).otherwise(1 - mean))


def _mean(weights: Column, size: int) -> Column:
    mean = sum((weights[i] * F.col("p")[i] for i in range(size)), F.lit(0.0))
    return F.least(F.greatest(mean, F.lit(1e-12)), F.lit(1 - 1e-12))


def _per_label(weights: dict[str, np.ndarray]) -> Column:
    """The weights of a row's label, as an array."""
    found = F.lit(None)
    for label, w in weights.items():
        found = F.when(F.col("label") == label, F.array(*[F.lit(float(x)) for x in w])).otherwise(found)
    return found


def best_step(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The weights that minimise the quadratic model of the loss around ``weights``.

    Every choice of weights above 0 is solved, so this suits a handful of models.
    """
    size = len(weights)
    linear = slope - curve @ weights
    best, least = weights, np.inf
    for number in range(1, size + 1):
        for used in map(list, combinations(range(size), number)):
            system = np.ones((number + 1, number + 1))
            system[:number, :number] = curve[np.ix_(used, used)]
            system[number, number] = 0
            found = np.linalg.lstsq(system, np.append(-linear[used], 1.0), rcond=None)[0][:number]
            if found.min() < 0 or abs(found.sum() - 1) > 1e-9:
                continue
            tried = np.zeros(size)
            tried[used] = found
            value = linear @ tried + tried @ curve @ tried / 2
            if value < least - 1e-15 * abs(least if np.isfinite(least) else 0):
                best, least = tried, value
    return best


def fit_blend_weights(rows: DataFrame, labels: list[str], size: int,
                      tolerance: float = 1e-9) -> dict[str, np.ndarray]:
    """Weights per label from rows of ``label``, ``y`` and scores ``p``; equal ones without rows."""
    weights = {c: np.full(size, 1 / size) for c in labels}
    open_labels = list(labels)
    while open_labels:
        now = rows.where(F.col("label").isin(open_labels)).withColumn(
            "w", _per_label({c: weights[c] for c in open_labels}))
        mean = _mean(F.col("w"), size)
        pull = F.when(F.col("y") == 1, -1 / mean).otherwise(1 / (1 - mean))
        now = now.withColumn("g", pull)
        sums = now.groupBy("label").agg(
            *[F.avg(F.col("g") * F.col("p")[i]).alias(f"s{i}") for i in range(size)],
            *[F.avg(F.col("g") * F.col("g") * F.col("p")[i] * F.col("p")[j]).alias(f"c{i}_{j}")
              for i in range(size) for j in range(i, size)]).collect()
        moves = {}
        for r in sums:
            curve = np.array([[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
            slope = np.array([r[f"s{i}"] for i in range(size)])
            move = best_step(weights[r["label"]], slope, curve) - weights[r["label"]]
            if np.abs(move).max() > tolerance:
                moves[r["label"]] = move
        if not moves:
            break
        tried = {c: [weights[c] + s * move for s in _STEPS] for c, move in moves.items()}
        losses = rows.where(F.col("label").isin(list(moves))).groupBy("label").agg(
            F.avg(_loss(_per_label({c: weights[c] for c in moves}), size)).alias("now"),
            *[F.avg(_loss(_per_label({c: tried[c][k] for c in moves}), size)).alias(f"l{k}")
              for k in range(len(_STEPS))]).collect()
        open_labels = []
        for r in losses:
            after = [r[f"l{k}"] for k in range(len(_STEPS))]
            k = int(np.argmin(after))
            if after[k] < r["now"]:
                weights[r["label"]] = tried[r["label"]][k]
                open_labels.append(r["label"])
            elif np.abs(moves[r["label"]]).max() < 1e-5:  # losses differ by rounding only
                weights[r["label"]] = tried[r["label"]][0]
    return weights
