"""Scoring with linear models held as tables.

A fitted linear model is a table ``(label, term, coefficient)`` plus an
intercept per label.  Scoring joins each comment's feature rows to the
coefficients pivoted by label (one row per term, broadcast: it is bounded
by the fitted term count) and sums inside the comment's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coefficients_by_term(coefficients: DataFrame, labels: list[str], key: str = "term") -> DataFrame:
    return coefficients.groupBy(key).pivot("label", labels).agg(F.first("coefficient")).select(
        key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_w_{c}") for c in labels])


def score_long(features: DataFrame, coefficients: DataFrame, intercepts: dict[str, float],
               ids: DataFrame, id_col: str, key: str = "term", weight: str = "weight") -> DataFrame:
    """Per id and label: sigmoid(intercept + sum(weight * coefficient)); ids without features
    get sigmoid(intercept)."""
    labels = list(intercepts)
    wide = coefficients_by_term(coefficients, labels, key)
    joined = features.select(id_col, key, weight).join(F.broadcast(wide), key)
    sums = joined.groupBy(id_col).agg(*[F.sum(F.col(weight) * F.col(f"_w_{c}")).alias(c) for c in labels])
    scored = ids.select(id_col).join(sums, id_col, "left")
    return scored.select(id_col, *[
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(intercepts[c])) + F.coalesce(F.col(c), F.lit(0.0))))))
        .alias(c) for c in labels])
