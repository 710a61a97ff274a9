"""Repeatable shuffles, hold-outs and folds.

Randomness comes from ``seeded_hash(seed, id)`` (see ``functions.hashing``),
so membership depends on the seed and the id only, never on partitioning or
row order.  Positions come from ``ranking.with_positions`` (hash order, ranked in
buckets) or ``ranking.range_positions`` (id order, range-partitioned),
never from one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.hashing import seeded_hash
from labelflow.operators.ranking import hash_bucket, range_positions, with_positions


def seeded_positions(df: DataFrame, id_col: str, seed: int,
                     position: str = "position", group_size: str | None = None) -> DataFrame:
    """A random but repeatable permutation: 0-based position by (hash, id)."""
    hashed = df.withColumn("_h", seeded_hash(seed, F.col(id_col)))
    out = with_positions(hashed, [F.col("_h"), F.col(id_col)], hash_bucket("_h"),
                         position=position, group_size=group_size)
    return out.drop("_h")


def id_positions(df: DataFrame, id_col: str, position: str = "position",
                 group_size: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """0-based position in id (byte) order, optionally within groups.

    Range-partitioned on the id, so ids sharing a long prefix (or one huge
    group) still spread over many tasks.
    """
    return range_positions(df, [id_col], partition_by=partition_by, position=position,
                           group_size=group_size)


def holdout_split(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Adds ``is_validation``: exactly ceil(fraction * n) rows, chosen by seeded hash."""
    ranked = seeded_positions(df, id_col, seed, "_pos", "_n")
    return (ranked.withColumn("is_validation", F.col("_pos") < F.ceil(F.col("_n") * F.lit(fraction)))
            .drop("_pos", "_n"))


def tail_split(df: DataFrame, id_col: str, fraction: float) -> DataFrame:
    """Adds ``is_validation`` for the last ``fraction`` of rows in id order."""
    ranked = id_positions(df, id_col, "_pos", "_n")
    cut = F.floor(F.col("_n") * F.lit(1.0 - fraction))
    return ranked.withColumn("is_validation", F.col("_pos") >= cut).drop("_pos", "_n")


def contiguous_folds(df: DataFrame, id_col: str, k: int) -> DataFrame:
    """``fold`` = least(rank div (n div k), k - 1) in id order; the last fold takes leftovers."""
    ranked = id_positions(df, id_col, "_pos", "_n")
    size = F.floor(F.col("_n") / F.lit(k))
    fold = F.least(F.floor(F.col("_pos") / size), F.lit(k - 1))
    checked = F.when((F.col("_n") >= k) & (F.lit(k) >= 2), fold).otherwise(
        F.raise_error(F.lit(f"contiguous folds need 2 <= k <= rows (k = {k})")))
    return ranked.withColumn("fold", checked.cast("int")).drop("_pos", "_n")


def shuffled_folds(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """``fold`` = seeded position mod k: k folds whose sizes differ by at most one."""
    ranked = seeded_positions(df, id_col, seed, "_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def stratified_folds(long_labels: DataFrame, id_col: str, k: int,
                     label_col: str = "label", value_col: str = "value") -> DataFrame:
    """Unshuffled folds per label that keep each class's balance.

    ``long_labels`` has one row per (label, id) with the 0/1 ``value``.
    Within a (label, class), rows in id order with rank q of c get
    fold = floor(q * k / c).
    """
    ranked = id_positions(long_labels, id_col, "_pos", "_n", partition_by=[label_col, value_col])
    fold = F.floor(F.col("_pos") * F.lit(k) / F.col("_n")).cast("int")
    return ranked.withColumn("fold", fold).drop("_pos", "_n")
