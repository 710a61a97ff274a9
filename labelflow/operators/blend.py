"""Score tables: loading, auditing, rescaling and blending many models' scores.

A score table is wide, ``(model, comment_id, <label> double ...)``, one row
per model and comment, possibly repeated.  Blends need the models side by
side per comment: one ``groupBy(comment_id).pivot(model)`` with ``avg``
both averages repeated rows and lines the models up, in a single shuffle
keyed by comment.  A blend input that lacks an id gives a null score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow import LABELS

EPS = 1e-12


def model_means(scores: DataFrame, models: list[str] | None = None,
                labels: list[str] = LABELS) -> DataFrame:
    """One row per (model, comment_id): the mean of non-null values per label."""
    src = scores if models is None else scores.where(F.col("model").isin(*models))
    return src.groupBy("model", "comment_id").agg(*[F.avg(c).alias(c) for c in labels])


def side_by_side(scores: DataFrame, models: list[str], labels: list[str] = LABELS) -> DataFrame:
    """(comment_id, '<model>_<label>' ..., '<model>__rows'): models' mean scores per comment."""
    aggs = [F.avg(c).alias(c) for c in labels] + [F.count(F.lit(1)).alias("_rows")]
    wide = (scores.where(F.col("model").isin(*models))
            .groupBy("comment_id").pivot("model", models).agg(*aggs))
    renamed = [F.col("comment_id")]
    for m in models:
        renamed += [F.col(f"`{m}_{c}`").alias(f"{m}__{c}") for c in labels]
        renamed.append(F.coalesce(F.col(f"`{m}__rows`"), F.lit(0)).alias(f"{m}__rows"))
    return wide.select(*renamed)


def on_ids(wide: DataFrame, ids: DataFrame, id_col: str = "comment_id") -> DataFrame:
    """Keep exactly the ids of ``ids`` (one row each), null where ``wide`` lacks one."""
    return ids.select(id_col).join(wide, id_col, "left")


def score(m: str, label: str) -> Column:
    return F.col(f"`{m}__{label}`")


def clip(col: Column, eps: float = EPS) -> Column:
    """Keep a score in [eps, 1 - eps]; null stays null."""
    return F.when(col.isNull(), None).otherwise(F.least(F.greatest(col, F.lit(eps)), F.lit(1.0 - eps)))


def weighted_mean(weights: dict[str, float], label: str, normalise: bool = True) -> Column:
    """sum(w * p) (over sum(w)); null when any model lacks the score."""
    total = None
    for m, w in weights.items():
        term = F.lit(float(w)) * score(m, label)
        total = term if total is None else total + term
    return total / F.lit(float(sum(weights.values()))) if normalise else total


def known_mean(weights: dict[str, float], label: str) -> Column:
    """Weighted mean over the models that have a score, to 12 decimals; null when none has."""
    known = [(F.lit(float(w)), score(m, label)) for m, w in weights.items()]
    total = sum((F.coalesce(w * p, F.lit(0.0)) for w, p in known), F.lit(0.0))
    return F.round(F.try_divide(total, sum((F.when(p.isNotNull(), w).otherwise(0.0) for w, p in known),
                                           F.lit(0.0))), 12)


def geometric_mean(models: list[str], label: str) -> Column:
    """exp(mean(ln p)); 0 when any score is 0; null when any is missing."""
    cols = [score(m, label) for m in models]
    any_null = None
    any_zero = None
    logs = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
        any_zero = (c == 0) if any_zero is None else (any_zero | (c == 0))
        logs = F.log(c) if logs is None else logs + F.log(c)
    return (F.when(any_null, None).when(any_zero, F.lit(0.0))
            .otherwise(F.exp(logs / F.lit(float(len(cols))))))


def minmax_scores(means: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Per model and label, (p - min) / (max - min) over non-null scores; 0 when max = min.

    The bounds table has one row per model, so it is broadcast.
    """
    bounds = means.groupBy("model").agg(
        *[F.min(c).alias(f"_min_{c}") for c in labels], *[F.max(c).alias(f"_max_{c}") for c in labels])
    joined = means.join(F.broadcast(bounds), "model")
    return joined.select("model", "comment_id", *[rescale(F.col(c), F.col(f"_min_{c}"), F.col(f"_max_{c}")).alias(c)
                                                  for c in labels])


def rescale(p: Column, lo: Column, hi: Column) -> Column:
    return F.when(p.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((p - lo) / (hi - lo))


def long_to_wide(long: DataFrame, labels: list[str] = LABELS, id_col: str = "comment_id",
                 label: str = "label", value: str = "score") -> DataFrame:
    """Per-label long rows to one wide row per id (mean of repeats), labels in order."""
    return long.groupBy(id_col).pivot(label, labels).agg(F.avg(value)).select(id_col, *labels)


def unpivot_scores(scores: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """(model, comment_id, label, score) rows; null scores stay as rows."""
    return scores.unpivot(["model", "comment_id"], labels, "label", "score")


def _pairs(rows: DataFrame, members: str) -> DataFrame:
    """Every two members ``a`` and ``b`` of each row's array, ``a`` the earlier one."""
    firsts = rows.select(members, F.posexplode(members).alias("_i", "a"))
    return firsts.select("a", F.explode(
        F.slice(members, F.col("_i") + 2, F.size(members))).alias("b"))


def score_correlation(scores: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Pearson correlation of every model pair per label over comments both scored.

    Each comment lists its models' scores; every two of them count towards their
    pair's moments, which are added up before the shuffle.  Null when fewer than
    two comments have both or either side is constant.
    """
    listed = model_means(scores, labels=labels).groupBy("comment_id").agg(
        F.array_sort(F.collect_list(F.struct("model", *labels))).alias("_models"))
    aggs = []
    for i, c in enumerate(labels):
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x), F.when(both, y)
        aggs += [F.covar_pop(x, y).alias(f"c{i}"), F.stddev_pop(x).alias(f"x{i}"),
                 F.stddev_pop(y).alias(f"y{i}"), F.count(x).alias(f"n{i}")]
    moments = _pairs(listed, "_models").groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(*aggs)
    models = scores.select("model").distinct().agg(
        F.array_sort(F.collect_list("model")).alias("_models"))
    every = _pairs(models, "_models").select(F.col("a").alias("model_a"), F.col("b").alias("model_b"))
    per_label = F.array(*[F.struct(
        F.lit(c).alias("label"),
        F.when(F.col(f"n{i}") >= 2, F.try_divide(F.col(f"c{i}"), F.col(f"x{i}") * F.col(f"y{i}")))
        .alias("correlation"), F.coalesce(f"n{i}", F.lit(0)).cast("bigint").alias("rows"))
        for i, c in enumerate(labels)])
    return (every.join(moments, ["model_a", "model_b"], "left")
            .select("model_a", "model_b", F.inline(per_label))
            .select("label", "model_a", "model_b", "correlation", "rows"))


def score_file_audit(scores: DataFrame, test_ids: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Per model: rows, scored test ids, missing test ids, stale and repeated ids, null and
    out-of-range cells."""
    nulls = sum((F.col(c).isNull().cast("int") for c in labels), F.lit(0))
    bad = sum(((F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1))).cast("int") for c in labels), F.lit(0))
    per_id = scores.groupBy("model", "comment_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_nulls"), F.sum(bad).alias("_bad"))
    flagged = per_id.join(test_ids.select("comment_id").withColumn("_test", F.lit(True)), "comment_id", "left")
    n_test = test_ids.select("comment_id").distinct().count()
    per_model = flagged.groupBy("model").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.when(F.col("_test"), 1)).cast("bigint").alias("scored"),
        F.count(F.when(F.col("_test").isNull(), 1)).cast("bigint").alias("stale"),
        F.count(F.when(F.col("_rows") > 1, 1)).cast("bigint").alias("repeated"),
        F.sum("_nulls").cast("bigint").alias("null_cells"),
        F.sum("_bad").cast("bigint").alias("out_of_range"))
    return per_model.select("model", "rows", "scored", (F.lit(n_test) - F.col("scored")).cast("bigint").alias("missing"),
                            "stale", "repeated", "null_cells", "out_of_range")
