"""Blends judged, and their weights learnt, on out-of-fold scores of labelled comments."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.operators import blend, metrics, simplex
from labelflow.plans import blend_jobs as jobs
from labelflow.plans.common import train_clean
from labelflow.session import materialize, write_json_report
from labelflow.sources.corpus import ID
from labelflow.sources.tables import read_table

#: Input models of each preset blend, and its score for a label.
BLENDS = {
    "weighted_blend": (list(jobs.FIVE_MODEL_WEIGHTS),
                       partial(blend.weighted_mean, jobs.FIVE_MODEL_WEIGHTS)),
    "rescaled_blend": (list(jobs.RESCALED_WEIGHTS), partial(jobs.rescaled, jobs.RESCALED_WEIGHTS)),
    "anchored_geometric_blend": ([*jobs.NINE_TERM_WEIGHTS, jobs.ANCHOR_MODEL], jobs.anchored),
    "geometric_blend": (jobs.GEOMETRIC_MODELS, partial(jobs.geometric, *jobs.GEOMETRIC_MODELS)),
    "two_stage_blend": (jobs.TWO_STAGE_MODELS, partial(
        jobs.two_stage, *jobs.TWO_STAGE_MODELS, jobs.TWO_STAGE_WEIGHT)),
    "fold_geometric_power": (jobs.FOLD_LIKE_MEMBERS, partial(jobs.fold_like, 1.4)),
}


def _labelled_scores(spark: SparkSession, data_dir: str, models: list[str]) -> DataFrame:
    """Models' out-of-fold scores side by side, and the labels, of clean training comments."""
    wide = blend.side_by_side(read_table(spark, data_dir, "train_scores"), models)
    return materialize(spark, wide.join(train_clean(spark, data_dir).select(ID, *LABELS), ID),
                       "labelled-scores")


def per_model_label_auc_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blend and label, the AUC gained over the best single input on the same comments.

    Only comments count for which all inputs of the blend have a score.
    """
    models = sorted({m for members, _ in BLENDS.values() for m in members})
    wide = jobs.with_bounds(_labelled_scores(spark, data_dir, models), list(jobs.RESCALED_WEIGHTS))
    judged = []
    for name, (members, formula) in BLENDS.items():
        for c in LABELS:
            whole = F.lit(True)
            for m in members:
                whole = whole & blend.score(m, c).isNotNull()
            scores = F.array(F.struct(F.lit("").alias("member"), formula(c).alias("score")),
                             *[F.struct(F.lit(m).alias("member"), blend.score(m, c).alias("score"))
                               for m in members])
            judged.append(F.when(whole, F.struct(F.lit(name).alias("blend"), F.lit(c).alias("label"),
                                                 F.col(c).alias("y"), scores.alias("scores"))))
    rows = (wide.select(F.explode(F.array(*judged)).alias("j")).where("j is not null").select("j.*")
            .select("blend", "label", "y", F.inline("scores"))
            .withColumn("score", F.round("score", 12)))
    group = ["blend", "label", "member"]
    found = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
             .join(metrics.roc_auc(rows, group), group))
    single = F.col("member") != ""
    best = F.min(F.when(single & F.col("auc").isNotNull(),
                        F.struct((-F.col("auc")).alias("less"), "member")))
    per_blend = found.groupBy("blend", "label").agg(
        F.max("rows").alias("rows"), F.max(F.when(~single, F.col("auc"))).alias("blend_auc"),
        best.alias("best"))
    every = spark.createDataFrame([(b, c) for b in BLENDS for c in LABELS], "blend string, label string")
    return every.join(per_blend, ["blend", "label"], "left").select(
        "blend", "label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "blend_auc",
        F.col("best.member").alias("best_model"), (-F.col("best.less")).alias("best_auc"),
        (F.col("blend_auc") + F.col("best.less")).alias("gain"))


def choose_blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models of the best plain mean, in the order in which they join it.

    Each step adds the model that raises the mean ROC AUC over labels most; the job ends when
    none raises it.  Per label, only comments count that every model scored.  One pass per
    step judges all models that are left.
    """
    found = read_table(spark, data_dir, "train_scores").select("model").distinct().collect()
    models = sorted(r.model for r in found)
    wide = _labelled_scores(spark, data_dir, models)
    rows = wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("label"), F.col(c).alias("y"),
        F.array(*[blend.score(m, c) for m in models]).cast("array<double>").alias("p")) for c in LABELS])))
    rows = materialize(spark, rows.where(F.forall("p", lambda p: p.isNotNull())), "blend-inputs")
    chosen, steps, best = [], [], -1.0
    while left := [m for m in models if m not in chosen]:
        means = [F.struct(F.lit(m).alias("model"), F.round(
            sum((F.col("p")[models.index(k)] for k in [*chosen, m]), F.lit(0.0)) / (len(chosen) + 1), 12)
            .alias("score")) for m in left]
        aucs = metrics.roc_auc(rows.select("label", "y", F.inline(F.array(*means))), ["model", "label"])
        worth = [(-r.auc, r.model) for r in aucs.groupBy("model").agg(
            F.round(F.avg("auc"), 9).alias("auc")).collect() if r.auc is not None]
        if not worth or -min(worth)[0] <= best:
            break
        best, added = -min(worth)[0], min(worth)[1]
        chosen.append(added)
        steps.append((len(chosen), added, best))
    return spark.createDataFrame(steps, "step int, model string, mean_auc double")


def learned_weight_blend(spark: SparkSession, data_dir: str,
                         models: tuple[str, ...] = tuple(jobs.RESCALED_WEIGHTS)) -> DataFrame:
    """Test scores blended by the weights that suit each label best on labelled comments.

    A label's weights are at least 0, add up to 1 and minimise the log loss of
    the weighted mean of out-of-fold scores.  Comments that lack a score of any
    model count for nothing, and have no blend.
    """
    wide = _labelled_scores(spark, data_dir, list(models))
    rows = wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("label"), F.col(c).alias("y"),
        F.array(*[blend.clip(blend.score(m, c)) for m in models]).alias("p")) for c in LABELS])))
    rows = materialize(spark, rows.where(F.forall("p", lambda p: p.isNotNull())), "blend-inputs")
    weights = simplex.fit_blend_weights(rows, LABELS, len(models))
    write_json_report(spark, [{"label": c, "model": m, "weight": float(w)} for c in LABELS
                              for m, w in zip(models, weights[c])], "learned_weight_blend", "weights")
    test = blend.on_ids(blend.side_by_side(read_table(spark, data_dir, "model_scores"), list(models)),
                        read_table(spark, data_dir, "test_comments").select(ID).distinct())
    return test.select(ID, *[_within(models, weights[c], c).alias(c) for c in LABELS])


def _within(models: tuple[str, ...], weights: np.ndarray, label: str):
    """The weighted mean, kept between the lowest and highest score against rounding."""
    scores = [blend.score(m, label) for m in models]
    mean = blend.weighted_mean(dict(zip(models, weights)), label, normalise=False)
    return F.when(mean.isNotNull(), F.least(F.greatest(mean, F.least(*scores)), F.greatest(*scores)))
