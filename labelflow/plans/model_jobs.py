"""Model jobs: TF-IDF and word-vector classifiers per label, cross-validation, blends.

Every job fits on the clean training table (distinct rows, conflicting ids
dropped) and scores the distinct test comments.  Features are built once
into a persisted vector table shared by the six labels' fits, which run
concurrently.  Reports (cross-validated and validation AUCs, losses,
training error) are logged and written next to the job's submission CSV.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.functions import text
from labelflow.operators import blend, enrich, metrics, models, splits
from labelflow.operators import features as feats
from labelflow.operators import labels as label_ops
from labelflow.operators.logistic import LogisticModels, fit_logistic
from labelflow.plans.common import test_distinct, train_clean
from labelflow.plans.tfidf_views import CharBlock, StackedTfidf, WordBlock
from labelflow.session import materialize, source_output, write_json_report
from labelflow.sources.corpus import ID, TEXT, write_csv
from labelflow.sources.tables import read_table

log = logging.getLogger(__name__)


def _texts(df: DataFrame, placeholder: str) -> DataFrame:
    return df.withColumn("_text", text.fill_missing(TEXT, placeholder))


def _submission(spark, data_dir: str, scores: DataFrame, job: str) -> DataFrame:
    write_csv(scores.select(ID, *LABELS), source_output(spark, job, data_dir, "submission"))
    return scores.select(ID, *LABELS)


def _long_scores(scored: DataFrame, truth: DataFrame | None = None) -> DataFrame:
    """(comment_id, label, score[, y]) from a wide score table (and wide truth)."""
    long = scored.select(ID, *LABELS).unpivot([ID], LABELS, "label", "score")
    if truth is None:
        return long
    y = truth.select(ID, *LABELS).unpivot([ID], LABELS, "label", "y")
    return long.join(y, [ID, "label"])


#: What a table of features keeps for `fold_auc`.
FOLDED = [ID, *LABELS, *[f"_fold_{label}" for label in LABELS]]


def with_label_folds(spark: SparkSession, train: DataFrame, k: int = 3) -> DataFrame:
    """Adds a column ``_fold_<label>`` per label: its k stratified folds."""
    long = label_ops.unpivot_labels(train.select(ID, *LABELS), [ID])
    folds = splits.stratified_folds(long, ID, k).select("label", ID, "fold")
    wide = folds.groupBy(ID).pivot("label", LABELS).agg(F.first("fold"))
    wide = wide.select(ID, *[F.col(label).alias(f"_fold_{label}") for label in LABELS])
    return materialize(spark, train.join(wide, ID), "cv-folds")


def fold_targets(k: int = 3) -> dict[str, Column]:
    """Per label and fold, the label of all rows outside the fold."""
    return {f"{label}-{f}": F.when(F.col(f"_fold_{label}") != f, F.col(label))
            for label in LABELS for f in range(k)}


def fold_auc(spark: SparkSession, fitted: LogisticModels, folded: DataFrame, k: int = 3) -> DataFrame:
    """Mean over folds of the exact AUC of the rows left out, per label, plus a 'mean' row.

    A fold whose left-out rows lack a class gives no AUC.
    """
    scored = fitted.scores(folded, [ID, *LABELS, *[f"_fold_{c}" for c in LABELS]])
    cells = [F.struct(F.lit(c).alias("label"), F.col(f"_fold_{c}").alias("fold"), F.col(c).alias("y"),
                      F.coalesce(*[F.when(F.col(f"_fold_{c}") == f, F.col(f"{c}-{f}"))
                                   for f in range(k)]).alias("score")) for c in LABELS]
    long = scored.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_label = (metrics.roc_auc(long, ["label", "fold"]).groupBy("label")
                 .agg(F.avg("auc").alias("fold_auc_mean")))
    full = spark.createDataFrame([(c,) for c in LABELS], "label string").join(per_label, "label", "left")
    return metrics.with_mean_row(full.withColumn("_all", F.lit(1)), ["_all"], "label", "fold_auc_mean").select(
        "label", "fold_auc_mean")


def _report(spark, data_dir: str, df: DataFrame, job: str, name: str) -> list[dict]:
    rows = [r.asDict() for r in df.collect()]
    log.info("%s %s: %s", job, name, rows)
    write_json_report(spark, rows, job, name, schema=df.schema, source_dir=data_dir)
    return rows


# Linear job: word 1-grams without stop words (10,000) and character 2-6-grams (50,000).
LINEAR_WORD = WordBlock(10_000, 1, stop_words=True)
LINEAR_CHAR = CharBlock(50_000, 2, 6)


def linear_tfidf_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression per label on word + character TF-IDF fitted on train and test text.

    The final models and those of the cross-validation are fitted together.
    """
    job = "linear_tfidf_scoring"
    train = materialize(spark, _texts(train_clean(spark, data_dir), " "), "linear-texts")
    test = materialize(spark, _texts(test_distinct(spark, data_dir), " "), "linear-texts")
    view = StackedTfidf(train.select("_text").unionByName(test.select("_text")), LINEAR_WORD, LINEAR_CHAR)
    train_vec = view.vectors(spark, with_label_folds(spark, train), FOLDED, "linear-train")
    fitted = fit_logistic(train_vec, {**fold_targets(), **{c: c for c in LABELS}}, view.size)
    _report(spark, data_dir, fold_auc(spark, fitted.pick(list(fold_targets())), train_vec), job, "cv_auc")
    test_vec = view.vectors(spark, test, [ID], "linear-test")
    return _submission(spark, data_dir, fitted.pick(LABELS).scores(test_vec, [ID]), job)


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validated AUC per label of the linear job's model, fitted on clean train."""
    train = materialize(spark, _texts(train_clean(spark, data_dir), " "), "cv-texts")
    view = StackedTfidf(train.select("_text"), LINEAR_WORD, LINEAR_CHAR)
    train_vec = view.vectors(spark, with_label_folds(spark, train), FOLDED, "cv-train")
    return fold_auc(spark, fit_logistic(train_vec, fold_targets(), view.size), train_vec)


#: Word terms of the coefficient job and of the models behind `training_sets`.
COEFFICIENT_WORD = WordBlock(2_000, 1, stop_words=False)


def _word_models(spark: SparkSession, data_dir: str) -> tuple[StackedTfidf, LogisticModels]:
    """Word terms of the training comments, and a logistic model per label on them."""
    train = materialize(spark, _texts(train_clean(spark, data_dir), " "), "coef-texts")
    view = StackedTfidf(train.select("_text"), COEFFICIENT_WORD, None)
    train_vec = view.vectors(spark, train, [ID, *LABELS], "coef-train")
    return view, fit_logistic(train_vec, {c: c for c in LABELS}, view.size, tolerance=1e-6)


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the optimal L2 logistic coefficients (C = 1) over 2,000 word terms.

    The objective is sum of log losses + ||w||^2 / 2 with a free intercept;
    the solver runs to a tight tolerance.  Term '' holds the intercept.
    """
    view, fitted = _word_models(spark, data_dir)
    names = [r.term for r in view.word_terms.orderBy("term_index").collect()]
    rows = [(label, term, float(w)) for k, label in enumerate(LABELS)
            for term, w in zip([*names, ""], [*fitted.weights[k], fitted.intercepts[k]])]
    return spark.createDataFrame(rows, "label string, term string, coefficient double")


def explain_scores(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Per test comment and label, the up to ``most`` words that raise the score most.

    The models are those of `fit_logistic_coefficients`.  A word adds its coefficient times
    its weight in the comment; only words that add more than 0 are listed.  Of words that add
    the same, the first in the alphabet comes first.
    """
    view, fitted = _word_models(spark, data_dir)
    # One row per term: at most the 2,000 of the word block.
    slopes = spark.createDataFrame([(k, w.tolist()) for k, w in enumerate(fitted.weights.T)],
                                   "term_index int, slopes array<double>")
    (weights, _), = view.blocks(_texts(test_distinct(spark, data_dir), " "))
    terms = (feats.with_terms(weights, view.word_terms).join(F.broadcast(slopes), "term_index").groupBy(ID)
             .agg(F.collect_list(F.struct("term", "weight", "slopes")).alias("terms")))
    cells = []
    for k, label in enumerate(fitted.names):
        added = F.transform("terms", lambda t: F.struct(
            (-t["weight"] * t["slopes"][k]).alias("less"), t["term"].alias("term")))
        less = F.aggregate(added, F.lit(-float(fitted.intercepts[k])), lambda total, t: total + t["less"])
        top = F.slice(F.array_sort(F.filter(added, lambda t: t["less"] < 0)), 1, most)
        cells.append(F.struct(F.lit(label).alias("label"), top.alias("top"),
                              (1 / (1 + F.exp(less))).alias("score")))
    return (terms.select(ID, F.inline(F.array(*cells)))
            .select(ID, "label", "score", F.posexplode("top").alias("place", "t"))
            .select(ID, "label", (F.col("place") + 1).alias("rank"), "t.term",
                    (-F.col("t.less")).alias("contribution"), "score"))


# Boosted job: word 1-2-grams with stop words kept (50,000), character 2-6-grams (50,000).
BOOSTED_WORD = WordBlock(50_000, 2, stop_words=False)
BOOSTED_CHAR = CharBlock(50_000, 2, 6)
BOOSTED_ROUNDS = {"toxic": 140, "severe_toxic": 50, "obscene": 80, "threat": 80, "insult": 70,
                  "identity_hate": 80}


def boosted_tfidf_scoring(spark: SparkSession, data_dir: str, seed: int = 2018,
                          threshold: float = 0.2) -> DataFrame:
    """Boosted trees per label on TF-IDF features chosen by logistic coefficients.

    5% of train is held out first; a C = 1 logistic model fitted on the
    rest picks, per label, the features with |coefficient| >= threshold;
    boosted trees (rate 0.2, feature fraction 0.6, per-label rounds) fit on
    those features and report their validation AUC.
    """
    job = "boosted_tfidf_scoring"
    train = _texts(train_clean(spark, data_dir), " ")
    test = _texts(test_distinct(spark, data_dir), " ")
    view = StackedTfidf(train.select("_text"), BOOSTED_WORD, BOOSTED_CHAR)
    split = splits.holdout_split(train.select(ID), ID, 0.05, seed)
    train_vec = view.vectors(spark, train.join(split, ID), [ID, "is_validation", *LABELS], "boost-train")
    test_vec = view.vectors(spark, test, [ID], "boost-test")
    fit_part = train_vec.where(~F.col("is_validation"))
    valid_part = train_vec.where(F.col("is_validation"))
    selectors = fit_logistic(fit_part, {c: c for c in LABELS}, view.size)

    def fit(label):
        chosen = np.flatnonzero(abs(selectors.coefficients(label)) >= threshold).tolist() or [0]
        slicer = VectorSlicer(inputCol="features", outputCol=f"_sel_{label}", indices=chosen)
        model = models.fit_boosted(slicer.transform(fit_part), [label], {label: BOOSTED_ROUNDS[label]},
                                   features=f"_sel_{label}")[label]
        return slicer, model

    fitted = models.per_label(LABELS, fit)
    scored_valid = valid_part
    scored_test = test_vec
    for label, (slicer, model) in fitted.items():
        scored_valid = model.transform(slicer.transform(scored_valid))
        scored_test = model.transform(slicer.transform(scored_test))
    prob = [models.positive_probability(f"_prob_{c}").alias(c) for c in LABELS]
    valid_scores = scored_valid.select(ID, *prob)
    auc = metrics.roc_auc(_long_scores(valid_scores, valid_part), ["label"])
    _report(spark, data_dir, auc, job, "validation_auc")
    return _submission(spark, data_dir, scored_test.select(ID, *prob), job)


# Forest job: raw-count word 1-2-grams of 2+ characters, stop words removed.
FOREST_WORD = WordBlock(800_000, 2, stop_words=True, sublinear=False)


def sentiment_forest_blend(spark: SparkSession, data_dir: str, trees: int = 300, seed: int = 42,
                           base_model: str = "gru_folds", w: float = 0.8) -> DataFrame:
    """Polarity word appended, random forest per label on TF-IDF, blended into a base model.

    Final = sqrt(a * (w a + (1 - w) f)) with every input clipped, where a
    is the base model's score and f the forest's; where a is missing, f.
    """
    job = "sentiment_forest_blend"
    lexicon = read_table(spark, data_dir, "polarity_lexicon")

    def with_polarity(df):
        filled = df.withColumn("_text", text.fill_missing(TEXT, "unknown"))
        pol = enrich.polarity(filled, ID, text.regex_tokens("_text"), lexicon)
        return filled.join(pol, ID).withColumn(
            "_text", F.concat(F.col("_text"), F.lit(" "), enrich.polarity_word(F.col("polarity"))))

    train = with_polarity(train_clean(spark, data_dir))
    test = with_polarity(test_distinct(spark, data_dir))
    view = StackedTfidf(train.select("_text").unionByName(test.select("_text")), FOREST_WORD, None)
    train_vec = view.vectors(spark, train, [ID, *LABELS], "forest-train")
    test_vec = view.vectors(spark, test, [ID], "forest-test")
    fitted = models.fit_forest(train_vec, LABELS, trees=trees, seed=seed)
    train_scores = models.score(train_vec, fitted, [ID])
    error = metrics.subset_error(_long_scores(train_scores, train_vec).withColumn("_all", F.lit(1)),
                                 ["_all"], ID)
    _report(spark, data_dir, error.select("error"), job, "train_subset_error")
    forest = models.score(test_vec, fitted, [ID])
    base = blend.model_means(read_table(spark, data_dir, "model_scores"), [base_model]).drop("model")
    joined = forest.join(base.select(ID, *[F.col(c).alias(f"_a_{c}") for c in LABELS]), ID, "left")
    out = []
    for c in LABELS:
        a = blend.clip(F.col(f"_a_{c}"))
        f = blend.clip(F.col(c))
        mixed = blend.clip(F.sqrt(a * blend.clip(F.lit(w) * a + F.lit(1.0 - w) * f)))
        out.append(F.coalesce(mixed, F.col(c)).alias(c))
    return _submission(spark, data_dir, joined.select(ID, *out), job)
