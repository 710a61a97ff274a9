"""Score-file jobs: loading, auditing, rescaling and blending upstream models' scores.

Repeated (model, comment) rows are averaged per label over non-null values
before anything else; a model without a score for a comment yields null.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.operators import blend
from labelflow.session import source_output, write_json_report
from labelflow.sources.corpus import ID, write_csv
from labelflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Preset five-model ensemble weights.
FIVE_MODEL_WEIGHTS = {"gru_pool_a": 4, "gru_pool_b": 3, "gru_pool_slang": 2,
                      "linear_tfidf": 1, "mlp_two_view": 2}
# Preset nine-term ensemble weights, blended with the anchor model.
NINE_TERM_WEIGHTS = {"gru_pool_a": 4, "gru_pool_b": 3, "gru_pool_slang": 3, "gru_lemma": 2,
                     "cnn_lstm_a": 4, "cnn_lstm_b": 5, "cnn_gru": 4, "linear_tfidf": 1,
                     "mlp_two_view": 2}
ANCHOR_MODEL = "gru_folds"
# Rescaled four-model ensemble weights.
RESCALED_WEIGHTS = {"boosted_tfidf": 0.15, "gru_pool_a": 0.4, "linear_tfidf": 0.15, "cnn_lstm_a": 0.3}
# Members combined like fold outputs.
FOLD_LIKE_MEMBERS = ["gru_pool_a", "gru_pool_b", "gru_pool_slang"]


#: Models of the plain and of the two-stage blend, and the latter's weight of its base.
GEOMETRIC_MODELS = ["gru_pool_a", "cnn_lstm_a"]
TWO_STAGE_MODELS, TWO_STAGE_WEIGHT = ["gru_folds", "linear_tfidf"], 0.8


def rescaled(weights: dict[str, float], label: str) -> Column:
    """Weighted sum of scores that are rescaled by each model's bounds, columns ``lo_``, ``hi_``."""
    return sum((F.lit(float(w)) * blend.rescale(
        blend.score(m, label), F.col(f"lo_{m}_{label}"), F.col(f"hi_{m}_{label}"))
        for m, w in weights.items()), F.lit(0.0))


def with_bounds(wide: DataFrame, models: list[str]) -> DataFrame:
    """Adds the lowest and highest score of each model and label over all rows of ``wide``."""
    bounds = wide.agg(*[f(blend.score(m, c)).alias(f"{name}_{m}_{c}") for m in models for c in LABELS
                        for f, name in ((F.min, "lo"), (F.max, "hi"))]).first()
    return wide.select("*", *[F.lit(v).cast("double").alias(k) for k, v in bounds.asDict().items()])


def anchored(label: str) -> Column:
    a = blend.clip(blend.weighted_mean(NINE_TERM_WEIGHTS, label))
    return F.sqrt(a * blend.clip(blend.score(ANCHOR_MODEL, label)))


def geometric(a: str, b: str, label: str) -> Column:
    return F.sqrt(blend.score(a, label) * blend.score(b, label))


def fold_like(exponent: float, label: str) -> Column:
    return F.pow(blend.geometric_mean(FOLD_LIKE_MEMBERS, label), F.lit(exponent))


def two_stage(base: str, other: str, w: float, label: str) -> Column:
    a, b = (blend.clip(blend.score(m, label)) for m in (base, other))
    return blend.clip(F.sqrt(a * blend.clip(F.lit(w) * a + F.lit(1.0 - w) * b)))


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "model_scores")


def _test_ids(spark, data_dir):
    return read_table(spark, data_dir, "test_comments").select(ID).distinct()


def _on_test(spark, data_dir, models):
    wide = blend.side_by_side(_scores(spark, data_dir), models)
    return blend.on_ids(wide, _test_ids(spark, data_dir))


def weighted_blend(spark: SparkSession, data_dir: str, weights: dict | None = None) -> DataFrame:
    """The preset five-model weighted mean per test comment and label."""
    weights = weights or FIVE_MODEL_WEIGHTS
    wide = _on_test(spark, data_dir, list(weights))
    return wide.select(ID, *[blend.weighted_mean(weights, c).alias(c) for c in LABELS])


def rescaled_blend(spark: SparkSession, data_dir: str, weights: dict | None = None) -> DataFrame:
    """Each model rescaled to [0, 1] over its test scores, then a fixed-weight sum."""
    weights = weights or RESCALED_WEIGHTS
    wide = with_bounds(_on_test(spark, data_dir, list(weights)), list(weights))
    return wide.select(ID, *[rescaled(weights, c).alias(c) for c in LABELS])


def anchored_geometric_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-term weighted mean, then the geometric mean with the anchor model, clipped."""
    wide = _on_test(spark, data_dir, [*NINE_TERM_WEIGHTS, ANCHOR_MODEL])
    return wide.select(ID, *[anchored(c).alias(c) for c in LABELS])


def geometric_blend(spark: SparkSession, data_dir: str, a: str = GEOMETRIC_MODELS[0],
                    b: str = GEOMETRIC_MODELS[1]) -> DataFrame:
    """sqrt(a * b) per test comment and label."""
    wide = _on_test(spark, data_dir, [a, b])
    return wide.select(ID, *[geometric(a, b, c).alias(c) for c in LABELS])


def fold_geometric_power(spark: SparkSession, data_dir: str, exponent: float = 1.4) -> DataFrame:
    """Geometric mean of the members, raised to 1.4."""
    wide = _on_test(spark, data_dir, FOLD_LIKE_MEMBERS)
    return wide.select(ID, *[fold_like(exponent, c).alias(c) for c in LABELS])


def _base_rows(spark, data_dir, models):
    wide = blend.side_by_side(_scores(spark, data_dir), models)
    return wide.where(F.col(f"{models[0]}__rows") > 0)


def join_scores(spark: SparkSession, data_dir: str, base: str = "gru_folds", other: str = "cnn_gru") -> DataFrame:
    """Base model's scores with the other model's scores beside them, suffixed '_'."""
    wide = _base_rows(spark, data_dir, [base, other])
    return wide.select(ID, *[blend.score(base, c).alias(c) for c in LABELS],
                       *[blend.score(other, c).alias(c + "_") for c in LABELS])


def two_stage_blend(spark: SparkSession, data_dir: str, base: str = TWO_STAGE_MODELS[0],
                    other: str = TWO_STAGE_MODELS[1], w: float = TWO_STAGE_WEIGHT) -> DataFrame:
    """sqrt(a * clip(w a + (1 - w) b)), every input and step clipped."""
    wide = _base_rows(spark, data_dir, [base, other])
    return wide.select(ID, *[two_stage(base, other, w, c).alias(c) for c in LABELS])


def power_scores(spark: SparkSession, data_dir: str, model: str = "gru_folds", exponent: float = 1.4) -> DataFrame:
    """One model's probabilities raised to a power; ranking unchanged."""
    means = blend.model_means(_scores(spark, data_dir), [model])
    return means.select(ID, *[F.pow(F.col(c), F.lit(exponent)).alias(c) for c in LABELS])


def clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score kept away from exactly 0 and 1, row by row."""
    scores = _scores(spark, data_dir)
    return scores.select("model", ID, *[blend.clip(F.col(c)).alias(c) for c in LABELS])


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores rescaled to [0, 1] per label."""
    return blend.minmax_scores(blend.model_means(_scores(spark, data_dir)))


def assemble_scores(spark: SparkSession, data_dir: str, model: str = "linear_tfidf") -> DataFrame:
    """Long per-label scores of one model as one wide row per test comment."""
    long = blend.unpivot_scores(_scores(spark, data_dir).where(F.col("model") == model))
    wide = blend.long_to_wide(long.select(ID, "label", "score"))
    return blend.on_ids(wide, _test_ids(spark, data_dir)).select(ID, *LABELS)


def write_submission(spark: SparkSession, data_dir: str, model: str = "gru_pool_a") -> DataFrame:
    """One model's scores on the test ids, written as a headed CSV (id, then labels)."""
    means = blend.model_means(_scores(spark, data_dir), [model]).drop("model")
    wide = blend.on_ids(means, _test_ids(spark, data_dir)).select(ID, *LABELS)
    path = source_output(spark, "write_submission", data_dir, model)
    write_csv(wide, path)
    return wide


def load_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked score files as one long table on test ids; stale ids quarantined.

    Writes the long table and the quarantine, and reports per model the
    number of scores outside [0, 1].
    """
    long = blend.unpivot_scores(_scores(spark, data_dir))
    test_ids = _test_ids(spark, data_dir)
    stale = long.join(test_ids, ID, "left_anti").withColumn("reason", F.lit("id not in test set"))
    table = blend.unpivot_scores(blend.model_means(_scores(spark, data_dir).join(test_ids, ID, "left_semi")))
    out_of_range = (long.where((F.col("score") < 0) | (F.col("score") > 1))
                    .groupBy("model").count().collect())
    report = [{"model": r["model"], "out_of_range": int(r["count"])} for r in out_of_range]
    log.info("score files: out-of-range scores %s", report)
    write_json_report(spark, report, "load_score_files", "out_of_range")
    stale.write.mode("overwrite").parquet(source_output(spark, "load_score_files", data_dir, "quarantine"))
    path = source_output(spark, "load_score_files", data_dir, "scores")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("model", ID, "label", "score")


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every model pair per label over commonly scored comments."""
    return blend.score_correlation(_scores(spark, data_dir))


def score_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: coverage of the test set, stale and repeated ids, nulls, out-of-range cells."""
    return blend.score_file_audit(_scores(spark, data_dir), _test_ids(spark, data_dir))


# SQL statements of the same results, for checks.
_MEANS = f"""means AS (SELECT model, comment_id, {", ".join(f"avg({c}) AS {c}" for c in LABELS)}
                 FROM model_scores GROUP BY model, comment_id)"""
_TEST_IDS = "test_ids AS (SELECT DISTINCT comment_id FROM test_comments)"


def _clip_sql(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest({x}, 1e-12), 1 - 1e-12) END"


def _model_sql(alias: str, model: str) -> str:
    return f"LEFT JOIN means {alias} ON {alias}.comment_id = t.comment_id AND {alias}.model = '{model}'"


def _blend_sql(models: list[str], expr) -> str:
    aliases = {m: f"m{i}" for i, m in enumerate(models)}
    joins = "\n".join(_model_sql(a, m) for m, a in aliases.items())
    cols = ", ".join(f"{expr(aliases, c)} AS {c}" for c in LABELS)
    return f"WITH {_MEANS}, {_TEST_IDS}\nSELECT t.comment_id, {cols}\nFROM test_ids t\n{joins}"


def _weighted_sql(weights, aliases, c):
    total = " + ".join(f"{float(w)} * {aliases[m]}.{c}" for m, w in weights.items())
    return f"({total}) / {float(sum(weights.values()))}"


WEIGHTED_BLEND_SQL = _blend_sql(list(FIVE_MODEL_WEIGHTS),
                                lambda a, c: _weighted_sql(FIVE_MODEL_WEIGHTS, a, c))

GEOMETRIC_BLEND_SQL = _blend_sql(["gru_pool_a", "cnn_lstm_a"], lambda a, c: f"sqrt(m0.{c} * m1.{c})")

FOLD_GEOMETRIC_POWER_SQL = _blend_sql(FOLD_LIKE_MEMBERS, lambda a, c: (
    f"pow(CASE WHEN m0.{c} IS NULL OR m1.{c} IS NULL OR m2.{c} IS NULL THEN NULL "
    f"WHEN m0.{c} = 0 OR m1.{c} = 0 OR m2.{c} = 0 THEN 0.0 "
    f"ELSE exp((ln(m0.{c}) + ln(m1.{c}) + ln(m2.{c})) / 3) END, 1.4)"))

ANCHORED_GEOMETRIC_BLEND_SQL = _blend_sql([*NINE_TERM_WEIGHTS, ANCHOR_MODEL], lambda a, c: (
    f"sqrt({_clip_sql(_weighted_sql(NINE_TERM_WEIGHTS, a, c))} * {_clip_sql(a[ANCHOR_MODEL] + '.' + c)})"))

RESCALED_BLEND_SQL = f"""WITH {_MEANS}, {_TEST_IDS},
on_test AS (SELECT m.* FROM means m JOIN test_ids USING (comment_id)),
bounds AS (SELECT model, {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in LABELS)}
           FROM on_test GROUP BY model),
scaled AS (SELECT o.model, o.comment_id, {", ".join(
    f"CASE WHEN o.{c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 0.0 "
    f"ELSE (o.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) END AS {c}" for c in LABELS)}
           FROM on_test o JOIN bounds b USING (model))
SELECT t.comment_id, {", ".join(
    "(" + " + ".join(f"{w} * s{i}.{c}" for i, w in enumerate(RESCALED_WEIGHTS.values())) + f") AS {c}"
    for c in LABELS)}
FROM test_ids t
{chr(10).join(f"LEFT JOIN scaled s{i} ON s{i}.comment_id = t.comment_id AND s{i}.model = '{m}'"
              for i, m in enumerate(RESCALED_WEIGHTS))}"""

JOIN_SCORES_SQL = f"""WITH {_MEANS}
SELECT a.comment_id, {", ".join(f"a.{c} AS {c}" for c in LABELS)}, {", ".join(f'b.{c} AS "{c}_"' for c in LABELS)}
FROM means a LEFT JOIN means b ON b.comment_id = a.comment_id AND b.model = 'cnn_gru'
WHERE a.model = 'gru_folds'"""

def _two_stage_sql(c: str, w: float = 0.8) -> str:
    a, b = _clip_sql(f"a.{c}"), _clip_sql(f"b.{c}")
    mixed = _clip_sql(f"{w} * {a} + {1.0 - w} * {b}")
    return _clip_sql(f"sqrt({a} * {mixed})")


TWO_STAGE_BLEND_SQL = f"""WITH {_MEANS}
SELECT a.comment_id, {", ".join(f"{_two_stage_sql(c)} AS {c}" for c in LABELS)}
FROM means a LEFT JOIN means b ON b.comment_id = a.comment_id AND b.model = 'linear_tfidf'
WHERE a.model = 'gru_folds'"""

POWER_SCORES_SQL = f"""WITH {_MEANS}
SELECT comment_id, {", ".join(f"pow({c}, 1.4) AS {c}" for c in LABELS)} FROM means WHERE model = 'gru_folds'"""

CLIP_SCORES_SQL = f"""SELECT model, comment_id, {", ".join(f"{_clip_sql(c)} AS {c}" for c in LABELS)}
FROM model_scores"""

MINMAX_SCORES_SQL = f"""WITH {_MEANS},
bounds AS (SELECT model, {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in LABELS)}
           FROM means GROUP BY model)
SELECT m.model, m.comment_id, {", ".join(
    f"CASE WHEN m.{c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 0.0 "
    f"ELSE (m.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) END AS {c}" for c in LABELS)}
FROM means m JOIN bounds b USING (model)"""

ASSEMBLE_SCORES_SQL = _blend_sql(["linear_tfidf"], lambda a, c: f"m0.{c}")
WRITE_SUBMISSION_SQL = _blend_sql(["gru_pool_a"], lambda a, c: f"m0.{c}")

LOAD_SCORE_FILES_SQL = f"""WITH {_TEST_IDS},
long AS (SELECT model, comment_id, label, score
         FROM model_scores UNPIVOT INCLUDE NULLS (score FOR label IN ({", ".join(LABELS)})))
SELECT model, comment_id, label, avg(score) AS score
FROM long WHERE comment_id IN (SELECT comment_id FROM test_ids) GROUP BY model, comment_id, label"""

SCORE_FILE_AUDIT_SQL = f"""WITH {_TEST_IDS},
per_id AS (SELECT model, comment_id, count(*) AS n,
                  sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in LABELS)}) AS nulls,
                  sum({" + ".join(f"CAST(coalesce({c} < 0 OR {c} > 1, false) AS INTEGER)" for c in LABELS)}) AS bad
           FROM model_scores GROUP BY model, comment_id)
SELECT model, sum(n) AS rows,
       count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM test_ids)) AS scored,
       (SELECT count(*) FROM test_ids) - count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM test_ids))
           AS missing,
       count(*) FILTER (WHERE comment_id NOT IN (SELECT comment_id FROM test_ids)) AS stale,
       count(*) FILTER (WHERE n > 1) AS repeated, sum(nulls) AS null_cells, sum(bad) AS out_of_range
FROM per_id GROUP BY model"""

SCORE_CORRELATION_SQL = f"""WITH {_MEANS},
long AS (SELECT model, comment_id, label, score FROM means UNPIVOT (score FOR label IN ({", ".join(LABELS)}))),
pairs AS (SELECT a.label, a.model AS model_a, b.model AS model_b, a.score AS x, b.score AS y
          FROM long a JOIN long b ON a.comment_id = b.comment_id AND a.label = b.label AND a.model < b.model),
models AS (SELECT DISTINCT model FROM model_scores),
all_pairs AS (SELECT l.label, a.model AS model_a, b.model AS model_b
              FROM (SELECT UNNEST([{", ".join(f"'{c}'" for c in LABELS)}]) AS label) l, models a, models b
              WHERE a.model < b.model),
stats AS (SELECT label, model_a, model_b, count(*) AS n, covar_pop(x, y) AS c,
                 stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM pairs GROUP BY ALL)
SELECT p.label, p.model_a, p.model_b,
       CASE WHEN coalesce(s.n, 0) >= 2 AND s.sx > 0 AND s.sy > 0 THEN s.c / (s.sx * s.sy) END AS correlation,
       coalesce(s.n, 0) AS rows
FROM all_pairs p LEFT JOIN stats s USING (label, model_a, model_b)"""
