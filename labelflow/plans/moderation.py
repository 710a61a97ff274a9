"""Decisions on comments from many models' scores: which to flag, which labels to doubt, and
which words mislead the models.

Cut-offs and checks come from out-of-fold scores of the labelled comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.functions import text
from labelflow.operators import blend, metrics
from labelflow.plans import sql as _sql
from labelflow.plans.blend_jobs import FIVE_MODEL_WEIGHTS
from labelflow.plans.common import train_clean
from labelflow.session import materialize, write_json_report
from labelflow.sources.corpus import ID, TEXT
from labelflow.sources.tables import read_table


def _blends(spark: SparkSession, data_dir: str, table: str, labels: list[str] = LABELS) -> DataFrame:
    """Per comment, the five-model blend of each label over the models that scored it."""
    wide = blend.side_by_side(read_table(spark, data_dir, table), list(FIVE_MODEL_WEIGHTS))
    return wide.select(ID, *[blend.known_mean(FIVE_MODEL_WEIGHTS, c).alias(f"p_{c}") for c in labels])


def flag_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test comment and label, whether its blend reaches the cut-off of highest F1.

    Cut-offs are learnt on the labelled comments and reported.  A label that no labelled
    comment has flags nothing; a comment without any score has null.
    """
    labelled = _blends(spark, data_dir, "train_scores").join(
        train_clean(spark, data_dir).select(ID, *LABELS), ID)
    rows = labelled.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("label"), F.col(f"p_{c}").alias("score"), F.col(c).alias("y")) for c in LABELS])))
    found = {r.label: r for r in metrics.best_cutoffs(materialize(spark, rows, "flag-scores"), ["label"]).collect()}
    report = [(c, found[c].cutoff, found[c].f1) if c in found else (c, None, None) for c in LABELS]
    write_json_report(spark, report, "flag_comments", "cutoffs", source_dir=data_dir,
                      schema="label string, cutoff double, f1 double")
    test = blend.on_ids(_blends(spark, data_dir, "model_scores"),
                        read_table(spark, data_dir, "test_comments").select(ID).distinct())
    return test.select(ID, *[F.when(F.col(f"p_{c}").isNotNull(), F.col(f"p_{c}") >= F.lit(
        cutoff if cutoff is not None else float("inf"))).alias(c) for c, cutoff, _ in report])


def misjudged_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of training comments that more than half of the models contradict."""
    train = materialize(spark, train_clean(spark, data_dir), "clean-train")
    means = blend.model_means(read_table(spark, data_dir, "train_scores")).select(
        ID, *[F.round(c, 12).alias(f"p_{c}") for c in LABELS])
    judged = means.join(train.select(ID, *LABELS), ID).groupBy(ID).agg(*[F.struct(
        F.lit(c).alias("label"), F.first(c).alias("given"), F.count(f"p_{c}").alias("models"),
        F.count_if(~metrics.correct(f"p_{c}", c)).alias("wrong"), F.avg(f"p_{c}").alias("mean_score"))
        .alias(f"_{c}") for c in LABELS])
    doubted = judged.select(ID, F.inline(F.array(*[f"_{c}" for c in LABELS]))).where("2 * wrong > models")
    return doubted.join(train.select(ID, TEXT), ID)


def word_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, how well the toxic blend tells harmless comments with it from toxic ones without.

    A ``word_auc`` below ``overall_auc`` means that the word makes harmless comments look toxic.
    Pairs of comments are never formed: those above a harmless comment come from running
    counts over all comments, less the toxic ones that hold the word too.
    """
    scored = _blends(spark, data_dir, "train_scores", ["toxic"]).where("p_toxic is not null").join(
        train_clean(spark, data_dir), ID).select(TEXT, F.col("p_toxic").alias("score"), F.col("toxic").alias("y"))
    scored = materialize(spark, scored, "audit-scores")
    scored = scored.withColumn("_b", metrics.score_bucket(scored))
    steps = materialize(spark, metrics.with_counts_below(metrics.tally(scored, ["_b"]), []), "audit-counts")
    toxic, harmless, pairs = steps.agg(F.sum("_pos"), F.sum("_neg"), metrics.ordered_pairs()).first()
    overall = pairs / (2 * toxic * harmless) if toxic and harmless else None
    # Twice the toxic comments that score higher, and once those that score the same.
    above = F.lit(2.0) * (F.lit(toxic or 0.0) - F.col("_pos_below")) - F.col("_pos")
    words = scored.join(steps.select("score", above.alias("_above")), "score").select(
        F.explode(F.array_distinct(text.split_words(TEXT))).alias("word"), "_b", "_above", "score", "y")
    per_word = metrics.with_counts_below(
        materialize(spark, metrics.tally(words, ["word", "_b", "_above"]), "audit-words"),
        ["word"], few_groups=False)
    sums = per_word.groupBy("word").agg(
        F.sum("_neg").alias("harmless"), (F.lit(toxic or 0.0) - F.sum("_pos")).alias("_without"),
        (F.sum(F.col("_neg") * F.col("_above")) - metrics.ordered_pairs()).alias("_pairs"))
    return sums.where("harmless > 0 and _without > 0").select(
        "word", F.col("harmless").cast("bigint").alias("harmless"),
        (F.col("_pairs") / (2 * F.col("harmless") * F.col("_without"))).alias("word_auc"),
        F.lit(overall).cast("double").alias("overall_auc"))


_MODEL_WEIGHTS = ", ".join(f"('{m}', {w})" for m, w in FIVE_MODEL_WEIGHTS.items())


def _blend_cte(name: str, table: str) -> str:
    """(comment_id, label, score): weighted means over the models that scored the comment."""
    return f"""{name} AS (
    SELECT comment_id, label, round(sum(weight * p) / sum(weight), 12) AS score
    FROM (SELECT model, comment_id, label, avg(p) AS p
          FROM {table} UNPIVOT (p FOR label IN ({_sql.LABEL_LIST})) GROUP BY ALL)
    JOIN (VALUES {_MODEL_WEIGHTS}) AS weights(model, weight) USING (model)
    GROUP BY comment_id, label)"""


FLAG_COMMENTS_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
{_blend_cte("train_blend", "train_scores")},
{_blend_cte("test_blend", "model_scores")},
known AS (SELECT b.label, b.score, l.value AS y
          FROM train_blend b JOIN {_sql.labels_long("clean_train")} l USING (comment_id, label)),
rated AS (SELECT c.label, c.score, 2 * sum(k.y) FILTER (WHERE k.score >= c.score)
                 / (count(*) FILTER (WHERE k.score >= c.score) + sum(k.y)) AS f1
          FROM (SELECT DISTINCT label, score FROM known) c JOIN known k USING (label)
          GROUP BY c.label, c.score HAVING sum(k.y) > 0),
cutoffs AS (SELECT label, score AS cutoff FROM rated
            QUALIFY row_number() OVER (PARTITION BY label ORDER BY f1 DESC, score DESC) = 1),
flags AS (SELECT comment_id, label, coalesce(score >= cutoff, false) AS flag
          FROM test_blend LEFT JOIN cutoffs USING (label))
SELECT comment_id, {", ".join(f"bool_or(flag) FILTER (WHERE label = '{c}') AS {c}" for c in LABELS)}
FROM (SELECT DISTINCT comment_id FROM test_comments) LEFT JOIN flags USING (comment_id)
GROUP BY comment_id"""

MISJUDGED_COMMENTS_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
means AS (SELECT model, comment_id, label, round(avg(p), 12) AS p
          FROM train_scores UNPIVOT (p FOR label IN ({_sql.LABEL_LIST})) GROUP BY ALL)
SELECT m.comment_id, m.label, any_value(l.value) AS given, count(*) AS models,
       count(*) FILTER (WHERE (m.p > 0.5) <> (l.value = 1)) AS wrong, avg(m.p) AS mean_score,
       any_value(t.comment_text) AS comment_text
FROM means m JOIN {_sql.labels_long("clean_train")} l USING (comment_id, label)
JOIN clean_train t USING (comment_id)
GROUP BY m.comment_id, m.label HAVING 2 * wrong > models"""

WORD_BIAS_AUDIT_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
{_blend_cte("train_blend", "train_scores")},
scored AS (SELECT comment_id, score, toxic, coalesce({_sql.split_words_sql('comment_text')}, []) AS ws
           FROM clean_train JOIN train_blend USING (comment_id) WHERE label = 'toxic'),
pairs AS (SELECT h.comment_id, h.ws AS harmless_words, t.ws AS toxic_words,
                 CASE WHEN t.score > h.score THEN 1.0 WHEN t.score = h.score THEN 0.5 ELSE 0.0 END AS won
          FROM scored h JOIN scored t ON h.toxic = 0 AND t.toxic = 1),
held AS (SELECT comment_id, toxic_words, won, unnest(list_distinct(harmless_words)) AS word FROM pairs)
SELECT word, count(DISTINCT comment_id) AS harmless, avg(won) AS word_auc,
       (SELECT avg(won) FROM pairs) AS overall_auc
FROM held WHERE NOT list_contains(toxic_words, word) GROUP BY word"""
