"""Corpus jobs: the clean training table, its splits and folds, label views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.operators import labels as label_ops
from labelflow.operators import splits
from labelflow.plans import sql as _sql
from labelflow.plans.common import train_clean
from labelflow.session import source_output
from labelflow.sources.corpus import ID, TEXT, split_train_quarantine
from labelflow.sources.tables import read_table


def load_train_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw training file, quarantine bad rows, write the clean table.

    The read checks the file's schema.  Rows with a label outside {0, 1}
    and every row of an id with conflicting rows go to the quarantine with
    a reason.  Both tables are overwritten on rerun, never appended to.
    """
    raw = read_table(spark, data_dir, "train_comments")
    clean, quarantine = split_train_quarantine(raw)
    clean_path = source_output(spark, "load_train_corpus", data_dir, "clean")
    quarantine_path = source_output(spark, "load_train_corpus", data_dir, "quarantine")
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(clean_path)
    return written.select(ID, TEXT, *[F.col(c).cast("int").alias(c) for c in LABELS])


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A random but repeatable order of the clean training comments."""
    return splits.seeded_positions(train_clean(spark, data_dir).select(ID), ID, seed).select(
        ID, F.col("position").cast("bigint").alias("position"))


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                  seed: int = 2018) -> DataFrame:
    """A seeded validation part of exactly ceil(fraction * n) clean training comments."""
    return splits.holdout_split(train_clean(spark, data_dir).select(ID), ID, fraction, seed).select(
        ID, "is_validation")


def tail_split(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """The last ``fraction`` of clean training comments in id order are validation."""
    return splits.tail_split(train_clean(spark, data_dir).select(ID), ID, fraction).select(
        ID, "is_validation")


def contiguous_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten contiguous folds in id order, the last taking the remainder."""
    return splits.contiguous_folds(train_clean(spark, data_dir).select(ID), ID, k).select(ID, "fold")


def shuffled_folds(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Twenty repeatable random folds whose sizes differ by at most one."""
    return splits.shuffled_folds(train_clean(spark, data_dir).select(ID), ID, k, seed).select(ID, "fold")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three unshuffled folds per label that keep each class's balance."""
    long = label_ops.unpivot_labels(train_clean(spark, data_dir).select(ID, *LABELS), [ID])
    return splits.stratified_folds(long, ID, k).select("label", ID, "fold")


def positive_rows_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, comment) for every label set on a clean training comment."""
    return label_ops.positive_rows(train_clean(spark, data_dir), ID, [TEXT])


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of comments carrying both labels of every label pair, with the row count."""
    return label_ops.label_cooccurrence(train_clean(spark, data_dir).select(*LABELS))


def label_cooccurrence_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of distinct labels: rows with both, lift over independence, P(b | a).

    Shows which labels travel together (an insult is often also obscene)
    beyond what their separate rates predict, over the clean training table.
    """
    pairs = label_ops.label_cooccurrence(train_clean(spark, data_dir).select(*LABELS))
    return label_ops.cooccurrence_lift(pairs)


# SQL statements of the same results, for checks.
POSITIVE_ROWS_BY_LABEL_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE}
SELECT label, comment_id, comment_text
FROM clean_train UNPIVOT (value FOR label IN ({_sql.LABEL_LIST})) WHERE value = 1"""

LABEL_SUMMARY_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE}, long AS {_sql.labels_long('clean_train')}
SELECT a.label AS label_a, b.label AS label_b,
       count(*) FILTER (WHERE a.value = 1 AND b.value = 1) AS both,
       (SELECT count(*) FROM clean_train) AS rows
FROM long a JOIN long b USING (comment_id) GROUP BY a.label, b.label"""

LABEL_COOCCURRENCE_LIFT_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE}, long AS {_sql.labels_long('clean_train')},
pairs AS (SELECT a.label AS label_a, b.label AS label_b,
                 count(*) FILTER (WHERE a.value = 1 AND b.value = 1) AS "both",
                 (SELECT count(*) FROM clean_train) AS rows
          FROM long a JOIN long b USING (comment_id) GROUP BY a.label, b.label),
singles AS (SELECT label_a AS label, "both" AS n FROM pairs WHERE label_a = label_b)
SELECT p.label_a, p.label_b, p."both",
       CASE WHEN sa.n > 0 AND sb.n > 0 THEN CAST(p."both" AS DOUBLE) * p.rows / (sa.n * sb.n) END AS lift,
       CASE WHEN sa.n > 0 THEN CAST(p."both" AS DOUBLE) / sa.n END AS p_b_given_a
FROM pairs p JOIN singles sa ON sa.label = p.label_a JOIN singles sb ON sb.label = p.label_b
WHERE p.label_a <> p.label_b"""

TAIL_SPLIT_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
r AS (SELECT comment_id, row_number() OVER (ORDER BY comment_id) - 1 AS q, count(*) OVER () AS n FROM clean_train)
SELECT comment_id, q >= floor(n * 0.9) AS is_validation FROM r"""

CONTIGUOUS_FOLDS_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
r AS (SELECT comment_id, row_number() OVER (ORDER BY comment_id) - 1 AS q, count(*) OVER () AS n FROM clean_train)
SELECT comment_id, CAST(least(floor(q / floor(n / 10)), 9) AS INTEGER) AS fold FROM r"""

STRATIFIED_FOLDS_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE}, long AS {_sql.labels_long('clean_train')},
r AS (SELECT label, comment_id, row_number() OVER (PARTITION BY label, value ORDER BY comment_id) - 1 AS q,
             count(*) OVER (PARTITION BY label, value) AS c FROM long)
SELECT label, comment_id, CAST(floor(q * 3 / c) AS INTEGER) AS fold FROM r"""

LOAD_TRAIN_CORPUS_SQL = f"""WITH clean AS (SELECT comment_id, any_value(comment_text) AS comment_text,
                 {", ".join(f"any_value({c}) AS {c}" for c in LABELS)}
          FROM (SELECT DISTINCT comment_id, comment_text, {_sql.LABEL_LIST} FROM train_comments)
          GROUP BY comment_id HAVING count(*) = 1)
SELECT comment_id, comment_text, {_sql.LABEL_LIST} FROM clean
WHERE {" AND ".join(f"{c} IN (0, 1)" for c in LABELS)}"""
