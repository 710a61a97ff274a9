"""Model jobs: fit on the clean training table, score the distinct test comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.operators import features as feats
from labelflow.operators.logistic import fit_logistic
from labelflow.operators.partitioning import spread_by
from labelflow.plans.common import WORD_TERMS, test_distinct, train_clean, word_terms
from labelflow.sources.corpus import ID, TEXT


def word_vectors_for(spark, docs: DataFrame, terms: DataFrame, keep: list[str], name: str):
    weights = feats.term_weights(terms, text.regex_tokens(TEXT), sublinear=True)
    return feats.assemble_blocks(spark, spread_by(docs.select(*keep, TEXT), ID), ID, [(weights, 0)], WORD_TERMS,
                                 name=name, keep=keep)


def most_likely_toxic(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` test comments most likely to be toxic, with their severe_toxic score.

    Word TF-IDF fitted on both tables; one logistic model each for toxic
    and severe_toxic, trained on the clean training table.
    """
    labels = ["toxic", "severe_toxic"]
    terms = word_terms(spark, data_dir, WORD_TERMS).cache()
    train = word_vectors_for(spark, train_clean(spark, data_dir), terms, [ID, *labels], "mlt-train")
    test = word_vectors_for(spark, test_distinct(spark, data_dir), terms, [ID], "mlt-test")
    fitted = fit_logistic(train, {c: c for c in labels}, WORD_TERMS)
    scored = fitted.scores(test, [ID])
    best = scored.orderBy(F.desc("toxic"), F.asc(ID)).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("toxic"), F.asc(ID))).cast("int").alias("rank"),
        ID, "toxic", "severe_toxic")
