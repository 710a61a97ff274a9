"""Inputs shared by the jobs: clean corpora and fitted vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.operators import features as feats
from labelflow.operators import grams, vocab
from labelflow.sources.corpus import ID, TEXT, clean_train, distinct_test
from labelflow.sources.tables import read_table

WORD_TERMS = 10_000
CHAR_TERMS = 50_000
VOCAB_WORDS = 30_000


def train_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_train(read_table(spark, data_dir, "train_comments"))


def test_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_test(read_table(spark, data_dir, "test_comments"))


def all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of both tables, repeats included, as (part, id, text).

    part is 0 for training rows and 1 for test rows, so (part, id, text)
    orders documents train first, then by id, then by text (null first).
    """
    train = read_table(spark, data_dir, "train_comments").select(
        F.lit(0).alias("part"), ID, TEXT)
    test = read_table(spark, data_dir, "test_comments").select(F.lit(1).alias("part"), ID, TEXT)
    return train.unionByName(test)


def with_doc_order(docs: DataFrame) -> DataFrame:
    """Adds ``_text_rank``: the rank of a text among the distinct texts sharing (part, id).

    Document order is (part, id, text with null first); carrying this small
    rank instead of the text keeps the order key cheap to shuffle.  Hashes
    find the few ids that have several texts; only those texts are ranked,
    each distinct one once.
    """
    digest = F.when(F.col(TEXT).isNull(), F.lit("")).otherwise(
        F.md5(F.concat(F.lit("t"), F.col(TEXT))))
    keyed = docs.withColumn("_digest", digest)
    several = (docs.select("part", ID, F.xxhash64(TEXT, F.col(TEXT).isNull()).alias("_hash"))
               .groupBy("part", ID).agg(F.min("_hash").alias("_a"), F.max("_hash").alias("_b"))
               .where("_a <> _b"))
    texts = (keyed.join(several, ["part", ID], "left_semi")
             .groupBy("part", ID, "_digest").agg(F.first(TEXT).alias("_t")))
    w = Window.partitionBy("part", ID).orderBy(F.col("_t").asc_nulls_first())
    ranks = texts.select("part", ID, "_digest", F.dense_rank().over(w).alias("_text_rank"))
    return (keyed.join(ranks, ["part", ID, "_digest"], "left").drop("_digest")
            .withColumn("_text_rank", F.coalesce("_text_rank", F.lit(1))))


def doc_order() -> Column:
    return F.struct("part", ID, "_text_rank")


def doc_bucket() -> Column:
    return F.concat(F.col("part").cast("string"), F.substring(ID, 1, 3))


def split_word_vocab(spark: SparkSession, data_dir: str, num_words: int = VOCAB_WORDS) -> DataFrame:
    """Frequency vocabulary of split words over both tables: (token_id, word, count)."""
    docs = with_doc_order(all_texts(spark, data_dir))
    return vocab.frequency_vocab(docs, text.split_words(TEXT), doc_order(), num_words)


def word_terms(spark: SparkSession, data_dir: str, max_features: int = WORD_TERMS) -> DataFrame:
    """Word 1-gram terms fitted on every row of both tables (null text is one space)."""
    docs = all_texts(spark, data_dir)
    return feats.fit_terms(docs, text.regex_tokens(text.fill_missing(TEXT, " ")), max_features)


def char_terms(spark: SparkSession, data_dir: str, max_features: int = CHAR_TERMS) -> DataFrame:
    """Character 2-6-gram terms fitted on every row of both tables."""
    return grams.fit_grams(all_texts(spark, data_dir), text.char_text(text.fill_missing(TEXT, " ")),
                           max_features)


def select_labels(table: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The id and the labels; by default these are all columns but the id and the text."""
    chosen = labels if labels is not None else [c for c in table.columns if c not in (ID, TEXT)]
    return table.select(ID, *[F.col(f"`{c}`") for c in chosen])
