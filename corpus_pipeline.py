"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the previous one kept.  The result of every
stage is written as Parquet and read again, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.llm.contamination import drop_contaminated
from labelflow.llm.near_duplicates import drop_near_duplicates
from labelflow.llm.packing import packed_sequences
from labelflow.llm.quality import CompressionClassifier, drop_low_quality
from labelflow.llm.toxicity import SentenceToxicity, drop_toxic
from labelflow.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_low_quality(docs, CompressionClassifier.fit(docs, labels))


def keep_civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic sentences, as learnt from labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, SentenceToxicity.fit(docs, labels))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def keep_unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length with the documents packed into them."""
    return packed_sequences(spark, docs)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", keep_civil_text),
    ("near duplicates", keep_one_of_copies),
    ("benchmark passages", keep_unseen_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
