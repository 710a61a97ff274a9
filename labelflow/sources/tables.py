"""Declared schemas and readers for the tables the jobs work on.

Every read declares its schema, so a file whose columns drift fails fast
instead of silently changing types (an id such as ``001e5`` stays a string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labelflow import LABELS


def _labels(kind):
    return [T.StructField(label, kind, True) for label in LABELS]


SCHEMAS: dict[str, T.StructType] = {
    "train_comments": T.StructType(
        [T.StructField("comment_id", T.StringType(), True),
         T.StructField("comment_text", T.StringType(), True), *_labels(T.IntegerType())]),
    "test_comments": T.StructType(
        [T.StructField("comment_id", T.StringType(), True),
         T.StructField("comment_text", T.StringType(), True),
         T.StructField("received_at", T.TimestampType(), True)]),
    "model_scores": T.StructType(
        [T.StructField("model", T.StringType(), True),
         T.StructField("comment_id", T.StringType(), True), *_labels(T.DoubleType())]),
    "train_scores": T.StructType(
        [T.StructField("model", T.StringType(), True),
         T.StructField("comment_id", T.StringType(), True), *_labels(T.DoubleType())]),
    "word_vectors": T.StructType(
        [T.StructField("word", T.StringType(), True),
         T.StructField("vector", T.ArrayType(T.FloatType(), True), True)]),
    "slang_rules": T.StructType(
        [T.StructField("rule_no", T.IntegerType(), True),
         T.StructField("kind", T.StringType(), True),
         T.StructField("pattern", T.StringType(), True),
         T.StructField("replacement", T.StringType(), True)]),
    "polarity_lexicon": T.StructType(
        [T.StructField("word", T.StringType(), True),
         T.StructField("polarity", T.DoubleType(), True)]),
    "word_translations": T.StructType(
        [T.StructField("src_lang", T.StringType(), True),
         T.StructField("dst_lang", T.StringType(), True),
         T.StructField("token", T.StringType(), True),
         T.StructField("translation", T.StringType(), True)]),
    "token_tags": T.StructType(
        [T.StructField("token", T.StringType(), True),
         T.StructField("tag", T.StringType(), True)]),
    "lemma_forms": T.StructType(
        [T.StructField("token", T.StringType(), True),
         T.StructField("pos", T.StringType(), True),
         T.StructField("lemma", T.StringType(), True)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    The file's own schema is checked against the declaration first: a
    missing column or a changed type raises instead of reading nulls.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise ValueError(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(path)
