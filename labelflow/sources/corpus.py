"""Corpus reads: the clean training table, the distinct test table, CSV IO.

Training files arrive dirty: exact repeated rows, and ids that come back with
a flipped label or edited text.  The clean training table keeps one row per
id whose rows all agree, and drops ids whose rows conflict.  Conflicts are
found on row hashes, so only the rows that stay carry their text to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow import LABELS
from labelflow.session import materialize

ID = "comment_id"
TEXT = "comment_text"


def conflicting_ids(train: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Ids with more than one distinct row, found by two hashes per row."""
    values = [F.coalesce(F.col(TEXT), F.lit("")), F.col(TEXT).isNull(),
              *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in labels]]
    hashes = train.select(ID, F.xxhash64(*values).alias("_a"), F.hash(*values).alias("_b"))
    return (hashes.groupBy(ID).agg(*[f(c).alias(f"{f.__name__}{c}") for f in (F.min, F.max)
                                     for c in ("_a", "_b")])
            .where("min_a <> max_a or min_b <> max_b").select(ID))


def clean_train(train: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Distinct rows of ``train`` minus every id that has more than one distinct row.

    Only hashes are compared to find the few conflicting ids; texts are
    shuffled once, to drop repeated rows.
    """
    rows = train.select(ID, TEXT, *labels)
    return rows.join(conflicting_ids(train, labels), ID, "left_anti").distinct()


def distinct_test(test: DataFrame) -> DataFrame:
    """One row per test id; repeated deliveries of an id are identical copies."""
    return test.dropDuplicates([ID])


def split_train_quarantine(train: DataFrame, labels: list[str] = LABELS):
    """Clean training rows and the quarantined rows with a reason.

    Returns ``(clean, quarantine)``.  A row is bad when a label is not 0 or 1;
    an id is conflicting when its rows, bad ones included, are not all
    identical.  The conflicting ids are written once (see ``session.materialize``).
    """
    bad_label = F.lit(False)
    for c in labels:
        bad_label = bad_label | F.col(c).isNull() | ~F.col(c).isin(0, 1)
    flagged = train.withColumn("_bad", bad_label)
    bad_rows = (flagged.where("_bad").drop("_bad")
                .withColumn("reason", F.lit("label outside {0, 1}")))
    good = flagged.where(~F.col("_bad")).drop("_bad")
    conflicts = materialize(train.sparkSession, conflicting_ids(train, labels), "conflicts")
    clean = good.select(ID, TEXT, *labels).join(conflicts, ID, "left_anti").distinct()
    conflicting = (good.join(conflicts, ID, "left_semi")
                   .withColumn("reason", F.lit("id has conflicting rows")))
    return clean, bad_rows.unionByName(conflicting)


def union_corpus(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test comments as one corpus, separable again by ``split``."""
    return (train.select(F.lit("train").alias("split"), ID, TEXT)
            .unionByName(test.select(F.lit("test").alias("split"), ID, TEXT)))


def fill_text(col: Column | str, placeholder: str) -> Column:
    """Null text becomes ``placeholder``; empty or 'NA' texts stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(placeholder))


# CSV exchange format of the corpus and score files: quoted multi-line text,
# doubled quotes, no trimming, so texts round-trip byte for byte.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": "",
}


def corpus_schema(labels: list[str] | None) -> T.StructType:
    fields = [T.StructField(ID, T.StringType(), True), T.StructField(TEXT, T.StringType(), True)]
    fields += [T.StructField(c, T.IntegerType(), True) for c in labels or []]
    return T.StructType(fields)


def read_corpus_csv(spark: SparkSession, path: str, labels: list[str] | None = LABELS,
                    partitions: int | None = None) -> DataFrame:
    """Read a headed CSV corpus with quoted, multi-line text.

    Multi-line CSV cannot be split inside a file, so each file is one task;
    ``partitions`` spreads the rows out again before heavy text work.
    """
    reader = spark.read.schema(corpus_schema(labels)).option("mode", "FAILFAST")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    # Stands for a field with nothing in it, so that a quoted empty text stays empty.
    df = reader.option("nullValue", "\0").csv(path)
    return df.repartition(partitions) if partitions else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV that ``read_corpus_csv`` reads back exactly."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if v is not None and k != "multiLine":
            writer = writer.option(k, v)
    # An empty text is written as "" and a null as nothing, so both come back.
    writer.option("emptyValue", '""').option("quoteAll", "false").csv(path)
