"""Folders of score files: one headed CSV per model, named after it."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.sources.corpus import CSV_OPTIONS, ID


def _spans_lines(spark: SparkSession, files: list[str]) -> bool:
    """Whether a quoted field holds a line break: then its first line has an unpaired quote.

    Carriage returns count too, as Spark would end a line at each.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return bool(spark.read.option("lineSep", "\n").text(files).agg(
        F.max((quotes % 2 == 1) | F.contains(line, F.lit("\r")))).first()[0])


def read_score_folder(spark: SparkSession, folder: str, labels: list[str] = LABELS) -> DataFrame:
    """One row per line of every ``<model>.csv`` in ``folder``: ``model``, the id and the scores.

    Characters that a file name cannot hold are written as ``%`` and two hex
    digits.  Columns are found by their names in each file's header, the id as
    ``id``.  Ids stay text, an empty one empty; an empty score is null.  Large
    files are read by many tasks, unless ids hold line breaks.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(f.getPath().getName() for f in files if f.getPath().getName().endswith(".csv"))
    options = {k: v for k, v in CSV_OPTIONS.items() if v is not None}
    if names:
        options["multiLine"] = _spans_lines(spark, [f"{folder}/{name}" for name in names])
    reader = spark.read.option("nullValue", "\0").options(**options)
    tables = [reader.csv(f"{folder}/{name}").select(
        F.lit(unquote(name[:-len(".csv")])).alias("model"), F.coalesce("id", F.lit("")).alias(ID),
        *[F.when(F.col(c) != "", F.col(c)).cast("double").alias(c) for c in labels])
        for name in names]
    if not tables:
        scores = ", ".join(f"{c} double" for c in labels)
        return spark.createDataFrame([], f"model string, {ID} string, {scores}")
    return reduce(DataFrame.unionByName, tables)
