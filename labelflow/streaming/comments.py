"""Arriving test comments as Structured Streaming jobs.

Each job reads the comment files of a folder as a stream with a declared
schema, keeps its progress in a checkpoint folder, and writes to a table
that is exactly-once across restarts: the file sink commits each
micro-batch through its own log, and complete-mode results overwrite the
table from the checkpointed state.  Repeated deliveries are dropped by
streaming de-duplication on ``comment_id`` without a watermark, so rows
arriving however late are still counted once.  That state grows with the
number of distinct ids; on a cluster, run it on the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (CountVectorizer, IDF, RegexTokenizer, SQLTransformer,
                                StopWordsRemover)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.functions.stopwords import ENGLISH_STOP_WORDS
from labelflow.functions.text import WORD_CHAR
from labelflow.operators.logistic import LogisticModels, fit_logistic
from labelflow.session import materialize, output_path, path_exists, rename_path
from labelflow.sources.corpus import ID, TEXT, clean_train
from labelflow.sources.tables import SCHEMAS, read_table

TEST_FILES = "test_comments.parquet"


def comment_stream(spark: SparkSession, source_dir: str, pattern: str = TEST_FILES,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Comment files of ``source_dir`` matching ``pattern``, read as a stream.

    A match may also be a folder of files, as Spark writes its tables.
    """
    reader = spark.readStream.schema(SCHEMAS["test_comments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern: a stream takes a plain path for a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")


def stream_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Checkpoint and table folder of one job over one source: reruns resume, sources never mix."""
    key = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, "streams", f"{job}-{key}")


def run_ingest(spark: SparkSession, source_dir: str, folder: str, pattern: str = TEST_FILES,
               max_files_per_trigger: int | None = None) -> str:
    """Append each newly arrived comment once to ``folder/table``; returns the table path."""
    table = f"{folder}/table"
    deduped = comment_stream(spark, source_dir, pattern, max_files_per_trigger).dropDuplicates([ID])
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
             .start(table))
    query.awaitTermination()
    return table


def ingest_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrived test comment once, as delivered, in a table that survives restarts."""
    table = run_ingest(spark, data_dir, stream_folder(spark, "ingest_test_stream", data_dir))
    return spark.read.schema(SCHEMAS["test_comments"]).parquet(table).select(ID, TEXT, "received_at")


def hourly_counts(stream: DataFrame) -> DataFrame:
    arrived = stream.dropDuplicates([ID]).where(F.col("received_at").isNotNull())
    return arrived.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("comments"))


def run_hourly(spark: SparkSession, source_dir: str, folder: str, pattern: str = TEST_FILES,
               max_files_per_trigger: int | None = None) -> str:
    """Maintain distinct arrivals per UTC hour in ``folder/table``; late rows update their hour."""
    table = f"{folder}/table"

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        batch.select(F.col("w.start").alias("hour_start"), "comments").write.mode("overwrite").parquet(table)

    counts = hourly_counts(comment_stream(spark, source_dir, pattern, max_files_per_trigger))
    query = (counts.writeStream.outputMode("complete").foreachBatch(overwrite)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def hourly_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arriving comments per hour of arrival, as a stream; equals the batch count."""
    table = run_hourly(spark, data_dir, stream_folder(spark, "hourly_arrivals_stream", data_dir))
    return spark.read.parquet(table).select("hour_start", "comments")


def text_pipeline(vocab_size: int = 10_000) -> Pipeline:
    """Row-wise text pipeline: word TF-IDF, which applies unchanged to a stream once fitted."""
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, coalesce({TEXT}, ' ') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=f"{WORD_CHAR}{{2,}}", gaps=False),
        StopWordsRemover(inputCol="_tokens", outputCol="_words", stopWords=ENGLISH_STOP_WORDS),
        CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=vocab_size),
        IDF(inputCol="_counts", outputCol="features"),
    ])


@dataclass(frozen=True)
class ScoringModel:
    """A fitted text pipeline and one logistic model per label on its features."""

    text: PipelineModel
    labels: LogisticModels

    def save(self, spark: SparkSession, path: str) -> None:
        self.text.write().save(f"{path}/text")
        rows = [(name, w.tolist(), float(b)) for name, w, b in zip(
            self.labels.names, self.labels.weights, self.labels.intercepts)]
        spark.createDataFrame(rows, "label string, weights array<double>, intercept double").write.parquet(
            f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringModel:
        rows = spark.read.parquet(f"{path}/labels").collect()
        return cls(PipelineModel.load(f"{path}/text"), LogisticModels(
            [r.label for r in rows], np.array([r.weights for r in rows]),
            np.array([r.intercept for r in rows]), [None] * len(rows)))

    def scores(self, comments: DataFrame) -> DataFrame:
        return self.labels.pick(LABELS).scores(self.text.transform(comments), [ID])


def fit_scoring_model(spark: SparkSession, train: DataFrame) -> ScoringModel:
    """The models of all labels are fitted in the same passes over the comments.

    A gradient of at most 0.1 leaves each model's loss within 0.005 of its least.
    """
    labelled = materialize(spark, train.select(ID, TEXT, *LABELS), "stream-texts")
    fitted = text_pipeline().fit(labelled)
    size = len(fitted.stages[3].vocabulary)
    return ScoringModel(fitted, fit_logistic(fitted.transform(labelled), {c: c for c in LABELS}, size,
                                             tolerance=0.1))


def run_scoring(spark: SparkSession, model: ScoringModel, source_dir: str, folder: str,
                pattern: str = TEST_FILES, max_files_per_trigger: int | None = None) -> str:
    """Score each newly arrived comment once with ``model``; returns the table path."""
    table = f"{folder}/table"
    arrived = comment_stream(spark, source_dir, pattern, max_files_per_trigger).dropDuplicates([ID])
    query = (model.scores(arrived).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(table))
    query.awaitTermination()
    return table


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving test comments scored once each by a model fitted on clean train in the first run."""
    folder = stream_folder(spark, "stream_score_comments", data_dir)
    path = f"{folder}/scoring-model"
    if not path_exists(spark, path):
        # A run that ends while saving leaves only an unused folder behind.
        unfinished = f"{path}-{uuid.uuid4().hex[:12]}"
        fit_scoring_model(spark, clean_train(read_table(spark, data_dir, "train_comments"))).save(
            spark, unfinished)
        rename_path(spark, unfinished, path)
    table = run_scoring(spark, ScoringModel.load(spark, path), data_dir, folder)
    return spark.read.parquet(table).select(ID, *LABELS)


# SQL statements of the final tables (DuckDB, tables registered as views), for checks:
# the stream must end where a batch read of the same rows ends.
INGEST_TEST_STREAM_SQL = """SELECT DISTINCT comment_id, comment_text, received_at FROM test_comments"""

HOURLY_ARRIVALS_STREAM_SQL = """SELECT date_trunc('hour', received_at) AS hour_start,
       CAST(count(DISTINCT comment_id) AS BIGINT) AS comments
FROM test_comments WHERE received_at IS NOT NULL GROUP BY 1"""
