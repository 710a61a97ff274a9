"""Text quality by compression: which labelled texts does a text resemble?

Two zstandard dictionaries are built, from good and from bad labelled texts.  A
text that shrinks more with the good one reads like good text.  The difference
of both compressed sizes, per byte of text, is calibrated to a probability on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.logistic import fit_logistic
from labelflow.llm.labelled import fold, labelled_sample
from labelflow.llm.words import blocks

#: Labelled documents that a classifier learns from, about.
SAMPLE = 20_000
#: Texts for the dictionaries are cut into pieces of so many characters.
PIECE = 600
#: Pieces per dictionary, about, drawn from all pieces of all texts; its size in bytes.
PIECES, DICTIONARY = 3_000, 112_000


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY:]


def _features(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Size difference and size with the good dictionary, per byte, and log length."""
    compressors = [zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
        write_checksum=False, write_dict_id=False) for d in dictionaries]
    found = np.empty((len(texts), 3))
    for block in blocks(texts):
        for i, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
            text = block.data[start:end]
            good, bad = (len(c.compress(text)) for c in compressors)
            size = len(text) + 1
            found[block.first_row + i] = (bad - good) / size, good / size, np.log(size)
    return found


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of good and bad text, and the calibration of their sizes."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame,
            label: str = "quality") -> CompressionClassifier:
        """Learns from about ``SAMPLE`` documents whose ``label`` is 1 (good) or 0.

        Half of them fill the dictionaries, the others calibrate.  Without texts
        of both labels every score is the share of good ones, or one half.
        """
        sample = labelled_sample(documents, labels, label, SAMPLE)
        cut = F.transform(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE)),
                          lambda i: F.substring("text", i, F.lit(PIECE)))
        cut = sample.where("draw % 2 = 0 and length(text) > 0").select(
            "label", "draw", F.posexplode(cut).alias("number", "piece"))
        counts = {r.label: r["count"] for r in cut.groupBy("label").count().collect()}
        pieces = [sorted(bytes(r.piece) for r in cut.where(F.col("label") == value)
                         .where(F.pmod(F.xxhash64("draw", "number"), F.lit(counts.get(value, 1))) < PIECES)
                         .select(F.col("piece").cast("binary").alias("piece")).collect())
                  for value in (1, 0)]
        dictionaries = (_dictionary(pieces[0]), _dictionary(pieces[1]))
        sizes = F.arrow_udf(lambda texts: pa.array(list(_features(texts, dictionaries))),
                            "array<double>")
        rows = (sample.where("draw % 2 <> 0").select(sizes("text").alias("x"), "label")
                .toPandas().sort_values(["label", "x"], key=lambda c: c.map(str)))
        x = np.array(rows["x"].tolist()).reshape(-1, 3)
        return cls(dictionaries, fit_logistic(x, rows["label"].to_numpy(float)))

    def score(self, text: str) -> Column:
        """Probability, from 0 to 1, that a text is good; a null text counts as empty."""
        dictionaries, weights = self.dictionaries, self.weights

        def score(texts: pa.Array) -> pa.Array:
            odds = _features(texts, dictionaries) @ weights[:-1] + weights[-1]
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -40, 40))))

        return F.arrow_udf(score, "double")(text)


def drop_low_quality(documents: DataFrame, classifier: CompressionClassifier,
                     least: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least ``least``, columns unchanged.

    A null text is scored like an empty one.
    """
    return documents.where(classifier.score("text") >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    classifier = CompressionClassifier.fit(documents, labels)
    return documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                            classifier.score("text").alias("score")).withColumn(
                                "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
