"""Labelled rows for classifiers: folds by document id, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)), F.lit(0)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` labelled documents, or all: ``text``, ``label`` 0 or 1, and ``draw``.

    ``draw`` is a random whole number that depends on the id only; the documents
    whose draw is in the right share of all numbers are taken.  Ids without a
    label, or with both labels, are left out; so are null ids.
    """
    clear = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("doc_id", "label", F.xxhash64("doc_id").alias("draw")))
    last = (size << 64) // max(clear.count(), size) - (1 << 63) - 1
    chosen = clear.where(F.col("draw") <= last)
    # About ``size`` rows of three numbers, so each task can hold them.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
