"""Pretrained word vectors stored as text, read into a (word, vector) table.

Two layouts occur: GloVe files hold ``word v1 ... vd`` lines with no
header; fastText ``.vec`` files start with a ``count dim`` header line and
may end lines with a space.  Both read as one text scan split by Spark into
file splits, so a multi-gigabyte file loads in parallel; nothing passes
through the driver.  The header (and any line of another width) becomes a
row whose vector has another length, which ``operators.vectors.clean_vectors``
drops together with repeated words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vector_text(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """(word, vector array<float>) per non-empty line of the text files at ``path``.

    The last ``dim`` fields of a line are its values and everything before them
    is the word, kept as written (case and inner spaces matter).  Lines with
    fewer fields, and all lines without a ``dim``, have one field as the word.
    Trailing spaces are ignored; a field that is no number becomes null.
    """
    lines = spark.read.text(path).select(F.rtrim(F.col("value")).alias("_line"))
    parts = lines.where(F.length("_line") > 0).select(F.split("_line", " ").alias("_p"))
    fields = F.greatest(F.lit(1), F.size("_p") - F.lit(dim)) if dim else F.lit(1)
    return parts.select(
        F.array_join(F.slice("_p", F.lit(1), fields), " ").alias("word"),
        F.transform(F.slice("_p", fields + 1, F.size("_p")), lambda v: v.try_cast("float"))
        .alias("vector"))
