"""Spreading text rows before they expand.

Tokenizing a comment into words or character n-grams multiplies its size
many times over (a character 2-6-gram table is about twenty times the
text).  Input files are split by bytes of compressed text, so a few tasks
would expand everything.  Hashing the documents by id into the session's
shuffle partitions first moves only the raw text, spreads the expansion
over every core, and places all rows of one document in one partition, so
per-document counts and norms that follow need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` hash-partitioned on ``cols`` into ``spark.sql.shuffle.partitions`` parts.

    The partition count is explicit, so adaptive execution keeps it: the
    data moved here is small next to what the downstream explode produces.
    """
    return df.repartition(shuffle_partitions(df), *cols)
