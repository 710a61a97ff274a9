"""Portable keyed hash for repeatable randomness.

``rand()`` and ``randomSplit`` depend on partitioning; a keyed hash does not.
``seeded_hash(parts)`` is the first 8 hex digits of the MD5 of the UTF-8
string ``'<p1>:<p2>:...'`` read as an unsigned integer (0 .. 2**32 - 1).
DuckDB computes the same value, so splits and stand-in scores can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def seeded_hash(*parts) -> Column:
    """MD5-prefix hash of the ':'-joined parts; Columns are read, other values are literals."""
    joined = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 8), 16, 10).cast("bigint")
