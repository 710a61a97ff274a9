"""Global positions without a single-task window.

A window with no partition key (or keyed only by a label) sends every row
through one task.  Instead rows are cut into buckets that are monotone in
the sort order (a prefix of a hex id, the high bits of a hash); each bucket
is ranked on its own, and shifted by the number of rows in the buckets
before it.  The bucket-size table is small (groups x buckets rows), so it is
broadcast with a proven bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import materialize

# Buckets per group: 16**3 prefixes of a hex id, or the top 12 bits of a 32-bit hash.
DEFAULT_BUCKET_BITS = 12


def hex_prefix_bucket(col: str, chars: int = 3) -> Column:
    """A bucket monotone in string (byte) order: the first ``chars`` characters."""
    return F.substring(F.col(col), 1, chars)


def hash_bucket(col: str, bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """A bucket monotone in a 32-bit unsigned hash: its top ``bits`` bits."""
    return F.shiftright(F.col(col), 32 - bits)


def with_positions(df: DataFrame, order_by: list[Column], bucket: Column,
                   partition_by: list[str] | None = None,
                   position: str = "position", group_size: str | None = None) -> DataFrame:
    """Add 0-based ``position`` by ``order_by`` within ``partition_by``.

    ``bucket`` must never decrease along ``order_by``.  Ties in ``order_by``
    get distinct positions in an unspecified order, so callers pass a
    total order (for example a hash then the id).  ``group_size`` names an
    optional column with the row count of the row's group.
    """
    keys = list(partition_by or [])
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(*keys)).alias("_group_rows"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    out = (tagged.join(F.broadcast(offsets), [*keys, "_bucket"])
           .withColumn(position, F.col("_offset") + F.row_number().over(inside) - 1))
    if group_size:
        out = out.withColumn(group_size, F.col("_group_rows"))
    return out.drop("_bucket", "_bucket_rows", "_offset", "_group_rows")


def most_frequent(counts: DataFrame, k: int, ties: list[str], count: str = "count") -> DataFrame:
    """The ``k`` rows of largest ``count``; rows of the last count that fits are taken by ``ties``.

    The number of rows per count, a short table, tells which counts fit.  So only
    rows that tie at the last one are sorted, however many partitions there are.
    ``counts`` is read several times and should be a written table.
    """
    larger = Window.orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    last = (counts.groupBy(count).agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_larger", F.coalesce(F.sum("_rows").over(larger), F.lit(0)))
            .where(F.col("_larger") < k).orderBy(count).first())
    if last is None:
        return counts.limit(0)
    tied = counts.where(F.col(count) == last[count]).orderBy(*ties).limit(k - last["_larger"])
    return counts.where(F.col(count) > last[count]).unionByName(tied)


def range_positions(df: DataFrame, order_by: list[str], partition_by: list[str] | None = None,
                    position: str = "position", group_size: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Add 0-based ``position`` by ``order_by`` within ``partition_by``, skew-proof.

    Rows are range-partitioned on (partition_by, order_by): Spark samples
    the keys for the bounds, so every task gets a similar share of rows even
    when one id prefix or one group holds a large part of the data.  Each
    sorted partition numbers its rows; a table of row counts per (group,
    partition), bounded by groups x partitions, gives each partition's
    offset within its group.  ``order_by`` must be a total order within a
    group (for example a unique id).  The numbered rows are written under the
    checkpoint folder, which also cuts the lineage of the input.
    """
    keys = list(partition_by or [])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order_by]
    numbered = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    # Partition ids and row numbers depend on the sampled range bounds, so
    # they are written once and both the counts and the rows read that table.
    tagged = materialize(df.sparkSession, numbered, "positions")
    sizes = tagged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_start"))
    group = Window.partitionBy(*keys)
    offsets = sizes.select(
        *keys, "_pid", "_start",
        F.coalesce(F.sum("_rows").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_rows").over(group).alias("_group_rows"))
    out = (tagged.join(F.broadcast(offsets), [*keys, "_pid"])
           .withColumn(position, F.col("_offset") + F.col("_row") - F.col("_start")))
    if group_size:
        out = out.withColumn(group_size, F.col("_group_rows"))
    return out.drop("_pid", "_row", "_rows", "_start", "_offset", "_group_rows")
