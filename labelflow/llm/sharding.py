"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts form a group that stays in one shard.  A partial partition is a list
of subset sums, one per shard.  Differencing repeatedly takes the two partial
partitions with the largest spread and joins them oppositely ordered, largest
sum with smallest.  Tasks do this for buckets of groups; the partial partitions
of the buckets are then differenced in the same way, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.session import materialize

#: Partial partitions that one task joins, on average.
FAN_IN = 5_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins partial partitions (one per row); returns each one's places, and the sums.

    ``places[i, j]`` is the subset of the joined partition that takes subset
    ``j`` of partition ``i``.
    """
    number, shards = sums.shape
    merged = [*sums]
    parts: list[tuple] = []
    heap = [(-int(np.ptp(s)), i) for i, s in enumerate(merged)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        up, down = np.argsort(merged[a], kind="stable"), np.argsort(-merged[b], kind="stable")
        joined = merged[a][up] + merged[b][down]
        merged[a] = merged[b] = None
        heapq.heappush(heap, (-int(np.ptp(joined)), len(merged)))
        merged.append(joined)
        parts.append((a, up, b, down))
    places = np.empty((len(merged), shards), np.int64)
    places[-1] = np.arange(shards)
    for node in range(len(merged) - 1, number - 1, -1):
        a, up, b, down = parts[node - number]
        places[a, up] = places[b, down] = places[node]
    return places[:number], merged[-1]


def _difference_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    places, sums = difference(np.stack(rows["sums"].to_numpy()))
    return pd.DataFrame({"id": rows["id"], "bucket": rows["bucket"], "places": [*places],
                         "bucket_sums": [sums] * len(rows)})


def text_key(text: str) -> Column:
    """128 bits that tell texts apart; a null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text)))


def balanced_shards(spark: SparkSession, groups: DataFrame, shards: int) -> DataFrame:
    """``id`` and ``shard`` for groups with a unique string ``id`` and a ``size`` in bytes."""
    sums = F.array_insert(F.array_repeat(F.lit(0).cast("long"), shards - 1), 1, F.col("size"))
    level = groups.select("id", sums.alias("sums"))
    levels = []
    number = groups.count()
    while True:
        buckets = -(-number // FAN_IN)
        joined = materialize(spark, level.withColumn(
            "bucket", F.pmod(F.xxhash64("id"), F.lit(max(buckets, 1))).cast("string"))
            .groupBy("bucket").applyInPandas(
                _difference_bucket,
                "id string, bucket string, places array<long>, bucket_sums array<long>"), "shards")
        levels.append(joined)
        if buckets <= 1:
            break
        level = joined.groupBy(F.col("bucket").alias("id")).agg(
            F.first("bucket_sums").alias("sums"))
        number = buckets
    found = levels[0].select("id", "bucket", F.get("places", F.lit(0)).alias("shard"))
    for joined in levels[1:]:
        upper = joined.select(F.col("id").alias("bucket"), F.col("bucket").alias("above"), "places")
        found = found.join(upper, "bucket").select(
            "id", F.col("above").alias("bucket"), F.get("places", "shard").alias("shard"))
    return found.select("id", F.col("shard").cast("int").alias("shard"))


def assign_shards(spark: SparkSession, documents: DataFrame, shards: int = 24) -> DataFrame:
    """``documents`` without the text, plus ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8 for its record.  Documents with
    equal texts share a shard; a null text is empty.  ``slot`` numbers the
    documents of a shard from 0 without gaps.  Shards may stay empty when there
    are fewer distinct texts than shards.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = materialize(spark, documents.select(
        others.alias("row"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
        .alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_key("text").alias("id")), "sizes")
    groups = materialize(spark, rows.groupBy("id").agg(F.sum("size").alias("size")), "groups")
    sharded = materialize(spark, rows.join(balanced_shards(spark, groups, shards), "id")
                          .withColumn("part", F.pmod(F.xxhash64("row", "text_crc32"), F.lit(
                              max(1, groups.count() // 100_000)))), "sharded")
    before = (Window.partitionBy("shard").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (sharded.groupBy("shard", "part").agg(F.count("*").alias("rows"))
               .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0))
                       .alias("earlier")))
    order = Window.partitionBy("shard", "part").orderBy("id")
    return (sharded.withColumn("place", F.row_number().over(order) - 1)
            .join(earlier, ["shard", "part"])
            .select("row.*", "size", "text_crc32", "shard",
                    (F.col("earlier") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot among 24 shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(spark, documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
