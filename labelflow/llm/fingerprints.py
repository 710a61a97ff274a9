"""Order-independent document fingerprints that can be added and subtracted.

A text is cut into short paragraphs: at line breaks and after words that a hash
picks, so an edit changes only the paragraphs it touches.  Each paragraph hashes
to a wide vector, and the fingerprint is their sum.  Whole sums modulo 2 ** 64
tell sets of paragraphs apart; sums of signs modulo 2 ** 16 measure how many
paragraphs two documents do not share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm.words import EXACT_BYTES, WHITE_SPACE, Block, blocks, hash_ranges, mix, words_of

#: Sums modulo 2 ** 64; the first counts paragraphs.
WHOLE = 5
#: Sums of signs modulo 2 ** 16.
SIGNS = 256
#: On average one word in so many ends a paragraph.
SPACING = 4

_SALTS = np.random.default_rng(5).integers(1, 1 << 63, WHOLE, np.uint64)


def _sums(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The whole sums and the sign sums of each row."""
    words = words_of(block, WHITE_SPACE, EXACT_BYTES)
    filled = np.flatnonzero(np.diff(block.offsets))
    if not len(filled):
        return np.zeros((block.rows, WHOLE), "<u8"), np.zeros((block.rows, SIGNS), "<u2")
    lines = np.searchsorted(np.flatnonzero(block.data == ord("\n")), words.starts)
    opens = np.zeros(len(words.starts), bool)
    opens[1:] = (words.hashes[:-1] % np.uint64(SPACING) == 0) | (np.diff(lines) != 0)
    starts = np.union1d(block.offsets[:-1][filled], words.starts[opens])
    row = np.searchsorted(block.offsets, starts, "right") - 1
    paragraphs = hash_ranges(words.sums, starts, np.append(starts[1:], len(block.data)))
    first = np.searchsorted(row, filled)
    whole = np.zeros((block.rows, WHOLE), np.uint64)
    whole[filled, 0] = np.diff(np.append(first, len(row)))
    for i in range(1, WHOLE):
        whole[filled, i] = np.add.reduceat(mix(paragraphs + _SALTS[i]), first)
    lane = mix(paragraphs + _SALTS[0])
    at = row * SIGNS + (lane % np.uint64(SIGNS)).astype(np.int64)
    sign = np.where(lane >> np.uint64(63), 1.0, -1.0)
    signs = np.bincount(at, sign, block.rows * SIGNS).astype(np.int64).reshape(-1, SIGNS)
    return whole.astype("<u8"), signs.astype("<u2")


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """One row of bytes per text, which `combine`, `likeness` and `encode` take."""
    found = [np.hstack([part.view(np.uint8) for part in _sums(block)]) for block in blocks(texts)]
    return np.concatenate(found) if found else np.empty((0, 8 * WHOLE + 2 * SIGNS), np.uint8)


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prints = np.ascontiguousarray(prints)
    return (np.ascontiguousarray(prints[:, :8 * WHOLE]).view("<u8"),
            np.ascontiguousarray(prints[:, 8 * WHOLE:]).view("<u2"))


def combine(a: np.ndarray, b: np.ndarray, remove: bool = False) -> np.ndarray:
    """Fingerprints after the paragraphs of ``b`` were added to those of ``a``, or removed."""
    pairs = zip(_parts(a), _parts(b))
    return np.hstack([(x - y if remove else x + y).view(np.uint8) for x, y in pairs])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of paragraphs in common, from 0 to 1; 1 for equal fingerprints."""
    (whole_a, signs_a), (whole_b, signs_b) = _parts(a), _parts(b)
    apart = (((signs_a - signs_b).view("<i2").astype(float)) ** 2).sum(1)
    total = whole_a[:, 0].astype(float) + whole_b[:, 0]
    like = np.clip(1 - apart / np.maximum(total, 1), 0, 1)
    return np.where((a == b).all(1), 1.0, np.minimum(like, 1 - 1e-9))


def encode(prints: np.ndarray) -> list[str]:
    return [base64.b64encode(row.tobytes()).decode("ascii") for row in prints]


def fingerprints(documents: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``documents`` with a string fingerprint of each text; a null text counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(encode(fingerprint_texts(texts)), pa.string())

    return documents.withColumn(column, F.arrow_udf(of, "string")("text"))


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of ``range`` and id; a range ends with a guest, the row that follows it."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        for start in range(0, rows.num_rows - 1, 1000):
            part = rows.slice(start, 1001).combine_chunks()
            texts = [text or "" for text in part["text"].to_pylist()]
            own = np.flatnonzero(~part["guest"].to_numpy()[:-1].astype(bool))
            edited = []
            for i in own:
                cut = len(texts[i]) // 4
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            prints = fingerprint_texts(pa.array(texts, pa.string()))
            changed = fingerprint_texts(pa.array(edited, pa.string()))
            yield pa.record_batch([
                part["doc_id"].combine_chunks().take(pa.array(own)),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array(encode(prints[own]), pa.string()), pa.array(encode(changed), pa.string()),
                pa.array(likeness(prints[own], changed)),
                pa.array(likeness(prints[own], prints[own + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])
        waiting = rows.slice(rows.num_rows - 1)


def fingerprint_edits(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: the last quarter of a text gives way to another's start.

    The other text is that of the next ``doc_id``, and the first one after the
    last.  Null ids come last; rows that repeat an id follow in order of a hash.
    Documents are dealt out by ranges of ids, and each range also gets the first
    document of the one after it.
    """
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.where("doc_id is not null").approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    if len(splits) > 2:
        bucketizer = Bucketizer(splits=splits, inputCol="at", outputCol="range",
                                handleInvalid="keep")
        rows = bucketizer.transform(rows.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    else:
        rows = rows.withColumn("range", F.when(F.col("doc_id").isNull(), 1.0).otherwise(0.0))
    rows = rows.withColumn("order", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tie"))
    firsts = rows.groupBy("range").agg(F.min("order").alias("first"))
    by_range = Window.orderBy("range")
    follows = firsts.select(
        F.coalesce(F.lag("range").over(by_range), F.max("range").over(Window.partitionBy()))
        .alias("before"), "first.doc_id", "first.tie")
    # One short row per range, and there are four ranges per shuffle partition.
    guests = (rows.alias("r").join(F.broadcast(follows).alias("f"), F.col("r.doc_id").eqNullSafe(F.col("f.doc_id"))
                                   & (F.col("r.tie") == F.col("f.tie")))
              .select("r.doc_id", "r.text", "r.tie", F.col("before").alias("range"),
                      F.lit(True).alias("guest")))
    dealt = (rows.drop("order").withColumn("guest", F.lit(False)).unionByName(guests)
             .repartition("range")
             .sortWithinPartitions("range", "guest", F.asc_nulls_last("doc_id"), "tie"))
    return dealt.select("doc_id", "text", "guest").mapInArrow(
        _compare_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    return fingerprint_edits(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
