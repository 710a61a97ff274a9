"""Character n-grams of whole texts, counted and weighted where the texts lie.

A text has several times as many n-grams as characters, so tasks never turn them
into rows before they are counted: numpy finds the distinct n-grams of a block of
texts at once, and only counts and weights leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.features import sorted_counts, top_terms, weight_lists
from labelflow.operators.partitioning import spread_by
from labelflow.operators.sums import vector_sum
from labelflow.operators.text_blocks import Block, blocks
from labelflow.session import materialize

#: Bytes of text whose n-grams are held at once, and the same where only their hashes are.
_BLOCK_BYTES, _HASH_BYTES = 1 << 18, 1 << 16
#: Slots that n-grams are hashed into, to find the frequent ones.
_SLOT_BITS = 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each key's value, and the first place and the count of each value."""
    numbers, values = pd.factorize(keys)
    first = np.empty(len(values), np.int64)
    first[numbers[::-1]] = np.arange(len(keys))[::-1]
    return numbers, first, np.bincount(numbers, minlength=len(values))


@dataclass(frozen=True)
class Characters:
    """The characters of a block: a number for each, its row, and where it starts."""

    data: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    left: np.ndarray  # characters from here to the end of the row
    starts: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Characters:
        data = block.data
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(starts, append=len(data))
        values = data[starts].astype(np.int64)
        for k in range(1, 4):
            longer = np.flatnonzero(sizes > k)
            values[longer] |= data[starts[longer] + k].astype(np.int64) << (8 * k)
        bounds = np.searchsorted(starts, block.offsets)
        rows = np.repeat(np.arange(block.rows), np.diff(bounds))
        return cls(data, values, rows, bounds[1:][rows] - np.arange(len(starts)),
                   np.append(starts, len(data)))

    def strings(self, at: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The ``lengths`` characters from each place on."""
        first = self.starts[at]
        sizes = self.starts[at + lengths] - first
        offsets = np.append(0, np.cumsum(sizes))
        data = self.data[np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)),
                                           pa.py_buffer(data))

    def hashes(self, n_min: int, n_max: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length, the places where n-grams start and their hashes."""
        sums = values = self.values.astype(np.uint64) + np.uint64(1)
        for n in range(1, n_max + 1):
            if n > 1:
                sums = sums[:-1] * _BASE
                sums += values[n - 1:]
            if n >= n_min:
                at = np.flatnonzero(self.left[:len(sums)] >= n)
                # The last product makes the high bits depend on all characters.
                yield n, at, sums[at] * _BASE

    def counts(self, n_min: int, n_max: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's distinct n-grams, by row: a place of each, its length and its count."""
        letters, codes = np.unique(self.values, return_inverse=True)
        at, group, found = np.arange(len(codes)), self.rows, []
        for n in range(1, n_max + 1):
            whole = self.left[at] >= n
            at = at[whole]
            # An n-gram is known by the number of its beginning and its last character.
            group, first, count = _distinct(group[whole] * len(letters) + codes[at + n - 1])
            if n >= n_min:
                found.append((at[first], np.full(len(first), n), count))
        places, lengths, counts = map(np.concatenate, zip(*found))
        order = np.argsort(self.rows[places].astype(np.uint16), kind="stable")
        return places[order], lengths[order], counts[order]


def _lists(rows: np.ndarray, number: int, **columns: pa.Array) -> pa.Array:
    """One list of structs per row; ``rows`` ascends."""
    offsets = np.searchsorted(rows, np.arange(number + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        list(columns.values()), list(columns)))


def _in_blocks(of, returns: str):
    """A function of a text column that works on blocks; its batches are as short as these."""
    def each(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for block in blocks(batch, _BLOCK_BYTES):
                yield of(Characters.of(block), block.rows)
    return F.arrow_udf(each, returns)


def gram_counts(chars: Column | str, n_min: int = 2, n_max: int = 6) -> Column:
    """The distinct character n-grams of a text with their counts; none for a null."""
    def counted(characters: Characters, rows: int) -> pa.Array:
        at, lengths, counts = characters.counts(n_min, n_max)
        return _lists(characters.rows[at], rows, gram=characters.strings(at, lengths),
                      count=pa.array(counts, pa.int64()))
    return _in_blocks(counted, "array<struct<gram string, count long>>")(chars)


def fit_grams(docs: DataFrame, chars: Column | str, max_features: int, n_min: int = 2,
              n_max: int = 6) -> DataFrame:
    """What `fit_terms` finds among the character n-grams of all rows.

    First all n-grams are counted by slot of a hash.  An n-gram is no more frequent
    than its slot, so only those of full slots are counted one by one.  If the last
    term found turns out rarer than the slots left out, its count sets the new limit.
    """
    spark = docs.sparkSession
    texts = materialize(spark, spread_by(docs.select(F.col(chars) if isinstance(chars, str) else chars)
                                         .toDF("chars")), "gram-texts")
    shift = np.uint64(64 - _SLOT_BITS)

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            total = np.zeros(1 << _SLOT_BITS, np.int64) if total is None else total
            for block in blocks(batch.column("chars"), _HASH_BYTES):
                for _, _, hashes in Characters.of(block).hashes(n_min, n_max):
                    np.add.at(total, (hashes >> shift).view(np.int64), 1)
        return total

    slots = vector_sum(texts, fill, 1 << _SLOT_BITS)
    # Some slots hold only rare n-grams, so more than enough are looked at.
    least = max(1, np.sort(slots)[-min(2 * max_features, len(slots))])
    while True:
        stats = _count_grams(texts, slots >= least, n_min, n_max)
        terms = top_terms(stats, texts.count(), max_features).cache()
        found = terms.agg(F.count("*").alias("terms"), F.min("total").alias("last")).first()
        last = found["last"] if found["terms"] == max_features else 1
        if last >= least or least == 1:
            return terms
        least = last


def _count_grams(texts: DataFrame, wanted: np.ndarray, n_min: int, n_max: int) -> DataFrame:
    """``term``, ``total`` and ``df`` of the n-grams in wanted slots."""
    shift = np.uint64(64 - _SLOT_BITS)
    known = texts.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("chars")):
                characters = Characters.of(block)
                for n, at, hashes in characters.hashes(n_min, n_max):
                    kept = np.flatnonzero(known.value[(hashes >> shift).view(np.int64)])
                    term, first, total = _distinct(hashes[kept])
                    pairs, _ = sorted_counts(term * block.rows + characters.rows[at[kept]])
                    df = np.bincount(pairs // block.rows, minlength=len(first))
                    yield pa.record_batch(
                        [characters.strings(at[kept[first]], np.full(len(first), n)),
                         pa.array(total, pa.int64()), pa.array(df, pa.int64())], ["term", "total", "df"])

    parts = texts.mapInArrow(counted, "term string, total long, df long")
    return materialize(texts.sparkSession, parts.groupBy("term").agg(
        F.sum("total").alias("total"), F.sum("df").alias("df")), "gram-counts")


def gram_weights(terms: DataFrame, chars: Column | str, sublinear: bool = True,
                 n_min: int = 2, n_max: int = 6) -> Column:
    """Per text, what `tfidf` gives for its character n-grams: a list of (term_index, weight) by index.

    ``terms`` is a fitted table, no longer than its ``max_features``.
    """
    fitted = terms.select("term", "term_index", "idf").toArrow().combine_chunks().sort_by("term_index")
    hashes = np.zeros(len(fitted), np.uint64)
    if len(fitted):
        whole = Characters.of(Block(0, *_bytes_of(fitted["term"])))
        for n, at, found in whole.hashes(1, n_max):
            ends = whole.left[at] == n
            starts = np.append(True, whole.rows[1:] != whole.rows[:-1])[at]
            hashes[whole.rows[at[ends & starts]]] = found[ends & starts]
    known = terms.sparkSession.sparkContext.broadcast((pd.Index(hashes), fitted["idf"].to_numpy()))

    def weighted(characters: Characters, rows: int) -> pa.Array:
        hashes, idf = known.value
        found_rows, indices = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, at, found in characters.hashes(n_min, n_max):
            index = hashes.get_indexer(found)
            kept = np.flatnonzero(index >= 0)
            found_rows.append(characters.rows[at[kept]])
            indices.append(index[kept])
        return weight_lists(np.concatenate(found_rows), np.concatenate(indices), rows, idf, sublinear)

    return _in_blocks(weighted, "array<struct<term_index int, weight double>>")(chars)


def gram_tfidf(docs: DataFrame, id_col: str, chars: str, terms: DataFrame, sublinear: bool = True,
               n_min: int = 2, n_max: int = 6) -> DataFrame:
    """(id, term_index, weight): `gram_weights` with a row for each n-gram; rows come hashed by id."""
    return (spread_by(docs.select(id_col, chars), id_col)
            .select(id_col, F.inline(gram_weights(terms, chars, sublinear, n_min, n_max))))


def _bytes_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = [text.encode() for text in texts.to_pylist()]
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])
