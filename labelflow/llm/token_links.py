"""Links between the tokens of two tokenizers that read the same text.

Wherever a token of each ends at the same byte, the two are linked, and the text is
cut into groups of tokens that cover the same bytes.  How often a pair of tokens is
linked in the whole corpus tells which token of one vocabulary stands for which of the
other, for example to carry embeddings over.

Texts are encoded once, and their token ids written.  The first pass over these finds
the distinct pairs.  A minimal perfect hash gives each pair its own index, so counts are
dense vectors that tasks add up; the pairs themselves stand beside the counts, to tell
unknown pairs from known ones.  The second pass aligns the texts again and looks the
counts up.

Of two linked tokens, one is the end of the other.  So there are at most as many pairs
as the vocabularies' tokens have bytes, about half a million here, however large the corpus is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.encoders import byte_encoder
from labelflow.llm.words import blocks, mix
from labelflow.operators.sums import vector_sum
from labelflow.session import materialize


#: Written token ids; both vocabularies have fewer than 65,536 tokens.
_ID = np.dtype("<u2")


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in about five bits a key.

    Keys that are alone in their slot of a bitmap own it; the others go on to the
    next, smaller bitmap.  A key's number is the count of owned slots before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.bitmaps, self.before, owned = [], [], 0
        while len(keys):
            words = 2 * len(keys) // 64 + 1
            slots = self._slots(keys, len(self.bitmaps), words)
            alone = np.bincount(slots, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.bitmaps.append(bits)
            self.before.append(owned + np.cumsum(counts) - counts)
            owned += int(counts.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        salted = mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40))
        return (salted % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; any number, or -1, for keys that were not given."""
        numbers = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.bitmaps, self.before)):
            slots = self._slots(keys[left], level, len(bits))
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            owned = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[owned]] = (before[slots >> 6] + lower)[owned]
            left = left[~owned]
        return numbers


class Vocabularies:
    """Both tokenizers, and how many bytes each of their tokens stands for."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.encoder = byte_encoder(byte_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.second = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            self.second.append(bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i)
                               else piece.replace("▁", " ").encode())
        first = np.zeros(max(self.encoder.ranks.values()) + 1, np.int64)
        for token, rank in self.encoder.ranks.items():
            first[rank] = len(token)
        self.sizes = first, np.array([*map(len, self.second)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if there is no text or the second tokenizer changes it."""
        none = np.empty(0, _ID)
        if not text:
            return none, none
        # The second tokenizer puts a space before the text itself.
        whole = " " + text
        ids = self.pieces.encode(text)
        if b"".join(map(self.second.__getitem__, ids)) != whole.encode():
            return none, none
        return self.encoder.plain(whole), np.array(ids)

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens end where one of the other list ends."""
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b))]
        marks = np.zeros((2, max((int(e[-1]) for e in ends if len(e)), default=0) + 1), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        return marks[1, ends[0]], marks[0, ends[1]]

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The linked pairs, in order, as one number each."""
        a_ends, b_ends = self.ends(a, b)
        return a[a_ends] * len(self.second) + b[b_ends]

    @cached_property
    def written(self) -> np.ndarray:
        """Each id as text with what follows it: inside a group, then at its end."""
        return np.array([f"{i}{mark}" for sizes, marks in zip(self.sizes, (",|", ",;"))
                         for mark in marks for i in range(len(sizes))], object)

    def written_groups(self, a: np.ndarray, b: np.ndarray) -> str:
        """The ids of each group, as in ``1,2|3;4|5,6``."""
        a_ends, b_ends = self.ends(a, b)
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        first, second = map(len, self.sizes)
        which = np.empty(len(a) + len(b), np.int64)
        which[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + first * a_ends
        which[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * first + b + second * b_ends)
        return "".join(self.written[which].tolist())[:-1]


@lru_cache(maxsize=1)
def _vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_path, piece_path)


def _paths(tokenizer_dir: str | None) -> tuple[str, str]:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k"), os.path.join(folder, "piece_bpe_32k.model")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about a million tokens each."""
    part = np.cumsum(pc.binary_length(batch.column("a")).to_numpy()) >> 21
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both id lists of each row."""
    for a, b in zip(batch.column("a"), batch.column("b")):
        yield tuple(np.frombuffer(ids.as_buffer(), _ID).astype(np.int64) for ids in (a, b))


def encode_documents(spark: SparkSession, documents: DataFrame,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """``row`` (all columns but ``text``) and the token ids ``a`` and ``b`` of each document.

    The ids are binary, two bytes each.  Both tokenizers read the text with a space before it; strings of special tokens are
    ordinary text.  A text that is null or empty, or that a tokenizer changes (by
    normalising it), has no tokens.  Repeated rows are kept.
    """
    paths = _paths(tokenizer_dir)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns
                                       if c != "text"]).alias("row"), "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*paths)
        for batch in batches:
            for block in blocks(batch.column("text")):
                texts = [block.data[start:end].tobytes().decode("utf-8", "replace")
                         for start, end in zip(block.offsets[:-1], block.offsets[1:])]
                columns = [batch.column("row").slice(block.first_row, block.rows)]
                columns += [pa.array([ids.astype(_ID).tobytes() for ids in lists], pa.binary())
                            for lists in zip(*map(vocabularies.encode, texts))]
                yield pa.record_batch(columns, ["row", "a", "b"])

    return materialize(spark, rows.mapInArrow(
        encoded, f"row {rows.schema['row'].dataType.simpleString()}, a binary, b binary"),
        "token-ids")


@dataclass(frozen=True)
class LinkCounts:
    """How often each pair of tokens is linked; pairs are sorted as the hash numbers them."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray  # whether no other partner of the second token is linked more often

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of pairs, 0 for unknown ones, and whether they are best."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        known = self.pairs[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.best[at]


def count_links(spark: SparkSession, encoded: DataFrame, tokenizer_dir: str | None = None) -> LinkCounts:
    """Counts the links in all rows of `encode_documents`; repeated rows count each time."""
    paths = _paths(tokenizer_dir)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*paths)
        for batch in chain.from_iterable(map(_parts, batches)):
            links = [np.empty(0, np.int64), *(vocabularies.links(a, b) for a, b in _ids(batch))]
            pairs, counts = np.unique(np.concatenate(links), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    counted = materialize(spark, encoded.select("a", "b").mapInArrow(
        linked, "pair long, count long"), "token-pairs")
    pairs = np.sort(counted.select("pair").distinct().toArrow()["pair"].to_numpy())
    number = PerfectHash(pairs)
    slots = spark.sparkContext.broadcast(number)

    def dense(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(pairs))
        for batch in batches:
            total += np.bincount(slots.value(batch.column("pair").to_numpy()),
                                 batch.column("count").to_numpy(), len(pairs))
        return total

    counts = vector_sum(counted, dense, len(pairs)).astype(np.int64)
    keys = np.empty_like(pairs)
    keys[number(pairs)] = pairs
    second = keys % len(_vocabularies(*paths).second)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return LinkCounts(number, keys, counts, counts == highest[second])


def align_documents(spark: SparkSession, encoded: DataFrame, counts: LinkCounts,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each row of `encode_documents` line up, with what ``counts`` says of them.

    Columns: ``row``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links that are the most frequent of their second token), ``count_sum`` (the
    links' counts) and ``groups`` (ids of each group, as in ``1,2|3;4|5,6``).  Without
    tokens these are zeros and an empty text.
    """
    paths = _paths(tokenizer_dir)
    known = spark.sparkContext.broadcast(counts)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*paths)
        for batch in chain.from_iterable(map(_parts, batches)):
            numbers, groups = np.zeros((6, batch.num_rows), np.int64), []
            for i, (a, b) in enumerate(_ids(batch)):
                count, best = known.value.look_up(vocabularies.links(a, b))
                numbers[:, i] = len(a), len(b), len(count), len(count), best.sum(), count.sum()
                groups.append(vocabularies.written_groups(a, b))
            yield pa.record_batch([batch.column("row"), *map(pa.array, numbers),
                                   pa.array(groups, pa.string())], [
                "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return encoded.mapInArrow(aligned, (
        f"row {encoded.schema['row'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
        "n_links long, n_best long, count_sum long, groups string"))


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizations of each document line up, by the link counts of all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(spark, documents)
    aligned = align_documents(spark, encoded, count_links(spark, encoded))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
