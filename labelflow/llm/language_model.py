"""Text probability by deleted interpolation of word n-grams.

A word's probability mixes the relative frequencies of the word pair, of the word
alone, and a uniform share.  The mixture depends on how often the preceding word
occurs.  Its weights are learnt by expectation-maximisation on counts that leave
out the occurrence at hand, so pairs seen only once count as unseen.

Counting goes through blocks of documents.  A block lists its distinct words and
word pairs with their counts, split by hash into buckets; a bucket adds up the
counts of all blocks and answers each with the totals.  Only distinct keys move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.labelled import fold
from labelflow.llm.words import WHITE_SPACE, blocks, mix, words_of
from labelflow.session import materialize, remove_scratch, write_scratch

#: Hash of the end of a text, which is a token and also what precedes a first word.
_END = np.uint64(0x5BD1E9955BD1E995)
#: Bytes of a key inside its bucket: words, word pairs.
_WIDTHS = (6, 6)
#: Tokens per bucket, about.
_BUCKET_TOKENS = 1 << 21
#: Text of one block; larger ones repeat fewer keys.
_BLOCK_BYTES = 1 << 21
#: Steps per doubling in which probability ratios are counted for the mixture.
_STEPS = 4


def _planes(values: np.ndarray, width: int) -> bytes:
    """Whole numbers as ``width`` planes of bytes, which compress well when numbers are small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _whole(planes: bytes, width: int) -> np.ndarray:
    parts = np.frombuffer(planes, np.uint8).reshape(width, -1)
    values = np.zeros((parts.shape[1], 8), np.uint8)
    values[:, :width] = parts.T
    return values.view("<i8").ravel()


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in blocks(batch.column("text"), _BLOCK_BYTES):
            words = words_of(block, WHITE_SPACE)
            hashes = np.insert(words.hashes, words.bounds[1:], _END)
            distinct, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            rows = batch.column("row").slice(block.first_row, block.rows)
            learn = batch.column("learn").slice(block.first_row, block.rows)
            yield pa.record_batch([
                pa.array([number]), pa.array([len(hashes)]),
                pa.ListArray.from_arrays(pa.array([0, block.rows], pa.int32()), rows),
                pa.array([_planes(learn.to_numpy(zero_copy_only=False).astype(int), 1)]),
                pa.array([_planes(words.counts + 1, 4)]), pa.array([_planes(distinct[order], 8)]),
                pa.array([_planes(rank[tokens.ravel()], 4)])],
                ["block", "n_tokens", "rows", "learn", "sizes", "words", "tokens"])
            number += 1


class _Tokens:
    """A block's tokens, its distinct keys in order, and the key of each token."""

    def __init__(self, row: dict) -> None:
        self.sizes = _whole(row["sizes"], 4)
        self.learn = np.repeat(_whole(row["learn"], 1) == 1, self.sizes)
        words = _whole(row["words"], 8).view(np.uint64)
        hashes = words[_whole(row["tokens"], 4)]
        before = np.append(_END, hashes[:-1])
        self.keys, self.at = zip(*(np.unique(k, return_inverse=True) for k in
                                   (hashes, mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes))))


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for batch in batches:
        for row in batch.to_pylist():
            block, found = _Tokens(row), []
            for kind, width in enumerate(_WIDTHS):
                keys = block.keys[kind]
                counts = np.bincount(block.at[kind], block.learn, len(keys)).astype(np.int64)
                inner = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * width)
                bounds = [0, *np.searchsorted(keys, edges), len(keys)]
                found += [(kind, bucket, row["block"],
                           _planes(np.diff(inner[a:b], prepend=np.uint64(0)), width),
                           _planes(counts[a:b], 4))
                          for bucket, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            yield pa.record_batch([pa.array(c) for c in zip(*found)],
                                  ["kind", "bucket", "block", "keys", "counts"])


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    width = _WIDTHS[rows["kind"].iloc[0]]
    keys = [np.cumsum(_whole(k, width)) for k in rows["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_whole(c, 4) for c in rows["counts"]])
    totals = np.bincount(at.ravel(), counts, len(distinct)).astype(np.int64)
    answers = np.split(totals[at.ravel()], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(rows)) == 0
    return pd.DataFrame({
        "kind": rows["kind"], "bucket": rows["bucket"], "block": rows["block"],
        "totals": [_planes(a, 5) for a in answers],
        "n_distinct": first * np.count_nonzero(totals), "n_tokens": first * totals.sum()})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block with the corpus counts of its tokens and token pairs in place of the words."""
    for batch in batches:
        for i, row in enumerate(batch.drop_columns(["rows"]).to_pylist()):
            block = _Tokens(row)
            counts = []
            for kind in (0, 1):
                parts = sorted((a["bucket"], a["totals"]) for a in row["answers"] if a["kind"] == kind)
                counts.append(np.concatenate([_whole(t, 5) for _, t in parts])[block.at[kind].ravel()])
            yield pa.record_batch([
                batch.column("rows").slice(i, 1), pa.array([row["learn"]]), pa.array([row["sizes"]]),
                *(pa.array([_planes(c, 5)]) for c in counts)],
                ["rows", "learn", "sizes", "word_counts", "pair_counts"])


def _token_counts(row: dict) -> tuple[np.ndarray, ...]:
    """Sizes and learning flags of the rows; counts of each token, its pair, what precedes it."""
    sizes, learn = _whole(row["sizes"], 4), _whole(row["learn"], 1) == 1
    word, pair = _whole(row["word_counts"], 5), _whole(row["pair_counts"], 5)
    before = np.append(word[-1:], word[:-1])  # a block ends with an end, as do all its texts
    return sizes, learn, word, pair, before


def _context(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context's frequency: 0 for none, then one for each doubling."""
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def _ratios(batches: Iterator[pa.RecordBatch], total: int, types: int) -> Iterator[pa.RecordBatch]:
    """How often each context bucket meets each pair of probability ratios, held out."""
    for batch in batches:
        for row in batch.drop_columns(["rows"]).to_pylist():
            sizes, learn, word, pair, before = _token_counts(row)
            use = np.repeat(learn, sizes)
            word, pair, before = word[use] - 1, pair[use] - 1, before[use] - 1
            steps = []
            for p in (pair / np.maximum(before, 1), word / max(total - 1, 1)):
                step = np.round(_STEPS * np.log2(np.maximum(p * (types + 1), 1e-12)))
                steps.append(np.where(p > 0, np.clip(step, -500, 500), -999).astype(np.int64))
            codes, counts = np.unique((_context(before) << 22) + (steps[0] + 1000 << 11)
                                      + steps[1] + 1000, return_counts=True)
            yield pa.record_batch([
                pa.array(codes >> 22), pa.array((codes >> 11 & 2047) - 1000),
                pa.array((codes & 2047) - 1000), pa.array(counts)],
                                  ["context", "pair", "word", "number"])


def fit_mixture(ratios: pd.DataFrame, tolerance: float = 1e-9) -> np.ndarray:
    """Weights of pair, word and uniform probability for each context bucket, by EM.

    ``ratios`` has the pair's and the word's probability as steps above the
    uniform one, and how often they occur.  A bucket without counts gets the
    weights that suit all others together.  A fit ends when a pass adds less than
    ``tolerance`` to the mean log probability of a token.
    """
    def learn(rows: pd.DataFrame) -> np.ndarray:
        scaled = np.column_stack([np.where(rows[c] > -999, 2.0 ** (rows[c] / _STEPS), 0)
                                  for c in ("pair", "word")] + [np.ones(len(rows))])
        weights, number = np.full(3, 1 / 3), rows["number"].to_numpy(float)
        before, gain = -np.inf, np.inf
        while len(rows) and gain >= tolerance:
            shares = scaled * weights
            total = shares.sum(1, keepdims=True)
            weights = number @ (shares / total) / number.sum()
            reached = number @ np.log(total[:, 0]) / number.sum()
            before, gain = reached, reached - before
        weights = np.maximum(weights, 1e-7)
        return weights / weights.sum()

    weights = np.tile(learn(ratios), (65, 1))
    for context, rows in ratios.groupby("context"):
        weights[context] = learn(rows)
    return weights


def _score(batches: Iterator[pa.RecordBatch], total: int, types: int,
           weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, row in enumerate(batch.drop_columns(["rows"]).to_pylist()):
            sizes, learn, word, pair, before = _token_counts(row)
            starts = np.cumsum(sizes) - sizes
            mixed = weights[_context(before)]
            chance = (mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * word / max(total, 1)
                      + mixed[:, 2] / (types + 1))
            base = np.log10((word + 0.1) / (total + 0.1 * (types + 1)))
            yield pa.record_batch([
                batch.column("rows").slice(i, 1).flatten(), pa.array(sizes),
                pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                pa.array(np.full(len(sizes), total)), pa.array(np.add.reduceat(base, starts)),
                pa.array(np.add.reduceat(np.log10(chance), starts))],
                ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(spark: SparkSession, documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learn`` is true.

    Tokens are words between ASCII white space, capitals A-Z as small letters, and
    an end; a null or empty text is just an end.  Columns: ``row`` (all columns
    but the text), ``n_tokens``, ``n_known`` (tokens that the model has seen),
    ``train_tokens``, ``base_score`` (of single words, with 0.1 added to every
    count) and ``score``.  With nothing to learn from, every token is equally likely.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns
                                       if c != "text"]).alias("row"), "text",
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = rows.schema["row"].dataType.simpleString()
    packed = {"compression": "zstd"}
    path = write_scratch(spark, rows.mapInArrow(
        _tokenize, f"block long, n_tokens long, rows array<{kind}>, learn binary, sizes binary, "
        "words binary, tokens binary"), "tokens", **packed)
    tokens = spark.read.parquet(path)
    size = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(6, (size // _BUCKET_TOKENS).bit_length())
    answers = materialize(spark, tokens.drop("rows").mapInArrow(
        lambda batches: _ask(batches, bits),
        "kind long, bucket long, block long, keys binary, counts binary")
        .groupBy("kind", "bucket").applyInPandas(
            _answer, "kind long, bucket long, block long, totals binary, n_distinct long, "
            "n_tokens long"), "totals")
    types, total = answers.where("kind = 0").agg(F.sum("n_distinct"), F.sum("n_tokens")).first()
    types, total = types or 0, total or 0
    by_block = answers.groupBy("block").agg(
        F.collect_list(F.struct("kind", "bucket", "totals")).alias("answers"))
    counted = spark.read.parquet(write_scratch(spark, tokens.join(by_block, "block").mapInArrow(
        _counted, f"rows array<{kind}>, learn binary, sizes binary, word_counts binary, "
        "pair_counts binary"), "counted", **packed))
    remove_scratch(spark, path)
    ratios = (counted.mapInArrow(lambda batches: _ratios(batches, total, types),
                                 "context long, pair long, word long, number long")
              .groupBy("context", "pair", "word").agg(F.sum("number").alias("number"))
              .orderBy("context", "pair", "word").toPandas())
    weights = fit_mixture(ratios)
    return counted.mapInArrow(
        lambda batches: _score(batches, total, types, weights),
        f"row {kind}, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, learnt from nine tenths of the documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(spark, documents, fold("doc_id", 10) != 0)
    return scored.select("row.doc_id", (fold("row.doc_id", 10) == 0).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
