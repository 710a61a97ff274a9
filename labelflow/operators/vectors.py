"""Word-vector tables joined to vocabularies.

The vector file is a table (word, vector); it is never broadcast whole.
Vocabularies capped by a top-k are broadcast into it; uncapped ones are
joined by key and AQE picks the strategy from measured sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.hashing import seeded_hash
from labelflow.operators.ranking import with_positions


def clean_vectors(vectors: DataFrame, dim: int, word: str = "word", vector: str = "vector") -> DataFrame:
    """One vector of exactly ``dim`` values per word.

    Rows of another width (the header row among them) are dropped; a word
    that repeats keeps its greatest vector in element-wise order.
    """
    return (vectors.where(F.size(vector) == dim)
            .groupBy(word).agg(F.max(vector).alias(vector)))


def wrong_width_rows(vectors: DataFrame, dim: int, vector: str = "vector") -> DataFrame:
    """A one-row count of the rows dropped for having another width."""
    return vectors.agg(F.count(F.when(F.size(vector) != dim, 1)).cast("bigint").alias("dropped"))


def vector_stats(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Mean and population standard deviation over every component of every vector."""
    values = vectors.select(F.explode(vector).alias("_x"))
    return values.agg(F.avg(F.col("_x").cast("double")).alias("mean"),
                      F.stddev_pop(F.col("_x").cast("double")).alias("std"))


def zeros(dim: int, value: float = 0.0) -> Column:
    return F.array_repeat(F.lit(value).cast("float"), dim)


def align_vectors_zero(vocab: DataFrame, vectors: DataFrame, dim: int, word: str = "word",
                       token_id: str = "token_id") -> DataFrame:
    """(token_id, vector, found): one row per id from 0 to the largest; misses and 0 are zeros.

    ``vocab`` is a capped vocabulary (ids 1..cap), so it is the broadcast side; words without
    a vector come back by a second join, which meets no more rows than the vocabulary has.
    """
    hits = vectors.join(F.broadcast(vocab.select(word, token_id)), word).select(token_id, "vector")
    joined = vocab.select(token_id).join(hits, token_id, "left")
    rows = joined.select(
        F.col(token_id).cast("int").alias("token_id"),
        F.coalesce(F.col("vector"), zeros(dim)).alias("vector"),
        F.col("vector").isNotNull().alias("found"))
    padding = vocab.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(0).alias("token_id"), zeros(dim).alias("vector"), F.lit(False).alias("found"))
    return rows.unionByName(padding)


def gaussian(seed: int, key: Column, dim: int, mean: Column, std: Column) -> Column:
    """``dim`` normal draws keyed by (seed, key, component), Box-Muller on keyed hashes."""
    two32 = float(2 ** 32)

    def draw(i):
        u1 = (seeded_hash(seed, key, i, "u") + F.lit(0.5)) / F.lit(two32)
        u2 = (seeded_hash(seed, key, i, "v") + F.lit(0.5)) / F.lit(two32)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
        return (mean + std * z).cast("float")
    return F.array(*[draw(i) for i in range(dim)])


def align_vectors_normal(vocab: DataFrame, vectors: DataFrame, dim: int, seed: int = 42,
                         word: str = "word", token_id: str = "token_id") -> DataFrame:
    """As ``align_vectors_zero``, but misses and padding draw from N(mean, std) of the vectors."""
    stats = vector_stats(vectors).first()
    zero_aligned = align_vectors_zero(vocab, vectors, dim, word, token_id)
    drawn = gaussian(seed, F.col("token_id"), dim, F.lit(stats["mean"] or 0.0), F.lit(stats["std"] or 0.0))
    return zero_aligned.select(
        "token_id", F.when(F.col("found"), F.col("vector")).otherwise(drawn).alias("vector"), "found")


def prune_vectors(vocab: DataFrame, vectors: DataFrame, token: str = "token",
                  token_id: str = "token_id", word: str = "word") -> DataFrame:
    """(row_id, token, vector): vocabulary words with a vector, renumbered from 0 by token_id."""
    kept = vocab.select(F.col(token).alias(word), token_id).join(vectors, word)
    ranked = with_positions(kept, [F.col(token_id)], F.shiftright(F.col(token_id), 10),
                            position="row_id")
    return ranked.select(F.col("row_id").cast("bigint").alias("row_id"),
                         F.col(word).alias("token"), "vector")


def add_sentinels(matrix: DataFrame, dim: int, unknown: str = "_UNK_", end: str = "_END_") -> DataFrame:
    """Append an unknown row of zeros (id m) and an end row of -1 (id m + 1)."""
    m = matrix.agg(F.count(F.lit(1)).cast("bigint").alias("m"))
    extra = m.select(F.explode(F.array(
        F.struct(F.col("m").alias("row_id"), F.lit(unknown).alias("token"), zeros(dim).alias("vector")),
        F.struct((F.col("m") + 1).alias("row_id"), F.lit(end).alias("token"),
                 zeros(dim, -1.0).alias("vector")))).alias("s")).select("s.*")
    return matrix.select("row_id", "token", "vector").unionByName(extra)


def missing_words(vocab: DataFrame, vectors: DataFrame, word: str = "word") -> DataFrame:
    """Vocabulary rows whose word has no vector (exact case)."""
    return vocab.join(vectors.select(word), word, "left_anti")


def infer_vectors(docs: DataFrame, tokens: str, vectors: DataFrame, dim: int, reach: int = 5,
                  word: str = "word") -> DataFrame:
    """(word, neighbours, vector): for words without a vector, the mean of those around them.

    Neighbours are the words with a vector among the ``reach`` before and after each
    occurrence.  They are counted per pair of words before any vector is joined, so frequent
    words cost one row per neighbour.  Without neighbours the vector is null.
    """
    around = F.transform(tokens, lambda w, i: F.struct(w.alias(word), F.concat(
        F.slice(tokens, F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach))),
        F.slice(tokens, i + 2, F.lit(reach))).alias("_near")))
    places = docs.select(F.explode(around).alias("p")).select("p.*")
    pairs = (missing_words(places, vectors, word).select(word, F.explode_outer("_near").alias("_near"))
             .groupBy(word, "_near").agg(F.count(F.lit(1)).alias("_n")))
    found = pairs.join(vectors.select(F.col(word).alias("_near"), "vector"), "_near", "left")
    sums = found.groupBy(word).agg(
        F.coalesce(F.sum(F.when(F.col("vector").isNotNull(), F.col("_n"))), F.lit(0)).alias("neighbours"),
        *[F.sum(F.col("_n") * F.get("vector", F.lit(i)).cast("double")).alias(f"_s{i}") for i in range(dim)])
    return sums.select(word, "neighbours", F.when(F.col("neighbours") > 0, F.array(
        *[F.col(f"_s{i}") / F.col("neighbours") for i in range(dim)])).alias("vector"))


def zero_sum_rows(matrix: DataFrame, vector: str = "vector") -> DataFrame:
    """A one-row count of matrix rows whose components sum to 0."""
    total = F.aggregate(F.col(vector), F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return matrix.agg(F.count(F.when(total == 0.0, 1)).cast("bigint").alias("zero_rows"))


def truncate_vectors(vectors: DataFrame, dim: int, vector: str = "vector") -> DataFrame:
    return vectors.withColumn(vector, F.slice(vector, 1, dim))


def _lookup(seqs: DataFrame, id_col: str, ids: str, matrix: DataFrame, key: str) -> DataFrame:
    exploded = seqs.select(id_col, F.posexplode_outer(ids).alias("_pos", "_id"))
    return exploded.join(matrix.select(F.col(key).alias("_id"), F.col("vector").alias("_vec")), "_id", "left")


#: Ids whose vectors a task holds at once.
_CHUNK_IDS = 1 << 16


def _by_vectors(ids, matrix: DataFrame, dim: int, key: str, of, returns: str) -> Column:
    """What ``of`` makes of lists of ids, given as each id's list and row in the matrix, -1 for none.

    ``matrix`` has a proven size bound; every task holds it whole.
    """
    table = matrix.select(F.col(key).cast("long").alias("id"), "vector").toArrow().combine_chunks()
    known = matrix.sparkSession.sparkContext.broadcast((
        pd.Index(table["id"].to_numpy()), pa.FixedSizeListArray.from_arrays(
            table["vector"].combine_chunks().flatten(), dim)))

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, vectors = known.value
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            ends, start = np.append(0, np.cumsum(sizes)), 0
            while start < len(batch):
                end = max(int(np.searchsorted(ends, ends[start] + _CHUNK_IDS, "right")) - 1, start + 1)
                found = batch.slice(start, end - start).flatten().cast(pa.int64()).fill_null(-1)
                yield of(index.get_indexer(found.to_numpy()), sizes[start:end], vectors)
                start = end
    return F.arrow_udf(each, returns)(ids)


def _embedded(at: np.ndarray, sizes: np.ndarray, vectors: pa.FixedSizeListArray) -> pa.Array:
    dim = vectors.type.list_size
    missing = pa.array(np.zeros((1, dim), np.float32).ravel())
    rows = pa.concat_arrays([vectors, pa.FixedSizeListArray.from_arrays(missing, dim).cast(vectors.type)])
    offsets = np.append(0, np.cumsum(sizes * dim)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows.take(pa.array(at % len(rows))).flatten())


def embed_sequences(seqs: DataFrame, id_col: str, ids: str, matrix: DataFrame, dim: int,
                    key: str = "token_id", bounded: bool = True, out: str = "features") -> DataFrame:
    """Each id replaced by its vector, concatenated in sequence order into one array.

    Ids without a vector give zeros.  A ``bounded`` matrix goes to every task, so that no
    vector crosses the network; another one is joined by id.
    """
    if not bounded:
        joined = _lookup(seqs, id_col, ids, matrix, key)
        grouped = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(
            F.when(F.col("_pos").isNotNull(), F.struct("_pos", F.coalesce("_vec", zeros(dim)).alias("_vec"))))
        ).alias("_parts"))
        return grouped.select(id_col, F.flatten(F.transform("_parts", lambda s: s["_vec"])).alias(out))
    return seqs.select(id_col, _by_vectors(F.col(ids), matrix, dim, key, _embedded, "array<float>").alias(out))


def pool_vectors(seqs: DataFrame, id_col: str, ids: str, matrix: DataFrame, dim: int,
                 key: str = "token_id", skip_ids: list | None = None, bounded: bool = True,
                 out: str = "features") -> DataFrame:
    """Per document: ``dim`` means then ``dim`` maxima of its ids' vectors; no ids gives zeros.

    Repeated ids count each time; ``skip_ids`` (padding, end markers) are ignored.
    """
    joined = _lookup(seqs, id_col, ids, F.broadcast(matrix) if bounded else matrix, key)
    keep = F.col("_vec").isNotNull()
    if skip_ids:
        keep = keep & ~F.col("_id").isin(*skip_ids)
    values = [F.when(keep, F.get("_vec", F.lit(i)).cast("double")) for i in range(dim)]
    grouped = joined.groupBy(id_col).agg(
        *[F.avg(v).alias(f"_mean{i}") for i, v in enumerate(values)],
        *[F.max(v).alias(f"_max{i}") for i, v in enumerate(values)])
    return grouped.select(id_col, F.array(*[
        F.coalesce(f"_{kind}{i}", F.lit(0.0)) for kind in ("mean", "max") for i in range(dim)]).alias(out))
