"""Sparse TF-IDF features in long form, and their packing into MLlib vectors.

Features live as ``(id, term_index, weight)`` rows so SQL can check
them and joins can select them.  Fitting is one aggregation over the corpus
(term totals and document frequencies, added up per batch of documents first)
and a top-k cap; transforming looks the tokens up in the fitted terms, a table
whose size is bounded by ``max_features``, and counts and normalises where the
documents lie.

At the MLlib boundary each document's weights are packed into one sparse
vector with built-in expressions and written to a table that is read back
with the vector type: the training table is then persisted, and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT

from labelflow.operators.partitioning import spread_by
from labelflow.operators.ranking import most_frequent
from labelflow.session import materialize, scratch_path


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sorted_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of whole numbers from 0 on, ascending, and how often each occurs."""
    if keys.max(initial=0) < 1 << 32:
        keys = keys.astype(np.uint32)  # these are sorted much faster
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first].astype(np.int64), np.diff(first, append=len(keys))


def _encoded(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of every token in a column of lists its row and its number among the distinct ones, and these."""
    terms = tokens.flatten().dictionary_encode()
    return (pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False).astype(np.int64),
            terms.indices.to_numpy(zero_copy_only=False).astype(np.int64), terms.dictionary)


def term_stats(docs: DataFrame, tokens, by: tuple[str, ...] = ()) -> DataFrame:
    """(term, total, df): corpus count and document frequency of every term, per group of ``by``.

    Every row of ``docs`` is one document.  Rows are dealt evenly before tokenizing, so the
    expansion runs on every core.  Tasks count the terms of many documents at once, and
    only (term, partial sums) rows cross the network.
    """
    rows = spread_by(docs).select(*by, _c(tokens).alias("_tokens"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, terms = _encoded(batch.column("_tokens"))
            group = np.zeros(batch.num_rows, np.int64)
            for column in by:
                values = batch.column(column).dictionary_encode("encode")
                group = group * len(values.dictionary) + values.indices.to_numpy()
            _, example, group = np.unique(group, return_index=True, return_inverse=True)
            pairs, counts = sorted_counts((group[row] * len(terms) + term) * batch.num_rows + row)
            found, df = np.unique(pairs // max(batch.num_rows, 1), return_counts=True)
            total = np.add.reduceat(counts, np.cumsum(df) - df) if len(df) else df
            group, term = np.divmod(found, max(len(terms), 1))
            yield pa.record_batch(
                [*[batch.column(column).take(pa.array(example[group])) for column in by],
                 terms.take(pa.array(term)), pa.array(total, pa.int64()), pa.array(df, pa.int64())],
                [*by, "term", "total", "df"])

    schema = T.StructType([*[rows.schema[column] for column in by], T.StructField("term", T.StringType()),
                           T.StructField("total", T.LongType()), T.StructField("df", T.LongType())])
    return rows.mapInArrow(counted, schema).groupBy(*by, "term").agg(
        F.sum("total").alias("total"), F.sum("df").alias("df"))


def idf(df_col: Column, n_docs) -> Column:
    """Smoothed idf: ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def fit_terms(docs: DataFrame, tokens, max_features: int) -> DataFrame:
    """The ``max_features`` terms of largest total count (ties by term).

    Returns (term, term_index, total, df, idf) with term_index 0-based in
    term order.  Every row of ``docs`` is a document, empty ones included.
    """
    n_docs = docs.count()
    stats = materialize(docs.sparkSession, term_stats(docs, tokens), "term-counts")
    return top_terms(stats, n_docs, max_features)


def top_terms(stats: DataFrame, n_docs: int, max_features: int) -> DataFrame:
    """The fitted terms of a written table of (term, total, df)."""
    top = most_frequent(stats, max_features, ["term"], "total")
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "total", "df", idf(F.col("df"), n_docs).alias("idf"))


def weight_lists(row: np.ndarray, index: np.ndarray, rows: int, idf: np.ndarray,
                 sublinear: bool) -> pa.Array:
    """Per row a list of (term_index, weight), by index: TF-IDF of the terms found, of length 1.

    ``row`` and ``index`` tell of each occurrence where it is and of which term; ``idf`` is by index.
    """
    keys, counts = sorted_counts(row * len(idf) + index)
    row, index = np.divmod(keys, max(len(idf), 1))
    weight = (1 + np.log(counts) if sublinear else counts) * idf[index]
    norm = np.sqrt(np.bincount(row, weight * weight, rows))
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(index, pa.int32()), pa.array(weight / norm[row], pa.float64())],
        ["term_index", "weight"]))


def term_weights(terms: DataFrame, tokens, sublinear: bool = True) -> Column:
    """Per list of tokens, a list of (term_index, weight) by index; what `tfidf` gives as rows.

    ``terms`` is a fitted table, no longer than its ``max_features``.
    """
    fitted = terms.select("term", "term_index", "idf").toArrow().combine_chunks().sort_by("term_index")
    known = terms.sparkSession.sparkContext.broadcast(
        (fitted["term"].combine_chunks(), fitted["idf"].to_numpy()))

    def weighted(lists: pa.Array) -> pa.Array:
        names, idf = known.value
        row, term, found = _encoded(lists)
        index = pc.index_in(found.cast(names.type), names).fill_null(-1).to_numpy()[term]
        kept = np.flatnonzero(index >= 0)
        return weight_lists(row[kept], index[kept], len(lists), idf, sublinear)

    return F.arrow_udf(weighted, "array<struct<term_index int, weight double>>")(_c(tokens))


def tfidf(docs: DataFrame, id_col: str, tokens, terms: DataFrame, sublinear: bool = True) -> DataFrame:
    """(id, term_index, weight): TF-IDF over fitted terms, L2-normalised per document.

    tf is 1 + ln(count) when ``sublinear``, else the raw count.  Documents
    with no fitted term have no rows.  Rows come hashed by id.
    """
    return spread_by(docs, id_col).select(id_col, F.inline(term_weights(terms, tokens, sublinear)))


def with_terms(weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds the ``term`` of each ``term_index``; ``terms`` is a fitted table and is broadcast."""
    return weights.join(F.broadcast(terms.select("term_index", "term")), "term_index")


def stack_blocks(blocks: list[tuple[DataFrame, int]], id_col: str) -> DataFrame:
    """Blocks side by side: (id, feature, weight) with feature = term_index + offset."""
    out = None
    for block, offset in blocks:
        part = block.select(id_col, (F.col("term_index") + F.lit(offset)).cast("int").alias("feature"),
                            "weight")
        out = part if out is None else out.unionByName(part)
    return out


def binarize(stacked: DataFrame, weight: str = "weight", out: str = "value") -> DataFrame:
    """Non-zero weights become 1.0."""
    cols = [c for c in stacked.columns if c != weight]
    return stacked.select(*cols, F.when(F.col(weight) != 0, 1.0).otherwise(0.0).alias(out))


def select_features(stacked: DataFrame, coefficients: DataFrame, threshold: float = 0.2,
                    label: str = "label", feature: str = "feature",
                    coefficient: str = "coefficient") -> DataFrame:
    """Per label, keep the features whose absolute coefficient reaches ``threshold``.

    ``coefficients`` has one row per (label, feature); it is bounded by
    labels x features and broadcast.
    """
    kept = coefficients.where(F.abs(F.col(coefficient)) >= threshold).select(label, feature)
    return stacked.join(F.broadcast(kept), feature).select(label, *[c for c in stacked.columns])


def assemble_vectors(spark: SparkSession, rows: DataFrame, id_col: str, features: DataFrame,
                     size: int, feature: str = "feature", weight: str = "weight",
                     out: str = "features", name: str = "features") -> DataFrame:
    """Join each row of ``rows`` to its packed sparse vector and persist the table.

    ``features`` holds (id, feature, weight) rows; rows without any get an
    empty vector.  The result is written under the checkpoint root and read
    back with ``VectorUDT``: one table feeds every label's fit.
    """
    packed = features.groupBy(id_col).agg(F.array_sort(F.collect_list(
        F.struct(F.col(feature).cast("int").alias("i"), F.col(weight).cast("double").alias("v"))
    )).alias("_e"))
    joined = rows.join(packed, id_col, "left")
    entries = F.coalesce(F.col("_e"), F.array().cast("array<struct<i:int,v:double>>"))
    vec = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size"),
        F.transform(entries, lambda e: e["i"]).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"))
    keep = [c for c in rows.columns]
    path = scratch_path(spark, name)
    joined.select(*keep, vec.alias(out)).write.mode("overwrite").parquet(path)
    schema = T.StructType([f for f in rows.schema.fields] + [T.StructField(out, VectorUDT(), True)])
    return spark.read.schema(schema).parquet(path)


def assemble_blocks(spark: SparkSession, rows: DataFrame, id_col: str,
                    blocks: list[tuple[DataFrame | Column, int]], size: int, out: str = "features",
                    name: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Like ``assemble_vectors`` for feature blocks placed side by side, without a union.

    A block is a ``tfidf`` table, already hash-partitioned by id, whose
    entries are packed per document where they lie and left-joined onto
    ``rows`` by id, or a column of ``rows`` with a list of (term_index,
    weight) in index order.  No (id, feature, weight) row crosses the
    network again, which a union of the blocks would force.  Blocks come in
    offset order, so concatenated entries stay sorted by index.  The columns
    ``keep`` of ``rows`` are kept, by default all.
    """
    keep = rows.columns if keep is None else keep
    joined = rows
    parts = []
    for k, (block, offset) in enumerate(blocks):
        if isinstance(block, DataFrame):
            packed = block.groupBy(id_col).agg(F.array_sort(F.collect_list(
                F.struct("term_index", F.col("weight").cast("double").alias("weight")))).alias(f"_e{k}"))
            joined = joined.join(packed, id_col, "left")
            parts.append((F.col(f"_e{k}"), offset))
    # Lists are made after the joins, which then needn't sort them.
    for k, (block, offset) in enumerate(blocks):
        if isinstance(block, Column):
            joined = joined.withColumn(f"_e{k}", block)
            parts.append((F.col(f"_e{k}"), offset))
    parts.sort(key=lambda part: part[1])

    def side_by_side(field: str, kind: str, moved) -> Column:
        return F.concat(*[F.coalesce(moved(entries[field], offset), F.array().cast(f"array<{kind}>"))
                          for entries, offset in parts])

    vec = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size"),
        side_by_side("term_index", "int", lambda places, offset: F.transform(
            places, lambda i: (i + F.lit(offset)).cast("int")) if offset else places.cast("array<int>"))
        .alias("indices"),
        side_by_side("weight", "double", lambda values, _: values).alias("values"))
    path = scratch_path(spark, name)
    joined.select(*keep, vec.alias(out)).write.mode("overwrite").parquet(path)
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(out, VectorUDT(), True)])
    return spark.read.schema(schema).parquet(path)
