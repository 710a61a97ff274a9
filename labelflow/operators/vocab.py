"""Word counts, vocabularies and id sequences.

Per-document work (counting inside a document, mapping tokens to ids,
padding) stays inside the row or inside the document's partition: joins
with a vocabulary of bounded size are broadcast, and the regroup by
document after ``posexplode`` reuses the partitioning the document table
already has, so it adds no shuffle.  Vocabulary-wide steps are aggregations
with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.ranking import most_frequent, with_positions
from labelflow.session import materialize


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def occurrence_entries(tokens) -> Column:
    """Per document: (word, 1, 0) for every token and (word, 0, 1) for every distinct one.

    Exploding these and summing gives occurrences and document counts in
    one pass and one shuffle, with no per-document group.
    """
    t = _c(tokens)
    every = F.transform(t, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("doc")))
    first = F.transform(F.array_distinct(t),
                        lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("doc")))
    return F.concat(every, first)


def word_counts(docs: DataFrame, tokens, word: str = "word",
                occurrences: str = "occurrences", documents: str = "documents") -> DataFrame:
    """One row per distinct token: total occurrences and number of documents holding it."""
    tokenized = docs.select(_c(tokens).alias("_tokens"))
    entries = tokenized.select(F.explode(occurrence_entries("_tokens")).alias("e"))
    return entries.groupBy(F.col("e.word").alias(word)).agg(
        F.sum("e.occ").cast("bigint").alias(occurrences),
        F.sum("e.doc").cast("bigint").alias(documents))


def merge_word_counts(stored: DataFrame, update: DataFrame, word: str = "word",
                      occurrences: str = "occurrences", documents: str = "documents") -> DataFrame:
    """Add a second fit's counts to stored counts; the merge is order-free."""
    both = stored.select(word, occurrences, documents).unionByName(
        update.select(word, occurrences, documents))
    return both.groupBy(word).agg(
        F.sum(occurrences).cast("bigint").alias(occurrences),
        F.sum(documents).cast("bigint").alias(documents))


def frequency_vocab(docs: DataFrame, tokens, doc_order: Column, num_words: int) -> DataFrame:
    """Ids from 1 by falling count; ties go to the word seen first.

    ``doc_order`` orders the documents (any orderable Column); within a
    document, token position breaks ties.  Only ids 1..num_words are kept.
    Words are counted first; first appearances are looked up only for words
    that share their count with another one, which leaves out the frequent ones.
    """
    spark = docs.sparkSession
    counts = materialize(spark, docs.select(F.explode(_c(tokens)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")), "word-counts")
    shared = counts.groupBy("count").agg(F.count(F.lit(1)).alias("_words")).where("_words > 1")
    tied = counts.join(shared, "count", "left_semi").select("word")
    firsts = (docs.select(doc_order.alias("_doc"), F.posexplode(_c(tokens)).alias("_pos", "word"))
              .join(tied, "word", "left_semi")
              .groupBy("word").agg(F.min(F.struct("_doc", "_pos")).alias("_first")))
    stats = materialize(spark, counts.join(firsts, "word", "left"), "word-ranks")
    order = [F.desc("count"), F.asc("_first")]
    return most_frequent(stats, num_words, ["_first"]).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("token_id"),
        "word", F.col("count").cast("bigint").alias("count"))


def first_seen_vocab(docs: DataFrame, tokens, doc_order: Column, doc_bucket: Column,
                     token: str = "token", token_id: str = "token_id") -> DataFrame:
    """Ids from 0 in order of first appearance (document order, then position).

    ``doc_bucket`` must never decrease along ``doc_order``; it lets the global
    numbering run in many tasks (see ``ranking.with_positions``).
    """
    exploded = docs.select(doc_bucket.alias("_b"), doc_order.alias("_doc"),
                           F.posexplode(_c(tokens)).alias("_pos", token))
    first = exploded.groupBy(token).agg(F.min(F.struct("_b", "_doc", "_pos")).alias("_first"))
    ranked = with_positions(first, [F.col("_first")], F.col("_first._b"), position=token_id)
    return ranked.select(token, F.col(token_id).cast("bigint").alias(token_id))


def encode_tokens(docs: DataFrame, id_col: str, tokens, vocab: DataFrame,
                  word: str = "word", token_id: str = "token_id",
                  max_id: int | None = None, unknown_id=None,
                  bounded_vocab: bool = True, out: str = "ids") -> DataFrame:
    """Map each document's tokens to ids, keeping order.

    Unknown tokens (and ids >= ``max_id``) are dropped, or become
    ``unknown_id`` when it is given.  Documents with no tokens, including
    null text, get an empty array.  ``bounded_vocab`` says the vocabulary has
    a proven size bound (a top-k cap) and may be broadcast; otherwise the
    planner and AQE choose the join from its measured size.
    """
    exploded = docs.select(id_col, F.posexplode_outer(_c(tokens)).alias("_pos", "_tok"))
    lookup = vocab.select(F.col(word).alias("_tok"), F.col(token_id).alias("_id"))
    if max_id is not None:
        lookup = lookup.where(F.col("_id") < max_id)
    joined = exploded.join(F.broadcast(lookup) if bounded_vocab else lookup, "_tok", "left")
    if unknown_id is None:
        value = F.when(F.col("_id").isNotNull(), F.struct("_pos", "_id"))
    else:
        value = F.when(F.col("_pos").isNotNull(),
                       F.struct(F.col("_pos"), F.coalesce(F.col("_id"), F.lit(unknown_id)).alias("_id")))
    grouped = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(value)).alias("_v"))
    return grouped.select(id_col, F.transform("_v", lambda s: s["_id"]).alias(out))


def decode_ids(seqs: DataFrame, id_col: str, ids, vocab: DataFrame, word: str = "word",
               token_id: str = "token_id", pad_id: int = 0, bounded_vocab: bool = True,
               out: str = "words") -> DataFrame:
    """Ids back to words in order; the padding id is skipped."""
    exploded = seqs.select(id_col, F.posexplode_outer(_c(ids)).alias("_pos", "_id"))
    lookup = vocab.select(F.col(token_id).alias("_id"), F.col(word).alias("_w"))
    joined = exploded.join(F.broadcast(lookup) if bounded_vocab else lookup, "_id", "left")
    value = F.when(F.col("_w").isNotNull() & (F.col("_id") != pad_id), F.struct("_pos", "_w"))
    grouped = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(value)).alias("_v"))
    return grouped.select(id_col, F.transform("_v", lambda s: s["_w"]).alias(out))


def pad_left(ids, maxlen: int, pad=0) -> Column:
    """Keep the last ``maxlen`` ids and pad in front."""
    arr = _c(ids)
    return F.slice(F.concat(F.array_repeat(F.lit(pad), maxlen), arr), -maxlen, maxlen)


def pad_right(ids, maxlen: int, end_id) -> Column:
    """Keep the first ``maxlen`` ids and pad behind with ``end_id`` (bigint ids)."""
    end = (end_id if isinstance(end_id, Column) else F.lit(end_id)).cast("bigint")
    return F.slice(F.concat(_c(ids), F.array_repeat(end, maxlen)), 1, maxlen)


def bag_of_words(seqs: DataFrame, id_col: str, ids, token_id: str = "token_id") -> DataFrame:
    """One row per (document, distinct id) with present = 1."""
    return seqs.select(id_col, F.explode(F.array_distinct(_c(ids))).alias(token_id)).select(
        id_col, F.col(token_id).cast("int").alias(token_id), F.lit(1).alias("present"))


def top_words_per_group(counts: DataFrame, group: str, word: str, count: str, k: int,
                        salt_buckets: int = 256) -> DataFrame:
    """Top ``k`` words per group by falling count, ties by word; adds ``rank``.

    A group (a label) can hold millions of distinct words, so the top-k runs
    in two steps: first within (group, hash-salt) buckets, then over the at
    most ``salt_buckets * k`` survivors of each group.
    """
    order = [F.desc(count), F.asc(word)]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(word), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
