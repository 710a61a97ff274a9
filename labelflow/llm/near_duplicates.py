"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A document's signature is 128 symbols of 8 bits, one per random order of its
word shingles: documents of similarity J agree in about a share J of them.  The
signature is cut into 16 chunks of 8 symbols.  By the pigeonhole principle two
signatures that differ in fewer than 32 symbols have a chunk with at most one
wrong symbol, so indexing every chunk once per left-out symbol finds all of
them (and, of pairs that differ more, all but about one in 70,000 at a
similarity of exactly 0.8).

Found pairs are confirmed on the whole shingle sets.  A parity sketch spares most
of that work without losing a link: it holds, for 1,024 hash slots, whether an
odd number of a set's shingles fall there, so two sets differ in at least as many
shingles as their sketches differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.words import WHITE_SPACE, Words, blocks, mix, words_of
from labelflow.session import materialize

CHUNKS = 16
SYMBOLS = 8 * CHUNKS
#: Documents whose signatures differ in more than this many of the symbols' lowest
#: bits are not compared.  At a similarity of 0.8 the distance has mean 13, deviation 3.4.
MOST_BITS = 32
#: Words of 64 bits in the parity sketch of a set.
PARITY_WORDS = 16
#: Size of the bitmap that tells which texts a comparison needs.
SLOTS = 1 << 26

_FACTORS = np.random.default_rng(77).integers(1, 1 << 63, SYMBOLS, np.uint64) * 2 + 1


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted, and the bounds of the rows in them.

    A row of fewer than ``width`` words, but not none, has its whole sequence as
    its only shingle.
    """
    counts, hashes = words.counts, words.hashes
    parts, rows = [], []
    for length in range(1, width + 1):
        if length < width:
            of = np.flatnonzero(counts == length)
            at = words.bounds[:-1][of]
        else:
            per_row = np.maximum(counts - width + 1, 0)
            of = np.repeat(np.arange(len(counts)), per_row)
            at = np.arange(len(of)) + np.repeat(
                words.bounds[:-1] - np.cumsum(per_row) + per_row, per_row)
        value = np.full(len(at), length, np.uint64)
        for i in range(length):
            value = mix(value + hashes[at + i])
        parts.append(value)
        rows.append(of)
    row = np.concatenate(rows).astype(np.uint64)
    keys = np.sort((row << np.uint64(52)) | (np.concatenate(parts) >> np.uint64(12)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    bounds = np.searchsorted(keys >> np.uint64(52), np.arange(len(counts) + 1))
    return keys & np.uint64((1 << 52) - 1), bounds


def _signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    mixed = mix(sets)
    symbols = np.empty((len(starts), SYMBOLS), np.uint8)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(mixed * factor, starts)
        symbols[:, k] = (least >> np.uint64(20)).astype(np.uint8)
    return symbols.view(np.int64)


def _parities(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    slots = 64 * PARITY_WORDS
    at = np.repeat(np.arange(len(sizes)) * slots, sizes) + (mix(sets) % np.uint64(slots)).astype(int)
    odd = np.bincount(at, minlength=len(sizes) * slots).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def _longs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of longs; ``sizes`` has their lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            sets, bounds = shingle_sets(words_of(block, WHITE_SPACE), width)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            starts = bounds[:-1][some]
            sums = np.zeros((2, block.rows), np.uint64)
            signatures = np.zeros((len(some), CHUNKS), np.int64)
            if len(some):
                for i, factor in enumerate(_FACTORS[:2]):
                    sums[i, some] = np.add.reduceat(mix(sets * factor), starts)
                signatures = _signatures(sets, starts)
            yield pa.record_batch([
                batch.column("row").slice(block.first_row, block.rows),
                pa.array(sizes), pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                _longs(signatures.ravel(), np.where(sizes > 0, CHUNKS, 0)),
                _longs(_parities(sets, sizes[some]), np.where(sizes > 0, PARITY_WORDS, 0)),
            ], ["row", "n_shingles", "set_a", "set_b", "signature", "parity"])


def _gather_sets(batches: Iterator[pa.RecordBatch], width: int,
                 wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        batch = batch.filter(pa.array(wanted[slots >> 3] >> (slots & 7) & 1 == 1))
        for block in blocks(batch.column("text")):
            sets, bounds = shingle_sets(words_of(block, WHITE_SPACE), width)
            offsets = pa.py_buffer((bounds * 8).astype(np.int32))
            yield pa.record_batch([
                batch.column("node").slice(block.first_row, block.rows),
                pa.Array.from_buffers(pa.binary(), block.rows,
                                      [None, offsets, pa.py_buffer(sets)]),
            ], ["node", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
            both = np.sort(np.concatenate([x, y]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                              ["a", "b", "linked"])


def _may_be_linked(size_a: Column, parity_a: Column, size_b: Column, parity_b: Column,
                   percent: int) -> Column:
    """False only for sets that differ in too many shingles to be similar enough."""
    apart = sum((F.bit_count(F.get(parity_a, F.lit(i)).bitwiseXOR(F.get(parity_b, F.lit(i))))
                 for i in range(PARITY_WORDS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (size_a + size_b)


def _bits(start: int) -> Column:
    """The lowest bit of each symbol in eight chunks of the signature."""
    low = F.lit(0x0101010101010101)
    return sum((F.shiftleft(F.get("signature", F.lit(start + i)).bitwiseAND(low), i)
                for i in range(8)), F.lit(0))


def _index_keys() -> Column:
    """One key per chunk and left-out symbol."""
    masks = [~(0xFF << 8 * i) & ((1 << 64) - 1) for i in range(8)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.col("chunk").bitwiseAND(F.lit(m)), F.col("pos") * 8 + i)
                     for i, m in enumerate(signed)])


def near_duplicate_classes(spark: SparkSession, documents: DataFrame, width: int = 5,
                           percent: int = 80) -> DataFrame:
    """Every row of ``documents`` as struct ``row``, with its class of near duplicates.

    Documents are linked when their sets of distinct ``width``-word shingles
    share at least ``percent`` hundredths of their union; classes are connected
    by links.  ``component_id`` is the smallest ``doc_id`` of the class and
    ``n_shingles`` the size of the set.  Capitals A-Z count as small letters.

    A text without words, or null, is linked with nothing.  Rows that repeat a
    ``doc_id`` count as one document for linking.  A row whose ``doc_id`` is
    null has itself as its class, with a null ``component_id``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    schema = documents.select(row.alias("row")).schema["row"].dataType.simpleString()
    sketched = materialize(spark, documents.select(row.alias("row"), "text").mapInArrow(
        lambda batches: _sketch(batches, width),
        f"row {schema}, n_shingles long, set_a long, set_b long, "
        "signature array<long>, parity array<long>"),
        "signatures")

    copies = ["set_a", "set_b", "n_shingles"]
    sets = materialize(spark, sketched.where("n_shingles > 0 and row.doc_id is not null")
                       .groupBy(*copies)
                       .agg(F.min("row.doc_id").alias("node"),
                            F.first("signature").alias("signature"),
                            F.first("parity").alias("parity")), "sets")
    keys = (sets.select("node", F.col("n_shingles").alias("size"), _bits(0).alias("bits_0"),
                        _bits(8).alias("bits_1"), F.posexplode("signature").alias("pos", "chunk"))
            .select("node", "size", "bits_0", "bits_1", F.explode(_index_keys()).alias("key")))
    order = Window.partitionBy("key").orderBy("node")
    index = materialize(spark, keys.withColumn("before", F.lag("node").over(order))
                        .withColumn("after", F.lead("node").over(order))
                        .where("before <> node or after <> node").drop("before", "after"), "index")
    components = _link_index(spark, documents, sets, index, width, percent)

    classes = (sets.join(components, "node", "left")
               .select(*copies, F.coalesce("component", "node").alias("component_id")))
    return (sketched.drop("signature", "parity").join(classes, copies, "left")
            .select("row", "n_shingles",
                    F.when(F.col("row.doc_id").isNotNull(),
                           F.coalesce("component_id", "row.doc_id")).alias("component_id")))


def _link_index(spark: SparkSession, documents: DataFrame, sets: DataFrame, index: DataFrame,
                width: int, percent: int) -> DataFrame:
    """Components of all confirmed links between documents that share an index key.

    Comparing all documents of a key would grow with the square of a group of
    copies.  So each pass compares a key's documents with one of them, the
    pivot, and leaves out those that are connected with it already.  When a pass
    finds no more links, what is still apart is compared in full.
    """
    links = tested = components = None
    passes = 0
    while True:
        named = index.withColumn("component", F.col("node"))
        if components is not None:
            named = (index.join(components, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
        draw = F.xxhash64("node", "key") if passes else F.col("node")
        member = F.struct("node", "size", "component", "bits_0", "bits_1")
        pivots = (named.groupBy("key").agg(
            F.min_by(member, draw).alias("pivot"), F.min("component").alias("low"),
            F.max("component").alias("high")).where("low < high").select("key", "pivot.*"))
        pairs = _pairs(named, pivots, percent)
        found = _confirmed_links(spark, documents, sets, pairs, tested, width, percent)
        tested = found if tested is None else tested.unionByName(found)
        new = found.where("linked")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        components = materialize(spark, connected_components(spark, links), "components")
        passes += 1
    apart = (named.join(pivots.select("key"), "key", "left_semi")
             .join(sets.select("node", "parity"), "node"))
    exact = _may_be_linked(F.col("x.size"), F.col("x.parity"), F.col("y.size"),
                           F.col("y.parity"), percent) & (F.col("x.node") > F.col("y.node"))
    rest = _confirmed_links(spark, documents, sets, _pairs(apart, apart, percent, exact),
                            tested, width, percent).where("linked")
    if links is None or not rest.isEmpty():
        links = rest if links is None else links.unionByName(rest)
        components = materialize(spark, connected_components(spark, links), "components")
    return components


def _pairs(members: DataFrame, others: DataFrame, percent: int,
           also: Column | None = None) -> DataFrame:
    """Documents of a key in different components whose sizes and sketches allow a link."""
    a, b = members.alias("x"), others.alias("y")
    apart = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")))
                 for c in ("bits_0", "bits_1")), F.lit(0))
    return (a.join(b, (F.col("x.key") == F.col("y.key"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (100 * F.col("x.size") >= percent * F.col("y.size"))
                   & (100 * F.col("y.size") >= percent * F.col("x.size"))
                   & (apart <= MOST_BITS) & (F.lit(True) if also is None else also))
            .select(F.greatest("x.node", "y.node").alias("a"),
                    F.least("x.node", "y.node").alias("b")))


def _wanted_slots(spark: SparkSession, nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the hash slot of each node is set."""
    slot = _slot("node")
    parts = (nodes.select(slot.alias("slot"))
             .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    wanted = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for bucket, bits in parts.collect():  # at most 2,048 rows of 4 KB
        wanted[bucket - 1] = np.frombuffer(bits, np.uint8)
    return wanted.ravel()


def _slot(node: str) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(SLOTS)) + 1


def _confirmed_links(spark: SparkSession, documents: DataFrame, sets: DataFrame,
                     pairs: DataFrame, tested: DataFrame | None, width: int,
                     percent: int) -> DataFrame:
    """Which of the pairs not tested yet are ``linked``, judged on whole shingle sets.

    Only texts of documents in these pairs are gathered; a bitmap of fixed size
    keeps nearly all others out of the shuffle.
    """
    a, b = (sets.select(F.col("node").alias(c), F.struct("n_shingles", "parity").alias(f"set_{c}"))
            for c in "ab")
    pairs = pairs.distinct()
    if tested is not None:
        pairs = pairs.join(tested, ["a", "b"], "left_anti")
    near = materialize(spark, pairs.join(a, "a").join(b, "b")
                       .where(_may_be_linked(F.col("set_a.n_shingles"), F.col("set_a.parity"),
                                             F.col("set_b.n_shingles"), F.col("set_b.parity"),
                                             percent))
                       .select("a", "b").distinct(), "pairs")
    wanted = spark.sparkContext.broadcast(
        _wanted_slots(spark, near.select(F.explode(F.array("a", "b")).alias("node"))))
    full = materialize(spark, documents.where("doc_id is not null")
                       .select(F.col("doc_id").alias("node"), "text",
                               (_slot("doc_id") - 1).alias("slot"))
                       .mapInArrow(lambda batches: _gather_sets(batches, width, wanted.value),
                                   "node long, shingles binary"), "shingles")
    joined = (near.join(full.select(F.col("node").alias("a"),
                                    F.col("shingles").alias("shingles_a")), "a")
              .join(full.select(F.col("node").alias("b"),
                                F.col("shingles").alias("shingles_b")), "b"))
    return materialize(spark, joined.select("a", "b", "shingles_a", "shingles_b").mapInArrow(
        lambda batches: _confirm(batches, percent), "a long, b long, linked boolean"), "tested")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates.

    The row with the smallest ``doc_id`` stays; of rows that repeat that id, one.
    Rows with a null ``doc_id`` stay.
    """
    ids = (near_duplicate_classes(spark, documents.select("doc_id", "text"))
           .where("row.doc_id is not null").groupBy("row.doc_id")
           .agg(F.min("component_id").alias("class"), F.count("*").alias("rows")))
    ids = materialize(spark, ids.where("class <> doc_id or rows > 1"), "copies")
    repeated = ids.where("class = doc_id").select("doc_id")
    return (documents.join(ids, "doc_id", "left_anti").select(*documents.columns)
            .unionByName(documents.join(repeated, "doc_id", "left_semi")
                         .dropDuplicates(["doc_id"]).select(*documents.columns)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class under 2-word shingles, and whether it stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(spark, documents, width=2).select(
        "row.doc_id", "n_shingles", "component_id",
        F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
