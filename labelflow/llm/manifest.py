"""Merkle manifests: one hash that vouches for every row of a dataset, and proofs per row.

The rows of a group are the leaves of its tree, in order of ``doc_id``; eight
neighbouring nodes become one until a single one is left.  The groups' last nodes,
in order of the groups' names, form one more tree, whose last node is the root.

No row is sorted to find its place.  Each group's ids are bits of 64-bit words;
words without ids are not stored.  A directory counts the rows before each word, so
a row's place is the word's count plus the number of lower bits that are set.  With
places as keys, 4,096 nodes at a time meet in one task, which works out four levels.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.operators.ranking import range_positions
from labelflow.session import materialize

#: Nodes that become one.
FANOUT = 8
#: Levels that one task works out at once, and the nodes below them.
LEVELS = 4
BLOCK = FANOUT ** LEVELS
#: Words per entry of a directory level, as bits.
_DIGIT = 16
#: The word of rows without an id; it comes before all others.
_NO_ID = -(1 << 60)

_NODE = "tree string, total long, position long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: each as ``bytes:value`` in UTF-8, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _rows_before(counts: DataFrame, digits: int = 3) -> DataFrame:
    """Adds ``before`` to (tree, word, rows): the tree's rows in smaller words.

    Words that agree in all but their last 16 bits share an entry of the next
    directory level, so no task orders more than 65,536 of them.
    """
    if not digits:
        window = Window.partitionBy("tree")
        counts = counts.withColumn("start", F.lit(0))
    else:
        counts = counts.withColumn("up", F.shiftright("word", _DIGIT))
        above = _rows_before(counts.groupBy("tree", F.col("up").alias("word"))
                             .agg(F.sum("rows").alias("rows")), digits - 1)
        window = Window.partitionBy("tree", "up")
        counts = counts.join(above.select("tree", F.col("word").alias("up"),
                                          F.col("before").alias("start")), ["tree", "up"])
    earlier = F.sum("rows").over(window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    return (counts.withColumn("before", F.col("start") + F.coalesce(earlier, F.lit(0)))
            .drop("start", "up"))


def leaf_places(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Adds ``position`` in its tree (from 0) and the tree's ``total`` to (tree, doc_id, digest, ...).

    Leaves ascend by ``doc_id``, null first; equal ids by digest.
    """
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(_NO_ID)))
    words = materialize(spark, leaves.groupBy("tree", "word").agg(
        F.coalesce(F.bit_or(bit), F.lit(0)).alias("bits"), F.count("*").alias("rows")), "id-words")
    totals = words.groupBy("tree").agg(F.sum("rows").alias("total"))
    directory = _rows_before(words.select("tree", "word", "rows"))
    words = words.join(directory.drop("rows"), ["tree", "word"]).join(totals, "tree")
    placed = leaves.join(words, ["tree", "word"])
    alone = F.col("rows") == F.bit_count("bits")
    lower = F.bitwise_not(F.expr("shiftleft(-1L, cast(doc_id & 63 as int))"))
    rank = F.bit_count(F.col("bits").bitwiseAND(lower))
    result = placed.where(alone).withColumn("rank", rank)
    if not words.where(~alone).isEmpty():
        # Ids that occur several times in a tree: bits can't tell their rows apart.
        order = Window.partitionBy("tree", "word").orderBy("doc_id", "digest")
        result = result.unionByName(
            placed.where(~alone).withColumn("rank", F.row_number().over(order) - 1))
    return (result.withColumn("position", F.col("before") + F.col("rank"))
            .drop("word", "bits", "rows", "before", "rank"))


def _levels(nodes: pa.Table) -> tuple[list[int], list[list[str]]]:
    """Positions in a block and, from its nodes up, the digests of each level."""
    slots = [p % BLOCK for p in nodes["position"].to_pylist()]
    level = [""] * len(slots)
    for slot, digest in zip(slots, nodes["digest"].to_pylist()):
        level[slot] = digest
    levels = [level]
    whole = nodes["total"][0].as_py() <= BLOCK
    while len(level) > 1 or not whole and len(levels) <= LEVELS:
        level = [_hash("".join(level[i:i + FANOUT])) for i in range(0, len(level), FANOUT)]
        levels.append(level)
    return slots, levels


def _top(nodes: pa.Table) -> pa.Table:
    """The one node that a block becomes."""
    _, levels = _levels(nodes)
    total = -(-nodes["total"][0].as_py() // BLOCK)
    return pa.table({"tree": nodes["tree"][:1], "total": [total],
                     "position": [nodes["position"][0].as_py() // BLOCK], "digest": levels[-1]})


def _siblings(levels: list[list[str]], above: pa.Table) -> list[list[tuple[str, str]]]:
    """Per node of a block: what stands left and right of it and of each node above it."""
    beyond = list(zip(above["left"][0].as_py(), above["right"][0].as_py()))
    paths = [beyond]
    for level in reversed(levels[:-1]):
        here = []
        for i in range(len(level)):
            first = i - i % FANOUT
            sides = "".join(level[first:i]), "".join(level[i + 1:first + FANOUT])
            here.append([sides, *paths[i // FANOUT]])
        paths = here
    return paths


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    slots, levels = _levels(nodes)
    paths = _siblings(levels, above)
    return pa.table({
        "tree": nodes["tree"], "position": nodes["position"],
        "subroot": pa.array(above["subroot"].to_pylist() * len(slots), pa.string()),
        "left": pa.array([[a for a, _ in paths[s]] for s in slots], pa.list_(pa.string())),
        "right": pa.array([[b for _, b in paths[s]] for s in slots], pa.list_(pa.string()))})


def _leaf_proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    slots, levels = _levels(leaves)
    paths = _siblings(levels, above)
    proofs, folded = [], []
    for slot, node in zip(slots, leaves["received"].to_pylist()):
        proofs.append(_hash("".join(a + b for a, b in paths[slot])))
        for a, b in paths[slot]:
            node = _hash(a + node + b)
        folded.append(node)
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"],
        "subroot": pa.array(above["subroot"].to_pylist() * len(slots), pa.string()),
        "proof_sha256": proofs, "folded_root": folded})


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"position div {BLOCK}")).groupBy("tree", "block")


def _grow(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes, each four levels above the one before; the last has one node a tree."""
    layers = [nodes]
    while len(layers) == 1 or not layers[-1].where("total > 1").isEmpty():
        below = layers[-1].select("tree", "total", "position", "digest")
        layers.append(materialize(
            spark, _blocks(below).applyInArrow(_top, _NODE), "tree-nodes"))
    return layers


_PATH = "tree string, position long, subroot string, left array<string>, right array<string>"


def _paths_down(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the blocks of the lowest layer, from those of the trees' last nodes."""
    for layer in layers[-2:0:-1]:
        paths = _blocks(layer).cogroup(paths.groupBy("tree", "position")).applyInArrow(
            _node_paths, _PATH)
    return paths


def verify_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Builds the manifest of a dataset and checks every row as received against its root.

    ``rows`` has ``group`` (string), ``doc_id`` (integer), ``leaf``, the digest of the
    row when the manifest was made, and ``received``, its digest now (see
    `row_digest`).  Returns ``doc_id``, ``leaf``, ``subroot`` (the last node of the
    group's tree), ``root``, ``proof_sha256`` (hash of all siblings on the way from
    leaf to root), ``folded_root`` (the root that follows from ``received`` and
    those siblings) and ``verified``, whether that is the root.

    A null group is a group of its own and comes first.  Null ids come first in their
    group; rows with equal ids follow each other by leaf, so repeated rows are leaves
    each.  A null digest counts as empty text.  Without rows there is no root and no result.
    """
    leaves = materialize(spark, rows.select(
        F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("leaf", F.lit("")).alias("digest"),
        F.coalesce("received", F.lit("")).alias("received")), "leaves")
    places = materialize(spark, leaf_places(spark, leaves), "leaf-places")
    layers = _grow(spark, places)

    groups = range_positions(layers[-1].select("tree", "digest"), ["tree"], group_size="total")
    top = _grow(spark, groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                     "total", "position", "digest"))
    last = top[-1].first()
    root = last.digest if last else None
    none = F.array().cast("array<string>")
    start = top[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"),
                           none.alias("left"), none.alias("right"))
    paths = _blocks(top[0]).cogroup(_paths_down(top, start).groupBy("tree", "position")).applyInArrow(
        _node_paths, _PATH)
    group_paths = materialize(
        spark, top[0].join(paths.select("position", "left", "right"), "position").select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"),
            F.col("digest").alias("subroot"), "left", "right"), "group-paths")

    proofs = _blocks(places).cogroup(
        _paths_down(layers, group_paths).groupBy("tree", "position")).applyInArrow(
        _leaf_proofs,
        "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
