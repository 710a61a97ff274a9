"""Sparse feature packing: side-by-side blocks give the same vectors as one stacked table."""

import math

import pytest
from pyspark.sql import functions as F

from labelflow.operators import features as feats


def test_assemble_blocks_equals_stacked(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1), ("d", 0)], "id string, y int")
    word = spark.createDataFrame(
        [("a", "x", 0, 0.6), ("a", "y", 2, 0.8), ("c", "y", 2, 1.0)],
        "id string, term string, term_index int, weight double")
    char = spark.createDataFrame(
        [("a", "ab", 1, 1.0), ("b", "bc", 0, 0.5), ("b", "cd", 3, 0.5)],
        "id string, term string, term_index int, weight double")
    blocks = [(word, 0), (char, 3)]
    packed = feats.assemble_blocks(spark, rows, "id", blocks, 7, name="blocks")
    stacked = feats.assemble_vectors(spark, rows, "id", feats.stack_blocks(blocks, "id"), 7, name="stacked")
    got = {r["id"]: r["features"] for r in packed.collect()}
    want = {r["id"]: r["features"] for r in stacked.collect()}
    assert got == want
    assert got["a"].indices.tolist() == [0, 2, 4] and got["a"].values.tolist() == [0.6, 0.8, 1.0]
    assert got["d"].numNonzeros() == 0 and got["d"].size == 7
    assert packed.where(F.col("y") == 1).count() == 2


def test_lists_beside_a_table_give_the_same_vectors(spark):
    rows = spark.createDataFrame([("a", [(0, 0.5), (2, 1.0)]), ("b", []), ("c", None)],
                                 "id string, lists array<struct<term_index int, weight double>>")
    words = spark.createDataFrame([("a", 1, 0.25), ("c", 0, 2.0)], "id string, term_index int, weight double")
    packed = feats.assemble_blocks(spark, rows, "id", [(words, 0), (F.col("lists"), 4)], 7,
                                   name="lists", keep=["id"])
    assert packed.columns == ["id", "features"]
    found = {r.id: dict(zip(r.features.indices.tolist(), r.features.values.tolist())) for r in packed.collect()}
    assert found == {"a": {1: 0.25, 4: 0.5, 6: 1.0}, "b": {}, "c": {0: 2.0}}


def test_terms_are_counted_and_weighted_without_a_row_per_token(spark):
    docs = spark.createDataFrame([(1, 0, ["b", "a", "b"]), (2, 0, []), (3, 1, ["a", "c"]), (4, 1, None)],
                                 "id int, part int, words array<string>")
    stats = feats.term_stats(docs, "words", by=("part",))
    assert sorted(tuple(r) for r in stats.collect()) == [(0, "a", 1, 1), (0, "b", 2, 1), (1, "a", 1, 1), (1, "c", 1, 1)]
    terms = feats.fit_terms(docs, "words", 2)
    weights = feats.tfidf(docs, "id", "words", terms)
    found = {(r.id, r.term_index): r.weight for r in weights.collect()}
    a, b = 1 + math.log(5 / 3), (1 + math.log(2)) * (1 + math.log(5 / 2))
    assert found == pytest.approx({(1, 0): a / math.hypot(a, b), (1, 1): b / math.hypot(a, b), (3, 0): 1.0})
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan
