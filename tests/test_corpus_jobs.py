"""Splits, shuffles and augmentation: properties the jobs promise, and a plain Python rerun."""

import math

import pytest
from pyspark.sql import functions as F

from labelflow.operators import splits
from labelflow.plans import corpus_jobs, text_jobs
from tests import brute


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _ids(folder):
    return {r["comment_id"] for r in brute.clean_train(folder)}


def test_seeded_shuffle_is_a_permutation(spark, folder):
    got = corpus_jobs.seeded_shuffle(spark, folder).collect()
    assert {r["comment_id"] for r in got} == _ids(folder)
    assert sorted(r["position"] for r in got) == list(range(len(got)))


def test_holdout_split_size(spark, folder):
    got = corpus_jobs.holdout_split(spark, folder).collect()
    n = len(_ids(folder))
    assert len(got) == n
    assert sum(r["is_validation"] for r in got) == math.ceil(0.05 * n)


def test_shuffled_folds_sizes(spark, folder):
    got = corpus_jobs.shuffled_folds(spark, folder).collect()
    sizes = [sum(1 for r in got if r["fold"] == f) for f in range(20)]
    assert {r["fold"] for r in got} <= set(range(20))
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(_ids(folder))


def test_assignment_ignores_partitioning(spark):
    ids = spark.createDataFrame([(f"{i:016x}",) for i in range(0, 5000, 7)], "comment_id string")
    one = ids.coalesce(1)
    many = ids.repartition(13)
    for fn in [lambda d: splits.seeded_positions(d, "comment_id", 42),
               lambda d: splits.holdout_split(d, "comment_id", 0.05, 2018),
               lambda d: splits.shuffled_folds(d, "comment_id", 20, 42)]:
        assert sorted(fn(one).collect()) == sorted(fn(many).collect())


def test_back_translation(spark, folder):
    got = {(r["comment_id"], r["pivot"]): r for r in text_jobs.back_translation_augment(
        spark, folder, write=False).collect()}
    table: dict = {}
    for r in brute.rows(folder, "word_translations"):
        key = (r["src_lang"], r["dst_lang"], r["token"])
        table[key] = min(table.get(key, r["translation"]), r["translation"])
    train = brute.clean_train(folder)
    assert len(got) == 3 * len(train)
    for r in train:
        text = r["comment_text"] if r["comment_text"] is not None else "_NAN_"
        for p in ["es", "de", "fr"]:
            tokens = brute.split_words(text)
            forward = [table.get(("en", p, t)) for t in tokens]
            back = [t if f is None else table.get((p, "en", f)) for t, f in zip(tokens, forward)]
            out = got[(r["comment_id"], p)]
            if all(b is not None for b in back):
                assert (out["comment_text"], out["translated"]) == (" ".join(back), True)
            else:
                assert (out["comment_text"], out["translated"]) == (text, False)
            assert [out[c] for c in brute.LABELS] == [r[c] for c in brute.LABELS]


def test_positions_with_a_hot_bucket(spark):
    # Every id shares one three-digit prefix, so id-ordered ranking lands in one bucket.
    ids = spark.createDataFrame([(f"000{i:013x}",) for i in range(3000)], "comment_id string")
    got = splits.contiguous_folds(ids, "comment_id", 10).groupBy("fold").count()
    assert sorted(r["count"] for r in got.collect()) == [300] * 10
    tail = splits.tail_split(ids, "comment_id", 0.1).where(F.col("is_validation"))
    assert {r["comment_id"] for r in tail.collect()} == {f"000{i:013x}" for i in range(2700, 3000)}


def test_document_order_with_a_hot_id(spark):
    from labelflow.plans.common import with_doc_order
    rows = ([(0, "x", "b")] * 50 + [(0, "x", "a")] * 3 + [(0, "x", None), (0, "x", ""),
            (1, "x", "a"), (0, "y", "z")])
    docs = spark.createDataFrame(rows, "part int, comment_id string, comment_text string")
    got = with_doc_order(docs).collect()
    assert len(got) == len(rows)
    ranks = {(r["part"], r["comment_id"], r["comment_text"]): r["_text_rank"] for r in got}
    assert ranks == {(0, "x", None): 1, (0, "x", ""): 2, (0, "x", "a"): 3, (0, "x", "b"): 4,
                     (1, "x", "a"): 1, (0, "y", "z"): 1}


def test_quarantine_of_bad_and_conflicting_rows(spark):
    from labelflow.sources.corpus import split_train_quarantine
    labels = brute.LABELS
    cols = "comment_id string, comment_text string, " + ", ".join(f"{c} int" for c in labels)
    rows = [("a", "fine", 0, 0, 0, 0, 0, 0), ("a", "fine", 0, 0, 0, 0, 0, 0),
            ("b", "flip", 1, 0, 0, 0, 0, 0), ("b", "flip", 0, 0, 0, 0, 0, 0),
            ("c", None, 0, 0, 0, 0, 0, 0), ("d", "bad", 2, 0, 0, 0, 0, 0)]
    clean, quarantine = split_train_quarantine(spark.createDataFrame(rows, cols))
    assert sorted((r["comment_id"], r["comment_text"]) for r in clean.collect()) == [("a", "fine"), ("c", None)]
    reasons = sorted((r["comment_id"], r["reason"]) for r in quarantine.collect())
    assert reasons == [("b", "id has conflicting rows"), ("b", "id has conflicting rows"),
                       ("d", "label outside {0, 1}")]
