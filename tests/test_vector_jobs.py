"""Pruned vector matrix, sentinel rows and unknown-aware sequences against plain Python."""

import pytest

from labelflow.operators import vectors as vec
from labelflow.plans import vector_jobs
from tests import brute


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _pruned(folder):
    vectors = brute.clean_vectors(folder)
    kept = [w for w, _ in sorted(brute.first_seen_order(folder).items(), key=lambda kv: kv[1])
            if w in vectors]
    return kept, vectors


def test_prune_vectors(spark, folder):
    kept, vectors = _pruned(folder)
    got = sorted(vector_jobs.prune_vectors(spark, folder).collect(), key=lambda r: r["row_id"])
    assert [r["row_id"] for r in got] == list(range(len(kept)))
    assert [r["token"] for r in got] == kept
    assert all(r["vector"] == pytest.approx(vectors[r["token"]]) for r in got)


def test_add_sentinels(spark, folder):
    kept, _ = _pruned(folder)
    m = len(kept)
    got = {r["row_id"]: r for r in vector_jobs.add_sentinels(spark, folder).collect()}
    assert sorted(got) == list(range(m + 2))
    assert got[m]["token"] == "_UNK_" and got[m]["vector"] == [0.0] * 50
    assert got[m + 1]["token"] == "_END_" and got[m + 1]["vector"] == [-1.0] * 50


def test_encode_with_unknown_and_pad_right(spark, folder):
    kept, _ = _pruned(folder)
    m = len(kept)
    row_of = {w: i for i, w in enumerate(kept)}
    want = {r["comment_id"]: [row_of.get(t, m) for t in brute.treebank_tokens(r["comment_text"]) or []]
            for r in brute.distinct_test(folder)}
    got = {r["comment_id"]: r["ids"] for r in vector_jobs.encode_with_unknown(spark, folder).collect()}
    assert got == want
    padded = {r["comment_id"]: r["ids"] for r in vector_jobs.pad_right(spark, folder).collect()}
    assert padded == {k: (v[:500] + [m + 1] * 500)[:500] for k, v in want.items()}


def test_load_word_vectors(spark, folder):
    got = {r["word"]: r["vector"] for r in vector_jobs.load_word_vectors(spark, folder).collect()}
    want = brute.clean_vectors(folder)
    assert got.keys() == want.keys()
    assert all(got[w] == pytest.approx(want[w]) for w in want)


def _matrix(spark, folder):
    return {r["token_id"]: r["vector"] for r in vector_jobs.align_vectors_zero(spark, folder).collect()}


def test_pool_vectors(spark, folder):
    from labelflow.plans import vocab_jobs
    matrix = _matrix(spark, folder)
    seqs = {r["comment_id"]: r["ids"] for r in vocab_jobs.encode_tokens(spark, folder).collect()}
    got = {r["comment_id"]: r["features"] for r in vector_jobs.pool_vectors(spark, folder).collect()}
    assert got.keys() == seqs.keys()
    for cid, ids in seqs.items():
        if not ids:
            assert got[cid] == [0.0] * 100
            continue
        rows = [matrix[i] for i in ids]
        means = [sum(col) / len(rows) for col in zip(*rows)]
        maxima = [max(col) for col in zip(*rows)]
        assert got[cid] == pytest.approx(means + maxima, rel=1e-6, abs=1e-6)


def test_embed_sequences(spark, folder):
    from labelflow.plans import vocab_jobs
    matrix = _matrix(spark, folder)
    padded = {r["comment_id"]: r["ids"] for r in vocab_jobs.pad_left(spark, folder).collect()}
    got = {r["comment_id"]: r["features"] for r in vector_jobs.embed_sequences(spark, folder).collect()}
    assert got.keys() == padded.keys()
    for cid, ids in padded.items():
        assert got[cid] == pytest.approx([x for i in ids for x in matrix[i]])


def test_vectors_of_a_bounded_matrix_are_looked_up_without_a_shuffle(spark):
    seqs = spark.createDataFrame([("a", [2, 0, 2, 9]), ("b", []), ("c", None)], "id string, ids array<int>")
    matrix = spark.createDataFrame([(0, [0.0, 0.5]), (2, [1.0, -1.0])], "token_id int, vector array<float>")
    found = vec.embed_sequences(seqs, "id", "ids", matrix, 2)
    rows = {r.id: r.features for r in found.collect()}
    assert rows == {"a": [1.0, -1.0, 0.0, 0.5, 1.0, -1.0, 0.0, 0.0], "b": [], "c": []}
    assert rows == {r.id: r.features for r in vec.embed_sequences(seqs, "id", "ids", matrix, 2, bounded=False).collect()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
