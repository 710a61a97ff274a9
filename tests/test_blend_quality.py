"""Score folders, blends judged on labelled comments, and learnt blend weights."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.operators import simplex
from labelflow.plans import blend_quality
from labelflow.sources.scores import read_score_folder
from tests import brute


def test_score_folder(spark, tmp_path):
    # Made-up files: columns in any order, ids that look like numbers, a name with an escape.
    (tmp_path / "a%2Fb.csv").write_text('insult,id,toxic\n0.5,12e45678,\n,"",0.1\n')
    (tmp_path / "c.csv").write_text("id,toxic,insult\n 007 ,1.0E-5,1\n 007 ,1.0E-5,1\n")
    found = sorted(map(tuple, read_score_folder(spark, str(tmp_path), ["toxic", "insult"]).collect()))
    assert found == [("a/b", "", 0.1, None), ("a/b", "12e45678", None, 0.5),
                     ("c", " 007 ", 1e-5, 1.0), ("c", " 007 ", 1e-5, 1.0)]


def test_large_score_files_are_read_by_many_tasks(spark, tmp_path):
    # Made-up scores; the second folder has an id with a line break.
    lines = "".join(f"{i:016x},0.5\n" for i in range(20_000))
    for name, more in (("plain", ""), ("broken", '"a\nb",0.25\n')):
        (tmp_path / name).mkdir()
        (tmp_path / name / "m.csv").write_text("id,toxic\n" + lines + more)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        plain = read_score_folder(spark, str(tmp_path / "plain"), ["toxic"])
        assert plain.rdd.getNumPartitions() > 1
        assert plain.distinct().count() == 20_000
        broken = read_score_folder(spark, str(tmp_path / "broken"), ["toxic"])
        assert broken.count() == 20_001
        assert [r.comment_id for r in broken.where("toxic = 0.25").collect()] == ["a\nb"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def _means(folder, table, models):
    values = {}
    for r in brute.rows(folder, table):
        if r["model"] in models:
            for c in LABELS:
                if r[c] is not None:
                    values.setdefault((r["comment_id"], r["model"], c), []).append(r[c])
    return {k: sum(v) / len(v) for k, v in values.items()}


def _auc(rows):
    above = [(s > t) + (s == t) / 2 for s, y in rows if y for t, z in rows if not z]
    return sum(above) / len(above) if above else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_auc_gain_of_blends(spark, request, folder):
    folder = request.getfixturevalue(folder)
    models = ["cnn_lstm_a", "gru_pool_a"]
    means = _means(folder, "train_scores", models)
    found = {(r.blend, r.label): r for r in
             blend_quality.per_model_label_auc_delta(spark, folder).collect()}
    assert len(found) == 36
    for c in LABELS:
        rows = [(means.get((r["comment_id"], models[0], c)), means.get((r["comment_id"], models[1], c)),
                 r[c]) for r in brute.clean_train(folder)]
        rows = [r for r in rows if None not in r]
        auc = _auc([(round(math.sqrt(a * b), 12), y) for a, b, y in rows])
        got = found["geometric_blend", c]
        assert got.rows == len(rows)
        if auc is None:
            assert got.blend_auc is got.best_model is got.best_auc is got.gain is None
        else:
            single = [_auc([(round(r[i], 12), r[2]) for r in rows]) for i in (0, 1)]
            assert got.blend_auc == pytest.approx(auc) and got.best_auc == pytest.approx(max(single))
            assert got.best_model == models[single.index(max(single))]
            assert got.gain == pytest.approx(auc - max(single))


def test_chosen_models_are_those_of_a_plain_search(spark, small_dir):
    models = sorted({r["model"] for r in brute.rows(small_dir, "train_scores")})
    means = _means(small_dir, "train_scores", models)
    rows = {c: [([means.get((r["comment_id"], m, c)) for m in models], r[c])
                for r in brute.clean_train(small_dir)] for c in LABELS}
    rows = {c: [(dict(zip(models, p)), y) for p, y in found if None not in p] for c, found in rows.items()}

    def worth(members):
        aucs = [_auc([(round(sum(p[m] for m in members) / len(members), 12), y) for p, y in found])
                for found in rows.values()]
        aucs = [a for a in aucs if a is not None]
        return round(sum(aucs) / len(aucs), 9)

    chosen, steps = [], []
    while left := [m for m in models if m not in chosen]:
        value, name = min((-worth([*chosen, m]), m) for m in left)
        if steps and -value <= steps[-1][2]:
            break
        chosen.append(name)
        steps.append((len(chosen), name, -value))
    found = [tuple(r) for r in blend_quality.choose_blend_models(spark, small_dir).orderBy("step").collect()]
    assert [r[:2] for r in found] == [r[:2] for r in steps]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in steps])


def test_learnt_weights_are_the_best_ones(spark):
    draw = np.random.default_rng(3)
    y = draw.integers(0, 2, 400)
    good, weak = (np.clip(y * share + draw.random(400) * (1 - share), 1e-12, 1 - 1e-12)
                  for share in (0.3, 0.2))
    rows = [("a", int(t), [float(p), float(q), 0.5]) for t, p, q in zip(y, good, weak)]
    table = spark.createDataFrame(rows, "label string, y int, p array<double>")
    weights = simplex.fit_blend_weights(table, ["a", "b"], 3)
    assert weights["b"].tolist() == [1 / 3] * 3

    def loss(w):
        mean = np.array([p for _, _, p in rows]) @ w
        return -np.log(np.where(y == 1, mean, 1 - mean)).mean()

    grid = [np.array([i, j, 100 - i - j]) / 100 for i in range(101) for j in range(101 - i)]
    assert loss(weights["a"]) <= min(map(loss, grid)) + 1e-12
    assert weights["a"].min() >= 0 and weights["a"].sum() == pytest.approx(1)


def test_learned_weight_blend_stays_between_its_inputs(spark, small_dir):
    models = list(blend_quality.jobs.RESCALED_WEIGHTS)
    means = _means(small_dir, "model_scores", models)
    found = blend_quality.learned_weight_blend(spark, small_dir)
    assert found.where(F.col("toxic").isNotNull()).count()
    for r in found.collect():
        for c in LABELS:
            scores = [means.get((r["comment_id"], m, c)) for m in models]
            if None in scores:
                assert r[c] is None
            else:
                assert min(scores) <= r[c] + 1e-15 and r[c] <= max(scores) + 1e-15
