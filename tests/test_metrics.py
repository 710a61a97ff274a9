"""Evaluation aggregates on small built score tables, against pairwise brute force."""

import math
import random

import pytest

from labelflow.operators import metrics


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _table(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "c", "d"]:
        for i in range(300):
            y = 1 if rng.random() < 0.3 else 0
            # Rounded scores make many ties; group b is badly skewed towards 0.
            s = round(rng.random() * (0.5 + 0.5 * y), 2 if g == "a" else 4)
            if g == "b":
                s = s ** 8
            rows.append((g, s, 0 if g == "c" else y))
    rows += [("a", None, 1), ("a", 0.5, None), ("d", 1.0, 1), ("d", 0.0, 0)]
    return rows, spark.createDataFrame(rows, "g string, score double, y int")


def test_roc_auc_exact(spark):
    rows, df = _table(spark)
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, ["g"], buckets=16).collect()}
    for g in "abcd":
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert got[g] == (None if want is None else pytest.approx(want, abs=1e-12))
    assert got["c"] is None


def test_binned_roc_auc_close(spark):
    rows, df = _table(spark)
    got = {r["g"]: r["auc"] for r in metrics.binned_roc_auc(df, ["g"]).select("g", "auc").collect()}
    for g in "abd":
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert got[g] == pytest.approx(want, abs=0.01)


def test_log_loss_accuracy_subset_error(spark):
    rows = [("m", "1", "toxic", 0.9, 1), ("m", "1", "insult", 0.5, 1), ("m", "2", "toxic", 0.0, 0),
            ("m", "2", "insult", 1.0, 0)]
    df = spark.createDataFrame(rows, "model string, id string, label string, score double, y int")
    ll = {r["label"]: r["log_loss"] for r in metrics.log_loss(df, ["model", "label"]).collect()}
    eps = 1e-12
    assert ll["toxic"] == pytest.approx((-math.log(0.9) - math.log(1 - eps)) / 2)
    assert ll["insult"] == pytest.approx((-math.log(0.5) - math.log(eps)) / 2)
    assert metrics.binary_accuracy(df, ["model"]).collect()[0]["accuracy"] == pytest.approx(0.5)
    assert metrics.subset_error(df, ["model"], "id").collect()[0]["error"] == pytest.approx(1.0)


def _brute_epoch(losses, patience):
    best, best_epoch, since = None, None, 0
    for e, loss in enumerate(losses, start=1):
        if best is None or loss < best:
            best, best_epoch, since = loss, e, 0
        else:
            since += 1
            if since >= patience:
                return best_epoch, best, e
    return best_epoch, best, len(losses)


def test_select_epoch(spark):
    histories = {"plateau": [0.9, 0.7, 0.7, 0.8, 0.75, 0.71, 0.72, 0.6],
                 "tie": [0.5, 0.4, 0.4, 0.4, 0.4, 0.4, 0.4],
                 "steady": [0.9, 0.8, 0.7, 0.6],
                 "late": [0.5, 0.6, 0.6, 0.6, 0.6, 0.4]}
    rows = [(k, e, v) for k, losses in histories.items() for e, v in enumerate(losses, start=1)]
    df = spark.createDataFrame(rows, "run string, epoch int, loss double")
    got = {r["run"]: (r["best_epoch"], r["best_loss"], r["last_epoch"])
           for r in metrics.select_epoch(df, ["run"], patience=5).collect()}
    assert got == {k: _brute_epoch(v, 5) for k, v in histories.items()}
