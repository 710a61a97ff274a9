"""Model jobs find made-up marker words; character features agree with plain Python."""

import math

import pyarrow.parquet as pq
import pytest

from labelflow import LABELS
from labelflow.plans import model_jobs, sequence_jobs
from labelflow.session import source_output
from labelflow.streaming import comments


def _auc(rows):
    above = [(s > t) + (s == t) / 2 for s, y in rows if y for t, z in rows if not z]
    return sum(above) / len(above)


@pytest.mark.parametrize("job,options", [
    (sequence_jobs.score_sequences_batch, {}), (sequence_jobs.sequence_vector_scoring, {}),
    (model_jobs.sentiment_forest_blend, {"trees": 20})], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_find_the_marker_words(spark, marked, job, options):
    folder, truth = marked
    found = job(spark, folder, **options).collect()
    assert sorted(r["comment_id"] for r in found) == sorted(truth)
    for k, c in enumerate(LABELS):
        assert _auc([(r[c], truth[r["comment_id"]][k]) for r in found]) > 0.9, c


def test_coefficients_of_marker_words_lead(spark, marked):
    found = model_jobs.fit_logistic_coefficients(spark, marked[0]).collect()
    for c in LABELS:
        best = max((r for r in found if r["label"] == c and r["term"]), key=lambda r: r["coefficient"])
        assert best["term"] == f"mark{c.replace('_', '')}"


def test_stream_scores_find_the_marker_words(spark, marked, tmp_path):
    folder, truth = str(tmp_path), marked[1]
    for name in ("train_comments", "test_comments"):  # arriving comments come as single files
        table = spark.read.parquet(f"{marked[0]}/{name}.parquet").toArrow()
        pq.write_table(table, f"{folder}/{name}.parquet")
    found = comments.stream_score_comments(spark, folder).collect()
    assert sorted(r["comment_id"] for r in found) == sorted(truth)
    for k, c in enumerate(LABELS):
        assert _auc([(r[c], truth[r["comment_id"]][k]) for r in found]) > 0.9, c
    again = comments.stream_score_comments(spark, folder).collect()
    assert sorted(again) == sorted(found)


def test_linear_job_finds_the_marker_words_and_reports_auc(spark, marked):
    folder, truth = marked
    found = model_jobs.linear_tfidf_scoring(spark, folder).collect()
    reported = {r.label: r.fold_auc_mean for r in spark.read.json(
        source_output(spark, "linear_tfidf_scoring", folder, "cv_auc")).collect()}
    for k, c in enumerate(LABELS):
        assert _auc([(r[c], truth[r["comment_id"]][k]) for r in found]) > 0.9, c
        assert reported[c] > 0.9
    assert reported["mean"] == pytest.approx(sum(reported[c] for c in LABELS) / 6)
