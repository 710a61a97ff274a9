"""Scoring jobs: one row per distinct test comment, six probabilities, never null."""

from labelflow.plans import model_jobs
from tests import brute


def test_linear_tfidf_scoring_properties(spark, odd_dir):
    got = model_jobs.linear_tfidf_scoring(spark, odd_dir).collect()
    ids = [r["comment_id"] for r in got]
    assert sorted(ids) == sorted({r["comment_id"] for r in brute.distinct_test(odd_dir)})
    for r in got:
        assert all(r[c] is not None and 0.0 <= r[c] <= 1.0 for c in brute.LABELS)
