"""Words behind a score, and the run from comments to a blended submission."""

import math
import re
from collections import Counter, defaultdict

import pytest

from labelflow import LABELS
from labelflow.plans import model_jobs


def test_listed_words_are_those_that_raise_the_score_most(spark, marked, monkeypatch):
    folder, flags = marked
    view, fitted = model_jobs._word_models(spark, folder)
    monkeypatch.setattr(model_jobs, "_word_models", lambda *_: (view, fitted))
    slopes = {(r.label, r.term): r.coefficient
              for r in model_jobs.fit_logistic_coefficients(spark, folder).collect()}
    idf = {r.term: r.idf for r in view.word_terms.collect()}
    found = defaultdict(list)
    for r in model_jobs.explain_scores(spark, folder).orderBy("rank").collect():
        found[r.comment_id, r.label].append(r)
    texts = {r.comment_id: r.comment_text
             for r in spark.read.parquet(f"{folder}/test_comments.parquet").collect()}
    for comment, text in texts.items():
        counts = Counter(w for w in re.findall(r"\w{2,}", text) if w in idf)
        weights = {w: (1 + math.log(n)) * idf[w] for w, n in counts.items()}
        length = math.sqrt(sum(v * v for v in weights.values()))
        for label, flag in zip(LABELS, flags[comment]):
            added = {w: v / length * slopes[label, w] for w, v in weights.items()}
            best = sorted((v for v in added.values() if v > 0), reverse=True)[:5]
            rows = found[comment, label]
            assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
            assert [r.contribution for r in rows] == pytest.approx(best)
            assert [added[r.term] for r in rows] == pytest.approx(best)
            odds = slopes[label, ""] + sum(added.values())
            assert all(r.score == pytest.approx(1 / (1 + math.exp(-odds))) for r in rows)
            if flag:
                assert rows[0].term == f"mark{label.replace('_', '')}"
