"""Character n-grams counted in blocks equal those counted one by one."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.operators import features, grams

#: Made-up texts with characters of one to four bytes.
TEXTS = [None, "", "a", "aaaaaaaa", "né 日本 🎉🎉", "ab\ncd"] + [
    "".join(random.Random(i).choices("abcé 🎉", k=40)) for i in range(30)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, chars string")


def test_counts_equal_plain_ones(docs):
    found = {}
    for row in docs.select("id", F.inline(grams.gram_counts("chars"))).collect():
        assert found.setdefault(row.id, {}).setdefault(row.gram, row["count"]) == row["count"]
    for number, whole in enumerate(TEXTS):
        plain = Counter(whole[i:i + n] for n in range(2, 7) for i in range(len(whole or "") - n + 1))
        assert found.get(number, {}) == plain


@pytest.mark.parametrize("size", [5, 40, 100_000])
def test_terms_and_weights_equal_those_of_single_grams(docs, size):
    single = features.fit_terms(docs, text.char_ngrams("chars"), size)
    terms = grams.fit_grams(docs, "chars", size)
    assert sorted(terms.collect()) == sorted(single.select(terms.columns).collect())
    expected = features.tfidf(docs, "id", text.char_ngrams("chars"), single)
    weights = {(r.id, r.term_index): r.weight for r in expected.collect()}
    found = {(r.id, r.term_index): r.weight
             for r in grams.gram_tfidf(docs, "id", "chars", terms).collect()}
    assert found == pytest.approx(weights)
