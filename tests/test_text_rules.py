"""Text jobs without a SQL statement, checked against plain Python versions of their rules."""

import pytest

from labelflow.plans import text_jobs, vocab_jobs
from tests import brute


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_treebank_tokens(spark, folder):
    got = {r["comment_id"]: r["tokens"] for r in text_jobs.treebank_tokens(spark, folder).collect()}
    want = {r["comment_id"]: brute.treebank_tokens(r["comment_text"]) for r in brute.distinct_test(folder)}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


def test_treebank_clitics(spark):
    df = spark.createDataFrame([("a", "Don't stop, it's what we'd do! can't 'quote' rock'n'roll"),
                                ("b", None), ("c", "")], "comment_id string, comment_text string")
    from labelflow.functions import text
    got = {r[0]: r[1] for r in df.select("comment_id", text.treebank_tokens("comment_text")).collect()}
    assert got["a"] == ["do", "n't", "stop", ",", "it", "'s", "what", "we", "'d", "do", "!", "ca", "n't",
                        "'", "quote", "'", "rock", "'", "n", "'", "roll"]
    assert got["b"] is None
    assert got["c"] == []


def test_fold_accents(spark, folder):
    got = {r["comment_id"]: r["text"] for r in text_jobs.fold_accents(spark, folder).collect()}
    want = {r["comment_id"]: brute.fold_accents(r["comment_text"]) for r in brute.distinct_test(folder)}
    assert got == want


def test_fold_accents_examples(spark):
    from labelflow.functions import text
    df = spark.createDataFrame([("café ﬁne ² ＡＢ ß",), (None,)], "t string")
    assert [r[0] for r in df.select(text.fold_accents("t")).collect()] == ["cafe fine 2 AB ß", None]


def test_first_seen_vocab(spark, folder):
    got = {r["token"]: r["token_id"] for r in vocab_jobs.first_seen_vocab(spark, folder).collect()}
    order = {}
    for table in ["train_comments", "test_comments"]:
        docs = sorted({(r["comment_id"], r["comment_text"]) for r in brute.rows(folder, table)},
                      key=lambda d: (d[0], d[1] is not None, d[1] or ""))
        for _, t in docs:
            for tok in brute.treebank_tokens(t) or []:
                order.setdefault(tok, len(order))
    assert got == order


def test_approx_distinct_words(spark, folder):
    from labelflow.functions.text import WORD_FILTERS
    table = str.maketrans(WORD_FILTERS, " " * len(WORD_FILTERS))
    words = [w for table_name in ["train_comments", "test_comments"]
             for r in brute.rows(folder, table_name) if r["comment_text"] is not None
             for w in r["comment_text"].lower().translate(table).split(" ") if w]
    row = vocab_jobs.approx_distinct_words(spark, folder).collect()[0]
    assert row["total"] == len(words)
    exact = len(set(words))
    assert abs(row["words"] - exact) <= 0.05 * exact


def test_rewrite_text_rules(spark, folder):
    import re
    rules = sorted((r for r in brute.rows(folder, "slang_rules") if r["kind"] == "regex"),
                   key=lambda r: r["rule_no"])
    compiled = [(re.compile(r["pattern"], re.ASCII), re.sub(r"\$(\d)", r"\\\1", r["replacement"]))
                for r in rules]

    def rewrite(t):
        if t is None:
            return None
        for pattern, replacement in compiled:
            t = pattern.sub(replacement, t)
        return t
    got = {r["comment_id"]: r["text"] for r in text_jobs.rewrite_text_rules(spark, folder).collect()}
    want = {r["comment_id"]: rewrite(r["comment_text"]) for r in brute.distinct_test(folder)}
    assert got == want
