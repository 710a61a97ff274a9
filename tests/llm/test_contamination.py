"""Benchmark passages against a search of every window in every document."""

import random
import re

import pyarrow as pa

from labelflow.llm import contamination


def words(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items, window=10):
    document, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(document) - size + 1):
                if document[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(document), len(hit), found - {None}


def made_up_tables():
    draw = random.Random(4)
    names = ["a", "b", "c", "dé", "E5", "f", "g"]
    items = [(i, " ".join(draw.choices(names, k=k))) for i, k in enumerate((1, 3, 9, 10, 11, 40, 40))]
    items = [(i, t) for i, t in items if i] + [(7, None), (8, "..."), (9, items[5][1]), (None, items[6][1])]
    texts = [None, "", "!?", "zz " * 50 + (items[5][1] or "") + ", zz", items[4][1].upper()]
    texts += [" ".join(draw.choices([*names, "zz"], k=200)) for _ in range(20)]
    return [(i % 20, t, "x") for i, t in enumerate(texts)], items


def test_matches_equal_brute_force(spark, monkeypatch):
    rows, items = made_up_tables()
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i, *brute_force(t, items)[:2], sorted(brute_force(t, items)[2]))
                      for i, t, _ in rows)
    for size in (contamination.PASS_CHARACTERS, 30):  # in one pass, then in several
        monkeypatch.setattr(contamination, "PASS_CHARACTERS", size)
        found = contamination.find_benchmark_passages(spark, documents, benchmark).collect()
        assert sorted((r.doc_id, r.found.n_words, r.found.n_hit, r.found.item_ids)
                      for r in found) == expected
        assert all(sum(s.words for s in r.found.spans) == r.found.n_hit for r in found)


def test_longest_match_and_clean_documents(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, "q r " + passage + " s"), (2, "q r s"), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, "start " + passage)], "item_id long, text string")
    found = contamination.find_benchmark_passages(spark, documents, items).where("doc_id = 1").first()
    assert tuple(found.found.longest) == (30, 2, 5, 1)
    assert [tuple(s) for s in found.found.spans] == [(2, 30)]
    kept = contamination.drop_contaminated(spark, documents, items)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert contamination.drop_contaminated(spark, documents, items.limit(0)).count() == 3


def test_many_items_with_the_same_words(monkeypatch):
    # Made-up worst cases: every word of a text is an item, and many items share one passage.
    ids = list(range(3_000))
    alike = contamination.TestSuffixes.of(ids, ["Yes"] * 3_000, 10)
    found = contamination._find(pa.array(["yes " * 4_000]), None, alike)[0].as_py()
    assert (found["n_hit"], found["item_ids"], found["longest"]["item_id"]) == (4_000, ids, 0)
    monkeypatch.setattr(contamination, "FOLLOWED_PAIRS", 1_000)
    passage = " ".join(f"p{i}" for i in range(12))
    shared = contamination.TestSuffixes.of(ids, [f"{passage} q{i} r s" for i in ids], 10)
    found = contamination._find(pa.array([f"{passage} no {passage} q7 r x"]), None, shared)[0].as_py()
    assert (found["n_hit"], found["item_ids"]) == (26, ids)
    assert found["longest"] == {"words": 14, "start": 13, "item_id": 7, "item_start": 0}
