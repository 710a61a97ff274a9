"""Near-duplicate classes against all pairs compared by brute force."""

import random
import re

from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

ODD_TEXTS = [None, "", "  \n", "one", "ONE", "one two", "One\ttwo", "É é", "é É"]


def made_up_documents(seed: int) -> list[tuple[int | None, str | None, str]]:
    """Random texts with exact copies and copies that differ in a few words."""
    draw = random.Random(seed)
    words = ["w%d" % i for i in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        text = draw.choices(words, k=draw.randint(8, 120))
        for _ in range(draw.randint(1, 8)):
            copy = [draw.choice(words) if draw.random() < 0.05 else w for w in text]
            texts.append(" ".join(copy))
        texts.append(" ".join(text))
        texts.append(" ".join(text).upper())
    ids = draw.sample(range(1000), len(texts))
    return [*((i, t, "x") for i, t in zip(ids, texts)), (None, "one two", "x"), (ids[0], None, "x")]


def sets_of(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected_classes(rows, width: int) -> dict[int, int]:
    sets = [(i, sets_of(t, width)) for i, t, _ in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def test_classes_equal_brute_force(spark):
    for width in (2, 5):
        rows = made_up_documents(width)
        documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
        found = near_duplicate_classes(spark, documents, width).select(
            "row.doc_id", "n_shingles", "component_id").collect()
        assert len(found) == len(rows)
        expected = expected_classes(rows, width)
        assert {r.doc_id: r.component_id for r in found} == expected | {None: None}
        sizes = sorted(r.n_shingles for r in found)
        assert sizes == sorted(len(sets_of(t, width)) for _, t, _ in rows)


def test_one_document_of_each_class_stays(spark):
    rows = made_up_documents(9)
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = drop_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids == sorted(set(expected_classes(rows, 5).values()))
    assert kept.where("doc_id is null").count() == 1
    assert drop_near_duplicates(spark, documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    by_component = found.groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {(r.component, r.n) for r in by_component} == {(1, 40), (100, 40)}
