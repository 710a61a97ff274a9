"""Quality and toxicity learnt from made-up labelled texts, judged on held-out ones."""

import random

from pyspark.sql import functions as F

from labelflow.llm.quality import CompressionClassifier, drop_low_quality
from labelflow.llm.toxicity import SentenceToxicity, drop_toxic


def made_up_text(draw, junk=False, rude=False):
    """Sentences of random syllables; "grobble" plays the part of an insult."""
    words = ["".join(draw.choices(["ta", "ri", "mo", "ne", "su"], k=draw.randint(1, 4)))
             for _ in range(80)]
    if junk:
        return " ".join(f"{w.upper()}!!" for w in words)
    if rude:
        words[draw.randrange(80)] = "grobble" + draw.choice(["s", "r", "ing"])
    return ". ".join(" ".join(words[i:i + 10]) for i in range(0, 80, 10)) + "."


def tables(spark, kind):
    draw = random.Random(2)
    rows = [(i, made_up_text(draw, **{kind: i % 4 == 0}), i % 4 == 0) for i in range(600)]
    documents = spark.createDataFrame([*((i, t) for i, t, _ in rows), (None, None), (900, "")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, label int")
    return documents, labels, {i: x for i, _, x in rows}


def test_quality_on_held_out_texts(spark):
    documents, labels, junk = tables(spark, "junk")
    labels = labels.withColumn("quality", 1 - F.col("label"))
    model = CompressionClassifier.fit(documents, labels.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in
              documents.select("doc_id", model.score("text").alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] < 0.5) == junk[i] for i in range(400, 600)]
    assert sum(held_out) >= 195
    assert drop_low_quality(documents, model).columns == documents.columns
    untrained = CompressionClassifier.fit(documents, labels.limit(0))
    assert documents.select(untrained.score("text").alias("s")).distinct().first().s == 0.5


def test_toxicity_finds_documents_and_sentences(spark):
    documents, labels, rude = tables(spark, "rude")
    labels = labels.withColumnRenamed("label", "toxic")
    model = SentenceToxicity.fit(documents, labels.where("doc_id < 400"))
    judged = {r.doc_id: r.judged for r in
              documents.select("doc_id", model.judge("text").alias("judged")).collect()}
    assert sum((judged[i].score >= 0.3) == rude[i] for i in range(400, 600)) >= 195
    assert judged[None].score == judged[900].score == 0
    for i in range(400, 600, 4):
        assert any("grobble" in s.sentence for s in judged[i].offending)
    kept = {r.doc_id for r in drop_toxic(documents, model).collect()}
    assert {None, 900} <= kept and len(kept) < 460
    assert drop_toxic(documents, SentenceToxicity.fit(documents, labels.limit(0))).count() == 602
