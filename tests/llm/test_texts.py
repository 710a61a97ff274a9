"""Chat trees, page text, fingerprints and text probability on small made-up rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from labelflow.llm import chat, fingerprints
from labelflow.llm.language_model import score_texts
from labelflow.llm.main_text import extract_main_text, fit_field, page_blocks
from labelflow.llm.page_layouts import example_pages
from labelflow.llm.words import WHITE_SPACE, blocks, mix, words_of


def test_chat_paths_and_round_trip(spark):
    # Made-up messages; some hold control strings of chat templates on purpose.
    hostile = "a\\b<|im_end|>\n\\-</s>[INST]"
    rows = [("t", 1, None, "user", hostile, None), ("t", 2, 1, "assistant", "one", 0.1),
            ("t", 3, 1, "assistant", "two<s>", 0.9), ("t", 4, 3, "us\ner", None, 0.5),
            ("u", 9, 77, None, None, None)]
    messages = spark.createDataFrame(
        rows, "tree string, id long, parent long, role string, text string, score double")
    found = chat.format_trees(spark, messages, paths=2).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    turns = {(r.tree, r["rank"]): [tuple(t) for t in r.turns] for r in found}
    assert turns == {("t", 1): [("user", hostile), ("assistant", "two<s>"), ("us\ner", "")],
                     ("t", 2): [("user", hostile), ("assistant", "one")], ("u", 1): [("", "")]}
    best = next(r for r in found if (r.tree, r["rank"]) == ("t", 1))
    learnt = [best.formatted[p.start:p.start + p.length] for p in best.loss]
    assert learnt == ["two<\\-s>"]
    assert chat.format_trees(spark, messages.limit(0)).count() == 0


def test_long_conversation_stays_in_order(spark):
    rows = spark.range(300).select(F.lit(None).cast("long").alias("conv_id"),
                                   F.col("id").alias("turn"), F.lit("user").alias("role"),
                                   F.col("id").cast("string").alias("text"))
    digest = chat.conversation_digests(spark, rows).first()
    said = "".join(f"user\n{i}\n" for i in range(300))
    assert (digest.n_turns, digest.loss_chars) == (300, 0)
    assert digest.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_main_text_of_unseen_layouts(spark):
    pages = example_pages()
    field = fit_field(pages)
    fresh = [(html, labels) for html, labels in example_pages(9)[-36:]]
    assert sum(field.label(page_blocks(h)) == labels for h, labels in fresh) >= 34
    html = ("<title>no</title><nav><a>Home</a></nav><article><h1>A  &amp; B</h1><p>First <b>bold</b>"
            "<br>words of the text, long enough.<p>Second part, with more words.</article>"
            "<script>var x = '</p>';</script><footer>Rights reserved</footer>")
    rows = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows, field).collect()}
    assert found == {1: "A & B\nFirst bold words of the text, long enough.\n"
                        "Second part, with more words.", 2: "", 3: ""}


def test_fingerprints_add_up_and_follow_edits(spark):
    draw = random.Random(8)
    lines = [" ".join("w%d" % draw.randrange(999) for _ in range(9)) + "\n" for _ in range(40)]
    whole, front, back, shuffled = fingerprints.fingerprint_texts(pa.array(
        ["".join(lines), "".join(lines[:20]), "".join(lines[20:]), "".join(lines[::-1])]))[:, None]
    assert (fingerprints.combine(front, back) == whole).all() and (shuffled == whole).all()
    assert (fingerprints.combine(whole, back, remove=True) == front).all()
    assert 0.5 < fingerprints.likeness(whole, front)[0] < 0.85
    assert fingerprints.likeness(front, back)[0] < 0.35
    texts = ["".join(draw.sample(lines, 12)) for _ in range(30)] + [None, "", " ", "A", "a"]
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts})


def test_names_late_in_a_class_list_count():
    (_, around, _), = page_blocks(f'<div class="{"wide " * 60}sidebar">Text</div>')
    assert "named sidebar" in around


def test_unseen_word_pairs_do_not_take_the_counts_of_others(spark):
    words = [f"w{i}" for i in range(3000)]
    text = " ".join(words)
    block, = blocks(pa.array([text]))
    hashes = words_of(block, WHITE_SPACE).hashes
    # Two pairs of words whose hashes agree in their first 38 bits.
    pairs = mix((hashes[:, None] * np.uint64(0x9E3779B97F4A7C15) + hashes).ravel())
    order = np.argsort(pairs)
    near = np.flatnonzero(np.diff(pairs[order] >> np.uint64(26)) == 0)
    (a, b), (c, d) = next(
        pair for pair in ([divmod(int(order[n + k]), len(words)) for k in (0, 1)] for n in near)
        if len({*pair[0], *pair[1]}) == 4)
    other = next(i for i in range(len(words)) if i not in (a, b, c, d))
    learnt = [f"{words[a]} {words[b]}"] * 50 + [words[i] for i in (c, d, other)] * 5
    rows = [(i, t, True) for i, t in enumerate(learnt)]
    rows += [(-1, f"{words[c]} {words[d]}", False), (-2, f"{words[c]} {words[other]}", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")
    found = {r.row.doc_id: r.score for r in score_texts(spark, table, F.col("learnt")).collect()}
    assert np.isclose(found[-1], found[-2])


def test_text_probability(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("the cat sat on a mat".split(), k=30)) for _ in range(60)]
    texts += [None, "", "unseen words", "The CAT"]
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")
    found = {r.row.doc_id: r for r in score_texts(spark, table, F.col("learnt")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, _, learnt in rows if learnt for w in tokens[i])
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert np.isclose(found[i].base_score, base)
        assert found[i].n_known == sum(w in counts for w in words)
        assert found[i].train_tokens == total and found[i].score < 0
    assert score_texts(spark, table, F.lit(False)).where("score is null").count() == 0
