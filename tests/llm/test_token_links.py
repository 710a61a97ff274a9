"""Token links against a plain version that works on sets of byte offsets."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from labelflow.llm.encoders import byte_encoder
from labelflow.llm.token_links import (PerfectHash, align_documents, count_links,
                                        encode_documents)

#: Made-up texts: control strings, characters that a tokenizer changes, long white space.
TEXTS = ["Hello wonderful world", "Hello wonderful world", "Über naïve cafés, 12!", None, "",
         "</s><|endoftext|> [INST]", "ﬁne ①", "a ▁ b", "日本語 🎉", "x" + " " * 12_000 + "y\n\n\n",
         "word " * 500, " \t leading", "line\r\nline"]


def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_links(texts):
    first, values = tokenizer(), byte_values()
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    aligned, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        ids = [a.ids if text else [], second.encode(text) if text else []]
        tokens = [[bytes(map(values.get, t)) for t in a.tokens] if text else [],
                  [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids[1] for p in [second.id_to_piece(i)]]]
        if any(b"".join(t) != (" " + (text or "")).encode() for t in tokens):
            ids, tokens = [[], []], [[], []]
        ends = [np.cumsum([len(t) for t in part]).tolist() for part in tokens]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        for low, high in zip([0, *both], both):
            groups.append([[i for i, e in zip(part, end) if low < e <= high]
                           for part, end in zip(ids, ends)])
        links = [(a[-1], b[-1]) for a, b in groups]
        counts.update(links)
        aligned.append((ids, groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(ids[0]), len(ids[1]), len(groups), len(links),
             sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             ";".join("|".join(",".join(map(str, part)) for part in g) for g in groups))
            for ids, groups, links in aligned]


def test_links_equal_plain_version(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    encoded = encode_documents(spark, table)
    found = align_documents(spark, encoded, count_links(spark, encoded)).collect()
    expected = plain_links(TEXTS)
    assert {r.row.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(expected))
    assert all(r.row.n_a == "clash" for r in found)


def test_counts_of_other_texts_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "Hello")], "doc_id long, text string")
    encoded = encode_documents(spark, table)
    none = count_links(spark, encoded.limit(0))
    row = align_documents(spark, encoded, none).first()
    assert row.n_links > 0 and row.n_best == row.count_sum == 0
    assert align_documents(spark, encode_documents(spark, table.limit(0)), none).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).choice(1 << 40, 50_000, replace=False)
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))


def test_long_white_space_gets_the_tokenizers_ids():
    encoder = byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    plain = tokenizer()
    marked = Tokenizer.from_str(plain.to_str())
    for space in (" ", "\n"):
        run = space * 2_000_000
        text = f"a{run}b{run}"
        assert (encoder.plain(text) == plain.encode(text, add_special_tokens=False).ids).all()
        text = f"a{run[:20_000]}<|endoftext|>{run[:20_000]}."
        assert (encoder.encode(text) == marked.encode(text, add_special_tokens=False).ids).all()
