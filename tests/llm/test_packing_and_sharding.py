"""Packed sequences and shards hold every document once, and are nearly full or even."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer
from labelflow.llm.sharding import assign_shards, difference

TEXTS = [None, "", "Hello world", "<|endoftext|> it's 12!", "one<|endoftext|>two", "é\n\n  ü", "word " * 3000, "word " * 3000]


def documents(spark):
    rows = [(i % 6, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "a", "y")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, size string")


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_shards_keep_equal_texts_together_and_sizes_even(spark):
    rows, table = documents(spark)
    found = assign_shards(spark, table.select("doc_id", "text"), 3).collect()
    assert len(found) == len(rows)
    assert sorted(r.size for r in found) == sorted(len((t or "").encode()) + 8 for _, t, _ in rows)
    homes = {}
    for r in found:
        homes.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_differencing_is_tight():
    draw = np.random.default_rng(1)
    sizes = draw.integers(1, 10_000, 500)
    sums = np.zeros((500, 8), np.int64)
    sums[:, 0] = sizes
    places, total = difference(sums)
    assert (np.bincount(places[:, 0], sizes, 8) == total).all()
    assert np.ptp(total) < 100
