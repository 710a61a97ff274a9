"""Straightforward single-machine versions of the jobs' rules, for checking small tables."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow.parquet as pq

LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def distinct_test(data_dir: str) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "test_comments"):
        seen[(r["comment_id"], r["comment_text"])] = r
    return list(seen.values())


def clean_train(data_dir: str) -> list[dict]:
    distinct = {tuple(r[c] for c in ["comment_id", "comment_text", *LABELS]): r
                for r in rows(data_dir, "train_comments")}
    per_id: dict[str, list] = {}
    for r in distinct.values():
        per_id.setdefault(r["comment_id"], []).append(r)
    return [v[0] for v in per_id.values() if len(v) == 1]


CLITICS = ["'s", "'re", "'ve", "'ll", "'d", "'m"]


def _is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def treebank_tokens(text: str | None) -> list[str] | None:
    """Word runs with n't / 's / 're / 've / 'll / 'd / 'm split off, other characters alone."""
    if text is None:
        return None
    s, out, i = text.lower(), [], 0
    while i < len(s):
        if s[i].isspace():
            i += 1
            continue
        if not _is_word(s[i]):
            out.append(s[i])
            i += 1
            continue
        j = i
        while j < len(s) and _is_word(s[j]):
            j += 1
        word = s[i:j]

        def ends_at(k):
            return k >= len(s) or not _is_word(s[k])
        if len(word) > 1 and word.endswith("n") and s.startswith("'t", j) and ends_at(j + 2):
            out += [word[:-1], "n't"]
            i = j + 2
            continue
        clitic = next((c for c in CLITICS if s.startswith(c, j) and ends_at(j + len(c))), None)
        out.append(word)
        if clitic:
            out.append(clitic)
            j += len(clitic)
        i = j
    return out


def fold_accents(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if unicodedata.category(ch) != "Mn")


def char_ngram_counts(text: str | None) -> dict[str, int]:
    if text is None:
        return {}
    s = re.sub(r"\s{2,}", " ", text.lower())
    counts: dict[str, int] = {}
    for n in range(2, 7):
        for i in range(len(s) - n + 1):
            g = s[i:i + n]
            counts[g] = counts.get(g, 0) + 1
    return counts


def split_words(text: str | None) -> list[str]:
    from labelflow.functions.text import WORD_FILTERS
    if text is None:
        return []
    spaced = text.lower().translate(str.maketrans(WORD_FILTERS, " " * len(WORD_FILTERS)))
    return [w for w in spaced.split(" ") if w]


def first_seen_order(data_dir: str) -> dict[str, int]:
    order: dict[str, int] = {}
    for table in ["train_comments", "test_comments"]:
        docs = sorted({(r["comment_id"], r["comment_text"]) for r in rows(data_dir, table)},
                      key=lambda d: (d[0], d[1] is not None, d[1] or ""))
        for _, t in docs:
            for tok in treebank_tokens(t) or []:
                order.setdefault(tok, len(order))
    return order


def clean_vectors(data_dir: str, dim: int = 50) -> dict[str, list[float]]:
    """One vector per word: rows of the right width; a repeated word keeps its greatest vector."""
    out: dict[str, list[float]] = {}
    for r in rows(data_dir, "word_vectors"):
        if len(r["vector"]) == dim and (r["word"] not in out or r["vector"] > out[r["word"]]):
            out[r["word"]] = r["vector"]
    return out


def newton(x, y, c=1.0):
    """Loss function and its minimum, by damped Newton steps."""
    ones = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag(np.append(np.full(x.shape[1], 1 / c), 0))

    def loss(w):
        return np.logaddexp(0, ones @ w).sum() - y @ (ones @ w) + w @ ridge @ w / 2

    best = np.zeros(ones.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(ones @ best, -500, 500)))
        step = np.linalg.solve((ones.T * (p * (1 - p))) @ ones + ridge, ones.T @ (p - y) + ridge @ best)
        best = min((best - step / 2 ** k for k in range(30)), key=loss)
    return loss, best
