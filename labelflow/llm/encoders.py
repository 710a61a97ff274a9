"""Token ids of the byte-level vocabulary, for texts of any shape."""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text before it merges bytes.
_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
            r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Runs of white space that the pattern's lookahead would have to walk back through.
_LONG_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteEncoder:
    """Encodes texts by ``<path>.tiktoken`` and the added tokens of ``<path>.json``."""

    def __init__(self, path: str) -> None:
        with open(f"{path}.tiktoken", "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in map(bytes.split, lines)}
        with open(f"{path}.json", encoding="utf-8") as settings:
            self.added = {t["content"]: t["id"] for t in json.load(settings)["added_tokens"]}
        self._words = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=self.ranks,
                                        special_tokens={})
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks,
                                         special_tokens={})
        self._cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")

    def plain(self, text: str) -> np.ndarray:
        """The ids of ``text``; strings of added tokens are ordinary text."""
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space of a run belongs to the word that follows, if any.
            end = run.end() - (run.end() < len(text))
            ids += [self._words.encode_to_numpy(text[start:run.start()], disallowed_special=()),
                    self._spaces.encode_to_numpy(text[run.start():end], disallowed_special=())]
            start = end
        rest = self._words.encode_to_numpy(text[start:], disallowed_special=())
        return np.concatenate([*ids, rest]) if ids else rest

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; a string of an added token becomes that token."""
        parts = self._cut.split(text) if self.added else [text]
        if len(parts) == 1:
            return self.plain(text)
        return np.concatenate([[self.added[part]] if odd % 2 else self.plain(part)
                               for odd, part in enumerate(parts)])


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)
