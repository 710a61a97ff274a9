"""Words of UTF-8 texts as numpy arrays, read straight from Arrow buffers.

Tasks hash every word of a batch at once instead of splitting strings one by
one: a polynomial prefix sum over the bytes gives the hash of any byte range.
ASCII capitals hash like small letters; other characters hash as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from labelflow.operators.text_blocks import BLOCK_BYTES, Block, blocks, look_up, mix

__all__ = ["BLOCK_BYTES", "Block", "Words", "blocks", "hash_ranges", "look_up", "mix", "words_of"]

_BASE = 0x9E3779B97F4A7C15 | 1


def _separators(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space parts words; everything else belongs to them.
WHITE_SPACE = _separators([(0x09, 0x0D), (0x20, 0x20)])
#: Every ASCII character but letters and digits parts words.
NOT_ALPHANUMERIC = _separators([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
# Texts are lower-cased before they are split, so capitals are letters.
NOT_ALPHANUMERIC[ord("A"):ord("Z") + 1] = False


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()
#: The same with capitals told apart.
EXACT_BYTES = np.random.default_rng(20240608).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(BLOCK_BYTES.bit_length(), size.bit_length()))


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from the prefix sums of their block."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class Words:
    """Hashes of a block's words in order; row r has those from bounds[r] to bounds[r + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def heads(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes; zero for words no longer than that."""
        ends = self.starts + length
        longer = ends < self.ends
        return np.where(longer, hash_ranges(self.sums, self.starts, np.where(longer, ends, 0)), 0)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(block: Block, separators: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Words:
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, none)
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, _ = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return Words(hash_ranges(sums, starts, ends), np.searchsorted(starts, offsets),
                 starts, ends, sums)
