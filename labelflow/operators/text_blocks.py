"""Texts as blocks of bytes, read straight from Arrow buffers, and look-ups of their hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
#: Rows of one block; row numbers inside a block fit in 12 bits.
BLOCK_ROWS = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Block:
    """Consecutive rows of a batch: their bytes, and where each row starts in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column into blocks of rows; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(texts))
        yield Block(row, data[at[row]:at[end]], at[row:end + 1] - at[row])
        row = end


def look_up(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in the sorted hashes, and which of the hashes are there."""
    if not len(hashes):
        return np.zeros(len(wanted), np.int64), np.empty(0, np.int64)
    slots = np.zeros(1 << 20, bool)
    slots[hashes >> np.uint64(44)] = True
    likely = np.flatnonzero(slots[wanted >> np.uint64(44)])
    at = np.zeros(len(wanted), np.int64)
    at[likely] = np.minimum(np.searchsorted(hashes, wanted[likely]), len(hashes) - 1)
    return at, likely[hashes[at[likely]] == wanted[likely]]
