"""Benchmark passages in training documents, found through suffix arrays.

Each task turns its documents into shards of word numbers and sorts the suffixes
of a shard: the places where a passage could begin.  Every suffix of every
benchmark item is then looked up by binary search, which gives all places that
continue with the same words.  Places that follow each other along one item form
one verbatim match, as long as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.words import NOT_ALPHANUMERIC, blocks, look_up, words_of
from labelflow.session import materialize

#: Benchmark text that is searched for in one pass, in characters.
PASS_CHARACTERS = 20_000_000

#: Pairs of a place and an item that a task follows at once.
FOLLOWED_PAIRS = 1 << 21

_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))),
    ("item_ids", pa.list_(pa.int64())),
    ("longest", pa.struct([("words", pa.int32()), ("start", pa.int32()), ("item_id", pa.int64()),
                           ("item_start", pa.int32())]))])
_FOUND_SQL = ("struct<n_words long, n_hit long, spans array<struct<start int, words int>>, item_ids array<long>, "
              "longest struct<words int, start int, item_id long, item_start int>>")


def _pack(flow: np.ndarray, at: np.ndarray, length: int, bits: int) -> list[np.ndarray]:
    """The ``length`` word numbers from each place on, packed into few sortable keys."""
    per_key = 62 // bits
    keys = []
    for first in range(0, length, per_key):
        key = np.zeros(len(at), np.int64)
        for i in range(first, first + per_key):
            key = (key << bits) | (flow[at + i] if i < length else 0)
        keys.append(key)
    return keys


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` at once: the first row not below, or above, each."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) >> 1, 0)
        below = np.full(len(low), after)
        for key, want in zip(reversed(keys), reversed(wanted)):
            here = key[middle]
            below = np.where(here == want, below, here < want)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass(frozen=True)
class TestSuffixes:
    """Distinct windows of benchmark items, and the items that hold them.

    Items with the same words count as one here, which keeps all their ids.
    """

    vocabulary: np.ndarray
    bits: int
    window: int
    lengths: np.ndarray
    lowest: list[np.ndarray]
    highest: list[np.ndarray]
    bounds: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    item_ids: list[list[int]]
    holders: np.ndarray  # windows held by the same items have the same number here

    @classmethod
    def of(cls, item_ids: list[int], texts: list[str], window: int) -> TestSuffixes | None:
        hashes, lengths = [np.empty(0, np.uint64)], []
        for block in blocks(pa.array(texts, pa.string())):
            words = words_of(block, NOT_ALPHANUMERIC)
            hashes.append(words.hashes)
            lengths += words.counts.tolist()
        hashes, sizes = np.concatenate(hashes), np.array(lengths, np.int64)
        if not len(hashes):
            return None
        ids: dict[bytes, list[int]] = {}
        ends = np.cumsum(sizes)
        for item_id, end, size in zip(item_ids, ends, sizes):
            ids.setdefault(hashes[end - size:end].tobytes(), []).extend(
                [] if item_id is None else [item_id])
        hashes = np.frombuffer(b"".join(ids), np.uint64)
        sizes = np.array([len(words) // 8 for words in ids])
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        flow = np.append(numbers.ravel() + 1, np.zeros(window, np.int64))
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        at = _ranges(np.cumsum(sizes) - sizes, counts)
        item = np.repeat(np.arange(len(sizes)), counts)
        length = np.minimum(sizes, window)[item]
        words = flow[at[:, None] + np.arange(window)]
        words[np.arange(window) >= length[:, None]] = 0
        distinct, which = np.unique(words, axis=0, return_inverse=True)
        # The first place of a window in an item stands for all of its places there.
        _, first = np.unique(which.ravel() * len(sizes) + item, return_index=True)
        which, item, at = which.ravel()[first], item[first], at[first]
        bits = int(len(vocabulary) + 1).bit_length()
        flat, places = distinct.ravel(), np.arange(len(distinct)) * window
        bounds = np.searchsorted(which, np.arange(len(distinct) + 1))
        sets: dict[bytes, int] = {}
        holders = [sets.setdefault(item[a:b].tobytes(), len(sets)) for a, b in zip(bounds, bounds[1:])]
        full = np.where(distinct == 0, (1 << bits) - 1, distinct).ravel()
        return cls(vocabulary, bits, window, (distinct > 0).sum(1),
                   _pack(flat, places, window, bits), _pack(full, places, window, bits),
                   bounds, item, at - (np.cumsum(sizes) - sizes)[item], list(ids.values()),
                   np.array(holders))

    def search(self, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict, dict]:
        """Which words of a shard lie in a window, and each row's item ids and longest match."""
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        flow = np.zeros(len(numbers) + len(bounds) + self.window, np.int64)
        place = np.arange(len(numbers)) + rows  # an unknown word ends each document
        flow[place] = numbers
        unknown = np.flatnonzero(flow == 0)
        known = unknown[np.searchsorted(unknown, place)] - place
        starts = place[known >= self.lengths.min()]
        keys = _pack(flow, starts, self.window, self.bits)
        order = np.lexsort(keys[::-1])
        suffixes, keys = starts[order], [k[order] for k in keys]
        low = _search(keys, self.lowest, after=False)
        counts = _search(keys, self.highest, after=True) - low
        window = np.repeat(np.arange(len(counts)), counts)
        at = suffixes[_ranges(low, counts)]
        row = np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), at, "right")
        marks = np.bincount(at - row, minlength=len(numbers) + 1)
        marks -= np.bincount(at - row + self.lengths[window], minlength=len(numbers) + 1)
        items: dict[int, set[int]] = {}
        pairs = np.unique(row * len(self.holders) + self.holders[window], return_index=True)[1]
        for r, w in zip(row[pairs].tolist(), window[pairs].tolist()):
            for item in self.item[self.bounds[w]:self.bounds[w + 1]].tolist():
                items.setdefault(r, set()).update(self.item_ids[item])
        longest: dict[int, tuple] = {}
        for match in self._longest(at, window, row, bounds):
            longest[match[0]] = max(longest.get(match[0], match[1:]), match[1:],
                                    key=lambda m: (m[0], -m[1]))
        return np.cumsum(marks[:-1]) > 0, items, longest

    def _longest(self, at: np.ndarray, window: np.ndarray, row: np.ndarray,
                 bounds: np.ndarray) -> Iterator[tuple]:
        """Rows with their longest verbatim matches: words, first word, item id, first word there.

        Places are followed along a few items at a time, so that many items with
        the same passage don't fill the memory.
        """
        held = np.repeat(np.arange(len(self.lengths)), np.diff(self.bounds))
        places = np.bincount(window, minlength=len(self.lengths))
        group = np.cumsum(np.bincount(self.item, places[held], len(self.item_ids))) // FOLLOWED_PAIRS
        for g in np.unique(group[self.item[places[held] > 0]]):
            chosen = np.flatnonzero(group[self.item] == g)
            first = np.searchsorted(held[chosen], np.arange(len(self.lengths) + 1))
            number = np.diff(first)[window]
            holder = chosen[_ranges(first[:-1][window], number)]
            place, length = np.repeat(at, number), np.repeat(self.lengths[window], number)
            of, item, there = np.repeat(row, number), self.item[holder], self.item_start[holder]
            order = np.lexsort((place, place - there, item))
            place, length, of, item, there = (x[order] for x in (place, length, of, item, there))
            new = np.ones(len(place), bool)
            new[1:] = (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(there) != 1)
            start = np.flatnonzero(new)
            last = np.append(start[1:], len(place))[:len(start)] - 1
            words = place[last] - place[start] + length[last]
            best = np.lexsort((place[start], -words, of[start]))
            best = best[np.unique(of[start][best], return_index=True)[1]]
            for k, size in zip(start[best], words[best].tolist()):
                r = int(of[k])
                yield (r, size, int(place[k] - r - bounds[r]),
                       min(self.item_ids[item[k]], default=None), int(there[k]))


def _find(texts: pa.Array, earlier: pa.Array | None, suffixes: TestSuffixes | None) -> pa.Array:
    results = []
    for block in blocks(texts):
        words = words_of(block, NOT_ALPHANUMERIC)
        hit, items, longest = np.zeros(len(words.hashes), bool), {}, {}
        if suffixes is not None and len(words.hashes):
            at, known = look_up(suffixes.vocabulary, words.hashes)
            numbers = np.zeros(len(words.hashes), np.int64)
            numbers[known] = at[known] + 1
            hit, items, longest = suffixes.search(numbers, words.bounds)
        before = (earlier.slice(block.first_row, block.rows).to_pylist() if earlier is not None
                  else [None] * block.rows)
        for row, old in enumerate(before):
            here = hit[words.bounds[row]:words.bounds[row + 1]]
            found, match = items.get(row, set()), longest.get(row)
            match = match and dict(zip(("words", "start", "item_id", "item_start"), match))
            if old:
                for span in old["spans"]:
                    here[span["start"]:span["start"] + span["words"]] = True
                found = found.union(old["item_ids"])
                match = max(filter(None, (old["longest"], match)), key=lambda m: m["words"], default=None)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], here, [False]]).astype(np.int8)))
            results.append({
                "n_words": len(here), "n_hit": int(here.sum()), "item_ids": sorted(found), "longest": match,
                "spans": [{"start": a, "words": b - a} for a, b in edges.reshape(-1, 2).tolist()]})
    return pa.array(results, _FOUND)


def _passes(items: DataFrame, window: int) -> Iterator[TestSuffixes | None]:
    """Benchmark items in blocks of bounded size; at least one, which may be empty."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        if size > PASS_CHARACTERS:
            yield TestSuffixes.of(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text or "")
        size += len(texts[-1])
    yield TestSuffixes.of(ids, texts, window)


def find_benchmark_passages(spark: SparkSession, documents: DataFrame, items: DataFrame,
                            window: int = 10, column: str = "found") -> DataFrame:
    """``documents`` with a struct ``column`` of what each text shares with ``items``.

    ``n_words`` counts the text's words, ``n_hit`` those inside any run of
    ``window`` words (or a whole shorter item) that an item has too, and ``spans``
    tells where these are.  ``item_ids`` are the items with such runs, in order, and
    ``longest`` is the longest verbatim match: number of words, first word, item, and
    first word there.  Where an item repeats itself, a match is followed from the
    first place.  Words are runs of letters, digits and characters
    beyond ASCII; capitals A-Z count as small letters.  A null or empty text has
    no words; items without words match nothing.
    """
    earlier = None
    for suffixes in _passes(items, window):
        if earlier is not None:
            documents = materialize(spark, documents, "passages")
        shared = spark.sparkContext.broadcast(suffixes)
        documents = documents.withColumn(column, _search_column(shared, earlier))
        earlier = column
    return documents


def _search_column(shared, earlier: str | None) -> Column:
    if earlier is None:
        return F.arrow_udf(lambda texts: _find(texts, None, shared.value), _FOUND_SQL)("text")
    return F.arrow_udf(lambda texts, found: _find(texts, found, shared.value), _FOUND_SQL)(
        "text", F.col(earlier))


def drop_contaminated(spark: SparkSession, documents: DataFrame, items: DataFrame,
                      window: int = 10) -> DataFrame:
    """The documents that share no run of ``window`` words with any item; all their columns stay."""
    column = "found"
    while column in documents.columns:
        column += "_"
    found = find_benchmark_passages(spark, documents, items, window, column)
    return found.where(F.col(column)["n_hit"] == 0).drop(column)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those shared with benchmark items, and the items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_benchmark_passages(spark, documents, items)
    names = F.array_sort(F.transform("found.item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.longest").alias("longest_match"))
