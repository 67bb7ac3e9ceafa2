"""Benchmark items that leaked into documents.

Every window of a document as long as a benchmark item gets a SimHash
fingerprint of its five-word shingles.  An index over the items' fingerprints,
cut into blocks, finds all items within a Hamming radius: two fingerprints that
near agree in one block up to a few bits, and the index lists each item under
all values that near.  Found pairs are then compared exactly, by the weighted
Jaccard similarity of their shingles.  Windows with too few shingles of any
items to reach the least similarity are passed over before fingerprinting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Two windows of one size are that similar only if they share this part of their shingles.
LEAST_SHARED = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9
# Fingerprint bits, cut into blocks of 16.  Windows at the least similarity differ
# in 19 bits on average, with a deviation of 4.
BITS, BLOCK_BITS, RADIUS = 128, 16, 31
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 1000
SPAN = 8192
# ASCII punctuation and control characters part words; all other characters belong to them.
_SPACED = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
_LEAK = "item_id long, similarity double, start_word int, n_words int"


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, in UTF-8; none for a null text."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def shingle_keys(ids: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit key for each run of ``length`` words, or for the runs at ``starts`` only."""
    starts = np.arange(max(0, len(ids) - length + 1)) if starts is None else starts
    keys = np.full(len(starts), length, np.uint64)
    for i in range(length):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + ids[starts + i].astype(np.uint64))
    return keys


def fingerprints(keys: np.ndarray, starts: np.ndarray, n_shingles: int) -> np.ndarray:
    """SimHash of the windows of ``n_shingles`` keys at ``starts``, as rows of 16-bit blocks."""
    halves = np.stack([_mix(keys + np.uint64(1)), _mix(keys + np.uint64(2))], axis=1)
    bits = np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + n_shingles] > sums[starts], axis=1).view(np.uint16)


def _are_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of keys, each weighted by how often it occurs."""
    keys, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(places[: len(a)], minlength=len(keys))
    in_b = np.bincount(places[len(a) :], minlength=len(keys))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class LeakIndex:
    """Finds items of one pass in documents; items without words are never found."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        split = [(item_id, found) for item_id, text in items if (found := words(text))]
        self._vocabulary: dict[bytes, int] = {}
        ids = [np.array([self._vocabulary.setdefault(word, len(self._vocabulary)) for word in found]) for _, found in split]
        self._item_ids = [item_id for item_id, _ in split]
        self._keys = [shingle_keys(x, min(SHINGLE_WORDS, len(x))) for x in ids]
        self._sizes = np.array([len(x) for x in ids], np.int64)
        self._known = {length: np.unique(np.concatenate([k for k, x in zip(self._keys, ids) if min(SHINGLE_WORDS, len(x)) == length]))
                       for length in {min(SHINGLE_WORDS, len(x)) for x in ids}}
        self._prints = np.array([fingerprints(k, np.zeros(1, np.int64), len(k))[0] for k in self._keys],
                                np.uint16).reshape(-1, BITS // BLOCK_BITS)
        errors = RADIUS // (BITS // BLOCK_BITS)
        near = np.array([sum(1 << bit for bit in bits) for n in range(errors + 1) for bits in combinations(range(BLOCK_BITS), n)])
        self._blocks = []
        for block in self._prints.T:
            # An item's size is part of the entry: windows only meet items of their own size.
            entries = ((self._sizes[:, None] << BLOCK_BITS) | (block[:, None] ^ near)).ravel()
            order = np.argsort(entries, kind="stable")
            self._blocks.append((entries[order], np.repeat(np.arange(len(block)), len(near))[order]))

    def _near_items(self, prints: np.ndarray, size: int) -> np.ndarray:
        """(window, item) pairs within the radius."""
        pairs = []
        for (entries, items), block in zip(self._blocks, prints.T):
            wanted = (size << BLOCK_BITS) | block.astype(np.int64)
            first, last = np.searchsorted(entries, wanted, "left"), np.searchsorted(entries, wanted, "right")
            counts = last - first
            places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            pairs.append(np.repeat(np.arange(len(wanted)), counts) * len(self._sizes) + items[places])
        found = np.stack(np.divmod(np.unique(np.concatenate(pairs)), len(self._sizes)), axis=1)
        distance = np.bitwise_count(prints[found[:, 0]] ^ self._prints[found[:, 1]]).sum(1)
        return found[distance <= RADIUS]

    def search(self, text: str | None) -> list[dict]:
        """Each item found in the text, with its most similar window (the first of equals)."""
        found = words(text)
        ids = np.fromiter(map(self._vocabulary.get, found, repeat(-1)), np.int64, len(found))
        best: dict[int, tuple[float, int]] = {}
        for length, known in self._known.items():
            unknown = np.concatenate([[0], np.cumsum(ids < 0)])
            spelt = np.flatnonzero(unknown[length:] == unknown[: max(0, len(unknown) - length)])
            if not _are_in(shingle_keys(ids, length, spelt), known).any():
                continue
            own: dict[bytes, int] = {}
            all_ids = np.array([self._vocabulary.get(word, -1 - own.setdefault(word, len(own))) for word in found])
            keys = shingle_keys(all_ids, length)
            hits = np.concatenate([[0], np.cumsum(_are_in(keys, known))])
            for size in np.unique(self._sizes[np.minimum(self._sizes, SHINGLE_WORDS) == length]):
                n_shingles = int(size) - length + 1
                shared = hits[n_shingles:] - hits[: max(0, len(hits) - n_shingles)]
                starts = np.flatnonzero(shared >= LEAST_SHARED * n_shingles)
                for part in np.split(starts, np.flatnonzero((np.diff(starts) > size) | (np.diff(starts // SPAN) > 0)) + 1):
                    self._compare(keys, part, int(size), n_shingles, best)
        return [{"item_id": self._item_ids[i], "similarity": similarity, "start_word": start, "n_words": int(self._sizes[i])}
                for i, (similarity, start) in sorted(best.items())]

    def _compare(self, keys: np.ndarray, starts: np.ndarray, size: int, n_shingles: int, best: dict[int, tuple[float, int]]) -> None:
        if not len(starts):
            return
        near = keys[starts[0] : starts[-1] + n_shingles]
        for window, item in self._near_items(fingerprints(near, starts - starts[0], n_shingles), size).tolist():
            start = int(starts[window])
            similarity = weighted_similarity(keys[start : start + n_shingles], self._keys[item])
            if similarity >= MIN_SIMILARITY and similarity > best.get(item, (0.0, 0))[0]:
                best[item] = similarity, start


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...]) -> LeakIndex:
    return LeakIndex(items)


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_PER_PASS:
            yield tuple(block)
            block = []
    if block:
        yield tuple(block)


def add_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` plus ``leaks_col``: the benchmark items found in each whole text, none for a null one."""
    kind = f"array<struct<{_LEAK.replace(' ', ':').replace(',:', ',')}>>"
    found = docs.withColumn(leaks_col, F.expr("array()").cast(kind))
    for items in _passes(benchmark):
        found = add_columns(found, [text_col, leaks_col], lambda texts, leaks, items=items: [
            [old + _index(items).search(text) for text, old in zip(texts.to_pylist(), leaks.to_pylist())]], f"`{leaks_col}` {kind}")
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the most similar window."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return add_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.inline("leaks"))
