"""Find documents that contain passages of a benchmark.

Texts are compared word by word, in lower case and without punctuation. Every benchmark item gives the
SimHash fingerprints (Charikar, 2002) of all its runs of about three quarters of its length, and documents
those of runs of the same lengths, starting at every fourth word; as an item has at least four such runs,
one of them lies just like a run of any passage copied from it. A multi-index finds all fingerprints that
differ in at most ``RADIUS`` of 64 bits: these agree in one of ``RADIUS + 1`` blocks of bits at least (Norouzi et
al., "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014). Wherever one is found, the
item-sized passage around it is compared with the item on its word shingles, weighed by how rare they are
among the items.

Fingerprints of edited passages can differ in more bits. Every item therefore has anchors: shingles that weigh
so much together that no passage without any of them is similar enough. All item-sized passages around an
anchor are compared too, unless the item's shingles in them weigh too little, so none is missed.

The benchmark is held by every task, so its size is checked first and a large one is searched in parts, each of
which weighs shingles by its own items. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm import textscan
from tripworks.llm.tables import read, stored, text_key, without

SHINGLE_WORDS = 5
SIMILARITY = 0.8
STEP = 4
RADIUS = 3
LEAST_WORDS = 2 * STEP
#: Text of the benchmark that a task holds at once; a larger one is looked for in parts.
PART_BYTES = 64 << 20

_BLOCK_BITS = 64 // (RADIUS + 1)
_BLOCKS = np.uint64(_BLOCK_BITS) * np.arange(RADIUS + 1, dtype=np.uint64)
_BLOCK = np.uint64((1 << _BLOCK_BITS) - 1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return textscan.word_hashes(data, offsets, textscan.LOWER_CODES, textscan.IS_SPACE_OR_SIGN)


def bit_sums(words: np.ndarray) -> np.ndarray:
    """How often each of 64 bits is set in the words before every ``STEP``-th word."""
    groups = len(words) // STEP
    ones = np.unpackbits(words[:groups * STEP].view(np.uint8)).reshape(groups, STEP, 64).sum(axis=1, dtype=np.int32)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(ones, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of the ``size`` words from every ``STEP``-th word on, by ``bit_sums``; ``size`` is a multiple of ``STEP``."""
    run = size // STEP
    if len(sums) <= run:
        return np.zeros(0, np.uint64)
    return np.packbits(2 * (sums[run:] - sums[:-run]) > size, axis=1).view(np.uint64).ravel()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(total)]
    return total


def run_size(item_words: int) -> int:
    """The multiple of ``STEP`` to compare runs of: about three quarters of an item, from a few sizes only."""
    size = STEP
    while (larger := max(size + STEP, size * 5 // 4 // STEP * STEP)) <= min(item_words * 4 // 5, item_words - STEP + 1):
        size = larger
    return size


class _Index:
    """Items and the fingerprints of their runs of one size, found by blocks of equal bits."""

    def __init__(self, size: int, items: dict[int, np.ndarray]):
        found = [(fingerprints(bit_sums(words[at:at + size]), size)[0], number, at) for number, words in items.items() for at in range(len(words) - size + 1)]
        self.size = size
        self.prints = np.array([f for f, _, _ in found], np.uint64)
        self.item, self.offset = (np.array([x[k] for x in found], np.int64) for k in (1, 2))
        self.blocks = []
        for shift in _BLOCKS:
            values = (self.prints >> shift & _BLOCK).astype(np.int64)
            order = np.argsort(values, kind="stable")
            self.blocks.append((order, np.searchsorted(values[order], np.arange(int(_BLOCK) + 2))))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``prints``, entry) of all pairs within the radius; some come more than once."""
        at, entries = [], []
        for shift, (order, starts) in zip(_BLOCKS, self.blocks):
            values = (prints >> shift & _BLOCK).astype(np.int64)
            sizes = starts[values + 1] - starts[values]
            hits = np.flatnonzero(sizes)
            sizes = sizes[hits]
            place = np.repeat(starts[values[hits]] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            position, entry = np.repeat(hits, sizes), order[place]
            close = np.bitwise_count(prints[position] ^ self.prints[entry]) <= RADIUS
            at.append(position[close])
            entries.append(entry[close])
        return np.concatenate(at), np.concatenate(entries)


class Benchmark:
    """The items to look for, each as an array of word hashes."""

    def __init__(self, item_ids: list, texts: list[str | None]):
        self.item_ids, self.words = item_ids, []
        for _, data, offsets in textscan.text_slices(pa.array(texts, pa.string())):
            words, at = _words(data, offsets)
            self.words += [words[i:j].copy() for i, j in zip(at[:-1], at[1:])]
        self.short = self._short()
        usable = {n: w for n, w in enumerate(self.words) if len(w) >= LEAST_WORDS}
        self.shingles = {n: self._shingles(w) for n, w in usable.items()}
        held = Counter(s for shingles in self.shingles.values() for s in shingles)
        self.weight = {s: 1 + math.log(len(usable) / n) for s, n in held.items()}
        self.rare = 1 + math.log(max(1, len(usable)))
        self.held = {n: {s: self.weight[s] for s in shingles} for n, shingles in self.shingles.items()}
        self.least = {n: SIMILARITY * (1 - 1e-9) * sum(k * self.weight[s] for s, k in shingles.items()) for n, shingles in self.shingles.items()}
        self.anchored = self._anchored()
        self.anchors = np.array(sorted(self.anchored), np.uint64)
        sizes = sorted({run_size(len(w)) for w in usable.values()})
        self.indexes = [_Index(size, {n: w for n, w in usable.items() if run_size(len(w)) == size}) for size in sizes]

    @staticmethod
    def _shingles(words: np.ndarray) -> Counter:
        return Counter(textscan.shingle_hashes(words, np.array([0, len(words)]), SHINGLE_WORDS)[0].tolist())

    def _short(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By length, the hashes of items too short for a fingerprint, in order, and their numbers."""
        short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(1, LEAST_WORDS):
            items = [n for n, words in enumerate(self.words) if len(words) == size]
            if items:
                hashes = np.array([run_hashes(self.words[n], size)[0] for n in items], np.uint64)
                order = np.argsort(hashes, kind="stable")
                short[size] = hashes[order], np.array(items)[order]
        return short

    def _short_leaks(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, first word in the row) of all runs of words that are a short item."""
        for size, (hashes, items) in self.short.items():
            runs = run_hashes(words, size)
            first, last = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
            for at in np.flatnonzero(first < last).tolist():
                row = int(np.searchsorted(offsets, at, "right")) - 1
                if at + size <= offsets[row + 1]:
                    yield from ((row, int(item), at - int(offsets[row])) for item in items[first[at]:last[at]])

    def _anchored(self) -> dict[int, list[int]]:
        """Each anchor's items. What an item has besides its anchors weighs less than a similar passage must share."""
        anchored = defaultdict(list)
        for item, shingles in self.shingles.items():
            left = sum(k * self.weight[s] for s, k in shingles.items())
            for shingle in sorted(shingles, key=lambda s: (-self.weight[s], s)):
                if left < self.least[item]:
                    break
                anchored[shingle].append(item)
                left -= shingles[shingle] * self.weight[shingle]
        return anchored

    def _around_anchors(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, first word) of all item-sized passages with an anchor and enough of the item's shingles."""
        if not len(self.anchors):
            return
        shingles, at = textscan.shingle_hashes(words, offsets, SHINGLE_WORDS)
        place = np.minimum(np.searchsorted(self.anchors, shingles), len(self.anchors) - 1)
        hits = np.flatnonzero(self.anchors[place] == shingles)
        found = defaultdict(set)
        for hit, row in zip(hits.tolist(), (np.searchsorted(at, hits, "right") - 1).tolist()):
            for item in self.anchored[int(shingles[hit])]:
                found[row, item].update(range(hit - len(self.words[item]) + SHINGLE_WORDS, hit + 1))
        for (row, item), starts in found.items():
            firsts, run = np.array(sorted(starts)), len(self.words[item]) - SHINGLE_WORDS + 1
            low, high = max(firsts[0], at[row]), min(firsts[-1] + run, at[row + 1])
            sums = np.cumsum([0, *(self.held[item].get(s, 0) for s in shingles[low:high].tolist())])
            weights = sums[np.clip(firsts + run, low, high) - low] - sums[np.clip(firsts, low, high) - low]
            for first in firsts[weights >= self.least[item]].tolist():
                yield row, item, first + int(offsets[row] - at[row])

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and a passage's, counting repeats."""
        a, b = self.shingles[item], self._shingles(words)
        total = lambda counts: sum(n * self.weight.get(s, self.rare) for s, n in counts.items())
        return total(a & b) / total(a | b)

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """(row, item) to (similarity, first word) of the most similar passage, for rows of words."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        passages = set(self._around_anchors(words, offsets))
        sums = bit_sums(words)
        for index in self.indexes:
            at, entries = index.near(fingerprints(sums, index.size))
            at = at * STEP
            rows = np.searchsorted(offsets, at, "right") - 1
            passages.update(zip(rows.tolist(), index.item[entries].tolist(), (at - index.offset[entries]).tolist()))
        for row, item, start in sorted(passages):
            first, last = max(start, offsets[row]), min(start + len(self.words[item]), offsets[row + 1])
            alike = self.similarity(item, words[first:last]) if last > first else 0
            if alike >= SIMILARITY and alike > found.get((row, item), (0, 0))[0]:
                found[row, item] = alike, int(first - offsets[row])
        for row, item, start in self._short_leaks(words, offsets):
            found.setdefault((row, item), (1.0, start))
        return found


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, similarity, first_word) per document of ``docs`` and item of ``benchmark`` in it.

    Items under ``LEAST_WORDS`` words only match exactly, word for word; null texts and texts without words match
    nothing. Repeated rows give repeated results. text_key is a hash of the document's text.
    """
    items = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    if parts > 1:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        return reduce(DataFrame.unionAll, (stored(_leaks_of_part(docs, items.where(part == i)), "leaks-of-part") for i in range(parts)))
    return _leaks_of_part(docs, items)


def _leaks_of_part(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``leaks`` for ``items`` that a task can hold."""
    known = sorted(((r["item_id"], r["text"]) for r in items.collect()), key=repr)
    item_ids, texts = [k for k, _ in known], [t for _, t in known]
    ids = {f.name: f.dataType.simpleString() for f in [docs.schema["doc_id"], items.schema["item_id"]]}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Benchmark(item_ids, texts)
        for batch in batches:
            rows, found = [], []
            for first, data, offsets in textscan.text_slices(batch.column(2)):
                for (row, item), passage in index.leaks(*_words(data, offsets)).items():
                    rows.append(first + row)
                    found.append((index.item_ids[item], *passage))
            if rows:
                item, alike, word = zip(*found)
                yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).take(pa.array(rows)).columns, pa.array(item),
                                                  pa.array(alike, pa.float64()), pa.array(word, pa.int64())],
                                                 names=["doc_id", "text_key", "item_id", "similarity", "first_word"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text_key().alias("text_key"), text.alias("text")).mapInArrow(
        search, f"doc_id {ids['doc_id']}, text_key long, item_id {ids['item_id']}, similarity double, first_word long")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return without(docs, leaks(docs, benchmark), "leaks")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in a folder's documents."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_key")
