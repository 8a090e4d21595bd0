"""Benchmark items that leaked into documents.

Windows of an item's length are compared by SimHash, with 256 bits in 16 blocks.  A multi-index looks items up
by block value: every item within 31 bits of a window agrees with it in some block but for one bit, and is found.
Texts of similarity 0.8 differ in 39 bits on average; one in 200 of those agrees in no block.  Candidates are
checked by exact weighted shingle similarity.  Only windows that share a shingle with some item are looked
up, as others have similarity zero.  Items shorter than a shingle are matched as they are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SHINGLE = 5
BLOCKS, BLOCK_BITS = 16, 16
MAX_BITS = 64  # candidates further apart are not worth the exact check: at similarity 0.8 one in 100,000 is
ITEM_CHARS_AT_ONCE = 1 << 25  # benchmark text sent to the tasks together; more takes further passes
WINDOWS_AT_ONCE = 1 << 12
_BASE, _MIX = np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.array([1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)  # four hashes from one
_NEAR = np.array([0, *(1 << b for b in range(BLOCK_BITS))])  # a block's own value and those one bit away


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` word codes."""
    n = len(codes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = out * _BASE + codes[k:k + n]
    out = (out ^ (out >> np.uint64(31))) * _MIX
    return out ^ (out >> np.uint64(29))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def _prints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start on, as rows of four 64-bit words."""
    first, last = int(starts.min()), int(starts.max()) + length
    hashes = shingles[first:last, None] * _SPREAD
    hashes ^= hashes >> np.uint64(32)
    bits = np.unpackbits(hashes.view(np.uint8), axis=1, bitorder="little")
    sums = np.vstack([np.zeros((1, bits.shape[1]), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    ones = sums[starts - first + length] - sums[starts - first]
    return np.packbits(2 * ones > length, axis=1, bitorder="little").view(np.uint64)


class BlockIndex:
    """Fingerprints by the value of each of their blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = prints.view("<u2").reshape(-1, BLOCKS)
        self.order = np.argsort(values, axis=0, kind="stable").T
        self.starts = np.stack([np.concatenate([[0], np.cumsum(np.bincount(v, minlength=1 << BLOCK_BITS))]) for v in values.T])

    def lookup(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``prints``, fingerprint) of all pairs that agree in a block but for one bit, up to ``MAX_BITS`` apart."""
        values = prints.view("<u2").reshape(-1, BLOCKS).astype(np.int64)
        found = []
        for b in range(BLOCKS):
            near = values[:, b, None] ^ _NEAR
            first = self.starts[b][near].ravel()
            n = self.starts[b][near + 1].ravel() - first
            rows = np.repeat(np.arange(len(prints)), n.reshape(near.shape).sum(axis=1))
            at = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            found.append(rows * len(self.prints) + self.order[b][at])
        rows, items = np.divmod(np.unique(np.concatenate(found)), max(len(self.prints), 1))
        close = np.bitwise_count(prints[rows] ^ self.prints[items]).sum(axis=1) <= MAX_BITS
        return rows[close], items[close]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / max((x | y).total(), 1)


class ItemIndex:
    """Benchmark items, ready to be found in texts."""

    def __init__(self, items: list[tuple[object, str]], shingle: int, threshold: float):
        self.shingle, self.threshold = shingle, threshold
        self.ids, self.shingles = [], []
        self.vocabulary: dict[bytes, int] = {}
        self.short: dict[int, dict[tuple[bytes, ...], list]] = defaultdict(lambda: defaultdict(list))
        seeds = defaultdict(set)
        for item_id, text in items:
            words = _words(text)
            if len(words) < shingle:
                if words:
                    self.short[len(words)][tuple(words)].append(item_id)
                continue
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
            found = _shingles(_codes(words), shingle)
            for s in _shingles(self._known(words), shingle).tolist():
                seeds[s].add(len(found))
            self.ids.append(item_id)
            self.shingles.append(found)
        self.lengths_of = dict(seeds)
        self.marks = np.zeros(1 << 20, bool)
        self.marks[np.array(list(seeds), np.uint64) >> np.uint64(44)] = True
        self.lengths = np.array([len(x) for x in self.shingles], np.int64)
        self.index = BlockIndex(np.array([_prints(x, np.array([0]), len(x))[0] for x in self.shingles], np.uint64).reshape(-1, len(_SPREAD)))

    def _known(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    def _short_items(self, words: list[bytes]) -> list[tuple[object, int, int, float]]:
        found = {}
        for n, items in self.short.items():
            for start, run in enumerate(zip(*(words[k:] for k in range(n)))):
                if run in items:
                    found.setdefault(run, start)
        return [(item, start, len(run), 1.0) for run, start in found.items() for item in self.short[len(run)][run]]

    def find(self, text: str | None) -> list[tuple[object, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item the text holds."""
        words = _words(text)
        out = self._short_items(words) if self.short else []
        seeds = _shingles(self._known(words), self.shingle)
        hits = [(i, self.lengths_of[s]) for i, s in ((i, int(seeds[i])) for i in np.flatnonzero(self.marks[seeds >> np.uint64(44)]))
                if s in self.lengths_of]
        if not hits:
            return out
        shingles, best = _shingles(_codes(words), self.shingle), {}
        at = defaultdict(list)
        for i, lengths in hits:
            for n in lengths:
                at[n].append(i)
        for n, positions in at.items():
            length, hit = min(n, len(shingles)), np.array(positions)
            # All windows that hold one of the shared shingles.
            edges = np.zeros(len(shingles) + 1, np.int64)
            np.add.at(edges, np.maximum(hit - length + 1, 0), 1)
            np.add.at(edges, np.minimum(hit, len(shingles) - length) + 1, -1)
            starts = np.flatnonzero(np.cumsum(edges) > 0)
            # A stretch of the text at a time, so that very long texts need no more memory.
            for some in np.split(starts, np.flatnonzero(np.diff(starts // WINDOWS_AT_ONCE)) + 1):
                rows, items = self.index.lookup(_prints(shingles, some, length))
                of_length = self.lengths[items] == n
                for start, item in zip(some[rows[of_length]].tolist(), items[of_length].tolist()):
                    score = similarity(shingles[start:start + length], self.shingles[item])
                    if score >= self.threshold and score > best.get(item, (0, 0, -1.0))[2]:
                        best[item] = (start, length + self.shingle - 1, score)
        return out + [(self.ids[item], *found) for item, found in sorted(best.items())]


def _batches(items: Iterator[tuple[object, str | None]]) -> Iterator[list[tuple[object, str | None]]]:
    """The items in lists of about ``ITEM_CHARS_AT_ONCE`` characters."""
    some, held = [], 0
    for item in items:
        some.append(item)
        held += len(item[1] or "") + 100
        if held >= ITEM_CHARS_AT_ONCE:
            yield some
            some, held = [], 0
    if some:
        yield some


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle: int = SHINGLE, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage like a benchmark item: one row per document row and item.

    Returns ``id_col``, ``item_id``, ``start`` and ``length`` (the most similar window, in words) and
    ``similarity``, ``threshold`` or more.  A-Z counts as lower case.  An item of fewer than ``shingle``
    words is found where its words stand in a row; null and empty ones match nothing.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("item_id", benchmark.schema[item_col].dataType),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("similarity", T.DoubleType())])
    item_type = to_arrow_type(schema["item_id"].dataType)
    texts = docs.select(F.col(id_col), F.col(text_col))
    out = spark.createDataFrame([], schema)
    rows = ((r[0], r[1]) for r in benchmark.select(item_col, item_text_col).distinct().toLocalIterator())
    for items in _batches(rows):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, shingle, threshold)
            for batch in batches:
                keys, found = [], []
                for k, text in enumerate(batch.column(1)):
                    for leak in index.find(text.as_py()):
                        keys.append(k)
                        found.append(leak)
                columns = list(zip(*found)) or [()] * 4
                kinds = (item_type, pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys, pa.int64())), *[
                    pa.array(c, t) for c, t in zip(columns, kinds)]], names=schema.names)

        out = out.union(texts.mapInArrow(run, schema))
    return out
