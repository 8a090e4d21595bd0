"""Hashed word and character n-gram features, and fast linear scores over them.

Linear models over averaged features only need, for each distinct word, the sum of its
features' weights.  ``WordScores`` keeps those sums, so scoring a text is one lookup per word.
"""

from __future__ import annotations

import numpy as np
import xxhash

BUCKETS = 1 << 18
SAME_WORD = 0  # bucket of the word pair whose two words are equal
GRAMS = (3, 4)  # character n-gram lengths, in UTF-8 bytes, word boundaries included
CACHED_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def buckets_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word index) of every feature of ``words``: the word itself and its n-grams."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = data == 32
    owner = np.cumsum(space) - 1
    whole = np.fromiter((xxhash.xxh32_intdigest(w) for w in words), np.uint64, len(words))
    codes, owners = [whole], [np.arange(len(words))]
    for size in GRAMS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        code, inside = np.full(n, size, np.uint64), np.ones(n, bool)
        for k in range(size):
            code = (code << np.uint64(8)) | data[k:k + n]
            if 0 < k < size - 1:
                inside &= ~space[k:k + n]
        inside &= ~(space[:n] & space[size - 1:size - 1 + n] & (size == 2))
        codes.append(code[inside])
        owners.append(owner[:n][inside])
    code = np.concatenate(codes) * _MIX
    return (code >> np.uint64(32)).astype(np.int64) % (BUCKETS - 1) + 1, np.concatenate(owners)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its features."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    same = sum(a == b for a, b in zip(words, words[1:]))
    buckets, counts = np.unique(np.append(buckets_of(words)[0], np.full(same * len(GRAMS), SAME_WORD)), return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


class WordScores:
    """Mean weight of each text's features, for a table of ``BUCKETS`` rows of weights."""

    def __init__(self, weights: np.ndarray):
        self.weights = np.column_stack([weights, np.ones(len(weights))]).astype(np.float32)
        self.rows: dict[bytes, int] = {}
        self.sums = np.empty((0, self.weights.shape[1]), np.float32)

    def _add(self, words: list[bytes]) -> None:
        bucket, owner = buckets_of(words)
        new = np.column_stack([np.bincount(owner, self.weights[bucket, k], len(words)) for k in range(self.weights.shape[1])])
        start = len(self.rows)
        self.rows.update(zip(words, range(start, start + len(words))))
        if start + len(words) > len(self.sums):
            grown = np.empty((2 * (start + len(words)), self.sums.shape[1]), np.float32)
            grown[:start] = self.sums[:start]
            self.sums = grown
        self.sums[start:start + len(words)] = new

    def score(self, text: str | None) -> np.ndarray:
        """One mean per column of weights; zeros for a text without words."""
        words = (text or "").encode().split()
        if not words:
            return np.zeros(self.weights.shape[1] - 1)
        new = [w for w in set(words) if w not in self.rows]
        if len(self.rows) + len(new) > CACHED_WORDS:
            self.rows, new = {}, list(set(words))
        if new:
            self._add(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        total = self.sums[rows].sum(axis=0, dtype=np.float64)
        total += len(GRAMS) * np.count_nonzero(rows[1:] == rows[:-1]) * self.weights[SAME_WORD]
        return total[:-1] / total[-1]
