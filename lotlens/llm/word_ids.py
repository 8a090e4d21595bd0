"""Token ids of distinct words, so that a text's ids are looked up word by word."""

from __future__ import annotations

from array import array
from itertools import chain, islice

import numpy as np


class _Rows(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row


class WordIds:
    """Ids of each known word, all in one array."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = _Rows()
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")

    def add_all(self, words: list[str], ids: list[list[int]]) -> None:
        """Add distinct new words with the ids of each."""
        rows = np.arange(len(self.rows), len(self.rows) + len(words))
        self.rows.update(zip(words, rows.tolist()))
        self.put(rows, np.fromiter(map(len, ids), np.int64, len(ids)), array("I", chain.from_iterable(ids)))

    def unset(self) -> list[str]:
        """Words that were looked up but have no ids yet, in the order of their rows."""
        return list(islice(reversed(self.rows), len(self.rows) - len(self.starts)))[::-1]

    def put(self, rows: np.ndarray, sizes: np.ndarray, ids: array | np.ndarray) -> None:
        """Give words their ids, of which each has as many as ``sizes`` says; all words now have a place."""
        room = bytes(8 * (len(self.rows) - len(self.starts)))
        self.starts.frombytes(room)
        self.sizes.frombytes(room)
        np.frombuffer(self.starts, np.int64)[rows] = np.cumsum(sizes) - sizes + len(self.ids)
        np.frombuffer(self.sizes, np.int64)[rows] = sizes
        self.ids.frombytes(memoryview(ids).cast("B"))

    def rows_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def at(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words in these rows, one after another."""
        if not len(rows):
            return np.empty(0, np.uint32)
        sizes = np.frombuffer(self.sizes, np.int64)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(np.frombuffer(self.starts, np.int64)[rows] - ends + sizes, sizes)
        return np.frombuffer(self.ids, np.uint32)[at] if len(at) else np.empty(0, np.uint32)

    def joined(self, words: list[str]) -> np.ndarray:
        """The ids of known ``words`` in a row."""
        return self.at(self.rows_of(words))
