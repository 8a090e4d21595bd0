"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs that form a piece.  The pair of the best score, the
leftmost of equals, is merged first, until none is left.  Pieces hold spaces only at their start, so
nothing merges across the end of a word: each distinct word is encoded once, and a text's ids are those of its
words in a row.  Short words, which most are, keep their agenda as a plain list, long ones as a heap.  New words are checked against the sentencepiece library in the Arrow batch they come in.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.word_ids import WordIds

log = logging.getLogger(__name__)

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 1_000_000
SHORT_WORD = 32  # characters up to which searching a list is faster than keeping a heap
NO_PIECE = float("inf")
IDS_AT_ONCE = 1 << 20  # ids returned together
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")


class PieceEncoder:
    """Ids of texts, and the texts of ids."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=model_path)
        special = (lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused)
        # Score and id of every piece; the agenda takes the smallest first.
        self.pieces = {lib.id_to_piece(i): (-lib.get_score(i), i) for i in range(lib.get_piece_size()) if not any(f(i) for f in special)}
        self.order = {piece: first for piece, (first, _) in self.pieces.items()}
        self.ids = {piece: i for piece, (_, i) in self.pieces.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces) or lib.normalize("ﬁ  b ") != f"{SPACE}ﬁ{SPACE * 2}b{SPACE}":
            raise ValueError(f"{model_path}: pieces must not cross words, and texts must be taken as they are")
        self.known = WordIds()

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        ids = list(map(self.ids.get, symbols))
        if None in ids:  # no piece: its bytes
            ids = [i for s, found in zip(symbols, ids) for i in ((found,) if found is not None else [self.bytes[b] for b in s.encode()])]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        order, symbols = self.order.get, list(word)
        agenda = [order(a + b, NO_PIECE) for a, b in zip(word, word[1:])]  # of each symbol with the next one
        while agenda and (first := min(agenda)) != NO_PIECE:
            i = agenda.index(first)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = order(symbols[i] + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = order(symbols[i - 1] + symbols[i], NO_PIECE)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        pieces, n = self.pieces, len(word)
        symbols: list[str] = list(word)  # a merged symbol lies at its first character; the others are empty
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(found[0], i, 2) for i in range(n - 1) if (found := pieces.get(word[i:i + 2]))]
        heapify(agenda)

        def propose(left: int, right: int) -> None:
            if found := pieces.get(symbols[left] + symbols[right]):
                heappush(agenda, (found[0], left, len(symbols[left]) + len(symbols[right])))

        while agenda:
            _, left, size = heappop(agenda)
            right = after[left]
            # A pair is out of date once one of its symbols has merged with another.
            if not symbols[left] or right == n or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return [s for s in symbols if s]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and check them; should the library differ, its ids count."""
        # After a line feed the library adds no space of its own; the feed's two ids are cut off again.
        expected = self.library.encode(["\n" + w.replace(SPACE, " ") for w in words], num_threads=1) if words else []
        expected = [ids[2:] for ids in expected]
        for word, right in zip(words, expected):
            if (ids := self.merge(word)) != right:
                log.warning("the library encodes %r otherwise: %s, not %s", word[:100], right[:20], ids[:20])
        self.known.add_all(words, expected)

    def learn(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them known from here on."""
        words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        distinct = set().union(*words)
        if len(self.known.rows) + len(distinct) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known.rows])
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.known.joined(words) for words in self.learn(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([x.tolist() for x in ids], num_threads=1) if ids else []


@lru_cache(maxsize=1)
def piece_encoder(model_path: str) -> PieceEncoder:
    """The encoder of this process, so that tasks which follow one another share its words."""
    return PieceEncoder(model_path)


def _stretches(texts: list[str]) -> Iterator[slice]:
    """Parts of a batch of about ``IDS_AT_ONCE`` characters."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= IDS_AT_ONCE or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, held = i + 1, 0


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text, with an end id after them, and the text they decode to: ``id_col``, ``ids``, ``decoded``.

    Every input row comes back once, also repeated ones and those without an id.  A null text is
    empty: it has the end id only, and decodes to an empty text.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        end = np.array([encoder.library.eos_id()], np.uint32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in _stretches(texts):
                ids = [np.append(x, end) for x in encoder.encode(texts[part])]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists, pa.array(encoder.decode(ids), pa.string())], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
