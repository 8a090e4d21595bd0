"""Packing of tokenized documents into fixed-length training sequences of even cost.

The cost of a piece of n tokens is estimated as linear plus quadratic (attention inside the
piece).  Pieces go, longest first, to the cheapest sequence that still has room.  Each task
packs its own documents in bounded batches, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.word_ids import WordIds

ATTENTION_WEIGHT = 1 / 6144  # quadratic share of a piece's cost, for a model 1024 wide
BATCH_SEQUENCES = 512  # sequences packed together
CACHED_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Only for tokenizers that never join characters across white space, so that a text's ids
    are those of its space-separated words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        # The model reads each byte of a text as a character.
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: split.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
        # Other tokenizers may tell cases apart or split letters; they get whole words.
        self.latin = _LATIN.fullmatch
        if any(self._merged(w.lower()) != self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("Letters", "ÀÉÎÕÜ", "straße")):
            self.latin = re.compile("(?!)").fullmatch
        self.known = WordIds()

    def _learn(self) -> None:
        """Encode words seen for the first time.

        Letters and the punctuation after them are encoded apart, as in a text, and Latin letters in lower
        case, which is how the tokenizer reads them.  So most new words are made of known ones.
        """
        known, new = self.known, self.known.unset()
        whole, made, parts = [], [], []
        for row, word in enumerate(new, len(known.starts)):
            core = word.rstrip(_ENDS)
            letters = core.lower() if self.latin(core) else core if core != word and _all_letters(core) else word
            if letters == word:
                whole.append(row)
            else:
                made.append(row)
                parts += known.rows[letters], known.rows[word[len(core):]]
        first, seen = len(known.starts), len(new)
        new = known.unset()  # with parts that were not known either
        whole += range(first + seen, first + len(new))
        ids = self._encode([new[row - first] for row in whole])
        known.put(np.array(whole, np.int64), np.fromiter(map(len, ids), np.int64, len(ids)), array("I", chain.from_iterable(ids)))
        if made:
            sizes = np.frombuffer(known.sizes, np.int64)[parts].reshape(-1, 2).sum(axis=1)
            known.put(np.array(made), sizes, known.at(np.array(parts)))

    def _merged(self, word: str) -> list[int]:
        """Ids of Latin letters in lower case, which are one word to the tokenizer and so can go straight to its model."""
        return [t.id for t in self.merge(word if word.isascii() else word.translate(self.as_bytes))]

    def _encode(self, words: list[str]) -> list[list[int]]:
        ids = [self._merged(w) if self.latin(w) else None for w in words]
        others = [w for w, known in zip(words, ids) if known is None]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else ())
        return [next(found).ids if known is None else known for known in ids]

    def encode(self, text: str) -> np.ndarray:
        if len(self.known.rows) > CACHED_WORDS:
            self.known.clear()
        rows = self.known.rows_of(text.replace("\n", " ").split(" "))
        if len(self.known.rows) > len(self.known.starts):
            self._learn()
        return self.known.at(rows)


# Letters that have one lower-case form and never join with the next character.
_LATIN = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")
_ENDS = ".,;:!?*#$%&"  # punctuation that is in no special token


def _all_letters(word: str) -> bool:
    """Whether the tokenizer sees only letters: lower case can add marks, which it keeps with punctuation."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, so that tasks which follow one another share its words."""
    return WordTokenizer(path)


def assign(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``sizes`` tokens into as few sequences as can hold them.

    Returns (document, start, length, sequence, offset) per piece.  Documents longer than a
    sequence fill whole ones first.  A piece is cut only when no sequence has room for all of it,
    so at most the room of one sequence is left over.
    """
    out, rest, n_full = [], [], 0
    for doc, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            out.append((doc, start, capacity, n_full, 0))
            n_full += 1
        if size % capacity:
            rest.append((size % capacity, doc, size - size % capacity))
    n = -(-sum(r[0] for r in rest) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    for size, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while size:
            fits = room >= size
            k = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            take = min(size, int(room[k]))
            out.append((doc, start, take, n_full + k, capacity - int(room[k])))
            room[k] -= take
            cost[k] += take + ATTENTION_WEIGHT * take * take
            size, start = size - take, start + take
    return out


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its text's token ids, then ``end_id``; a null text is empty and so just
    ``end_id``.  Returns a row per piece: ``id_col``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Pieces of a sequence follow one another without gaps, and
    every id of every input row lies in exactly one piece.
    """
    id_field = docs.schema[id_col]
    schema = T.StructType([id_field, *[T.StructField(n, t) for n, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType()))]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        keys, ids, held = [], [], 0
        sequence = TaskContext.get().partitionId() << 40
        kind = None

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal keys, ids, held, sequence
            pieces = assign([len(x) for x in ids], capacity)
            for at in range(0, len(pieces), 10_000):
                doc, start, length, seq, offset = zip(*pieces[at:at + 10_000])
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], kind), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array([sequence + s for s in seq], pa.int64()),
                    pa.array(offset, pa.int64())], names=schema.names)
            sequence += 1 + max((p[3] for p in pieces), default=0)
            keys, ids, held = [], [], 0

        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)))
                held += len(ids[-1])
                if held >= capacity * BATCH_SEQUENCES:
                    yield from packed()
        if keys:
            yield from packed()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
