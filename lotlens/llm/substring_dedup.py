"""Removal of long passages that already occur in an earlier document.

In the suffix tree of all texts, the passages of ``window`` words that documents share are the internal
nodes at that depth.  The tree is built only where it can be that deep, and only as far:

1. Every suffix is first cut to a short prefix: the run of ``ANCHOR_WORDS`` words with the smallest hash
   in its window.  Equal windows have equal prefixes, and about one word in twenty starts one.
2. Suffixes whose short prefix no other document has are leaves and go.
3. The others are split by their prefix of all ``window`` words.  Each such group is one node of the
   tree; its smallest document id is all that is needed of it, and combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.workspace import materialize

ANCHOR_WORDS = 12
_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, from the hashes of runs half as long."""
    run = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out, done, length = None, 0, 1
    while True:
        if size & length:
            # out covers ``done`` words; put this run of ``length`` words after it.
            n = len(words) - done - length + 1
            out = run if out is None else out[:n] * np.uint64(pow(_BASE, length, 1 << 64)) + run[done:done + n]
            done += length
        if done == size:
            break
        run = run[:len(run) - length] * np.uint64(pow(_BASE, length, 1 << 64)) + run[length:]
        length *= 2
    out = (out ^ (out >> np.uint64(31))) * _MIX
    return out ^ (out >> np.uint64(29))


def windows_of(words: list[bytes], window: int) -> np.ndarray:
    """Hash of each run of ``window`` words."""
    return _hashes(words, window).view(np.int64) if len(words) >= window else np.empty(0, np.int64)


def anchors_of(words: list[bytes], window: int) -> np.ndarray:
    """For each run of ``window`` words, the smallest hash of the ``ANCHOR_WORDS``-word runs in it."""
    if len(words) < window:
        return np.empty(0, np.int64)
    size = min(ANCHOR_WORDS, window)
    low, width, want = _hashes(words, size), 1, window - size + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low.view(np.int64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the windows that also occur in a document with a smaller id.

    Returns ``doc`` and ``passages`` (hashes of the windows' words, see ``windows_of``), for documents that
    have any.  Rows without an id take no part.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col]
    schema = T.StructType([T.StructField("doc", id_type.dataType), T.StructField("hash", T.LongType())])

    def rows(keys: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return pa.RecordBatch.from_arrays([keys.take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                                           pa.array(np.concatenate(found))], names=schema.names)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield rows(part.column(0), [np.unique(anchors_of(_words(t.as_py()), window)) for t in part.column(1)])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, found = batch.slice(at, 200), []
                for text, shared in zip(part.column(1), part.column(2)):
                    words = _words(text.as_py()) if shared.is_valid else []
                    inner = np.isin(anchors_of(words, window), shared.values.to_numpy() if shared.is_valid else ())
                    found.append(np.unique(windows_of(words, window)[inner]))
                yield rows(part.column(0), found)

    starts = materialize(texts.where("doc is not null").mapInArrow(anchors, schema), "passage_anchors")
    shared = (starts.groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
              .where("low < high").select("hash"))
    inner = starts.join(shared, "hash", "left_semi").groupBy("doc").agg(F.collect_set("hash").alias("shared"))
    # A left join deals out the same rows as the one that later cuts the texts, so Spark shuffles them once.
    deep = (docs.join(inner, docs[id_col] == inner["doc"], "left").select(docs[id_col], docs[text_col], inner["shared"])
            .mapInArrow(suffixes, schema))
    nodes = deep.groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    return (deep.join(nodes.select("hash", "low"), "hash").where("doc > low")
            .groupBy("doc").agg(F.collect_set("hash").alias("passages")))


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a ``window``-word passage that also starts in a document with a smaller id.

    Every input row comes back with its own columns; ``text_col`` holds the remaining words, one space
    apart, and ``n_words`` and ``n_removed`` count words before and removed.  Passages are judged on the
    input, not on what is left.  Null texts have no words; rows without an id lose none.
    """
    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, passages):
            words = _words(text)
            removed = np.zeros(len(words), bool)
            if gone is not None and len(words) >= window:
                ends = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(np.isin(windows_of(words, window), gone))
                np.add.at(ends, starts, 1)
                np.add.at(ends, starts + window, -1)
                removed = np.cumsum(ends)[:-1] > 0
            kept = words if not removed.any() else [w for w, r in zip(words, removed) if not r]
            out.append((b" ".join(kept).decode(), len(words), int(removed.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    found = repeated_passages(docs, window, id_col, text_col).withColumnRenamed("doc", "__doc").withColumnRenamed("passages", "__passages")
    joined = docs.join(found, docs[id_col] == found["__doc"], "left").withColumn("__cut", cut(F.col(text_col), F.col("__passages")))
    return joined.withColumns({text_col: F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")}
                              ).drop("__doc", "__passages", "__cut")
