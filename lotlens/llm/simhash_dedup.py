"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

All fingerprints within a few bits of one another are found exactly.  The 64 bits are cut into
three bands; of two fingerprints at most ``max_bits`` apart, some band differs by at most a third
of that.  Each band has a vantage-point tree: a node splits its fingerprints by Hamming distance
to the node's vantage point.  By the triangle inequality partners lie on different sides only if
both are near the boundary, so only those inner fingerprints are also looked up on the outer side.
Leaves are the shards that tasks search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.common import same
from lotlens.llm.components import connected_components
from lotlens.workspace import materialize

BANDS = ((0, 21), (21, 21), (42, 22))  # first bit and width
SHARD_ROWS = 4096  # fingerprints a tree leaf is meant to hold
SEED = 42


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``shingle`` consecutive words, A-Z in lower case, repeats included; a shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[size - 1:].tolist())),
                         np.uint64, n)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fp) per input row; fp holds the fingerprint's 64 bits as a signed long."""
    schema = T.StructType([docs.schema[id_col], T.StructField("fp", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def _vantage(nodes: np.ndarray, salt: int) -> np.ndarray:
    """The vantage point of each tree node: well-mixed bits of its number."""
    x = nodes + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def leaves(fps: np.ndarray, depth: int, band: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of every tree leaf a fingerprint is kept or looked up in."""
    first, width = BANDS[band]
    values = (fps >> np.uint64(first)) & np.uint64((1 << width) - 1)
    reach, middle = max_bits // len(BANDS), (width - 1) // 2
    rows, nodes = np.arange(len(fps)), np.ones(len(fps), np.uint64)
    for _ in range(depth):
        apart = np.bitwise_count(values[rows] ^ (_vantage(nodes, band) & np.uint64((1 << width) - 1)))
        outer = apart > middle
        boundary = ~outer & (apart > middle - reach)
        rows = np.append(rows, rows[boundary])
        nodes = np.append(2 * nodes + outer, 2 * nodes[boundary] + 1).astype(np.uint64)
    return rows, nodes


def link(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``fps``, the index of the first one it is connected to, in steps of ``max_bits``.

    Fingerprints within half of ``max_bits`` of a hub are within ``max_bits`` of one another, so they
    are settled together; others only need a look at the hub's group if the triangle bound allows.
    """
    labels, settled = np.arange(len(fps)), np.zeros(len(fps), bool)

    def join(members: np.ndarray) -> None:
        found = np.unique(labels[members])
        if len(found) > 1:
            labels[np.isin(labels, found)] = found[0]

    half = max_bits // 2
    for k in range(len(fps)):
        if settled[k]:
            continue
        apart = np.bitwise_count(fps[k:] ^ fps[k])
        near = np.flatnonzero(apart <= max_bits + half)
        if len(near) == 1:
            continue
        apart = apart[near]
        near = near + k
        join(near[apart <= max_bits])
        group = near[apart <= half]
        settled[group] = True
        for other in near[apart > max_bits] if len(group) > 1 else ():
            if labels[other] != labels[k]:
                close = np.bitwise_count(fps[group] ^ fps[other]) <= max_bits
                if close.any():
                    join(np.array([k, other]))
    return labels


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` that connect all pairs within ``max_bits``.

    Within a shard each fingerprint links to the first one of its group, so a large group gives
    as many links as members, not one per pair.
    """
    n = distinct.count()
    depth = max(0, math.ceil(math.log(max(n, 1) / SHARD_ROWS) / -math.log(0.585)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for band in range(len(BANDS)):
                rows, nodes = leaves(fps, depth, band, max_bits)
                for at in range(0, len(rows), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array((nodes[part] * np.uint64(len(BANDS)) + np.uint64(band)).view(np.int64)),
                        pa.array(fps[rows[part]].view(np.int64))], names=["shard", "fp"])

    def search(shard: pa.Table) -> pa.Table:
        fps = np.unique(shard.column("fp").to_numpy())
        labels = link(fps.view(np.uint64), max_bits)
        linked = labels != np.arange(len(fps))
        return pa.table({"a": fps[linked], "b": fps[labels[linked]]})

    return (distinct.select("fp").mapInArrow(deal, "shard long, fp long")
            .groupBy("shard").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, ``fingerprint`` (hex) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are linked; a group is all
    that links reach, named by its smallest id.  Every input row comes back once; rows with a null
    id take part, and a group with no other ids has a null name.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col).withColumnRenamed(id_col, "__id"), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("__id").alias("low")), "distinct_fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    names = named.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = named.join(names, "root").select(F.col("fp").alias("__fp"), "component_id")
    return (prints.join(groups, same(prints, groups, {"fp": "__fp"}))
            .select(F.col("__id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
