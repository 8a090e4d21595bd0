"""Phrases whose words come together more often than the words alone suggest, from a weighted de Bruijn graph.

An edge is a run of the longest phrase length, and joins the two shorter runs that it starts and ends with.
Only edges are counted in the texts.  Every occurrence of a shorter run goes on along one edge, or ends
its piece of text; so its count is the flow out of its node, plus the pieces that end there.

Nodes that frequent edges only pass through, one in and one out, are compacted: such a chain of edges is
one long fixed wording, which is returned beside the phrases on it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.workspace import materialize

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_NO_WORDS = PIECE_ENDS + SPACES
BYTES_AT_ONCE = 1 << 24  # text counted together
SCORE_SCALE = 1_000_000
TOP_SHARDS = 64  # parts of a language that are cut to its first phrases before they meet
# Kind of each byte: 0 in a word, 1 between words, 2 between pieces; and A-Z in lower case.
_KIND = np.array([2 if b in PIECE_ENDS else int(b in SPACES) for b in range(256)], np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def count_edges(text: bytes, longest: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """(node, last word, count) of the distinct runs that start at each word of a UTF-8 text."""
    raw = np.frombuffer(text, np.uint8)
    kind = _KIND[raw]
    edge = np.diff(np.concatenate([[0], kind == 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[kind == 0]]))
    coded = words.dictionary_encode()
    codes, n_codes = coded.indices.to_numpy().astype(np.int64) + 1, len(coded.dictionary) + 1
    run, top = codes, n_codes
    for k in range(1, longest):
        following = np.zeros_like(codes)
        following[:-k] = np.where(piece[k:] == piece[:-k], codes[k:], 0)
        if top * n_codes >= 1 << 63:
            found, run = np.unique(run, return_inverse=True)
            top = len(found)
        run, top = run * n_codes + following, top * n_codes
    _, first, counts = np.unique(run, return_index=True, return_counts=True)
    parts = []
    for k in range(longest):
        at = np.minimum(first + k, len(piece) - 1)
        parts.append(words.take(pa.array(at, mask=(first + k > at) | (piece[at] != piece[first]))))
    return pc.binary_join_element_wise(*parts[:-1], " ", null_handling="skip"), parts[-1], counts


def edges(docs: DataFrame, longest: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, node, last, count): every run of ``longest`` words as the node it starts with and its last word.

    Where a piece of text ends, ``node`` is what is left and ``last`` is null.  Words are joined by a space.
    Each task counts a few megabytes of text at a time, so frequent runs are few rows when they are dealt by node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                text = b"\n".join(texts)  # a line feed ends a piece
                if text.strip(_NO_WORDS):
                    node, last, counts = count_edges(text, longest)
                    for at in range(0, len(counts), 100_000):
                        part = slice(at, at + 100_000)
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts[part])), node[part], last[part], pa.array(counts[part], pa.int64())],
                                                         names=["lang", "node", "last", "count"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].append(text.as_py() or b"")
                size += len(held[lang][-1])
                if size >= BYTES_AT_ONCE:
                    yield from counted()
                    held.clear()
                    size = 0
        yield from counted()

    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary"))
    return (texts.mapInArrow(run, "lang string, node string, last string, count long").repartition("lang", "node")
            .groupBy("lang", "node", "last").agg(F.sum("count").alias("count")))


def _size(gram: str) -> Column:
    return F.length(gram) - F.length(F.replace(F.col(gram), F.lit(" "), F.lit(""))) + 1


def _first_words(gram: str, n: int | Column) -> Column:
    return F.substring_index(gram, " ", n) if isinstance(n, int) else F.call_function("substring_index", F.col(gram), F.lit(" "), n)


def _after(gram: str, start: Column) -> Column:
    """What follows the words ``start`` and a space."""
    return F.substring(F.col(gram), F.length(start) + 2, F.length(gram))


def frequent_runs(found: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, gram, size, count) of every run of 1 to ``longest`` words found ``min_count`` times or more,
    and of the empty run, which all words go out from: its count is the number of words.
    """
    # A node's edges lie in one partition.  Their running sum ends with the flow out of the node.
    edges_of_node = Window.partitionBy("lang", "node").orderBy("last")
    edge = F.struct(F.concat_ws(" ", "node", "last").alias("gram"), F.lit(longest).alias("size"), "count", F.lit(True).alias("done"))
    node = F.struct(F.col("node").alias("gram"), _size("node").alias("size"), F.col("flow").alias("count"), F.lit(False).alias("done"))
    out = F.array(F.when(F.col("last").isNotNull() & (F.col("count") >= min_count), edge), F.when(F.col("next").isNull(), node))
    rows = (found.withColumns({"flow": F.sum("count").over(edges_of_node.rowsBetween(Window.unboundedPreceding, 0)),
                               "next": F.lead("count").over(edges_of_node)})
            .select("lang", F.inline(F.array_compact(out))))
    for size in range(longest - 1, 0, -1):
        # Runs of this size are complete now; their counts flow back to the runs that they go on from.
        flow = F.struct(_first_words("gram", size - 1).alias("gram"), F.lit(size - 1).alias("size"), "count", F.lit(False).alias("done"))
        run = F.struct("gram", "size", "count", F.lit(True).alias("done"))
        complete = (F.col("size") == size) & ~F.col("done")
        out = (F.when(~complete, F.array(F.struct("gram", "size", "count", "done")))
               .when(F.col("count") >= min_count, F.array(run, flow)).otherwise(F.array(flow)))
        rows = rows.select("lang", F.inline(out)).groupBy("lang", "gram", "size", "done").agg(F.sum("count").alias("count"))
    return rows.drop("done")


def compact(runs: DataFrame, longest: int) -> DataFrame:
    """Chains of frequent edges: (lang, gram, end, steps) for every edge that always goes on to ``end``, ``steps`` edges further.

    Two edges are linked where the node between them has no other frequent edge and both are equally
    frequent.  Each round doubles the reach of all links.  Rings have no end and are left out.
    """
    found = runs.where(F.col("size") == longest)
    first = F.substring_index("gram", " ", 1)
    into = found.groupBy("lang", _after("gram", first).alias("node")).agg(F.count("*").alias("n"), F.min("gram").alias("gram"), F.min("count").alias("count"))
    out = found.groupBy("lang", _first_words("gram", longest - 1).alias("node")).agg(F.count("*").alias("m"), F.min("gram").alias("end"), F.min("count").alias("same"))
    links = into.where("n = 1").join(out.where("m = 1"), ["lang", "node"]).where("count = same and gram != end")
    chains = materialize(links.select("lang", "gram", "end", F.lit(1).cast("long").alias("steps")), "phrase_chains")
    total = chains.count()
    for _ in range(math.ceil(math.log2(total + 1)) + 1):
        ahead = chains.select("lang", F.col("gram").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        reached = chains.join(ahead, ["lang", "end"], "left")
        reached = materialize(reached.select("lang", "gram", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                                             F.col("further").isNotNull().alias("open")), "phrase_chains")
        chains = reached.drop("open")
        if reached.where("open").isEmpty():
            return chains
    return reached.where("not open").drop("open")


def wordings(chains: DataFrame) -> DataFrame:
    """(lang, wording, words): the text of every chain.  A wording is no longer than a text that holds it."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), F.substring_index("gram", " ", 1).alias("word"))))
    text = F.concat_ws(" ", F.transform("found", lambda x: x["word"]), "end")
    return chains.groupBy("lang", "end").agg(ordered.alias("found")).select("lang", text.alias("wording"), (F.size("found") + _size("end")).alias("words"))


def _scored(phrases: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``phrases`` among all ``runs``, with the counts and score of their weakest cut."""
    def part(name: str, count: str) -> DataFrame:
        return runs.select("lang", F.col("gram").alias(name), F.col("count").alias(count))

    left = _first_words("gram", F.col("cut"))
    cuts = phrases.select("lang", "gram", "size", "count", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", left).join(part("left", "l"), ["lang", "left"]).drop("left")
    cuts = cuts.withColumn("right", _after("gram", left)).join(part("right", "r"), ["lang", "right"]).drop("right")
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("count", "l", "r"))  # products have up to 38 digits
    score = F.call_function("div", a * a * F.lit(SCORE_SCALE).cast("decimal(7,0)"), l * r)
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return cuts.groupBy("lang", "gram", "size", "count").agg(weakest.alias("w")).select("lang", "gram", "size", "count", "w.*")


def _inside_longer(runs: DataFrame) -> DataFrame:
    """(lang, gram, longer): the count of the most frequent phrase that is one word longer.

    No other longer phrase can be more frequent than one of these.
    """
    first = F.substring_index("gram", " ", 1)
    inner = F.array(_first_words("gram", F.col("size") - 1), _after("gram", first))
    return (runs.where("size > 2").select("lang", F.explode(inner).alias("gram"), "count")
            .groupBy("lang", "gram").agg(F.max("count").alias("longer")))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, A-Z in lower case.

    A phrase found ``a`` times is cut in two where the parts, found ``l`` and ``r`` times, bind the least:
    its ``score`` is a * a / (l * r) there, in millionths.  ``n`` counts the language's words.  Phrases
    found fewer than ``min_count`` times are left out, as are those that lie in a longer phrase at least
    ``inside_percent`` per cent of the time.  ``wording_words`` is the length of the fixed wording that a phrase of
    ``longest`` words is always part of (its own length if it is free), which tells boilerplate from language.

    A null text is empty, and a null language is ``und``.  Repeated rows count as often as they occur.
    """
    runs = materialize(frequent_runs(edges(docs, longest, text_col, lang_col), longest, min_count), "frequent_runs")
    found = runs.where("size > 1").join(_inside_longer(runs), ["lang", "gram"], "left")
    free = _scored(found.where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("count"), F.lit(True))), runs)
    best_first = [F.col("score").desc(), F.col("count").desc(), F.col("gram")]
    shard = F.pmod(F.xxhash64("gram"), F.lit(TOP_SHARDS))
    for keys in (["lang", "shard"], ["lang"]):
        free = free.withColumn("shard", shard).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= top)
    best = materialize(free, "best_phrases")
    words = runs.where("size = 0").select("lang", F.col("count").alias("n"))
    chains = compact(runs, longest)
    lengths = chains.groupBy("lang", "end").agg((F.max("steps") + longest).alias("wording_words"))
    ends = chains.select("lang", "gram", "end").union(lengths.select("lang", F.col("end").alias("gram"), "end"))
    return (best.join(words, "lang").join(ends, ["lang", "gram"], "left").join(lengths, ["lang", "end"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("gram").alias("phrase"), F.col("count").alias("a"), "l", "r", "n", "score",
                    F.coalesce("wording_words", F.col("size").cast("long")).alias("wording_words")))
