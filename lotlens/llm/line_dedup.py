"""Removal of lines that many documents share (menus, licence notes, footers).

Lines are compared by the hash of their key: the line without white space at its ends, A-Z in
lower case.  Hashes are dealt out by range with a secondary sort by document and position, so
each task streams through sorted runs and marks the first occurrence of a line in a document;
a line that fills a large part of the corpus spreads over several ranges.  Results are
per-document keep bitmaps; the text itself never takes part in the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.common import WHITE_SPACE, ascii_lower, same
from lotlens.workspace import materialize

WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document stay, for documents that lose some.

    A line key of at least ``min_chars`` code points that occurs in ``min_docs`` or more
    documents (distinct ``id_col`` values) loses all its lines.  Returns ``doc``, ``text_hash``
    and ``keep_bits``: a map from word index to 64 keep bits (line i is bit i % 64 of word
    i / 64).  Words without a dropped line, and documents without one, are left out.  The text's
    hash keeps rows apart that share an id but not a text; a null id is an id like any other.
    """
    # The key of a line only needs its own characters, so the whole text is lower-cased once.
    keys = F.transform(lines_of(ascii_lower(F.col(text_col))), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    lines = (docs.select(F.col(id_col).alias("doc"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                         F.posexplode(keys).alias("pos", "key"))
             .where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("line"), "doc", "text_hash", "pos"))
    lines = materialize(lines, "line_hashes")
    ranged = (lines.repartitionByRange("line", "doc")
              .sortWithinPartitions("line", "doc", "pos"))
    in_doc = Window.partitionBy("line", "doc").orderBy("pos")
    first = F.row_number().over(in_doc) == 1
    common = (ranged.select("line", first.cast("long").alias("first"))
              .groupBy("line").agg(F.sum("first").alias("n_docs"))
              .where(F.col("n_docs") >= min_docs).select("line"))
    dropped = lines.join(common, "line", "left_semi")
    words = (dropped.groupBy("doc", "text_hash", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, pos % {WORD_BITS}))").alias("gone")))
    return (words.groupBy("doc", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("keep")))).alias("keep_bits")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the lines whose keep bit is off.

    Every input row comes back with its own columns, ``text_col`` holding the remaining lines
    joined by line feeds, and ``n_lines`` and ``n_dropped`` counting lines before and dropped.
    """
    left = docs.withColumn("__text_hash", F.xxhash64(F.col(text_col)))
    right = bitmaps.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("keep_bits").alias("__keep"))
    joined = (left.join(right, same(left, right, {id_col: "__doc", "__text_hash": "__hash"}), "left")
              .withColumn("__lines", lines_of(F.col(text_col))))
    stays = F.filter("__lines", lambda line, i: F.getbit(
        F.coalesce(F.try_element_at("__keep", F.floor(i / WORD_BITS).cast("int")), F.lit(-1).cast("long")), i % WORD_BITS) == 1)
    joined = joined.withColumn("__stays", F.when(F.col("__keep").isNull(), F.col("__lines")).otherwise(stays))
    out = {text_col: F.when(F.col("__keep").isNull(), F.col(text_col)).otherwise(F.array_join("__stays", "\n")),
           "n_lines": F.size("__lines").cast("long"),
           "n_dropped": (F.size("__lines") - F.size("__stays")).cast("long")}
    return joined.withColumns(out).drop("__text_hash", "__doc", "__hash", "__keep", "__lines", "__stays")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share; see ``apply_bitmaps``."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_docs, min_chars, id_col, text_col), id_col, text_col)
