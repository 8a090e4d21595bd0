"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder) and returns the documents it keeps, with their own
columns; the last returns the packed pieces.  ``run`` stores every stage's result before the next.

A document is known by its id and text together: rows without an id are judged like any others, and
rows that share an id but not a text are different documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import decontaminate, line_dedup, packing, quality_model, simhash_dedup
from lotlens.llm.common import table
from lotlens.workspace import materialize


def _set_aside(docs: DataFrame) -> DataFrame:
    """Id, text and one struct of all other columns, whose names then cannot clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("__others"))


def _put_back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now."""
    return changed.select(*[F.col("text") if c == "text" else F.col("__others")[c].alias(c) for c in docs.columns])


def _key():
    """Identifies a document; rows without an id sort last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    model = quality_model.fit(docs, table(spark, folder, "labels"))
    if not model.learned:
        return docs
    return _put_back(quality_model.score(_set_aside(docs), model).where("predicted = 1"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents have; ``n_chars`` counts what is left of a text."""
    out = _put_back(line_dedup.drop_common_lines(_set_aside(docs)), docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat both id and text one stays.
    """
    groups = simhash_dedup.near_duplicates(docs.select(_key().alias("__key"), "text"), id_col="__key")
    first = groups.where("__key = component_id").select("__key").distinct()
    return docs.withColumn("__key", _key()).join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs.select(_key().alias("__key"), "text"), table(spark, folder, "benchmark"), id_col="__key")
    return docs.withColumn("__key", _key()).join(leaks.select("__key").distinct(), "__key", "left_anti").drop("__key")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the stored documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
