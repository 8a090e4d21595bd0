"""The corpus operators applied to whole stored tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import decontaminate, language_id, line_dedup, packing, phrases, piece_bpe, quality_model, quality_rules, simhash_dedup, substring_dedup, url_rules
from lotlens.llm.common import table


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality verdict and its counts for every document."""
    judged = quality_rules.apply_rules(table(spark, folder, "documents"))
    c = F.col("quality_counts")
    base = F.exists("failed_rules", lambda r: r.isin(*quality_rules.BASE_RULES))
    return judged.select("doc_id", *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         base.alias("base_failed"), "kept", "failed_rules")


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    kept = line_dedup.drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _remainder(parts: int):
    """Checksum of the id as text modulo ``parts``: splits documents into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; a quarter of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = _remainder(4) == 2
    model = quality_model.fit(docs, labels.where(~held_out))
    return quality_model.score(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = _remainder(3) == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(table(spark, folder, "documents"))


URL_RULES = (
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passage and its similarity."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    kept = substring_dedup.drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_bpe.encode_texts(table(spark, folder, "documents"), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return phrases.collocations(table(spark, folder, "documents"))
