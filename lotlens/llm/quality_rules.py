"""Rule-based quality filter for documents, as one projection.

A table of thresholds over per-document measures (length, symbols, stop words, lines)
is compiled into column expressions, so the filter is a single pass over the text with
no shuffle and no user-defined functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import WHITE_SPACE, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a repeated-phrase window

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the and of to in is that it for on with as was be by are this from not or an at have has",
    "de la le les et des en un une du que qui dans est pour par sur au aux pas plus avec ce",
    "der die und das den von zu mit sich ist im dem nicht ein eine für auf als auch es an werden",
    "el los las y se del con por no una para su al lo como más o pero sus",
)


@dataclass(frozen=True)
class Rule:
    """Documents whose ``measure`` lies outside ``low``..``high`` fail; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Ratios are per word, but for duplicate_lines (per line that holds a word).
RULES = (
    Rule("n_words", low=20),
    Rule("repeated_words", high=0.30),
    Rule("mean_word_chars", low=2.5, high=12.0),
    Rule("symbols", high=0.10),
    Rule("exclamations", high=0.25),
    Rule("stop_words", low=0.05),
    Rule("duplicate_lines", high=0.50),
)
BASE_RULES = ("n_words", "repeated_words")


def _count_of(text: Column, chars: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{chars}]")).cast("long")


def _stop_words() -> list[str]:
    lower = {w for line in STOP_WORDS for w in line.split()}
    return sorted(lower | {w.capitalize() for w in lower} | {w.upper() for w in lower})


def measures(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add a struct column ``quality_counts`` with each document's counts.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_stop_words,
    n_lines (lines that hold a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words inside a ``window``-word phrase that occurs twice or more in
    the text, first occurrence included).  A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("__words", words_of(text))
    # One 64-bit hash per phrase stands for its words.
    phrases = F.when(F.size("__words") >= window,
                     F.transform(F.sequence(F.lit(0), F.size("__words") - window),
                                 lambda i: F.xxhash64(*[F.get("__hashes", i + k) for k in range(window)])))
    df = df.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w))).withColumn("__phrases", phrases)
    # Only texts that repeat a phrase pay for sorting their phrases.
    ordered = F.when(F.size(F.array_distinct("__phrases")) < F.size("__phrases"),
                     F.sort_array(F.transform("__phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("__ordered", ordered)
    repeated = F.filter("__ordered", lambda p, i: (F.get("__ordered", i + 1)["h"] == p["h"])
                        | ((i > 0) & (F.get("__ordered", F.greatest(i - 1, F.lit(0)))["h"] == p["h"])))
    df = df.withColumn("__starts", F.sort_array(F.transform(repeated, lambda p: p["i"])))
    # Overlapping phrases cover each word once.
    covered = F.aggregate(
        F.transform("__starts", lambda p, i: F.least(F.lit(window), F.coalesce(F.get("__starts", i + 1) - p, F.lit(window)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    df = df.withColumn("__lines", lines)
    stop = _stop_words()
    counts = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, "!").alias("n_exclamations"),
        F.size(F.filter("__words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return df.withColumn("quality_counts", counts).drop("__words", "__hashes", "__phrases", "__ordered", "__starts", "__lines")


def _failed(rule: Rule, c: Column) -> Column:
    """Whether a document breaks ``rule``; ratios are compared as products, so no rounding decides."""
    pairs = {
        "n_words": (c["n_words"], F.lit(1)),
        "repeated_words": (c["n_repeat_words"], c["n_words"]),
        "mean_word_chars": (c["word_chars"], c["n_words"]),
        "symbols": (c["n_symbols"], c["n_words"]),
        "exclamations": (c["n_exclamations"], c["n_words"]),
        "stop_words": (c["n_stop_words"], c["n_words"]),
        "duplicate_lines": (c["n_dup_lines"], c["n_lines"]),
    }
    part, whole = pairs[rule.measure]
    out = F.lit(False)
    if rule.low is not None:
        out = out | (part * 1000 < whole * round(rule.low * 1000))
    if rule.high is not None:
        out = out | (part * 1000 > whole * round(rule.high * 1000))
    return out


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Judge every document by ``rules``.

    Adds ``quality_counts`` (see ``measures``), ``failed_rules`` (measures out of bounds, in
    rule order) and ``kept`` (none failed).  Every input row comes back once, with its own
    columns; null, empty and blank texts have no words and fail the length rule.
    """
    df = measures(docs, text_col)
    c = F.col("quality_counts")
    failed = F.array_compact(F.array(*[F.when(_failed(r, c), F.lit(r.measure)) for r in rules]))
    return df.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
