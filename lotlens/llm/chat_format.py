"""Conversations as training text, with a loss mask, in Spark expressions only.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi.<|next|>How are you?<|end|>

Adjacent turns of one role share a block; ``<|next|>`` parts their texts.  Control marks begin
with ``<|``.  Where a role or text holds ``<|`` (or ``<\\|``, ``<\\\\|``, ...) one more backslash is
put between the two characters, so marks never occur inside content and every conversation can
be read back exactly; all other characters stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``segments`` and ``formatted``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``in_loss`` set where the
    piece is a text of a role in ``loss_roles``: the loss mask.  Turns are ordered by
    ``turn_col`` (nulls first; ties by role, then text, so any row order gives one result) and
    repeated rows stay.  A null role or text counts as empty; a null id is a conversation too.
    A conversation is one output value, so it has to fit in one row.
    """
    rows = turns.select(
        F.col(id_col).alias("__id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("__turn"))
    df = rows.groupBy("__id").agg(F.sort_array(F.collect_list("__turn")).alias("__turns"))

    def pieces(t: Column, i: Column) -> Column:
        starts = (i == 0) | (F.get("__turns", F.greatest(i - 1, F.lit(0)))["role"] != t["role"])
        ends = F.coalesce(F.get("__turns", i + 1)["role"] != t["role"], F.lit(True))
        head = F.when(starts, F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        tail = F.when(ends, F.lit(END)).otherwise(F.lit(""))
        return F.array(F.struct(head.alias("piece"), F.lit(False).alias("in_loss")),
                       F.struct(escape(t["text"]).alias("piece"), t["role"].isin(*loss_roles).alias("in_loss")),
                       F.struct(tail.alias("piece"), F.lit(False).alias("in_loss")))

    df = df.withColumn("segments", F.filter(F.flatten(F.transform("__turns", pieces)), lambda s: s["piece"] != ""))
    return df.select(F.col("__id").alias(id_col), "segments",
                     F.array_join(F.transform("segments", lambda s: s["piece"]), "").alias("formatted"))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    blocks = F.filter(_split(formatted, TURN), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = _split(F.substring(block, F.lit(1), F.length(block) - len(END)), TEXT)
        return F.transform(_split(F.get(parts, F.lit(1)), NEXT),
                           lambda t: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["piece"])), "")
