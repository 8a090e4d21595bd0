"""Join helpers: size-checked broadcasts and null-safe key conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it is proven to have at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000

_row_counts: dict[tuple[int, int, int], int] = {}


def bounded_rows(df: DataFrame, limit: int) -> int:
    """Number of rows of ``df``, counted at most up to ``limit + 1`` and remembered per plan and its files.

    A table that has grown has other files, so it is counted again.
    """
    key = (id(df.sparkSession), df.semanticHash(), hash(frozenset(df.inputFiles())))
    if key not in _row_counts:
        _row_counts[key] = df.limit(limit + 1).count()
    return _row_counts[key]


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``.

    Beyond the bound the frame is returned unchanged, so the join falls back to a
    shuffle join (or to whatever adaptive execution picks at run time).
    """
    return F.broadcast(df) if bounded_rows(df, max_rows) <= max_rows else df


def on_keys(left: DataFrame, right: DataFrame, keys: list[str], null_safe: tuple[str, ...] = ()) -> Column:
    """Equality on ``keys``; the names in ``null_safe`` also match null to null."""
    conds = [left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)
