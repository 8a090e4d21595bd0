"""Skew-proof window primitives over per-key time series.

Price series here have a point for almost every lot (auction timestamps carry the
time of the bid), and a few keys hold a large share of all lots.  A plain
``Window.partitionBy(key)`` would send a hot key's whole history to one task.

Both primitives therefore cut every key's series into calendar *blocks* (a month
by default) and window over ``(key, block)``:

* ``halo_window`` evaluates windows that look back at most ``n`` rows.  The last
  ``n`` rows before each block (its "halo") are found from a small per-block table
  and prepended to the block, so frames that cross the block start see the
  same rows as an unbroken window would.
* ``blocked_asof`` gives every probe the latest state strictly before it.  Each
  block's last state is carried forward over the (small) block table, then
  resolved inside the block.

The per-block tables have one row per key and block, so their windows stay
small however hot a key is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
DEFAULT_BLOCK_UNIT = "month"


def block_of(date_col: str, unit: str = DEFAULT_BLOCK_UNIT) -> Column:
    """Calendar block of a timestamp: 'day', 'week', 'month', 'quarter' or 'year'."""
    d = F.to_date(F.col(date_col))
    return d if unit == "day" else F.trunc(d, unit)


def halo_window(df: DataFrame, keys: Sequence[str], date_col: str, carry_cols: Sequence[str], n_back: int,
                *stages: Callable[[Window], list[Column]], unit: str = DEFAULT_BLOCK_UNIT) -> DataFrame:
    """Add the columns of each stage to every row, for windows reaching ``n_back`` rows back.

    Each stage maps the window ``w`` (ordered by ``date_col`` within a key) to new
    columns, and may use columns of earlier stages.  Frames like
    ``w.rowsBetween(-k, 0)`` need ``k <= n_back``; ``lag(x, k)`` needs ``k <= n_back``.
    ``(keys, date_col)`` must be unique.  Only ``carry_cols`` are seen in halo rows.
    Rows that have their block already keep it.
    """
    keys = list(keys)
    part = keys + [BLOCK]
    blocks = df if BLOCK in df.columns else df.withColumn(BLOCK, block_of(date_col, unit))
    rows = blocks.withColumn("_halo", F.lit(False))
    if n_back > 0:
        payload = F.struct(F.col(date_col), *[F.col(c) for c in carry_cols])
        newest_first = Window.partitionBy(*part).orderBy(F.col(date_col).desc())
        tails = (rows.select(*part, date_col, *carry_cols)
                 .withColumn("_rn", F.row_number().over(newest_first))
                 .where(F.col("_rn") <= n_back)
                 .groupBy(*part).agg(F.collect_list(payload).alias("_tail")))
        # The n_back blocks before a block hold at least n_back rows (or all earlier rows).
        before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(-n_back, -1)
        c = F.array_sort(F.flatten(F.collect_list("_tail").over(before)))
        last_n = F.slice(c, F.greatest(F.size(c) - F.lit(n_back - 1), F.lit(1)), n_back)
        halo = (tails.select(*part, last_n.alias("_carry"))
                .select(*part, F.inline("_carry"))
                .withColumn("_halo", F.lit(True)))
        rows = rows.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*part).orderBy(date_col)
    for stage in stages:
        rows = rows.select("*", *stage(w))
    return rows.where(~F.col("_halo")).drop(BLOCK, "_halo")


def blocked_asof(state: DataFrame, probes: DataFrame, keys: Sequence[str], date_col: str,
                 value_cols: Sequence[str], latest_row: bool = False,
                 unit: str = DEFAULT_BLOCK_UNIT) -> DataFrame:
    """For each distinct probe ``(keys, date)``, state values strictly before the probe's date.

    With ``latest_row`` the values come from the latest state row, nulls included.
    Otherwise each column independently takes its latest non-null value.
    Probes with a null key part or date get no state (null values).
    """
    keys = list(keys)
    part = keys + [BLOCK]
    if latest_row:
        state = state.select(*keys, date_col, F.struct(*value_cols).alias("_row"))
        vals = ["_row"]
    else:
        vals = list(value_cols)
    not_null = F.lit(True)
    for k in keys + [date_col]:
        not_null = not_null & F.col(k).isNotNull()
    s = (state.select(*keys, date_col, *vals).where(not_null)
         .withColumn(BLOCK, block_of(date_col, unit)).withColumn("_ord", F.lit(1)))
    p = (probes.select(*keys, date_col).where(not_null).distinct()
         .withColumn(BLOCK, block_of(date_col, unit)).withColumn("_ord", F.lit(0)))
    both = s.unionByName(p, allowMissingColumns=True)

    # Per key and block: each column's last non-null value and whether probes need it.
    blocks = both.groupBy(*part).agg(
        F.max(F.col("_ord") == 0).alias("_probed"),
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(date_col))).alias(v) for v in vals])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (blocks.select(*part, "_probed", *[F.last(v, ignorenulls=True).over(earlier).alias(v) for v in vals])
             .where(F.col("_probed")).drop("_probed")
             .withColumn(date_col, F.lit(None).cast(state.schema[date_col].dataType))
             .withColumn("_ord", F.lit(-1)))

    # Inside a block: carried state first, then by date with probes before same-date state.
    w = (Window.partitionBy(*part).orderBy(F.col(date_col).asc_nulls_first(), "_ord")
         .rowsBetween(Window.unboundedPreceding, 0))
    out = (both.unionByName(carry)
           .select(*keys, date_col, "_ord", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in vals])
           .where(F.col("_ord") == 0).drop("_ord"))
    if latest_row:
        out = out.select(*keys, date_col, *[F.col("_row")[c].alias(c) for c in value_cols])
    return out


@dataclass
class Lookup:
    """Values that rows read off other rows of their key's calendar block.

    ``keys`` and ``unit`` say how rows must be dealt out, ``added`` are the rows that are read, and
    ``read`` adds ``columns`` to all rows that lie together.
    """

    keys: tuple[str, ...]
    unit: str
    added: list[DataFrame]
    read: Callable[[DataFrame], DataFrame]
    columns: list[str]


def look_up(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """``rows`` (all dated) with the columns of every lookup.

    Lookups by the same keys and unit share one shuffle of the rows; the rows are not joined to anything.
    """
    for keys, unit in dict.fromkeys((x.keys, x.unit) for x in lookups):
        mine = [x for x in lookups if (x.keys, x.unit) == (keys, unit)]
        # Rows without a key have nothing to read; they are dealt out by day.
        no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.lit(False))
        block = F.when(no_key, F.to_date("date")).otherwise(block_of("date", unit))
        both = rows.withColumns({BLOCK: block, "_asked": F.lit(True)})
        for added in (df for x in mine for df in x.added):
            both = both.unionByName(added, allowMissingColumns=True)
        both = both.repartition(*keys, BLOCK)
        for x in mine:
            both = x.read(both)
        rows = both.where(F.col("_asked")).select(*rows.columns, *[c for x in mine for c in x.columns])
    return rows


def latest_lookup(state: DataFrame, keys: Sequence[str], value_cols: Sequence[str], probes: DataFrame,
                  unit: str = DEFAULT_BLOCK_UNIT) -> Lookup:
    """Looks up the values of the latest state row strictly before each row's date, nulls included.

    ``probes`` is a cheap superset of the rows' keys and dates.  Rows are dealt out by the last key only, so
    that several states can be read where they lie.
    """
    keys = list(keys)
    part = keys + [BLOCK]
    found, order = f"_row_{value_cols[0]}", f"_ord_{value_cols[0]}"

    def keyed(df: DataFrame) -> DataFrame:
        return df.where(F.col("date").isNotNull()).dropna(subset=keys) if keys else df.where(F.col("date").isNotNull())

    s = keyed(state).select(*keys, "date", F.struct(*value_cols).alias(found), block_of("date", unit).alias(BLOCK))
    asked = keyed(probes).select(*keys, block_of("date", unit).alias(BLOCK)).distinct()
    ends = s.groupBy(*part).agg(F.max_by(found, "date").alias(found)).unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ends.groupBy(*part).agg(F.first(found, ignorenulls=True).alias(found))
              .select(*part, F.last(found, ignorenulls=True).over(earlier).alias(found)).where(F.col(found).isNotNull()))

    def read(rows: DataFrame) -> DataFrame:
        # What a block starts from has no date and comes first; rows come before state of the same date.
        w = (Window.partitionBy(*part).orderBy(F.col("date").asc_nulls_first(), F.coalesce(order, F.lit(0)))
             .rowsBetween(Window.unboundedPreceding, 0))
        return (rows.withColumn(found, F.last(found, ignorenulls=True).over(w))
                .withColumns({c: F.col(found)[c] for c in value_cols}).drop(found, order))

    return Lookup(tuple(keys[-1:]), unit, [s.withColumn(order, F.lit(1)), starts.withColumn(order, F.lit(-1))], read,
                  list(value_cols))


def strict_mean(x: str, w: Window, n: int) -> Column:
    """Mean of exactly the last ``n`` rows' ``x`` (rows are pre-filtered to non-null x)."""
    f = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.col(x)).over(f) == n, F.avg(F.col(x)).over(f))


def lenient_mean(x: str, w: Window, n: int) -> Column:
    """Mean of the non-null ``x`` among the current and up to ``n - 1`` earlier rows."""
    return F.avg(F.col(x)).over(w.rowsBetween(-(n - 1), 0))


def last_rows(df: DataFrame, keys: Sequence[str], date_col: str, k: int,
              unit: str = DEFAULT_BLOCK_UNIT) -> DataFrame:
    """The ``k`` latest rows of each key (``(keys, date_col)`` unique).

    Two bounded steps: the ``k`` latest rows of each key and calendar block, then the
    ``k`` latest among those per key, so a hot key is ranked block by block and
    its final ranking sees at most ``k`` rows per block.  Rows that have their block already keep it.
    """
    keys = list(keys)
    newest = F.col(date_col).desc()
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(newest)
    blocks = df if BLOCK in df.columns else df.withColumn(BLOCK, block_of(date_col, unit))
    per_block = (blocks
                 .withColumn("_rn", F.row_number().over(in_block)).where(F.col("_rn") <= k).drop("_rn", BLOCK))
    in_key = Window.partitionBy(*keys).orderBy(newest)
    return per_block.withColumn("_rn", F.row_number().over(in_key)).where(F.col("_rn") <= k).drop("_rn")
