"""Entity price features: per garden+component (GC), garden+grade (GE) and
component+rating (CR) keys, in five buyer-channel slices.

A feature name reads ``<buyer>_<channel>_<key1>_<key2>_<measure>_MA<n>``:
``T_U_G_C_PD_MA5`` is the mean of the last five price steps of our own auction
purchases of this garden and component.  Every lot sees the features as known
strictly before its own timestamp, so training rows never see their own price.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators import series

# Buyer-channel slices: all rows; own auction; own private; own any channel; competitor auction.
SLICES = ("A_A", "T_U", "T_P", "T_A", "O_U")

# Feature key columns of each family, as master columns (CR's second part is the rating code).
FAMILY_KEYS = {
    "GC": ("garden_name", "full_component_code"),
    "GE": ("garden_name", "grade_code"),
    "CR": ("full_component_code", "rating_code"),
    "BC": ("buying_center_code", "full_component_code"),
}
_FAMILY_OF = {("G", "C"): "GC", ("G", "E"): "GE", ("C", "R"): "CR", ("B", "C"): "BC"}

# The entity features the price models read, per family.
GC_FEATURES = ("A_A_G_C_AP_MA2", "O_U_G_C_PD_MA2", "A_A_G_C_PD_MA5", "A_A_G_C_PD_MA10",
               "T_P_G_C_PD_MA5", "T_U_G_C_PD_MA5", "T_A_G_C_AP_MA1")
GE_FEATURES = ("A_A_G_E_AP_MA3", "O_U_G_E_AP_MA3", "T_U_G_E_AP_MA1", "T_A_G_E_AP_MA3", "A_A_G_E_AP_MA1")
CR_FEATURES = ("A_A_C_R_AP_MA3", "T_A_C_R_AP_MA1", "T_P_C_R_AP_MA3", "T_P_C_R_AP_MA5", "T_A_C_R_AP_MA3")
FAMILY_FEATURES = {"GC": GC_FEATURES, "GE": GE_FEATURES, "CR": CR_FEATURES}

# Calendar blocks that series are cut into.  There are few component+rating keys, so each has very many lots.
FAMILY_BLOCKS = {"GC": "month", "GE": "month", "CR": "day"}

# Blocks in which the prices before every lot are looked up.  Few snapshots cross from one block into the next.
LOOKUP_BLOCKS = {"GC": "year", "GE": "year", "CR": "month"}

# Strict windows computed for scoring's full garden+component feature set.
SCORING_WINDOWS = (1, 2, 3, 4, 5, 10, 15)
SCORING_MEASURES = ("AP", "PD", "PQ", "IW")


@dataclass(frozen=True)
class Feature:
    name: str
    slice: str
    family: str
    measure: str
    n: int

    @property
    def column(self) -> str:
        return self.name.lower()


def parse_feature(name: str) -> Feature:
    b, c, k1, k2, measure, window = name.upper().split("_")
    if not window.startswith("MA"):
        raise ValueError(f"unsupported feature window in {name}")
    return Feature(name.upper(), f"{b}_{c}", _FAMILY_OF[(k1, k2)], measure, int(window[2:]))


def scoring_gc_features() -> list[str]:
    return [f"{s}_G_C_{m}_MA{n}" for s in SLICES for m in SCORING_MEASURES for n in SCORING_WINDOWS]


def with_rating_code(master: DataFrame) -> DataFrame:
    return master.withColumn("rating_code", C.rating_code("quality_variance").cast("string"))


def in_slice(purchase_flag: Column, channel: Column) -> dict[str, Column]:
    """Per slice: whether a master row belongs to it (each row is in at most three)."""
    own, comp = purchase_flag == F.lit("T"), purchase_flag == F.lit("C")
    auction, private = channel == F.lit(C.AUCTION), channel == F.lit(C.PRIVATE)
    return {"A_A": F.lit(True), "T_U": own & auction, "T_P": own & private, "T_A": own, "O_U": comp & auction}


def slice_names(purchase_flag: Column, channel: Column, slices=SLICES) -> Column:
    """Array of the slices among ``slices`` that a master row belongs to."""
    member = in_slice(purchase_flag, channel)
    return F.array_compact(F.array(*[F.when(member[s], F.lit(s)) for s in slices]))


def entity_snapshots(master: DataFrame, families=("GC", "GE", "CR")) -> DataFrame:
    """Per family, slice, key and timestamp: mean price, total quantity and total weight.

    One shuffle: every dated row is sent once per family to its key and timestamp, and
    expanded to its slices and aggregated there.
    """
    m = with_rating_code(master).where(F.col("date").isNotNull())
    fam = F.array(*[F.struct(F.lit(f).alias("family"), F.col(FAMILY_KEYS[f][0]).alias("key1"),
                             F.col(FAMILY_KEYS[f][1]).alias("key2")) for f in families])
    rows = (m.select("date", "purchased_price_detail", "purchased_quantity_detail", "invoice_wt", "purchase_flag", "channel",
                     F.inline(fam))
            .where(F.col("key1").isNotNull() & F.col("key2").isNotNull())
            .repartition("family", "key1", "key2", "date"))
    return _slice_snapshots(rows, "family", "key1", "key2", "date")


def _slice_snapshots(rows: DataFrame, *keys: str, slices=SLICES) -> DataFrame:
    """Rows expanded to their slices and aggregated; no shuffle when rows lie by some of ``keys`` already."""
    return (rows.withColumn("slice", F.explode(slice_names(F.col("purchase_flag"), F.col("channel"), slices)))
            .groupBy(keys[0], "slice", *keys[1:])
            .agg(F.avg("purchased_price_detail").alias("ap"),
                 F.coalesce(F.sum("purchased_quantity_detail"), F.lit(0.0)).alias("pq"),
                 F.coalesce(F.sum("invoice_wt"), F.lit(0.0)).alias("iw")))


_SERIES_KEYS = ["family", "slice", "key1", "key2"]


def rounded_price_step(w: Window) -> Column:
    """round(price - previous price), the previous price starting at 0, ties to even."""
    return C.round_half_even(F.col("ap") - F.coalesce(F.lag("ap", 1).over(w), F.lit(0.0)))


def recursive_price_step(snapshots: DataFrame) -> DataFrame:
    """d1 = round(p1), dt = round(pt - d(t-1)) per series, ties to even, over non-null prices.

    A step is the rounded price less the step before, so steps are running sums with alternating
    signs.  Only a price halfway between two whole numbers needs to know whether the step before was
    odd, and the step it gives is always even.  Sums run within a key's day; what a day starts
    from comes from a table of one row per key and day.  No task holds more than that of a key.
    """
    day, key = [*_SERIES_KEYS, "_day"], _SERIES_KEYS
    in_day = Window.partitionBy(*day).orderBy("date")
    so_far, before = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(Window.unboundedPreceding, -1)
    floor = F.floor("ap")
    tie = F.col("ap") - floor == 0.5
    rows = (snapshots.where(F.col("ap").isNotNull()).withColumn("_day", F.to_date("date"))
            .withColumn("_whole", F.when(tie, 0).otherwise(F.rint("ap")).cast("long"))
            .withColumns({"_sum": F.sum("_whole").over(so_far), "_sign": F.when(F.count("*").over(so_far) % 2 == 0, 1).otherwise(-1)})
            .withColumn("_even_at", F.last(F.when(tie, -F.col("_sum")), ignorenulls=True).over(before)))
    # Both cases: the step before the day is even (0) or odd (1).
    for start in (0, 1):
        odd = F.pmod(F.col("_sum") - F.col("_whole") + F.coalesce("_even_at", F.lit(start)), F.lit(2))
        rounded = F.when(tie, floor + F.pmod(floor + odd, F.lit(2))).otherwise(F.col("_whole"))
        rows = rows.withColumn(f"_total{start}", F.sum(F.col("_sign") * rounded).over(so_far))

    days = rows.groupBy(*day).agg(F.max_by(F.struct("_sign", "_total0", "_total1"), "date").alias("_end")).select(*day, "_end.*")
    in_key = Window.partitionBy(*key).orderBy("_day")
    so_far, before = in_key.rowsBetween(Window.unboundedPreceding, 0), in_key.rowsBetween(Window.unboundedPreceding, -1)
    after_even, after_odd = F.pmod("_total0", F.lit(2)), F.pmod(F.col("_total1") + 1, F.lit(2))
    settled = after_even == after_odd  # the day ends the same whichever way it starts
    days = (days.withColumn("_flip", F.when(settled, 0).otherwise(after_even))
            .withColumn("_flips", F.sum("_flip").over(so_far))
            .withColumn("_settled", F.last(F.when(settled, after_even - F.col("_flips")), ignorenulls=True).over(before))
            .withColumn("_odd", F.pmod(F.col("_flips") - F.col("_flip") + F.coalesce("_settled", F.lit(0)), F.lit(2)))
            .withColumn("_turns", F.coalesce(F.sum(F.when(F.col("_sign") < 0, 1).otherwise(0)).over(before), F.lit(0)))
            .withColumn("_side", F.when(F.col("_turns") % 2 == 0, 1).otherwise(-1))
            .withColumn("_total", F.col("_side") * F.when(F.col("_odd") == 0, F.col("_total0")).otherwise(F.col("_total1")))
            .select(*day, "_odd", (F.col("_side") * F.coalesce(F.sum("_total").over(before), F.lit(0))).alias("_start")))
    step = F.col("_sign") * (F.col("_start") + F.when(F.col("_odd") == 0, F.col("_total0")).otherwise(F.col("_total1")))
    return rows.join(days, day).select(*snapshots.columns, step.cast("double").alias("pd"))


def strict_state(snapshots: DataFrame, features: list[Feature], price_step: str = "rounded",
                 unit: str = series.DEFAULT_BLOCK_UNIT) -> DataFrame:
    """State rows (family, slice, key1, key2, date) with each feature's strict moving mean.

    A feature's column is set on the rows of its own slice only.  AP and PD use
    snapshots with a price; PQ and IW use every snapshot.
    """
    out: DataFrame | None = None
    for rowset, measures in (("priced", {"AP", "PD"}), ("all", {"PQ", "IW"})):
        fs = [f for f in features if f.measure in measures]
        if not fs:
            continue
        snaps = snapshots.where(F.col("ap").isNotNull()) if rowset == "priced" else snapshots
        need_pd = any(f.measure == "PD" for f in fs)
        carry = ["ap", "pq", "iw"]
        stages = []
        if need_pd and price_step == "recursive":
            snaps = recursive_price_step(snaps)
            carry.append("pd")
        elif need_pd:
            stages.append(lambda w: [rounded_price_step(w).alias("pd")])
        n_back = max([f.n - 1 for f in fs] + [max([f.n for f in fs if f.measure == "PD"], default=0)])

        def feature_cols(w: Window, fs=fs) -> list[Column]:
            return [F.when(F.col("slice") == F.lit(f.slice), series.strict_mean(f.measure.lower(), w, f.n))
                    .alias(f.column) for f in fs]

        stages.append(feature_cols)
        state = series.halo_window(snaps, _SERIES_KEYS, "date", carry, n_back, *stages, unit=unit)
        state = state.select(*_SERIES_KEYS, "date", *[f.column for f in fs])
        out = state if out is None else out.unionByName(state, allowMissingColumns=True)
    return out


def _block_sales(master: DataFrame, family: str, unit: str) -> DataFrame:
    """Dated sales of one family with their calendar block, a key's block lying in one partition."""
    k1, k2 = FAMILY_KEYS[family]
    return (with_rating_code(master).where(F.col("date").isNotNull() & F.col(k1).isNotNull() & F.col(k2).isNotNull())
            .select(F.col(k1).alias("key1"), F.col(k2).alias("key2"), "date", "purchase_flag", "channel",
                    "purchased_price_detail", "purchased_quantity_detail", "invoice_wt")
            .withColumn(series.BLOCK, series.block_of("date", unit)).repartition("key1", "key2", series.BLOCK))


def block_snapshots(master: DataFrame, family: str, unit: str, slices=SLICES) -> DataFrame:
    """Snapshots of one family with their calendar block, a key's block lying in one partition.

    Rows are shuffled before they are expanded to slices, so ranking a block's snapshots moves nothing more.
    """
    rows = _block_sales(master, family, unit)
    return _slice_snapshots(rows.withColumn("family", F.lit(family)), "family", "key1", "key2", series.BLOCK, "date",
                            slices=slices)


def _carried_prices(master: DataFrame, family: str, depth: dict[str, int], unit: str,
                    probes: DataFrame | None) -> DataFrame:
    """Per key and block: the last ``depth`` prices of each slice before the block, one row per price."""
    part = ["key1", "key2", series.BLOCK]
    # Slices are averaged side by side: rows are expanded only after that, and a block is found even without any price.
    member = in_slice(F.col("purchase_flag"), F.col("channel"))
    means = [F.when(F.col(f"_{s}").isNotNull(), F.struct(F.lit(s).alias("slice"), F.col(f"_{s}").alias("ap"))) for s in depth]
    snaps = (_block_sales(master, family, unit).groupBy(*part, "date")
             .agg(*[F.avg(F.when(member[s], F.col("purchased_price_detail"))).alias(f"_{s}") for s in depth])
             .select(*part, "date", F.inline_outer(F.array_compact(F.array(*means)))))
    newest = Window.partitionBy(*part, "slice").orderBy(F.col("date").desc())
    tails = (snaps.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= max(depth.values()))
             .groupBy(*part).agg(F.collect_list(F.when(F.col("ap").isNotNull(), F.struct("date", "slice", "ap"))).alias("_tail")))
    if probes is not None:
        k1, k2 = FAMILY_KEYS[family]
        asked = (with_rating_code(probes).withColumn(series.BLOCK, series.block_of("date", unit))
                 .select(F.col(k1).alias("key1"), F.col(k2).alias("key2"), series.BLOCK).dropna().distinct())
        tails = (tails.unionByName(asked, allowMissingColumns=True).groupBy(*part)
                 .agg(F.first("_tail", ignorenulls=True).alias("_tail")))
    earlier = Window.partitionBy("key1", "key2").orderBy(series.BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(*part, F.reverse(F.array_sort(F.flatten(F.collect_list("_tail").over(earlier)))).alias("_before"))

    def last(name: str, n: int) -> Column:
        return F.slice(F.filter("_before", lambda x: x["slice"] == F.lit(name)), 1, n)

    return tails.select(*part, F.inline(F.concat(*[last(s, n) for s, n in depth.items()])))


def price_lookup(master: DataFrame, family: str, features=None, unit: str | None = None,
                 probes: DataFrame | None = None, complete: bool = False, held: Column | None = None) -> series.Lookup:
    """Looks up mean prices and price steps of the family's snapshots strictly before each row's date.

    Arguments are those of ``family_features``, whose rows must have a ``rating_code``.  ``held`` tells which master
    rows are among the rows themselves, each once and with their price, buyer and channel; only others are added.
    """
    fs, unit = [parse_feature(n) for n in (features or FAMILY_FEATURES[family])], unit or LOOKUP_BLOCKS[family]
    k1, k2 = FAMILY_KEYS[family]
    part = [k1, k2, series.BLOCK]
    depth: dict[str, int] = {}
    for f in fs:
        depth[f.slice] = max(depth.get(f.slice, 0), f.n + (f.measure == "PD"))
    keyed = F.col(k1).isNotNull() & F.col(k2).isNotNull()
    if complete or held is not None:
        price, flag, channel = "purchased_price_detail", "purchase_flag", "channel"
    else:
        price, flag, channel = f"_price_{family}", f"_flag_{family}", f"_channel_{family}"
    carried_in = f"_slice_{family}"
    added = [_carried_prices(master, family, depth, unit, probes)
             .withColumnsRenamed({"key1": k1, "key2": k2, "ap": price, "slice": carried_in})]
    if not complete:
        sold = with_rating_code(master).where(F.col("date").isNotNull() & keyed)
        if held is not None:
            sold = sold.where(~held)
        sold = (sold
                .select(k1, k2, "date", F.col("purchased_price_detail").alias(price), F.col("purchase_flag").alias(flag),
                        F.col("channel").alias(channel), series.block_of("date", unit).alias(series.BLOCK)))
        if probes is not None:
            # A block's sales count only up to the last date that is asked for.
            blocks = probes.groupBy(series.block_of("date", unit).alias(series.BLOCK)).agg(F.max("date").alias("_last"))
            sold = sold.join(F.broadcast(blocks), series.BLOCK).where(F.col("date") < F.col("_last")).drop("_last")
        added.append(sold)

    def read(rows: DataFrame) -> DataFrame:
        # One row of each timestamp, put last, holds its snapshot prices, so no row sees prices of its own timestamp.
        known = rows.columns
        same_time = Window.partitionBy(*part, "date")
        member = in_slice(F.col(flag), F.col(channel))
        rows = rows.withColumns({"_holds": F.row_number().over(same_time.orderBy("date")) == 1} | {
            f"_mean_{s}": F.avg(F.when(keyed & F.coalesce(F.col(carried_in) == s, member[s]), F.col(price))).over(same_time)
            for s in depth})
        rows = rows.withColumns({f"_ap_{s}": F.when(F.col("_holds"), F.col(f"_mean_{s}")) for s in depth})
        before = f"OVER (PARTITION BY {', '.join(part)} ORDER BY date, _holds)"
        rows = rows.withColumns({f"_ap_{s}_{i}": F.expr(f"lag(_ap_{s}, {i}) IGNORE NULLS {before}")
                                 for s, n in depth.items() for i in range(1, n + 1)})
        return rows.select(*known, *[_mean_of_last(f, depth[f.slice]).alias(f.column) for f in fs])

    # There are few ratings: component+rating rows are dealt out by component, as the market's are.
    return series.Lookup((k1,) if family == "CR" else (k1, k2), unit, added, read, [f.column for f in fs])


def _mean_of_last(f: Feature, depth: int) -> Column:
    """The feature from its slice's last prices, newest first in ``_ap_<slice>_1`` and on; null until n are known."""
    ap = [F.col(f"_ap_{f.slice}_{i}") for i in range(1, depth + 1)]
    values = ap[:f.n] if f.measure == "AP" else [
        C.round_half_even(ap[i] - F.coalesce(ap[i + 1], F.lit(0.0))) for i in range(f.n)]
    return reduce(lambda a, b: a + b, reversed(values)) / F.lit(float(f.n))


def family_features(master: DataFrame, family: str, features=None, price_step: str = "rounded",
                    unit: str | None = None, rows: DataFrame | None = None,
                    probes: DataFrame | None = None, complete: bool | None = None) -> DataFrame:
    """Every dated row with its family's features as known strictly before its date.

    State is built from ``master``; features are attached to ``rows`` (default:
    the master itself), which must carry the family's key columns and ``date``.
    ``probes`` (default: the master) are the rows whose (key, date) pairs are looked
    up; pass a cheap superset of ``rows`` when only some rows need features.
    ``complete`` says that ``rows`` are the dated master rows, each once, with their price, buyer and
    channel, so these need not be read again.
    ``unit`` is the calendar block series are cut into (default: the family's).
    """
    fs = [parse_feature(n) for n in (features or FAMILY_FEATURES[family])]
    k1, k2 = FAMILY_KEYS[family]
    target = master if rows is None else rows
    m = (target if "rating_code" in target.columns else with_rating_code(target)).where(F.col("date").isNotNull())
    if price_step == "rounded" and all(f.measure in ("AP", "PD") for f in fs):
        whole = rows is None if complete is None else complete
        return series.look_up(m, [price_lookup(master, family, features, unit, probes, whole)])
    unit = unit or FAMILY_BLOCKS[family]
    state = strict_state(entity_snapshots(master, (family,)), fs, price_step, unit)
    # Probes come from the master itself, so attaching to a derived row set does not
    # repeat that row set's plan inside the lookup.
    source = master if probes is None else probes
    probes = (with_rating_code(source).where(F.col("date").isNotNull())
              .select(F.col(k1).alias("key1"), F.col(k2).alias("key2"), "date"))
    found = series.blocked_asof(state, probes, ["key1", "key2"], "date", [f.column for f in fs], unit=unit)
    found = found.withColumnsRenamed({"key1": k1, "key2": k2})
    return m.join(found, [k1, k2, "date"], "left")


def family_keys(master: DataFrame) -> DataFrame:
    """Distinct non-null keys of each feature family and their number."""
    m = with_rating_code(master)
    fam = F.array(*[F.struct(F.lit(f).alias("family"), F.col(a).alias("key1"), F.col(b).alias("key2"))
                    for f, (a, b) in FAMILY_KEYS.items()])
    keys = (m.select(F.inline(fam)).where(F.col("key1").isNotNull() & F.col("key2").isNotNull()).distinct())
    counts = F.broadcast(keys.groupBy("family").agg(F.count(F.lit(1)).alias("n_keys")))
    return keys.join(counts, "family")


def latest_state(state: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, each column's latest non-null value (an aggregate, so hot keys combine map-side)."""
    return state.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in value_cols])


def features_at_cutoff(history: DataFrame, family: str, features=None, price_step: str = "rounded",
                       unit: str | None = None) -> DataFrame:
    """Per family key (key1, key2): each feature as known after all of ``history``.

    ``history`` holds the rows dated before the cutoff.  A strict mean of the last n values needs only
    each series' last n snapshots (n + 1 for price steps).  Those are picked block by block and then
    brought together by key, so what a key gathers is bounded by its number of blocks.
    """
    unit = unit or LOOKUP_BLOCKS[family]
    fs = [parse_feature(n) for n in (features or FAMILY_FEATURES[family])]
    snaps = block_snapshots(history, family, unit, tuple(dict.fromkeys(f.slice for f in fs)))
    if price_step != "rounded":  # each step depends on all before it
        state = strict_state(snaps.drop(series.BLOCK), fs, price_step, unit)
        return latest_state(state, ["key1", "key2"], [f.column for f in fs])

    def depth(measures: tuple[str, ...]) -> Column:
        """How many of its last snapshots each slice needs."""
        most = {s: max((f.n + (f.measure == "PD") for f in fs if f.slice == s and f.measure in measures), default=0)
                for s in dict.fromkeys(f.slice for f in fs)}
        return reduce(lambda c, s: c.when(F.col("slice") == s, most[s]), most, F).otherwise(0)

    # Prices count only where there is one; quantities and weights count in every snapshot.
    tail = {"_prices": (F.col("ap").isNull(), ("AP", "PD"), ["ap"]), "_amounts": (F.lit(False), ("PQ", "IW"), ["pq", "iw"])}
    tail = {name: x for name, x in tail.items() if any(f.measure in x[1] for f in fs)}
    in_block = Window.partitionBy("slice", "key1", "key2", series.BLOCK)
    for name, (missing, measures, cols) in tail.items():
        rank = F.row_number().over(in_block.orderBy(missing, F.col("date").desc()))
        snaps = snaps.withColumn(name, F.when(~missing & (rank <= depth(measures)), F.struct("date", *cols)))
    kept = reduce(lambda a, b: a | b, [F.col(name).isNotNull() for name in tail])
    found = (snaps.where(kept).select("slice", "key1", "key2", *tail).repartition("key1", "key2")
             .groupBy("key1", "key2", "slice").agg(*[F.reverse(F.array_sort(F.collect_list(name))).alias(name) for name in tail]))

    def mean(f: Feature) -> Column:
        """Over the last n values, added up from the oldest on."""
        snapshots = F.col("_prices" if f.measure in ("AP", "PD") else "_amounts")

        def value(x: Column, i: Column) -> Column:
            if f.measure == "PD":
                return C.round_half_even(x["ap"] - F.coalesce(F.get(snapshots, i + 1)["ap"], F.lit(0.0)))
            return x[f.measure.lower()]

        last = F.reverse(F.transform(F.slice(snapshots, 1, f.n), value))
        return F.when((F.col("slice") == f.slice) & (F.size(snapshots) >= f.n),
                      F.aggregate(last, F.lit(0.0), lambda total, x: total + x) / F.lit(float(f.n)))

    return found.groupBy("key1", "key2").agg(*[F.max(mean(f)).alias(f.column) for f in fs])
