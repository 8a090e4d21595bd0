"""Build the purchase history ("master") from catalogue deltas.

The master has one row per sold lot and buyer.  Building it means: drop exact
repeats, reconcile lots our agents bought at auction for us, attach the header and
dimensions, split every lot into own / competitor / split rows, and date the rows.

Everything is a lazy DataFrame plan.  Fact-to-fact joins are keyed on
``catalog_item_id`` (one shuffle of the lots); fixed dimensions are broadcast after
a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators.joins import on_keys, small
from lotlens.workspace import materialize

# Our own buyer ids, as they appear among competitor purchases.
OWN_BUYER_IDS = (70001, 70002, 70003)
# Buying channel of catalogues in which an agent buys at auction on our behalf.
AGENT_CHANNEL = 5


@dataclass
class CatalogueInputs:
    """The raw inputs of one master load."""

    lot_details: DataFrame
    headers: DataFrame
    rival_purchases: DataFrame
    rivals: DataFrame
    components: DataFrame
    grades: DataFrame
    centres: DataFrame
    gardens: DataFrame
    garden_aliases: DataFrame | None = None


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (null equal to null) collapse to one."""
    return df.distinct()


def drop_own_buyer_ids(rival_purchases: DataFrame, own_ids=OWN_BUYER_IDS) -> DataFrame:
    """Distinct competitor purchases without our own buyer ids."""
    return (rival_purchases.select("competitor_id", "catalog_item_id", "purchased_quantity")
            .where(~F.col("competitor_id").isin(list(own_ids)))
            .distinct())


def _lot_headers(lots: DataFrame, headers: DataFrame) -> DataFrame:
    h = small(headers.select("catalog_header_id", "buying_center_id", "buying_type_id", "buying_channel_id"))
    return lots.join(h, "catalog_header_id", "left")


_MATCH_KEY = ["lot_key", "buying_center_id", "iso_week", "iso_year", "garden_id", "final_component_id", "grade_id"]
_NULL_SAFE = ("garden_id", "final_component_id", "grade_id")


def match_agent_lots(lots: DataFrame, headers: DataFrame) -> DataFrame:
    """Link each agent lot to the single auction lot it was bought at.

    The agent side keys on its lot number and offer date, the auction side on its
    e-auction lot number and sale date; both on centre, ISO week and year, and
    (null-safe) garden, component and grade.  A key held by two or more auction
    lots or two or more agent lots links nothing; rows equal in every column are one lot.
    """
    lh = _lot_headers(lots.withColumn("_lot", C.row_hash(*lots.columns)), headers)
    agents = (lh.where(F.col("buying_channel_id") == AGENT_CHANNEL)
              .select(F.col("lot_number").alias("lot_key"), "buying_center_id",
                      C.iso_week("offer_date").alias("iso_week"), C.iso_year("offer_date").alias("iso_year"),
                      "garden_id", "final_component_id", "grade_id",
                      "_lot", F.col("catalog_item_id").alias("agent_item_id"),
                      F.col("purchased_quantity").alias("agent_quantity"))
              .where(F.col("lot_key").isNotNull()))
    auctions = (lh.where((F.col("buying_type_id") == 1) & (F.col("purchased_price") > 0))
                .select(F.col("e_auction_lot_num").alias("lot_key"), "buying_center_id",
                        C.iso_week("sale_date").alias("iso_week"), C.iso_year("sale_date").alias("iso_year"),
                        "garden_id", "final_component_id", "grade_id",
                        "_lot", F.col("catalog_item_id").alias("auction_item_id"),
                        F.col("purchased_quantity").alias("auction_purchased_quantity"),
                        F.col("purchased_price").alias("auction_purchased_price"),
                        F.col("sale_date").alias("auction_sale_date"))
                .where(F.col("lot_key").isNotNull()))

    def unique_per_key(df: DataFrame, payload: list[str]) -> DataFrame:
        # A key with one lot keeps it; the aggregate is partial, so a hot key costs little.
        agg = df.groupBy(*_MATCH_KEY).agg(F.min("_lot").alias("_first"), F.max("_lot").alias("_last"),
                                          *[F.max(c).alias(c) for c in payload])
        return agg.where(F.col("_first") == F.col("_last")).select(*_MATCH_KEY, *payload)

    a = unique_per_key(agents, ["agent_item_id", "agent_quantity"]).alias("a")
    u = unique_per_key(auctions, ["auction_item_id", "auction_purchased_quantity",
                                  "auction_purchased_price", "auction_sale_date"]).alias("u")
    return (a.join(u, on_keys(a, u, _MATCH_KEY, _NULL_SAFE), "inner")
            .select("agent_item_id", "auction_item_id", "agent_quantity", "auction_purchased_quantity",
                    "auction_purchased_price", "auction_sale_date"))


def drop_agent_purchases(competitor_rows: DataFrame, rivals: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove agent rows that only record our own purchase of a matched auction lot.

    For an (agent, lot) pair on a matched auction lot, every row of the pair goes
    when one of them carries the agent lot's quantity.  Non-agent competitors get
    their name; agents and unknown ids get a null name.
    """
    names = small(rivals.select("competitor_id", "competitor_name", "is_privateagent"))
    m = matches.select(F.col("auction_item_id").alias("catalog_item_id"), "agent_quantity")
    rows = competitor_rows.join(names, "competitor_id", "left").join(m, "catalog_item_id", "left")
    is_agent = F.coalesce(F.col("is_privateagent") == 1, F.lit(False))
    hit = is_agent & F.coalesce(F.col("purchased_quantity") == F.col("agent_quantity"), F.lit(False))
    pair = Window.partitionBy("catalog_item_id", "competitor_id")
    return (rows.withColumn("_drop", F.max(hit).over(pair))
            .where(~F.col("_drop"))
            .select("competitor_id", "catalog_item_id", "purchased_quantity",
                    F.when(is_agent, F.lit(None).cast("string"))
                    .otherwise(F.col("competitor_name")).alias("competitor_name")))


def backfill_agent_quantity(lots: DataFrame, matches: DataFrame) -> DataFrame:
    """Own quantity per lot, taking the agent's quantity when ours is missing."""
    m = matches.select(F.col("auction_item_id").alias("catalog_item_id"), "agent_quantity")
    agent = F.when(F.col("agent_quantity") > 0, F.col("agent_quantity"))
    return (lots.select("catalog_item_id", "purchased_quantity")
            .join(m, "catalog_item_id", "left")
            .select("catalog_item_id",
                    F.coalesce(F.col("purchased_quantity"), agent).alias("own_quantity"),
                    (F.col("purchased_quantity").isNull() & agent.isNotNull()).alias("backfilled")))


def standard_garden_names(garden_aliases: DataFrame) -> DataFrame:
    """Per garden id: its standard name when its alias rows agree, and whether they conflict."""
    a = garden_aliases.where(F.col("garden_id").isNotNull()).select("garden_id", "standardized_garden").distinct()
    return (a.groupBy("garden_id")
            .agg(F.count("standardized_garden").alias("_n"), F.min("standardized_garden").alias("_name"))
            .select("garden_id",
                    F.when(F.col("_n") == 1, F.col("_name")).alias("standard_name"),
                    (F.col("_n") > 1).alias("conflict")))


def garden_names(gardens: DataFrame, garden_aliases: DataFrame | None) -> DataFrame:
    """garden_id -> name used in features: the standard name, else the raw name."""
    g = gardens.select("garden_id", F.col("garden_name").alias("raw_garden_name"))
    if garden_aliases is None:
        return g.select("garden_id", F.col("raw_garden_name").alias("garden_name"),
                        F.lit(False).alias("conflict"), "raw_garden_name")
    std = standard_garden_names(garden_aliases)
    return (g.join(std, "garden_id", "full")
            .select("garden_id", F.coalesce("standard_name", "raw_garden_name").alias("garden_name"),
                    F.coalesce("conflict", F.lit(False)).alias("conflict"), "raw_garden_name"))


def standardize_names(lots: DataFrame, gardens: DataFrame, garden_aliases: DataFrame | None) -> DataFrame:
    """One row per lot with its garden's standard (or raw) name."""
    names = small(garden_names(gardens, garden_aliases))
    return (lots.select("catalog_item_id", "garden_id").join(names, "garden_id", "left")
            .select("catalog_item_id", "garden_id", "garden_name",
                    F.coalesce("conflict", F.lit(False)).alias("conflict")))


def lot_attributes(src: CatalogueInputs, lots: DataFrame, matches: DataFrame,
                   standardize: bool = True) -> DataFrame:
    """One row per distinct lot with header, dimension codes, own quantity, price and date."""
    comp = small(src.components.select(F.col("full_component_id").alias("final_component_id"),
                                       "full_component_code"))
    grade = small(src.grades.select("grade_id", "grade_code"))
    centre = small(src.centres.select("buying_center_id", "buying_center_code"))
    names = small(garden_names(src.gardens, src.garden_aliases if standardize else None))
    m = matches.select(F.col("auction_item_id").alias("catalog_item_id"), "agent_quantity")
    agent = F.when(F.col("agent_quantity") > 0, F.col("agent_quantity"))
    lh = _lot_headers(lots, src.headers)
    return (lh.join(m, "catalog_item_id", "left")
            .join(comp, "final_component_id", "left")
            .join(grade, "grade_id", "left")
            .join(centre, "buying_center_id", "left")
            .join(names, "garden_id", "left")
            .withColumn("channel", C.channel_of("buying_type_id"))
            .select("catalog_item_id", "catalog_header_id", "buying_type_id", "buying_channel_id",
                    "buying_center_code", "garden_name", "raw_garden_name", "full_component_code",
                    "grade_code", "quality_variance", "channel", "invoice_wt", "offer_price",
                    F.coalesce(F.col("purchased_quantity"), agent).alias("own_quantity"),
                    C.price_with_fallback().alias("price"),
                    C.effective_date("channel").alias("date")))


def enrich_lots(attrs: DataFrame, competitors: DataFrame) -> DataFrame:
    """Lots left-joined to their competitor purchases: one row per purchase, or one null row."""
    comp = competitors.select("catalog_item_id", "competitor_id",
                              F.col("purchased_quantity").alias("competitor_quantity"))
    return attrs.join(comp, "catalog_item_id", "left")


def segment_purchases(enriched: DataFrame) -> DataFrame:
    """Split each (lot, competitor purchase) row into buyer rows.

    (own>0, comp null) -> own 'T'; (own null, comp>0) -> competitor 'C';
    (own>0, comp>0) -> a 'T' and a 'C' row flagged split, the lot's split 'T'
    rows merged into one; (null, null) -> 'Not Sold'; any non-positive quantity -> no row.
    """
    own, comp = F.col("own_quantity"), F.col("competitor_quantity")
    null_id = F.lit(None).cast("bigint")
    null_q = F.lit(None).cast("double")

    def row(flag: str, split: str, cid, qty):
        return F.struct(F.lit(flag).alias("purchase_flag"), F.lit(split).alias("split_flag"),
                        cid.alias("competitor_id"), qty.alias("quantity"))

    # Each of a lot's split rows would repeat the same own row, so only one of them brings it.  The lots come from the
    # competitor join in order of their id, so this window neither shuffles nor sorts them.
    enriched_columns = enriched.columns
    enriched = enriched.withColumn("_split", F.when((own > 0) & (comp > 0), F.monotonically_increasing_id()))
    enriched = enriched.withColumn("_first_split", F.min("_split").over(Window.partitionBy("catalog_item_id")))
    rows = (F.when((own > 0) & comp.isNull(), F.array(row("T", "N", null_id, own)))
            .when(own.isNull() & (comp > 0), F.array(row("C", "N", F.col("competitor_id"), comp)))
            .when(F.col("_split") == F.col("_first_split"), F.array(row("T", "Y", null_id, own),
                                                                    row("C", "Y", F.col("competitor_id"), comp)))
            .when((own > 0) & (comp > 0), F.array(row("C", "Y", F.col("competitor_id"), comp)))
            .when(own.isNull() & comp.isNull(), F.array(row("Not Sold", "N", null_id, null_q)))
            .otherwise(F.array().cast("array<struct<purchase_flag:string,split_flag:string,"
                                      "competitor_id:bigint,quantity:double>>")))
    keep = [c for c in enriched_columns if c not in ("competitor_id", "competitor_quantity")]
    return enriched.select(*keep, F.inline(rows))


def filter_master_rows(rows: DataFrame) -> DataFrame:
    """Drop agent-channel catalogues (null channel stays), unsold lots and rows without a component."""
    return rows.where(~F.col("buying_channel_id").eqNullSafe(AGENT_CHANNEL)
                      & (F.col("purchase_flag") != "Not Sold")
                      & F.col("full_component_code").isNotNull())


def to_master_columns(rows: DataFrame) -> DataFrame:
    """Final master projection with value, ISO week and calendar year."""
    return rows.select(
        "catalog_item_id", "catalog_header_id", "buying_type_id", "buying_center_code", "garden_name",
        "full_component_code", "grade_code", "quality_variance", "channel", "purchase_flag", "split_flag",
        "competitor_id", "invoice_wt", "offer_price",
        F.col("quantity").alias("purchased_quantity_detail"),
        F.col("price").alias("purchased_price_detail"),
        (F.col("quantity") * F.col("price")).alias("purchases_value"),
        "date", C.iso_week("date").alias("week_num"), C.calendar_year("date").alias("year"))


@dataclass
class MasterParts:
    """Intermediate frames of one master build, for audits and partial queries."""

    lots: DataFrame
    matches: DataFrame
    competitors: DataFrame
    attrs: DataFrame
    enriched: DataFrame
    segmented: DataFrame
    master: DataFrame


def build_master_parts(src: CatalogueInputs, own_ids=OWN_BUYER_IDS) -> MasterParts:
    """All stages of one master build.

    The catalogue is the widest table and audits read it many times, so it is de-duplicated
    (one shuffle) and stored once, and each branch reads only its columns.
    """
    lots = materialize(dedupe_rows(src.lot_details), "lots")
    matches = match_agent_lots(lots, src.headers)
    competitors = drop_agent_purchases(drop_own_buyer_ids(src.rival_purchases, own_ids), src.rivals, matches)
    attrs = lot_attributes(src, lots, matches)
    enriched = enrich_lots(attrs, competitors)
    segmented = segment_purchases(enriched)
    master = to_master_columns(filter_master_rows(segmented))
    return MasterParts(lots, matches, competitors, attrs, enriched, segmented, master)


# The catalogue columns that master rows are made of.
_LOT_COLUMNS = ("catalog_item_id", "catalog_header_id", "garden_id", "grade_id", "final_component_id", "quality_variance",
                "invoice_wt", "offer_price", "purchased_quantity", "purchased_price", "sold_price", "confirmedbiddate",
                "sale_date", "offer_date")


def build_master(src: CatalogueInputs, own_ids=OWN_BUYER_IDS) -> DataFrame:
    """Catalogue deltas + dimensions -> purchase history rows (not yet written).

    The lots are shuffled once, by id: there they are de-duplicated and meet their competitor
    purchases and agent matches.  A hash of all columns tells lots apart, also those that differ only in
    columns the master does not need.
    """
    lots = src.lot_details
    matches = match_agent_lots(lots, src.headers)
    # Equal lots follow one another once sorted, and the joins below need that order too.
    same_lot = Window.partitionBy("catalog_item_id", "_lot").orderBy("_lot")
    lots = (lots.select(*_LOT_COLUMNS, C.row_hash(*lots.columns).alias("_lot")).repartition("catalog_item_id")
            .withColumn("_rn", F.row_number().over(same_lot)).where(F.col("_rn") == 1).drop("_lot", "_rn"))
    rivals = drop_own_buyer_ids(src.rival_purchases.repartition("catalog_item_id"), own_ids)
    competitors = drop_agent_purchases(rivals, src.rivals, matches)
    enriched = enrich_lots(lot_attributes(src, lots, matches), competitors)
    return to_master_columns(filter_master_rows(segment_purchases(enriched)))


def load_audit(src: CatalogueInputs, parts: MasterParts) -> DataFrame:
    """One row of data-quality counts for a master load."""
    m = parts.master.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                         F.count_if(F.col("purchase_flag") == "T").alias("own_rows"),
                         F.count_if(F.col("date").isNull()).alias("undated_rows"))
    repeated = (src.lot_details.groupBy("catalog_item_id").count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_lots")))
    std = standard_garden_names(src.garden_aliases)
    unmapped = (parts.lots.select("garden_id").distinct()
                .join(std.where(F.col("standard_name").isNotNull()), "garden_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("unmapped_gardens")))
    unsold = parts.lots.agg(F.count_if(F.coalesce(F.col("sold_indicator") != "Y", F.lit(True))
                                       & F.col("sold_price").isNotNull()).alias("priced_unsold"))
    dropped = (parts.attrs.select("catalog_item_id")
               .join(parts.segmented.select("catalog_item_id").distinct(), "catalog_item_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("dropped_quantity_rows")))
    conflicts = std.agg(F.count_if(F.col("conflict")).alias("conflicting_aliases"))
    # Each part is a one-row aggregate; they are put side by side on a constant key.
    parts_ = [p.withColumn("_one", F.lit(1)) for p in (m, repeated, unmapped, unsold, dropped, conflicts)]
    out = parts_[0]
    for p in parts_[1:]:
        out = out.join(p, "_one")
    return (out
            .select("min_date", "max_date", "own_rows", "repeated_lots", "unmapped_gardens", "undated_rows",
                    "priced_unsold", "dropped_quantity_rows", "conflicting_aliases"))


def append_history(history: DataFrame, batch: DataFrame, replace: bool = True) -> DataFrame:
    """Append a batch to history by column name; optionally drop re-delivered lots first."""
    if replace:
        history = history.join(batch.select("catalog_item_id").distinct(), "catalog_item_id", "left_anti")
    return history.unionByName(batch, allowMissingColumns=True)


def with_match_keys(lots: DataFrame, headers: DataFrame) -> DataFrame:
    """Lots with ``match_keys``, the texts by which an agent's lot and an auction lot find each other.

    Agent lots have one by lot number and offer date, priced auction lots by e-auction number and sale
    date; a lot may hold both.  Lots that ``match_agent_lots`` compares with one another share a key.
    """
    def key(number: str, date: str) -> Column:
        safe = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in _NULL_SAFE]
        parts = [C.iso_year(date).cast("string"), C.iso_week(date).cast("string"), F.col("buying_center_id").cast("string"), *safe, F.col(number)]
        return F.concat(*[x for part in parts for x in (part, F.lit("|"))])  # null if a part is that never matches

    keys = F.array(F.when(F.col("buying_channel_id") == AGENT_CHANNEL, key("lot_number", "offer_date")),
                   F.when((F.col("buying_type_id") == 1) & (F.col("purchased_price") > 0), key("e_auction_lot_num", "sale_date")))
    return _lot_headers(lots, headers).select(*lots.columns, F.array_compact(keys).alias("match_keys"))
