"""Jobs of the master stage; each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the delivered tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens import schemas
from lotlens.functions import columns as C
from lotlens.operators import master as M
from lotlens.operators import slices
from lotlens.plans.inputs import catalogue_inputs, master_frame, table
from lotlens.sources import store
from lotlens.sources.tables import read_table, select_required, table_path, check_required
from lotlens.streaming.late_rows import LateRowMonitor
from lotlens.workspace import work_dir

# The run date used when a job needs one and the caller gives none.
DEFAULT_SPLIT_DATE = "2024-01-01"


def _lots(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dedupe_rows(read_table(spark, base_dir, "lot_details"))


def _lot_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    h = table(spark, base_dir, "catalogue_headers").select("catalog_header_id", "buying_type_id")
    return (_lots(spark, base_dir).join(h, "catalog_header_id", "left")
            .withColumn("channel", C.channel_of("buying_type_id")))


def build_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the purchase history, store it partitioned by month, and read it back."""
    path = os.path.join(work_dir(spark, "master"), "master")
    store.upsert_by_key(spark, master_frame(spark, base_dir), path)
    return store.read_months(spark, path).select(*schemas.MASTER_COLUMNS)


def match_agent_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.match_agent_lots(_lots(spark, base_dir), table(spark, base_dir, "catalogue_headers"))


def _matches_and_competitors(spark: SparkSession, base_dir: str):
    src = catalogue_inputs(spark, base_dir)
    lots = M.dedupe_rows(src.lot_details)
    matches = M.match_agent_lots(lots, src.headers)
    comps = M.drop_agent_purchases(M.drop_own_buyer_ids(src.rival_purchases), src.rivals, matches)
    return src, lots, matches, comps


def drop_agent_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches_and_competitors(spark, base_dir)[3]


def backfill_agent_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    _, lots, matches, _ = _matches_and_competitors(spark, base_dir)
    return M.backfill_agent_quantity(lots, matches)


def enrich_star(spark: SparkSession, base_dir: str) -> DataFrame:
    src, lots, matches, comps = _matches_and_competitors(spark, base_dir)
    e = M.enrich_lots(M.lot_attributes(src, lots, matches), comps)
    return e.select("catalog_item_id", "competitor_id", "competitor_quantity", "buying_type_id",
                    "buying_channel_id", "buying_center_code", "full_component_code", "grade_code",
                    F.col("raw_garden_name").alias("garden_name"))


def segment_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = M.build_master_parts(catalogue_inputs(spark, base_dir))
    return parts.segmented.select("catalog_item_id", "purchase_flag", "split_flag", "competitor_id",
                                  "quantity", "price", "invoice_wt")


def filter_master_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = M.build_master_parts(catalogue_inputs(spark, base_dir))
    return M.filter_master_rows(parts.segmented).select(
        "catalog_item_id", "purchase_flag", "competitor_id", "buying_channel_id", "full_component_code")


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    src = catalogue_inputs(spark, base_dir)
    return M.load_audit(src, M.build_master_parts(src))


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows without exact repeats, all columns."""
    return _lots(spark, base_dir)


def price_and_value(spark: SparkSession, base_dir: str) -> DataFrame:
    price = C.price_with_fallback()
    return _lots(spark, base_dir).select("catalog_item_id", price.alias("price"),
                                         (F.col("purchased_quantity") * price).alias("value"))


def effective_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lot_channel(spark, base_dir).select("catalog_item_id", "channel",
                                                C.effective_date("channel").alias("date"))


def week_and_year(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _lot_channel(spark, base_dir).select("catalog_item_id", C.effective_date("channel").alias("date"))
    return d.select("catalog_item_id", "date", C.iso_week("date").alias("week_num"),
                    C.iso_year("date").alias("iso_year"), C.calendar_year("date").alias("year"))


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lot_channel(spark, base_dir).select(
        "catalog_item_id", C.rating_code("quality_variance").alias("rating_code"), "channel",
        C.channel_code("channel").alias("channel_code"))


def drop_own_buyer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.drop_own_buyer_ids(table(spark, base_dir, "rival_purchases"))


def standardize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.standardize_names(_lots(spark, base_dir), table(spark, base_dir, "gardens"),
                               table(spark, base_dir, "garden_aliases"))


def scan_alias_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "garden_aliases").select("garden_id", "garden_code", "standardized_garden").distinct()


def drop_ambiguous_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    from lotlens.operators.offers import unambiguous_aliases
    return unambiguous_aliases(table(spark, base_dir, "garden_aliases"))


def scan_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue detail with exactly its 22 required columns; fails before reading rows if one is absent."""
    path = table_path(base_dir, "lot_details")
    found = spark.read.parquet(path).schema
    check_required(found, schemas.LOT_DETAILS_REQUIRED, f"lot_details at {path}")
    return select_required(spark.read.parquet(path), schemas.LOT_DETAILS_REQUIRED)


def composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    m = master_frame(spark, base_dir)
    return m.select("catalog_item_id", "purchase_flag", "competitor_id",
                    C.joined_key("garden_name", "full_component_code").alias("gc"),
                    C.joined_key("garden_name", "grade_code").alias("ge"),
                    C.joined_key("full_component_code", C.rating_code()).alias("cr"),
                    C.joined_key("buying_center_code", "full_component_code").alias("bc"))


def filter_trailing_period(spark: SparkSession, base_dir: str, days: int = 365, anchor: str | None = None,
                           inclusive: bool = True) -> DataFrame:
    m = master_frame(spark, base_dir)
    return slices.trailing_period(m, days=days, anchor=anchor, inclusive=inclusive).select(
        "catalog_item_id", "purchase_flag", "competitor_id", "date")


def filter_after_high_water(spark: SparkSession, base_dir: str, split_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    m = master_frame(spark, base_dir)
    target = m.where(F.col("date") < F.lit(split_date).cast("timestamp_ntz"))
    out = slices.after_high_water(m, target)
    return out.select("catalog_item_id", "purchase_flag", "competitor_id", "date")


def filter_market_slice(spark: SparkSession, base_dir: str, buyer: str = "T", channel: str = "U",
                        centre: str = "A", component: str = "A") -> DataFrame:
    m = master_frame(spark, base_dir)
    return slices.market_slice(m, buyer, channel, centre, component).select(
        "catalog_item_id", "purchase_flag", "competitor_id", "channel")


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    from lotlens.operators.entity import family_keys
    return family_keys(master_frame(spark, base_dir))


def scan_history_before(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    """Store the master by month, then read back only rows before ``run_date`` (pruning months)."""
    path = os.path.join(work_dir(spark, "history"), "master")
    store.write_months(master_frame(spark, base_dir), path)
    from lotlens.sources.history import scan_history_before as scan
    return scan(spark, path, run_date).select("catalog_item_id", "purchase_flag", "competitor_id", "date",
                                              "purchased_price_detail")


def append_history(spark: SparkSession, base_dir: str, split_date: str = DEFAULT_SPLIT_DATE,
                   replace: bool = True) -> DataFrame:
    """Master rows before the split date (without value and year) with the later batch appended by name."""
    m = master_frame(spark, base_dir)
    split = F.lit(split_date).cast("timestamp_ntz")
    hist = m.where(F.col("date") < split).drop("purchases_value", "year")
    batch = m.where((F.col("date") >= split) | F.col("date").isNull())
    batch = batch.select(*reversed(batch.columns))
    out = M.append_history(hist, batch, replace=replace)
    return out.select("catalog_item_id", "purchase_flag", "competitor_id", "date", "purchases_value", "year")


def stream_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows taken in arrival order (calendar day of the lot's updated_at) that
    arrive at or before the high-water mark of earlier days, or without a date."""
    lots = _lots(spark, base_dir).select("catalog_item_id", F.to_date("updated_at").alias("arrival_day")).distinct()
    run = work_dir(spark, "late_rows")
    arrived, checkpoint = os.path.join(run, "arrived"), os.path.join(run, "checkpoint")
    rows = master_frame(spark, base_dir).join(lots, "catalog_item_id", "left")
    rows.write.parquet(arrived)
    monitor = LateRowMonitor(spark, run)
    # All files make one batch, in which the rows' arrival days keep them in order.
    monitor.watch(arrived, rows.schema, "arrival_day", ["catalog_item_id", "purchase_flag", "competitor_id", "date"], checkpoint,
                  max_files_per_batch=100_000).awaitTermination()
    return monitor.side_table()
