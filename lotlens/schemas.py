"""Declared schemas of the raw inputs and of the tables the jobs write.

Every reader passes one of these to ``spark.read.schema(...)`` so no job infers
types from files, and a delivered file with a missing column fails loudly
instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, TS, I = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Catalogue detail: one row per offered lot (the largest, growing table).
LOT_DETAILS = _struct(
    ("catalog_item_id", L), ("catalog_header_id", L), ("garden_id", L), ("grade_id", L),
    ("final_component_id", L), ("blocked", S), ("sold_indicator", S), ("withdrawn_indicator", S),
    ("lot_number", S), ("e_auction_lot_num", S), ("invoice_date", TS), ("offer_date", TS),
    ("sale_date", TS), ("confirmedbiddate", TS), ("invoice_wt", D), ("offer_price", D),
    ("purchased_quantity", D), ("purchased_price", D), ("tea_sub_type", S), ("quality_variance", S),
    ("num_of_purchased_bags", L), ("sold_price", D), ("updated_at", TS),
)

# The 22 catalogue-detail columns every delivery must carry (updated_at is optional).
LOT_DETAILS_REQUIRED = [f.name for f in LOT_DETAILS.fields if f.name != "updated_at"]

CATALOGUE_HEADERS = _struct(
    ("catalog_header_id", L), ("buying_center_id", L), ("buying_type_id", L),
    ("buying_channel_id", L), ("financial_year", S), ("sale_date", TS),
)

RIVAL_PURCHASES = _struct(("competitor_id", L), ("catalog_item_id", L), ("purchased_quantity", D))

OFFERS = _struct(
    ("catalog_item_id", L), ("catalog_header_id", L), ("buying_type_id", L), ("buying_center", S),
    ("material_code", S), ("garden_code", S), ("quality_variance", S), ("grade_code", S),
    ("lot_number", S), ("invoice_number", S), ("invoice_wt", D), ("offer_quantity", D),
    ("sale_date", TS), ("offer_date", TS),
)

# What offered lots fetched, reported after their sale.
OFFER_RESULTS = _struct(("catalog_item_id", L), ("sold_indicator", S), ("sold_price", D), ("reported_at", TS))

CENTRES = _struct(("buying_center_id", L), ("buying_center_code", S), ("buying_center_name", S))
COMPONENTS = _struct(("full_component_id", L), ("full_component_code", S))
GRADES = _struct(("grade_id", L), ("grade_code", S), ("leaf_type", S))
GARDENS = _struct(("garden_id", L), ("garden_name", S), ("garden_blocked", S))
GARDEN_ALIASES = _struct(("garden_id", L), ("garden_code", S), ("standardized_garden", S))
RIVALS = _struct(("competitor_id", L), ("competitor_name", S), ("is_privateagent", I))
COMPONENT_CLUSTERS = _struct(("full_component_code", S), ("cluster", S))
GRADE_CODES = _struct(("key", S), ("code", D))

TABLES: dict[str, T.StructType] = {
    "lot_details": LOT_DETAILS,
    "catalogue_headers": CATALOGUE_HEADERS,
    "rival_purchases": RIVAL_PURCHASES,
    "offers": OFFERS,
    "offer_results": OFFER_RESULTS,
    "centres": CENTRES,
    "components": COMPONENTS,
    "grades": GRADES,
    "gardens": GARDENS,
    "garden_aliases": GARDEN_ALIASES,
    "rivals": RIVALS,
    "component_clusters": COMPONENT_CLUSTERS,
    "grade_codes": GRADE_CODES,
}

# The purchase history: one row per sold lot and buyer.
MASTER = _struct(
    ("catalog_item_id", L), ("catalog_header_id", L), ("buying_type_id", L),
    ("buying_center_code", S), ("garden_name", S), ("full_component_code", S), ("grade_code", S),
    ("quality_variance", S), ("channel", S), ("purchase_flag", S), ("split_flag", S),
    ("competitor_id", L), ("invoice_wt", D), ("offer_price", D),
    ("purchased_quantity_detail", D), ("purchased_price_detail", D), ("purchases_value", D),
    ("date", TS), ("week_num", I), ("year", I),
)
MASTER_COLUMNS = [f.name for f in MASTER.fields]
