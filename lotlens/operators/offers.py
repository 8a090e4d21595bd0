"""Offered lots: validation, column contract, model routing and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators.joins import small

# Demand quadrants and the model segments inside them.
SEGMENTS = ("Smooth", "Intermittent", "Lumpy_1", "Lumpy_2", "Lumpy_3", "Lumpy_4", "Lumpy_5")
FALLBACK_SEGMENT = "Intermittent"
MODEL_VERSION_SUFFIX = "_V-1-2"

# Default segment list sizes, taken in component-id order: Smooth, Intermittent, then Lumpy bins 1-5.
DEFAULT_SEGMENT_SIZES = (("Smooth", 26), ("Intermittent", 50), ("Lumpy_1", 9), ("Lumpy_2", 13),
                         ("Lumpy_3", 15), ("Lumpy_4", 12), ("Lumpy_5", 23))


def model_version(segment) -> F.Column:
    return F.concat(segment if isinstance(segment, F.Column) else F.col(segment), F.lit(MODEL_VERSION_SUFFIX))


def conform_offer_columns(offers: DataFrame) -> DataFrame:
    """Offer columns renamed and ordered to the model-input contract."""
    return offers.select(
        "catalog_item_id", "catalog_header_id", F.col("buying_center").alias("buying_center_code"),
        "buying_type_id", "lot_number", "invoice_number", "garden_code", "grade_code",
        F.col("material_code").alias("full_component_code"), "quality_variance", "invoice_wt",
        F.when(F.col("buying_type_id") == 1, F.col("sale_date")).otherwise(F.col("offer_date")).alias("date"))


def alias_names_by_code(garden_aliases: DataFrame) -> DataFrame:
    """garden_code -> standard name when the code's alias rows agree on one name."""
    return (garden_aliases.select("garden_code", "standardized_garden").distinct()
            .groupBy("garden_code")
            .agg(F.count("standardized_garden").alias("_n"), F.min("standardized_garden").alias("_name"))
            .select("garden_code", F.when(F.col("_n") == 1, F.col("_name")).alias("alias_name")))


def unambiguous_aliases(garden_aliases: DataFrame) -> DataFrame:
    """Alias rows whose code occurs in exactly one distinct row."""
    d = garden_aliases.select("garden_code", "garden_id", "standardized_garden").distinct()
    once = d.groupBy("garden_code").count().where(F.col("count") == 1).select("garden_code")
    return d.join(once, "garden_code", "left_semi")


def quarantine_invalid(offers: DataFrame, garden_aliases: DataFrame) -> DataFrame:
    """Every offer with a rejection reason (null when valid) and its garden name.

    'no_component' (null or blank material code) wins over 'no_garden' (null code
    or a code absent from the alias table, matched exactly).
    """
    names = small(alias_names_by_code(garden_aliases).withColumn("_known", F.lit(True)))
    o = offers.join(names, "garden_code", "left")
    mat = F.col("material_code")
    reason = (F.when(mat.isNull() | (F.trim(mat) == ""), F.lit("no_component"))
              .when(F.col("garden_code").isNull() | F.col("_known").isNull(), F.lit("no_garden")))
    return (o.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("garden_name", F.coalesce("alias_name", "garden_code"))
            .drop("alias_name", "_known"))


def default_segments(components: DataFrame, sizes=DEFAULT_SEGMENT_SIZES) -> DataFrame:
    """Default segment lists: consecutive runs of components in id order (a fixed, small table)."""
    bounds, start = [], 0
    for seg, n in sizes:
        bounds.append((seg, start, start + n))
        start += n
    pos = F.row_number().over(Window.orderBy("full_component_id")) - 1
    seg = F.lit(None).cast("string")
    for name, lo, hi in reversed(bounds):
        seg = F.when((F.col("_pos") >= lo) & (F.col("_pos") < hi), F.lit(name)).otherwise(seg)
    return (small(components).select("full_component_code", pos.alias("_pos"))
            .select("full_component_code", seg.alias("segment")).where(F.col("segment").isNotNull()))


def quadrant_of(segment: F.Column) -> F.Column:
    return (F.when(segment == "Smooth", F.lit("Smooth"))
            .when(segment == "Intermittent", F.lit("Intermittent"))
            .otherwise(F.lit("Lumpy")))


def assign_segment(codes: DataFrame, segments: DataFrame, code_col: str = "full_component_code") -> DataFrame:
    """Add quadrant (Lumpy when unlisted) and segment (null when unlisted) by exact code."""
    seg = small(segments.select(F.col("full_component_code").alias(code_col), "segment"))
    return codes.join(seg, code_col, "left").withColumn("quadrant", quadrant_of(F.col("segment")))


def route_fallback(valid_offers: DataFrame, segments: DataFrame, with_model=SEGMENTS) -> DataFrame:
    """Model segment per offer: its listed segment when that has a model, else the fallback."""
    if FALLBACK_SEGMENT not in with_model:
        raise ValueError(f"the fallback segment {FALLBACK_SEGMENT} has no model")
    o = assign_segment(valid_offers, segments, "material_code").withColumnRenamed("segment", "listed_segment")
    used = F.when(F.col("listed_segment").isin(list(with_model)), F.col("listed_segment")) \
        .otherwise(F.lit(FALLBACK_SEGMENT))
    return o.withColumn("used_segment", used).withColumn("model_version", model_version("used_segment"))


def unscored_components(routed: DataFrame, with_model=SEGMENTS) -> DataFrame:
    """Offered components with no listed segment model, and how many offers each has."""
    unlisted = F.col("listed_segment").isNull() | ~F.col("listed_segment").isin(list(with_model))
    return routed.where(unlisted).groupBy("material_code").agg(F.count(F.lit(1)).alias("offers"))


def dense_rank_within(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of ``value_col`` ascending within groups, computed over distinct values.

    Ranking the distinct (group, value) pairs and joining back keeps a hot group's
    window as small as its number of distinct values.
    """
    distinct_vals = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = distinct_vals.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(value_col)).cast("int"))
    return df.join(ranked, [*group_cols, value_col], "inner") if group_cols else df.join(ranked, value_col)


def rank_offers(df: DataFrame, price_col: str, component_col: str = "material_code",
                rating_col: str = "quality_variance", rank_col: str = "rank") -> DataFrame:
    """Round the prediction half-even to 2 decimals and dense-rank it, cheapest first,
    within component and rating code.  Rows with a null component or prediction get no rank."""
    p = df.withColumn("_p", C.round_half_even(price_col, 2)).withColumn("_rc", C.rating_code(rating_col)) \
        .where(F.col(component_col).isNotNull())
    out = dense_rank_within(p.withColumnRenamed(component_col, "_comp"), ["_comp", "_rc"], "_p", rank_col)
    return out.withColumnRenamed("_comp", component_col).drop("_rc")


FEED_COLUMNS = ("catalog_item_id", "catalog_header_id", "buying_type_id", "model_prediction", "model_rank_cr",
                "model_version", "prediction_date", "model_run_id")


def feed_columns(ranked: DataFrame, stamp: str) -> DataFrame:
    """The prediction feed: six result columns, the run stamp and the run id ``<stamp>_1``."""
    ts = F.date_format(F.lit(stamp).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    return (ranked.withColumn("prediction_date", ts)
            .withColumn("model_run_id", F.concat(ts, F.lit("_1")))
            .withColumn("model_rank_cr", F.col("model_rank_cr").cast("int"))
            .select(*FEED_COLUMNS))


def write_feed(feed: DataFrame, path: str) -> None:
    feed.write.mode("overwrite").parquet(path)


def write_backup(feed: DataFrame, path: str, stamp: str) -> None:
    """The full ranked output as CSV with a header, one folder per run date and channel."""
    (feed.withColumn("channel", C.channel_of("buying_type_id"))
     .withColumn("run_date", F.to_date(F.lit(stamp).cast("timestamp_ntz")))
     .write.mode("overwrite").partitionBy("run_date", "channel").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


BACKUP_SCHEMA = ("catalog_item_id BIGINT, catalog_header_id BIGINT, buying_type_id BIGINT, model_prediction DOUBLE, "
                 "model_rank_cr INT, model_version STRING, prediction_date STRING, model_run_id STRING, "
                 "run_date DATE, channel STRING")


def read_backup(spark, path: str) -> DataFrame:
    return spark.read.option("header", "true").schema(BACKUP_SCHEMA).csv(path)
