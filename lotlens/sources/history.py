"""Readers of stored history and of offered lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.sources import store


class EmptyInputError(ValueError):
    """A job's required input has no rows."""


def scan_history_before(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    """Stored master rows dated strictly before ``run_date``.

    The month filter lets Spark skip month folders that cannot qualify; the date
    filter is pushed into the Parquet scan.
    """
    cutoff = F.lit(run_date).cast("timestamp_ntz")
    month_cut = F.trunc(F.lit(run_date).cast("date"), "month")
    return (store.read_months(spark, path)
            .where((F.col(store.MONTH) <= month_cut) & (F.col("date") < cutoff)))


def scan_offers(offers: DataFrame, channel: str) -> DataFrame:
    """One channel's offered lots with their offer date; an empty channel is an error."""
    is_auction = F.col("buying_type_id") == 1
    rows = offers.where(is_auction if channel == C.AUCTION else ~F.coalesce(is_auction, F.lit(False)))
    rows = rows.withColumn("date", F.when(is_auction, F.col("sale_date")).otherwise(F.col("offer_date")))
    if rows.isEmpty():
        raise EmptyInputError(f"no offered lots for channel {channel}")
    return rows
