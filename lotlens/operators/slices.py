"""Row filters over the purchase history: trailing periods, high-water marks, market slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions import columns as C


def trailing_period(df: DataFrame, days: int = 365, anchor: str | None = None, inclusive: bool = True,
                    date_col: str = "date") -> DataFrame:
    """Rows dated within ``days`` before an anchor (default: the latest date), anchor included.

    A default anchor is found first by one aggregate, so the filter is a plain range
    on literals that reaches the Parquet scan.
    """
    d = F.col(date_col)
    if anchor is None:
        latest = df.agg(F.max(date_col).alias("_anchor")).first()["_anchor"]
        if latest is None:
            return df.where(F.lit(False))
        a = C.naive_timestamp(latest)
    else:
        a = C.naive_timestamp(anchor)
    lower = a - F.make_dt_interval(F.lit(days))
    return df.where(((d >= lower) if inclusive else (d > lower)) & (d <= a))


def after_high_water(source: DataFrame, target: DataFrame, date_col: str = "date") -> DataFrame:
    """Source rows newer than the target's latest date; all dated rows when the target is empty."""
    hw = target.agg(F.max(date_col).alias("_hw")).first()["_hw"]
    d = F.col(date_col)
    if hw is None:
        return source.where(d.isNotNull())
    return source.where(d > C.naive_timestamp(hw))


def market_slice(df: DataFrame, buyer: str = "T", channel: str = "U", centre: str = "A",
                 component: str = "A") -> DataFrame:
    """Rows of one buyer ('T'/'O'), channel ('U'/'P'), centre and component; 'A' filters nothing."""
    cond = F.lit(True)
    if buyer != "A":
        cond = cond & (C.buyer_code("purchase_flag") == F.lit(buyer))
    if channel != "A":
        cond = cond & (C.channel_code("channel") == F.lit(channel)) & F.col("channel").isNotNull()
    if centre != "A":
        cond = cond & (F.col("buying_center_code") == F.lit(centre))
    if component != "A":
        cond = cond & (F.col("full_component_code") == F.lit(component))
    return df.where(cond)
