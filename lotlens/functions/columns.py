"""Column expressions shared by the jobs.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUCTION, PRIVATE = "Auction", "Private"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive_timestamp(value) -> Column:
    """A date-time literal as written, whatever the zones of the session and of this process."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_naive(text: str | Column, fmt: str) -> Column:
    """Text as a zoneless timestamp; null where it does not parse.

    The text is read as UTC, where no clock change skips or repeats an hour.
    """
    instant = F.try_to_timestamp(F.concat(col(text), F.lit(" UTC")), F.lit(f"{fmt} VV"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), naive_timestamp("1970-01-01 00:00:00"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round the exact value of the binary double to ``digits`` decimals, ties to even.

    ``bround`` rounds the decimal expansion instead (1.015 -> 1.02).  Scaling can land on a tie
    that the value itself is not (2.675 is a little less than it looks), so there the
    scaling's own rounding error decides.  Adding 0.0 turns -0.0 into 0.0.
    """
    x = col(c)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    scale = F.lit(10.0 ** digits)
    scaled = x * scale
    # The upper and lower half of x's digits, whose products are exact.
    upper = x * F.lit(134217729.0) - (x * F.lit(134217729.0) - x)
    error = (upper * scale - scaled) + (x - upper) * scale
    tie = scaled - F.floor(scaled) == F.lit(0.5)
    nearest = (F.when(tie & (error > 0), F.ceil(scaled).cast("double"))
               .when(tie & (error < 0), F.floor(scaled).cast("double")).otherwise(F.rint(scaled)))
    return nearest / scale + F.lit(0.0)


def price_with_fallback(purchased_price: str | Column = "purchased_price",
                        sold_price: str | Column = "sold_price") -> Column:
    """Our purchase price, or the hammer price when we did not record one."""
    return F.coalesce(col(purchased_price), col(sold_price))


def rating_code(quality_variance: str | Column = "quality_variance") -> Column:
    """Quality rating '+' -> 1, '=' -> 0, anything else (null, blank, padded) -> -1."""
    qv = col(quality_variance)
    return (F.when(qv == F.lit("+"), F.lit(1))
            .when(qv == F.lit("="), F.lit(0))
            .otherwise(F.lit(-1))).cast("int")


def channel_of(buying_type_id: str | Column = "buying_type_id") -> Column:
    """'Auction' for buying type 1, otherwise 'Private' (also when the type is missing)."""
    return F.when(col(buying_type_id) == F.lit(1), F.lit(AUCTION)).otherwise(F.lit(PRIVATE))


def channel_code(channel: str | Column = "channel") -> Column:
    """'U' for Auction, 'P' for Private."""
    return F.when(col(channel) == F.lit(AUCTION), F.lit("U")).otherwise(F.lit("P"))


def buyer_code(purchase_flag: str | Column = "purchase_flag") -> Column:
    """Market buyer code: 'T' for own purchases, 'O' for competitors, null otherwise."""
    pf = col(purchase_flag)
    return F.when(pf == F.lit("T"), F.lit("T")).when(pf == F.lit("C"), F.lit("O"))


def effective_date(channel: str | Column = "channel") -> Column:
    """First of confirmed bid, sale and offer date; cut to midnight for private sales."""
    d = F.coalesce(F.col("confirmedbiddate"), F.col("sale_date"), F.col("offer_date"))
    return F.when(col(channel) == F.lit(PRIVATE), F.to_date(d).cast("timestamp_ntz")).otherwise(d)


def iso_week(d: str | Column = "date") -> Column:
    return F.weekofyear(col(d)).cast("int")


def iso_year(d: str | Column = "date") -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col(d)).cast("int")


def calendar_year(d: str | Column = "date") -> Column:
    return F.year(col(d)).cast("int")


def joined_key(*parts: str | Column) -> Column:
    """Join key parts with '_' exactly as exported state names them; a null part gives null."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("_"))
        out.append(col(p).cast("string"))
    return F.concat(*out)


def month_start(d: str | Column = "date") -> Column:
    """First day of the calendar month, the partition key of stored tables."""
    return F.trunc(F.to_date(col(d)), "month")


def row_hash(*cols: str | Column) -> Column:
    """64-bit hash of several values; unlike ``xxhash64`` alone, it tells which of them are null."""
    return F.xxhash64(*[col(c) for c in cols], *[col(c).isNull() for c in cols])
