"""Exact quantiles per group without gathering a group's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.workspace import materialize


def exact_quantiles(rows: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """One row per ``group`` with a column per entry of ``probs``, interpolated between closest ranks.

    Rows are first counted per distinct value.  The counts are dealt out by range, each range
    numbers its own values, and a table with one row per group and range says how many rows
    come before it.  Null values are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()),
                         "value_counts")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per group and shuffle partition, so always small enough to broadcast.
    ranges = (ranged.groupBy(group, "_range").agg(F.sum("_n").alias("_rows"))
              .select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                      F.sum("_rows").over(Window.partitionBy(group)).alias("_total")))
    inside = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.withColumn("_upto", F.sum("_n").over(inside))
              .join(F.broadcast(ranges), [group, "_range"])
              .withColumn("_end", F.col("_before") + F.col("_upto"))
              .withColumn("_start", F.col("_end") - F.col("_n")))

    def value_at(position):
        return F.max(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col(value)))

    found, out = [], []
    for name, p in probs.items():
        at = (F.col("_total") - 1) * F.lit(float(p))
        found += [F.max(at).alias(f"_at_{name}"), value_at(F.floor(at)).alias(f"_lo_{name}"),
                  value_at(F.ceil(at)).alias(f"_hi_{name}")]
        a, lo, hi = F.col(f"_at_{name}"), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        between = (F.ceil(a) - a) * lo + (a - F.floor(a)) * hi
        out.append(F.when(lo == hi, lo).otherwise(between).alias(name))
    return ranked.groupBy(group).agg(*found).select(group, *out)
