"""Distributed global numbering of rows in a sort order.

A ``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead rows are range-partitioned and sorted, each partition numbers its
own rows, and a tiny per-partition count table gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.workspace import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def global_sequence(df: DataFrame, order: list[Column], seq_col: str = "seq",
                    num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order`` (ties keep consecutive numbers)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The ids are frozen by a reliable checkpoint so counting and numbering see the same rows.
    tagged = materialize(sorted_rows.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (tagged.join(offsets, "_pid")
            .withColumn(seq_col, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def fold_of(seq: Column, n_rows: Column, folds: int = 10) -> Column:
    """Contiguous fold of a 1-based position: the first n mod k folds hold one row more."""
    q = F.floor(n_rows / folds)
    r = n_rows - q * folds
    big = r * (q + 1)
    return F.when(seq <= big, F.floor((seq - 1) / (q + 1))) \
        .otherwise(r + F.floor((seq - 1 - big) / q)).cast("int")
