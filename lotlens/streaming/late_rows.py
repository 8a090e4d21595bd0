"""Report rows that arrive at or before the feature high-water mark.

Feature updates only give features to rows newer than everything already seen;
an older row arriving later would be skipped without notice.  This monitor keeps
the high-water mark as durable state and writes every late or undated row to a
side table instead.

Rows carry an arrival batch column (for deliveries, the calendar day they reached
the delta).  Within one call, the mark of each batch is the latest date of all
earlier batches, found by a running maximum over one row per batch, so one call
may cover many batches.  State and side table are written per call id, so a call
replayed after a failure overwrites its own output and changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotlens.functions.columns import naive_timestamp
from lotlens.operators.joins import small
from lotlens.sources.files import has_data


def late_rows(rows: DataFrame, arrival_col: str, date_col: str = "date", prior_mark=None) -> DataFrame:
    """Rows dated at or before the mark of their arrival batch, or undated, with that mark and a reason.

    ``prior_mark`` is the mark before the first batch of ``rows`` (a timestamp or None).
    """
    per_batch = rows.groupBy(arrival_col).agg(F.max(date_col).alias("_batch_max"))
    earlier = Window.orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("_batch_max").over(earlier)
    if prior_mark is not None:
        prior = naive_timestamp(prior_mark)
        mark = F.when(mark.isNull(), prior).otherwise(F.greatest(mark, prior))
    marks = small(per_batch.select(arrival_col, mark.alias("high_water")))
    d = F.col(date_col)
    reason = F.when(d.isNull(), F.lit("null_date")).when(d <= F.col("high_water"), F.lit("late"))
    return (rows.join(marks, arrival_col).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


class LateRowMonitor:
    """High-water mark state and side table of late rows, under one folder."""

    def __init__(self, spark: SparkSession, root: str, date_col: str = "date"):
        self.spark, self.root, self.date_col = spark, root, date_col
        self.state_path = os.path.join(root, "high_water")
        self.side_path = os.path.join(root, "late_rows")

    def mark(self, before_call: int | None = None):
        """The stored mark after all calls (or after those numbered below ``before_call``)."""
        if not has_data(self.spark, self.state_path):
            return None
        st = self.spark.read.parquet(self.state_path)
        if before_call is not None:
            st = st.where(F.col("call_id") < before_call)
        row = st.agg(F.max("high_water").alias("hw")).first()
        return row["hw"] if row else None

    def process(self, rows: DataFrame, arrival_col: str, call_id: int, columns: list[str]) -> None:
        """Check one call's rows against the stored mark, write its late rows, then advance the mark."""
        prior = self.mark(before_call=call_id)
        # Only rows that are equal in all columns are repeats.
        late = late_rows(rows.distinct(), arrival_col, self.date_col, prior)
        (late.select(*columns, "high_water", "reason")
         .withColumn("call_id", F.lit(call_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("call_id").parquet(self.side_path))
        new_mark = rows.agg(F.max(self.date_col).alias("m")).first()["m"]
        best = max([m for m in (prior, new_mark) if m is not None], default=None)
        (self.spark.createDataFrame([(call_id, best)], "call_id int, high_water timestamp_ntz")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("call_id").parquet(self.state_path))

    def watch(self, folder: str, schema: StructType, arrival_col: str, columns: list[str], checkpoint: str,
              max_files_per_batch: int = 1000) -> StreamingQuery:
        """Check the files that are new in ``folder`` since the last call, in the order in which they arrived."""
        def check(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, arrival_col, batch_id, columns)

        return (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_batch)).parquet(folder)
                .writeStream.foreachBatch(check).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def side_table(self) -> DataFrame:
        return self.spark.read.parquet(self.side_path).drop("call_id")
