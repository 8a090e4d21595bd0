"""Fold catalogue delta files into the purchase history as they land.

Delivered files are read as a file stream with the declared catalogue schema.
Each micro-batch is folded into the stored lots and master by
``MasterStore.load`` under the stream's and the batch's own name, so a micro-batch
replayed after a failure is loaded once.  The stream's checkpoint records which
files are done, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotlens import schemas
from lotlens.operators import master as M
from lotlens.plans.loads import MasterStore


def read_deltas(spark: SparkSession, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LOT_DETAILS).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(folder)


def start_master_stream(spark: SparkSession, src: M.CatalogueInputs, delta_folder: str, store_root: str,
                        checkpoint: str, max_files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start folding delivered files into the master under ``store_root``.

    ``src`` supplies the headers, competitor purchases and dimensions, read as they
    are when each batch runs; its ``lot_details`` is ignored.
    """
    target = MasterStore(spark, store_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The id stays the same as long as the stream restarts from its checkpoint.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not batch.isEmpty():
            target.load(src, batch, f"{stream}-{batch_id}")

    writer = (read_deltas(spark, delta_folder, max_files_per_batch).writeStream
              .foreachBatch(fold).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
