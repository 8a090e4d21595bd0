"""Where jobs keep durable intermediate data.

Jobs that write tables, intermediate stages or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location that
every executor can reach.  Only when the session names none (a local test run) do
we create a private folder, and then only in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder in local mode when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lotlens jobs")
    root = tempfile.mkdtemp(prefix="lotlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/lotlens/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    Reading the table back gives later stages column pruning and filter pushdown,
    and a lost executor costs a re-read of the table, not a recomputation of its plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
