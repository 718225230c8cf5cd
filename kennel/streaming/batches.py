"""Batch-partitioned tables written by streaming jobs.

Each micro-batch writes its rows of a table to `<table>/batch_id=<N>` with overwrite, so a
retried batch replaces its own earlier attempt and never doubles rows. A job names one table
as its commit marker and writes it last; readers keep only batches whose marker is present,
which makes a batch visible in every table at once or in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, folders: list[str] | None = None) -> None:
    """Store a batch's rows of a table, in subfolders by the given integer columns if any."""
    path = batch_path(root, table, batch_id)
    if folders and df.isEmpty():
        # Without rows no subfolder would come about, nor a file that tells the table's columns.
        df.drop(*folders).write.mode("overwrite").parquet("/".join([path, *(f"{c}=0" for c in folders)]))
    else:
        df.write.mode("overwrite").partitionBy(*(folders or [])).parquet(path)


def read_all(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Every stored batch of a table, with its batch_id column, or None before the first batch."""
    folder = f"{root.rstrip('/')}/{table}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(folder)


def read_committed(spark: SparkSession, root: str, table: str, marker: str,
                   before: int | None = None) -> DataFrame | None:
    """Rows of committed batches (those whose marker table is stored), optionally before a batch."""
    rows = read_all(spark, root, table)
    done = read_all(spark, root, marker)
    if rows is None or done is None:
        return None
    ids = done.select("batch_id").distinct()
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
        ids = ids.filter(F.col("batch_id") < before)
    # The committed batch ids are one row per micro-batch: a small, bounded side.
    return rows.join(F.broadcast(ids), "batch_id", "left_semi")


def remove_batch(spark: SparkSession, root: str, table: str, batch_id: int) -> None:
    """Delete one batch folder of a table that this job wrote itself (staging after commit)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(batch_path(root, table, batch_id))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
