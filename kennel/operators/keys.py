"""Dense global numbering without funnelling rows through one task.

`row_number()` over a window with no partitioning moves every row to a single task. Here rows
are range-partitioned on the full ordering and sorted inside each partition; each row takes its
partition id and its position in the partition. That tagged table is written to the shared
folder, which fixes the sampled range boundaries (a recomputation could sample differently) and
cuts the lineage. The per-partition row counts form a table with one row per partition, a size
bounded by the partition count, so its running offsets are broadcast to every row.

Running totals use the same partitioning with a per-partition running sum. Load-order numbers
of export rows avoid moving the rows: files get offsets from a running total over one row per
file, and a row adds its position in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.session import work_dir

_PART = "_seq_part"
_POS = "_seq_pos"


# Range partitions that a numbering pass asks for at most, unless told otherwise.
MAX_RANGE_PARTITIONS = 100_000
_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _bytes(text: str) -> int:
    text = text.strip().lower()
    digits = text.rstrip("bkmg")
    return int(digits) * _UNITS.get(text[len(digits):] or "b", 1)


def _as_int(value) -> int:
    return value if isinstance(value, int) else int(value.toString())


def range_partitions(df: DataFrame, num_partitions: int | None = None, most: int = MAX_RANGE_PARTITIONS) -> int:
    """Range partitions for numbering df: enough that each holds about one advisory partition.

    Adaptive execution cannot split an explicitly sized range repartition, so the count is
    taken from the optimizer's size estimate of df (at most the size of its inputs), never below
    spark.sql.shuffle.partitions, and not above `most`.
    """
    if num_partitions:
        return num_partitions
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    plan = df._jdf.queryExecution().optimizedPlan()
    # Join estimates multiply their inputs when no column statistics exist, so the estimate is
    # bounded by the total size of the plan's input relations.
    leaves = plan.collectLeaves()
    inputs = sum(_as_int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    size = min(_as_int(plan.stats().sizeInBytes()), inputs)
    return max(base, min(most, -(-size // max(target, 1))))


def assign_sequence(df: DataFrame, order: list[Column], out: str, start: int | Column = 1,
                    num_partitions: int | None = None, name: str = "sequence") -> DataFrame:
    """Number the rows start, start+1, ... in the given ordering, as column `out` (bigint).

    The ordering should be total (end with a unique key) for the numbers to be reproducible;
    rows that tie on every ordering column are numbered in an arbitrary order. `start` may be a
    literal or a column expression that is constant over the rows.
    """
    spark = df.sparkSession
    n = range_partitions(df, num_partitions)
    path = f"{work_dir(spark, name)}/tagged"
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    )
    tagged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_seq_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_seq_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        stored.join(F.broadcast(offsets), _PART)
        .withColumn(out, (start_col + F.col("_seq_offset") + F.col(_POS)).cast("bigint"))
        .drop(_PART, _POS, "_seq_offset")
    )


def rank_rows(df: DataFrame, order: list[Column], out: str, name: str = "rank") -> DataFrame:
    """Global row_number (1..n, as bigint) under the ordering, computed without a single-task window."""
    return assign_sequence(df, order, out, 1, name=name)


def key_assign_sequential(rows: DataFrame, start: int | Column = 1, out: str = "internal_id") -> DataFrame:
    """Number CSV export rows from `start` in load order: file name by code point, then position.

    String comparison in Spark is by UTF-8 bytes, which orders like code points, so
    'x (10).csv' precedes 'x (2).csv'. Identical records in different positions get different
    numbers, and the numbers do not depend on how the input is split.

    Rows are not moved to be numbered. Each file's row count and position range form a table
    with one row per file; a distributed running total over it gives every file the count of
    rows before it. When a file's positions are exactly 1..n, a row's number is that offset
    plus its position, found by joining the rows to the per-file table. Rows of files with
    gaps in their positions are numbered exactly from their keys alone.
    """
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_kf_n"), F.min("row_in_file").alias("_kf_lo"), F.max("row_in_file").alias("_kf_hi"))
    files = running_total(per_file, [F.col("source_file")], "_kf_n", "_kf_upto", name="load-order-files")
    files = files.select(
        "source_file", (F.col("_kf_upto") - F.col("_kf_n")).alias("_kf_offset"),
        ((F.col("_kf_lo") == 1) & (F.col("_kf_hi") == F.col("_kf_n"))).alias("_kf_dense"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = rows.join(files, "source_file")
    dense = tagged.filter(F.col("_kf_dense")).withColumn(
        out, (start_col + F.col("_kf_offset") + F.col("row_in_file") - 1).cast("bigint"))
    cols = [c for c in rows.columns]
    # The per-file table is stored and has one row per file, so this check is a small read.
    if files.filter(~F.col("_kf_dense")).limit(1).count() == 0:
        return dense.select(*cols, out)
    sparse_keys = tagged.filter(~F.col("_kf_dense")).select("source_file", "row_in_file", "_kf_offset")
    numbered_keys = assign_sequence(sparse_keys, [F.col("source_file"), F.col("row_in_file")], "_kf_seq",
                                    1, name="load-order-gaps")
    file_first = numbered_keys.groupBy("source_file").agg(F.min("_kf_seq").alias("_kf_first"))
    sparse_ids = numbered_keys.join(file_first, "source_file").select(
        "source_file", "row_in_file",
        (start_col + F.col("_kf_offset") + F.col("_kf_seq") - F.col("_kf_first")).cast("bigint").alias(out))
    sparse = tagged.filter(~F.col("_kf_dense")).join(sparse_ids, ["source_file", "row_in_file"])
    return dense.select(*cols, out).unionByName(sparse.select(*cols, out))


def running_total(df: DataFrame, order: list[Column], value: str, out: str, name: str = "running") -> DataFrame:
    """Add `out` = sum of `value` over this row and every row before it in the ordering.

    Same scheme as `assign_sequence`: range partitions are fixed by writing the tagged rows,
    each partition computes its local running sum, and the per-partition totals (one row per
    partition) are turned into broadcast offsets. No single task sees all rows.
    """
    spark = df.sparkSession
    n = range_partitions(df)
    path = f"{work_dir(spark, name)}/tagged"
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
       .withColumn(_PART, F.spark_partition_id())
       .write.mode("overwrite").parquet(path))
    stored = spark.read.parquet(path)
    local_w = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = stored.withColumn("_run_local", F.sum(value).over(local_w))
    totals = stored.groupBy(_PART).agg(F.sum(value).alias("_run_part"))
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_run_part").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_run_offset"),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col("_run_offset") + F.col("_run_local"))
        .drop(_PART, "_run_local", "_run_offset")
    )
