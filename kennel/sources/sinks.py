"""Writing tables: sorted mart storage and ordered multi-table writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.session import work_dir


def write_sorted(df: DataFrame, target: str, order_by: list[str], fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Replace the table at `target` with df stored in the given order.

    A global sort range-partitions the rows, so files hold disjoint, ordered key ranges and
    readers can skip files by their min/max statistics.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    df.orderBy(*order).write.mode("overwrite").format(fmt).options(**(options or {})).save(target)


def write_tables(tables: dict[str, DataFrame], target_dir: str, levels: list[list[str]], mode: str = "overwrite",
                 fmt: str = "parquet", parallel_jobs: int = 4) -> dict[str, str]:
    """Write several tables under one folder, level by level (parents before children).

    Tables within one level do not depend on each other, so up to `parallel_jobs` of them are
    written as concurrent Spark jobs; a level starts only when the previous one is stored.
    Returns the path of each written table.
    """
    root = target_dir.rstrip("/")
    paths = {name: f"{root}/{name}" for level in levels for name in level}

    def write(name: str) -> None:
        tables[name].write.mode(mode).format(fmt).save(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for level in levels:
            list(pool.map(write, level))
    return paths


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written to the shared folder and read back, so that several steps use it without making it again.

    A lost executor then costs a read of the stored table, not the work behind it.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
