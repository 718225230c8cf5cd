"""Tables written to the shared folder, so that later steps neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.session import work_dir

# Stored tables of up to so many narrow rows, some tens of megabytes, are broadcast.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written under spark.checkpoint.dir and read back.

    This cuts the lineage: a lost executor costs a re-read of the written table, not the work
    that made it. The schema is kept, so an empty table reads back with its columns.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, values: Column | None = None) -> DataFrame:
    """df, marked for broadcast if it has few rows; otherwise joins shuffle it to its partners.

    df must be a stored table. Its rows are counted from file footers; where they hold arrays, `values` tells how
    many narrow rows each one counts for.
    """
    size = df.count() if values is None else df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """name, lengthened until df has no such column, for joining a table of one's own to any other."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
