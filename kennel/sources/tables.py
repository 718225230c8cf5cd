"""Reading stored tables by name from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The path by which a stream reads a stored table, be it one file or a folder of files.

    Given a plain path, a stream expects a folder; a pattern may match either.
    """
    return table_path(tables_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table. Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The stored entity-keyed snowflake: one fact and six dimensions."""
    names = ["sale_fact", "customer_dim", "pet_dim", "seller_dim", "product_dim", "store_dim", "supplier_dim"]
    return {n: read_table(spark, tables_dir, n) for n in names}
