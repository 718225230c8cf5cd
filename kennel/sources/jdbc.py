"""Reading the wide sales table from a relational database, and appending tables to one.

The read is split into `num_partitions` ranges of internal_id between the given bounds. Spark
sends every row to some range: the first range also takes keys below the lower bound and null
keys, the last takes keys above the upper bound, so the bounds only shape the split and never
filter rows. Columns are cast to the wide table's types after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.schema import WIDE_SCHEMA


def read_wide_table(spark: SparkSession, url: str, table: str, lower_bound: int, upper_bound: int,
                    num_partitions: int, properties: dict[str, str] | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """The stored wide table, read in parallel key ranges of internal_id."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    df = spark.read.jdbc(url, table, column="internal_id", lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=props)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in WIDE_SCHEMA.fields])


def append_tables(tables: dict[str, DataFrame], url: str, order: list[str],
                  properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append several tables to a database in the given order (parents before children).

    Each table is written with batched inserts from every partition in parallel.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    for name in order:
        tables[name].write.mode("append").jdbc(url, name, properties=props)
