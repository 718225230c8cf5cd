"""A snowflake with one dimension row per real entity, split out of the wide sales table.

Customers (each with one pet), sellers and products are told apart by their source ids. Stores and
suppliers have none; they are told apart by name, city and country, compared in Unicode normal form
C, in lower case and without control characters and blanks around them. Their id is the lowest load
number among their sales.

The first version of an entity wins: all its attributes come from its sale with the lowest load number.
Only load numbers are aggregated to find that sale; its attributes are then joined, so long texts are
neither aggregated nor compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.text import trim_controls
from kennel.schema import DIMENSIONS, FACT_COLUMNS
from kennel.sources.sinks import staged

BY_SOURCE_ID = {"dim_customer_pet": "sale_customer_id", "dim_customer": "sale_customer_id",
                "dim_seller": "sale_seller_id", "dim_product": "sale_product_id"}
BY_PLACE = {"dim_store": ["store_name", "store_city", "store_country"],
            "dim_supplier": ["supplier_name", "supplier_city", "supplier_country"]}


def normal_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """df with the given text columns in Unicode normal form C, which Spark has no function for."""
    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pc.utf8_normalize(c, form="NFC") if n in columns else c for n, c in zip(batch.schema.names, batch.columns)],
                names=batch.schema.names)

    return df.mapInArrow(composed, df.schema)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def places(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Each spelling of a place in `columns` (as spelling_0, ...), with the id of the entity that it names.

    Spellings are far fewer than sales, so only they are normalised.
    """
    spelled = wide.groupBy(*columns).agg(F.min("internal_id").alias("first"))
    spelled = spelled.select(*[F.col(c).alias(f"spelling_{i}") for i, c in enumerate(columns)], "first",
                             *[F.col(c).alias(f"name_{i}") for i, c in enumerate(columns)])
    names = [f"name_{i}" for i in range(len(columns))]
    named = normal_form(spelled, names).withColumns({n: trim_controls(F.lower(n)) for n in names})
    named = staged(named, "place-spellings")
    ids = named.groupBy(*[F.col(n).alias(f"own_{n}") for n in names]).agg(F.min("first").alias("entity"))
    same = [_same(n, f"own_{n}") for n in names]
    return staged(named.join(ids, same).select(*[f"spelling_{i}" for i in range(len(columns))], "entity"), "places")


def split_entities(wide: DataFrame) -> dict[str, DataFrame]:
    """The seven tables of the snowflake by name: six dimensions with one row per entity, and fact_sale.

    Rows without a source id share one entity without an id, which no sale can be joined to.
    """
    tables, fact = {}, wide
    for table, source_id in BY_SOURCE_ID.items():
        key, attributes = DIMENSIONS[table]
        first = wide.groupBy(F.col(source_id).alias(key)).agg(F.min("internal_id").alias("first"))
        tables[table] = wide.select("internal_id", *attributes).join(first, F.col("internal_id") == F.col("first")).select(key, *attributes)
    tables["dim_customer"] = tables["dim_customer"].withColumn("customer_pet_id", F.col("customer_id"))
    for table, columns in BY_PLACE.items():
        key, attributes = DIMENSIONS[table]
        found = places(wide, columns)
        first = found.select("entity").distinct()
        tables[table] = wide.select("internal_id", *attributes).join(first, F.col("internal_id") == F.col("entity")).select(
            F.col("entity").alias(key), *attributes)
        spellings = [f"{table}_{c}" for c in columns]
        fact = fact.join(found.toDF(*spellings, f"sale_{key}"), [_same(c, s) for c, s in zip(columns, spellings)], "left")
    tables["fact_sale"] = fact.withColumn("sale_id", F.col("internal_id")).select(*FACT_COLUMNS)
    return tables
