"""Snowflake schema: project the wide sales table into six dimensions and one fact, and join
a stored snowflake back into wide rows.

The projections are row-keyed: every key is the sale's internal_id, nothing is deduplicated,
and each table has as many rows as the wide table. They are pure projections, so Spark reads
only the projected columns and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schema import DIMENSIONS, FACT_COLUMNS


def _dimension(wide: DataFrame, table: str) -> DataFrame:
    key, attrs = DIMENSIONS[table]
    return wide.select(F.col("internal_id").alias(key), *attrs)


def dim_customer_pet(wide: DataFrame) -> DataFrame:
    """Pet of the customer: pet_id, type, name and breed."""
    return _dimension(wide, "dim_customer_pet")


def dim_customer(wide: DataFrame) -> DataFrame:
    """Customer attributes; customer_pet_id points at the pet projected from the same row."""
    return _dimension(wide, "dim_customer").withColumn("customer_pet_id", F.col("customer_id"))


def dim_store(wide: DataFrame) -> DataFrame:
    return _dimension(wide, "dim_store")


def dim_supplier(wide: DataFrame) -> DataFrame:
    return _dimension(wide, "dim_supplier")


def dim_product(wide: DataFrame) -> DataFrame:
    return _dimension(wide, "dim_product")


def dim_seller(wide: DataFrame) -> DataFrame:
    return _dimension(wide, "dim_seller")


def fact_sale(wide: DataFrame) -> DataFrame:
    """One fact per sale; all five foreign keys are the sale's own internal_id."""
    iid = F.col("internal_id")
    return wide.select(
        iid.alias("sale_id"), "sale_date",
        iid.alias("sale_customer_id"), iid.alias("sale_seller_id"), iid.alias("sale_product_id"),
        iid.alias("sale_store_id"), iid.alias("sale_supplier_id"),
        "sale_quantity", "sale_total_price", "pet_category",
    )


PROJECTIONS = {
    "dim_customer_pet": dim_customer_pet,
    "dim_customer": dim_customer,
    "dim_store": dim_store,
    "dim_supplier": dim_supplier,
    "dim_product": dim_product,
    "dim_seller": dim_seller,
    "fact_sale": fact_sale,
}


def split_star(wide: DataFrame) -> dict[str, DataFrame]:
    """All seven row-keyed tables of the snowflake, by table name."""
    return {name: project(wide) for name, project in PROJECTIONS.items()}


def denormalize(fact: DataFrame, customer: DataFrame, pet: DataFrame, seller: DataFrame,
                product: DataFrame, store: DataFrame, supplier: DataFrame, keep_keys: bool = False) -> DataFrame:
    """One wide row per fact row, keeping sales whose dimension rows are missing; with keep_keys, also the foreign keys.

    All joins are left outer on unique dimension keys, so the row count equals the fact's.
    Spark broadcasts a dimension only when its measured size is under the broadcast
    threshold; otherwise it sort-merges, and adaptive execution splits skewed keys.
    """
    _, cust_attrs = DIMENSIONS["dim_customer"]
    _, pet_attrs = DIMENSIONS["dim_customer_pet"]
    customer_with_pet = customer.select("customer_id", *cust_attrs, "customer_pet_id").join(
        pet.select("pet_id", *pet_attrs), F.col("customer_pet_id") == F.col("pet_id"), "left"
    ).drop("customer_pet_id", "pet_id")

    def dim(df: DataFrame, table: str) -> DataFrame:
        key, attrs = DIMENSIONS[table]
        return df.select(key, *attrs)

    out = fact.select("sale_id", "sale_date", "sale_quantity", "sale_total_price", "pet_category",
                      "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_store_id",
                      "sale_supplier_id")
    out = out.join(customer_with_pet, F.col("sale_customer_id") == F.col("customer_id"), "left")
    for fk, table, df in [
        ("sale_seller_id", "dim_seller", seller),
        ("sale_product_id", "dim_product", product),
        ("sale_store_id", "dim_store", store),
        ("sale_supplier_id", "dim_supplier", supplier),
    ]:
        key, _ = DIMENSIONS[table]
        out = out.join(dim(df, table), F.col(fk) == F.col(key), "left")
    facts = ["sale_id", "sale_date", "sale_quantity", "sale_total_price", "pet_category"]
    cols = [*(FACT_COLUMNS if keep_keys else facts), *cust_attrs, *pet_attrs]
    for table in ["dim_seller", "dim_product", "dim_store", "dim_supplier"]:
        cols += DIMENSIONS[table][1]
    return out.select(*cols)


# DuckDB statements over the stored tables: the seven projections of sale_records, and the
# stored star joined back together.

def _projection_sql(table: str) -> str:
    key, attrs = DIMENSIONS[table]
    extra = ", internal_id AS customer_pet_id" if table == "dim_customer" else ""
    return f"SELECT internal_id AS {key}, {', '.join(attrs)}{extra} FROM sale_records"


PROJECTION_SQL: dict[str, str] = {t: _projection_sql(t) for t in DIMENSIONS}
PROJECTION_SQL["fact_sale"] = (
    "SELECT internal_id AS sale_id, sale_date, internal_id AS sale_customer_id, internal_id AS sale_seller_id, "
    "internal_id AS sale_product_id, internal_id AS sale_store_id, internal_id AS sale_supplier_id, "
    "sale_quantity, sale_total_price, pet_category FROM sale_records"
)

STAR_DENORMALIZE_SQL = f"""
SELECT f.sale_id, f.sale_date, f.sale_quantity, f.sale_total_price, f.pet_category,
       {', '.join('c.' + a for a in DIMENSIONS['dim_customer'][1])},
       {', '.join('p.' + a for a in DIMENSIONS['dim_customer_pet'][1])},
       {', '.join('se.' + a for a in DIMENSIONS['dim_seller'][1])},
       {', '.join('pr.' + a for a in DIMENSIONS['dim_product'][1])},
       {', '.join('st.' + a for a in DIMENSIONS['dim_store'][1])},
       {', '.join('su.' + a for a in DIMENSIONS['dim_supplier'][1])}
FROM sale_fact f
LEFT JOIN customer_dim c ON f.sale_customer_id = c.customer_id
LEFT JOIN pet_dim p ON c.customer_pet_id = p.pet_id
LEFT JOIN seller_dim se ON f.sale_seller_id = se.seller_id
LEFT JOIN product_dim pr ON f.sale_product_id = pr.product_id
LEFT JOIN store_dim st ON f.sale_store_id = st.store_id
LEFT JOIN supplier_dim su ON f.sale_supplier_id = su.supplier_id
"""
