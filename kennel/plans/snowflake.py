"""Snowflake jobs: project the stored wide table, rebuild wide rows from the stored star, and
check the stored tables' constraints. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kennel.operators import buyers, discounts, entities, forecast, quality
from kennel.operators import snowflake as S
from kennel.schema import STAR_WRITE_LEVELS
from kennel.session import scratch_scope, work_dir
from kennel.sources.sinks import read_back, staged, write_tables
from kennel.sources.tables import read_star, read_table


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_records")


def dim_customer_pet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_customer_pet(_wide(spark, tables_dir))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_customer(_wide(spark, tables_dir))


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_store(_wide(spark, tables_dir))


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_supplier(_wide(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_product(_wide(spark, tables_dir))


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_seller(_wide(spark, tables_dir))


def fact_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fact_sale(_wide(spark, tables_dir))


def star_denormalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored entity-keyed snowflake joined back into one wide row per sale."""
    t = read_star(spark, tables_dir)
    return S.denormalize(t["sale_fact"], t["customer_dim"], t["pet_dim"], t["seller_dim"],
                         t["product_dim"], t["store_dim"], t["supplier_dim"])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return quality.check_not_null({n: t[n] for n in quality.STORED_DIMENSIONS})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_wide(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_star(spark, tables_dir))


def check_repeated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_repeated_sales(_wide(spark, tables_dir))


def build_entity_star(wide: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Store the entity-keyed snowflake of a wide table, dimensions before the fact, and return the stored tables.

    A rerun over the same folder replaces the tables.
    """
    spark = wide.sparkSession
    with scratch_scope(spark):
        paths = write_tables(entities.split_entities(wide), target_dir, STAR_WRITE_LEVELS)
    return {name: read_back(spark, path) for name, path in paths.items()}


def star_entity_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its entities, from the snowflake that was built and stored with one row per entity."""
    star = build_entity_star(_wide(spark, tables_dir), work_dir(spark, "entity-star"))
    return S.denormalize(star["fact_sale"], star["dim_customer"], star["dim_customer_pet"], star["dim_seller"],
                         star["dim_product"], star["dim_store"], star["dim_supplier"], keep_keys=True)


def product_also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the ten products whose buyers overlap most with its own."""
    return buyers.also_bought(read_table(spark, tables_dir, "sale_fact"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers won in each month keep buying, and what they spend."""
    return buyers.cohort_retention(read_table(spark, tables_dir, "sale_fact"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they buy."""
    return buyers.rfm_scores(read_table(spark, tables_dir, "sale_fact"))


def seller_discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller gave away, next to what is usual for the same products."""
    return discounts.seller_discounts(_wide(spark, tables_dir), read_table(spark, tables_dir, "seller_dim"))


def forecast_demand(fact: DataFrame, target_dir: str) -> DataFrame:
    """Store each product's forecasts for the year after the latest sale month; return those for the last twelve months.

    The latter are learnt from earlier sales only and stand next to what was sold. Without dated sales both
    are empty.
    """
    demand = staged(forecast.monthly_demand(fact), "demand")
    last = forecast.last_month(demand) or 0
    forecast.forecast_year(demand, last + 1).select(
        "product_id", forecast.month_text("month").alias("forecast_month"), "forecast_quantity").write.mode("overwrite").parquet(target_dir)
    return forecast.tested_forecasts(demand, last + 1 - forecast.YEAR)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of monthly demand per product for the last twelve months, next to what was sold."""
    return forecast_demand(read_table(spark, tables_dir, "sale_fact"), work_dir(spark, "demand-forecast"))
