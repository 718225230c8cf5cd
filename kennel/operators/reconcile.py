"""Control totals of the sales marts, computed from the fact and its dimensions apart from the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schema import MONEY_SUM

# Per stored mart: its revenue column, the dimensions that it joins by fact key, and the fact column
# of its entities.
CONTROLS: dict[str, tuple[str, dict[str, str], str]] = {
    "sale_report": ("total_sales_revenue", {"sale_product_id": "product_id"}, "sale_product_id"),
    "customer_sales_report": ("total_spent", {"sale_customer_id": "customer_id"}, "sale_customer_id"),
    "time_sales_report": ("monthly_revenue", {}, "month"),
    "store_sales_report": ("total_revenue", {"sale_store_id": "store_id"}, "sale_store_id"),
    "supplier_sales_report": ("total_revenue", {"sale_product_id": "product_id", "sale_supplier_id": "supplier_id"}, "sale_supplier_id"),
    "product_quality_report": ("total_sales_revenue", {"sale_product_id": "product_id"}, "sale_product_id"),
}


def reconcile(marts: dict[str, DataFrame], fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: whether it has one row per entity and, with the sales it leaves out, all revenue.

    marts are the stored tables by name, dimensions the dimension tables by key column. The sales are
    summed by the keys of a mart before these are looked up, so a key with very many sales is one row.
    """
    sales = fact.withColumn("month", F.trunc("sale_date", "month"))
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM)
    rows = []
    for name, (revenue, joins, entity) in CONTROLS.items():
        known = F.col(entity).isNotNull()
        sums = sales.groupBy(*{*joins, entity}).agg(F.count("*").alias("sales"), F.sum("sale_total_price").alias("revenue"))
        for key, dimension_key in joins.items():
            ids = dimensions[dimension_key].select(F.col(dimension_key).alias(f"found_{key}")).distinct()
            sums = sums.join(ids, F.col(key) == F.col(f"found_{key}"), "left")
            known &= F.col(f"found_{key}").isNotNull()
        expected = sums.agg(
            F.count_distinct(F.when(known, F.col(entity))).alias("expected_rows"),
            F.coalesce(F.sum(F.when(~known, F.col("sales"))), F.lit(0)).alias("left_out_sales"),
            money(F.when(~known, F.col("revenue"))).alias("left_out_revenue"), money("revenue").alias("fact_revenue"))
        found = marts[name].agg(F.count("*").alias("mart_rows"), money(revenue).alias("mart_revenue"))
        # Both sides are single rows.
        rows.append(found.join(expected, F.lit(True)).withColumn("mart_name", F.lit(name)))
    balanced = (F.col("mart_rows") == F.col("expected_rows")) & (
        F.col("mart_revenue") + F.col("left_out_revenue") == F.col("fact_revenue"))
    return reduce(DataFrame.unionByName, rows).select(
        "mart_name", "mart_rows", "expected_rows", "mart_revenue", "left_out_sales", "left_out_revenue", "fact_revenue",
        balanced.alias("balanced"))
