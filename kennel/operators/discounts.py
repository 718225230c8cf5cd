"""Which sellers give away more than is usual for what they sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.sources.sinks import staged


def seller_discounts(wide: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller's discounts next to those that are usual for the same products.

    A discount is the list value, price times quantity, less what was paid; a surcharge counts below zero.
    A product's usual rate is its whole discount over its whole list value, whoever sold it, or 0 without a
    list value. Every row counts, repeated exports included. Names are null for unknown sellers.

    Sales are summed per seller and product first, so the join to the products' rates moves one row for each
    such pair, and a product that makes up much of all sales has at most one row per seller.
    """
    listed = F.col("product_price") * F.col("sale_quantity")
    sums = lambda *columns: [F.sum(c).cast("decimal(38,2)").alias(c) for c in columns]
    sold = staged(
        wide.select("sale_seller_id", "sale_product_id", listed.alias("list_value"), "sale_total_price",
                    (listed - F.col("sale_total_price")).alias("discount"))
        .groupBy("sale_seller_id", "sale_product_id")
        .agg(F.count("*").alias("number_of_sales"), *sums("list_value", "discount"),
             F.count_if((F.col("sale_total_price") == 0) & (F.col("list_value") > 0)).alias("free_sales")), "seller-products")
    usual = sold.groupBy("sale_product_id").agg(*sums("list_value", "discount")).select(
        "sale_product_id",
        F.coalesce(F.try_divide(F.col("discount").cast("double"), F.col("list_value").cast("double")), F.lit(0.0)).alias("rate"))
    audited = sold.join(usual, "sale_product_id").groupBy("sale_seller_id").agg(
        F.sum("number_of_sales").alias("number_of_sales"), *sums("list_value", "discount"), F.sum("free_sales").alias("free_sales"),
        F.sum(F.col("list_value").cast("double") * F.col("rate")).alias("expected_discount"))
    names = sellers.select(F.col("seller_id").alias("sale_seller_id"), "seller_first_name", "seller_last_name")
    return audited.join(names, "sale_seller_id", "left").select(
        "sale_seller_id", "seller_first_name", "seller_last_name", "number_of_sales", "list_value", "discount", "free_sales",
        "expected_discount")


# The same result as a DuckDB statement over the stored tables.
SELLER_DISCOUNTS_SQL = """
WITH sales AS (SELECT *, product_price * sale_quantity AS listed FROM sale_records),
     usual AS (SELECT sale_product_id, CASE WHEN sum(listed) = 0 THEN 0
                      ELSE sum(listed - sale_total_price)::DOUBLE / sum(listed)::DOUBLE END AS rate
               FROM sales GROUP BY sale_product_id)
SELECT sale_seller_id, any_value(seller_dim.seller_first_name) AS seller_first_name,
       any_value(seller_dim.seller_last_name) AS seller_last_name, count(*) AS number_of_sales,
       sum(listed)::DECIMAL(38,2) AS list_value, sum(listed - sale_total_price)::DECIMAL(38,2) AS discount,
       count(*) FILTER (sale_total_price = 0 AND listed > 0) AS free_sales, sum(listed::DOUBLE * rate) AS expected_discount
FROM sales JOIN usual USING (sale_product_id) LEFT JOIN seller_dim ON seller_id = sale_seller_id
GROUP BY sale_seller_id
"""
