"""Eighteen sales reports over the wide sales table.

Every report is one grouped aggregate over `wide` (one row per sale line), then a sort and,
for the top-k reports, a limit. Groups compare text exactly as stored and a null key is its
own group. Averages are exact means rounded half away from zero to two places. Ties in every
sort are broken by the group keys ascending with nulls last, so results are deterministic.

Scale notes: all aggregates are partial-then-final (map-side combine), so a product holding a
large share of all sales costs one partial row per task, not a hot reducer. Top-k reports
compile to TakeOrderedAndProject (each task keeps k rows). Distinct counts stay exact.

Each report has a DuckDB statement beside it that computes the same rows from the stored
`sale_records` table; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.functions.measures import pct_change, quantity, revenue, rounded_mean
from kennel.schema import MONEY_SUM

PRODUCT_KEYS = ["sale_product_id", "product_name", "product_category", "product_brand"]


def _order(measure: Column, keys: list[str]) -> list[Column]:
    return [measure, *[F.col(k).asc_nulls_last() for k in keys]]


def top10_products_by_sales(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by quantity, with revenue, sale count and average sale."""
    return (
        wide.groupBy(*PRODUCT_KEYS)
        .agg(
            quantity().alias("total_quantity_sold"),
            revenue().alias("total_revenue"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("sale_total_price").alias("avg_sale_amount"),
        )
        .orderBy(*_order(F.col("total_quantity_sold").desc_nulls_last(), PRODUCT_KEYS))
        .limit(k)
    )


def revenue_by_category(wide: DataFrame) -> DataFrame:
    """Revenue, quantity, sale count, average sale and distinct products per category."""
    keys = ["product_category"]
    return (
        wide.groupBy(*keys)
        .agg(
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity_sold"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("sale_total_price").alias("avg_sale_amount"),
            F.count_distinct("sale_product_id").alias("unique_products"),
        )
        .orderBy(*_order(F.col("total_revenue").desc_nulls_last(), keys))
    )


def _product_rating_aggregate(wide: DataFrame) -> DataFrame:
    return wide.groupBy(*PRODUCT_KEYS).agg(
        rounded_mean("product_rating").alias("avg_rating"),
        F.max("product_reviews").alias("total_reviews"),
        revenue().alias("total_revenue"),
        quantity().alias("total_quantity_sold"),
    )


def product_ratings(wide: DataFrame) -> DataFrame:
    """Average rating, reviews, revenue and quantity for every product."""
    return _product_rating_aggregate(wide).orderBy(
        *_order(F.col("avg_rating").desc_nulls_last(), PRODUCT_KEYS)
    )


def top10_customers(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k customers who spent most, with orders, average order and purchase dates."""
    keys = ["sale_customer_id", "customer_first_name", "customer_last_name", "customer_email",
            "customer_country", "customer_age"]
    return (
        wide.groupBy(*keys)
        .agg(
            revenue().alias("total_spent"),
            F.count(F.lit(1)).alias("number_of_orders"),
            rounded_mean("sale_total_price").alias("avg_order_amount"),
            F.min("sale_date").alias("first_purchase"),
            F.max("sale_date").alias("last_purchase"),
        )
        .orderBy(*_order(F.col("total_spent").desc_nulls_last(), keys))
        .limit(k)
    )


def customers_by_country(wide: DataFrame) -> DataFrame:
    """Distinct customers, revenue, average order and items bought per customer country."""
    keys = ["customer_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count_distinct("sale_customer_id").alias("unique_customers"),
            revenue().alias("total_revenue"),
            rounded_mean("sale_total_price").alias("avg_order_amount"),
            quantity().alias("total_items_bought"),
        )
        .orderBy(*_order(F.col("unique_customers").desc_nulls_last(), keys))
    )


def customer_avg_check(wide: DataFrame) -> DataFrame:
    """Average check and items per order per customer, shown with the full name.

    Groups keep first and last name apart; the displayed name joins them with one blank
    (null when either part is null), so two groups may show the same name.
    """
    keys = ["sale_customer_id", "customer_first_name", "customer_last_name", "customer_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("number_of_orders"),
            revenue().alias("total_spent"),
            rounded_mean("sale_total_price").alias("avg_check"),
            rounded_mean("sale_quantity").alias("avg_items_per_order"),
        )
        .orderBy(*_order(F.col("avg_check").desc_nulls_last(), keys))
        .select(
            "sale_customer_id",
            F.concat("customer_first_name", F.lit(" "), "customer_last_name").alias("customer_name"),
            "customer_country", "number_of_orders", "total_spent", "avg_check", "avg_items_per_order",
        )
    )


def monthly_sales(wide: DataFrame) -> DataFrame:
    """Revenue, quantity, sales, average order and distinct customers per calendar month."""
    return (
        wide.groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
        .agg(
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("sale_total_price").alias("avg_order_amount"),
            F.count_distinct("sale_customer_id").alias("unique_customers"),
        )
        .select(
            "sale_year", "sale_month",
            F.date_format(F.make_date("sale_year", "sale_month", F.lit(1)), "yyyy-MM").alias("year_month"),
            "total_revenue", "total_quantity", "number_of_sales", "avg_order_amount", "unique_customers",
        )
        .orderBy(F.col("sale_year").asc_nulls_last(), F.col("sale_month").asc_nulls_last())
    )


def yearly_sales(wide: DataFrame) -> DataFrame:
    """Yearly totals and growth over the closest earlier year with sales.

    The lag runs over one row per year, a table whose size is bounded by the calendar, not
    by the data, so its single-partition window is cheap at any scale.
    """
    from pyspark.sql import Window

    yearly = wide.groupBy(F.year("sale_date").alias("sale_year")).agg(
        revenue().alias("total_revenue"),
        quantity().alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_sales"),
        rounded_mean("sale_total_price").alias("avg_order_amount"),
        F.count_distinct("sale_customer_id").alias("unique_customers"),
        F.count_distinct("sale_product_id").alias("unique_products"),
    )
    by_year = Window.orderBy(F.col("sale_year").asc_nulls_last())
    prev = F.lag("total_revenue", 1).over(by_year).cast(MONEY_SUM)
    return (
        yearly.withColumn("prev_year_revenue", prev)
        .withColumn("revenue_growth_pct", pct_change(F.col("total_revenue"), F.col("prev_year_revenue")))
        .orderBy(F.col("sale_year").asc_nulls_last())
    )


def month_name(month_number: Column) -> Column:
    """English month name padded with blanks to nine characters ('May' and six blanks)."""
    return F.rpad(F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM"), 9, " ")


def avg_order_by_month(wide: DataFrame) -> DataFrame:
    """Average order and items per order by month of the year, pooling all years."""
    return (
        wide.groupBy(F.month("sale_date").alias("month_number"))
        .agg(
            rounded_mean("sale_total_price").alias("avg_order_amount"),
            rounded_mean("sale_quantity").alias("avg_items_per_order"),
            revenue().alias("total_revenue"),
            F.count(F.lit(1)).alias("number_of_orders"),
        )
        .select(
            "month_number", month_name(F.col("month_number")).alias("month_name"),
            "avg_order_amount", "avg_items_per_order", "total_revenue", "number_of_orders",
        )
        .orderBy(F.col("month_number").asc_nulls_last())
    )


def top5_stores(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k stores (by name and place) with most revenue; a null state is a valid key."""
    keys = ["store_name", "store_city", "store_state", "store_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("sale_total_price").alias("avg_sale_amount"),
            F.count_distinct("sale_customer_id").alias("unique_customers"),
        )
        .orderBy(*_order(F.col("total_revenue").desc_nulls_last(), keys))
        .limit(k)
    )


def sales_by_store_location(wide: DataFrame) -> DataFrame:
    """Store count, revenue, quantity, sales and average sale per store country and city."""
    keys = ["store_country", "store_city"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count_distinct("store_name").alias("stores_count"),
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("sale_total_price").alias("avg_sale_amount"),
        )
        .orderBy(*_order(F.col("total_revenue").desc_nulls_last(), keys))
    )


def store_avg_check(wide: DataFrame) -> DataFrame:
    """Average check, items per order and distinct customers per store name and place."""
    keys = ["store_name", "store_city", "store_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("number_of_orders"),
            revenue().alias("total_revenue"),
            rounded_mean("sale_total_price").alias("avg_check"),
            rounded_mean("sale_quantity").alias("avg_items_per_order"),
            F.count_distinct("sale_customer_id").alias("unique_customers"),
        )
        .orderBy(*_order(F.col("avg_check").desc_nulls_last(), keys))
    )


def top5_suppliers(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k suppliers with most revenue, with quantity, sales and distinct products."""
    keys = ["supplier_name", "supplier_city", "supplier_country", "supplier_contact"]
    return (
        wide.groupBy(*keys)
        .agg(
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            F.count_distinct("sale_product_id").alias("unique_products"),
        )
        .orderBy(*_order(F.col("total_revenue").desc_nulls_last(), keys))
        .limit(k)
    )


def supplier_avg_price(wide: DataFrame) -> DataFrame:
    """Average, lowest and highest product price per supplier, weighted by sale rows."""
    keys = ["supplier_name", "supplier_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count_distinct("sale_product_id").alias("unique_products"),
            rounded_mean("product_price").alias("avg_product_price"),
            F.min("product_price").alias("min_product_price"),
            F.max("product_price").alias("max_product_price"),
            revenue().alias("total_revenue"),
        )
        .orderBy(*_order(F.col("avg_product_price").desc_nulls_last(), keys))
    )


def sales_by_supplier_country(wide: DataFrame) -> DataFrame:
    """Supplier count, revenue, quantity, sales, average price and products per country."""
    keys = ["supplier_country"]
    return (
        wide.groupBy(*keys)
        .agg(
            F.count_distinct("supplier_name").alias("unique_suppliers"),
            revenue().alias("total_revenue"),
            quantity().alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            rounded_mean("product_price").alias("avg_product_price"),
            F.count_distinct("sale_product_id").alias("unique_products"),
        )
        .orderBy(*_order(F.col("total_revenue").desc_nulls_last(), keys))
    )


def product_rating_extremes(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k best and k worst rated products, labelled 'top' and 'bottom'.

    One aggregate feeds both halves; a product can appear in both.
    """
    agg = _product_rating_aggregate(wide).select(
        *PRODUCT_KEYS, "avg_rating", "total_reviews", "total_revenue"
    )
    top = agg.orderBy(*_order(F.col("avg_rating").desc_nulls_last(), PRODUCT_KEYS)).limit(k)
    bottom = agg.orderBy(*_order(F.col("avg_rating").asc_nulls_last(), PRODUCT_KEYS)).limit(k)
    cols = [*PRODUCT_KEYS, "avg_rating", "total_reviews", "total_revenue"]
    return top.select(F.lit("top").alias("rating_group"), *cols).unionByName(
        bottom.select(F.lit("bottom").alias("rating_group"), *cols)
    )


def rating_bucket(rating: Column) -> Column:
    """One-point rating band; a null rating falls in the top band."""
    return (
        F.when(rating < 1, "0.0 - 0.9")
        .when(rating < 2, "1.0 - 1.9")
        .when(rating < 3, "2.0 - 2.9")
        .when(rating < 4, "3.0 - 3.9")
        .otherwise("4.0 - 5.0")
    )


def rating_vs_sales(wide: DataFrame) -> DataFrame:
    """Sales, quantity, revenue, average sale and products per rating band."""
    return (
        wide.groupBy(rating_bucket(F.col("product_rating")).alias("rating_bucket"))
        .agg(
            F.min("product_rating").alias("bucket_min_rating"),
            F.count(F.lit(1)).alias("number_of_sales"),
            quantity().alias("total_quantity"),
            revenue().alias("total_revenue"),
            rounded_mean("sale_total_price").alias("avg_sale_amount"),
            F.count_distinct("sale_product_id").alias("unique_products"),
        )
        .orderBy("rating_bucket")
    )


def most_reviewed_products(wide: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most reviews, with rating, revenue and quantity."""
    return (
        _product_rating_aggregate(wide)
        .select(*PRODUCT_KEYS, "total_reviews", "avg_rating", "total_revenue", "total_quantity_sold")
        .orderBy(*_order(F.col("total_reviews").desc_nulls_last(), PRODUCT_KEYS))
        .limit(k)
    )


# Report name -> operator over the wide table. The names are those SQL users query.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "report_top10_products_by_sales": top10_products_by_sales,
    "report_revenue_by_category": revenue_by_category,
    "report_product_ratings": product_ratings,
    "report_top10_customers": top10_customers,
    "report_customers_by_country": customers_by_country,
    "report_customer_avg_check": customer_avg_check,
    "report_monthly_sales": monthly_sales,
    "report_yearly_sales": yearly_sales,
    "report_avg_order_by_month": avg_order_by_month,
    "report_top5_stores": top5_stores,
    "report_sales_by_store_location": sales_by_store_location,
    "report_store_avg_check": store_avg_check,
    "report_top5_suppliers": top5_suppliers,
    "report_supplier_avg_price": supplier_avg_price,
    "report_sales_by_supplier_country": sales_by_supplier_country,
    "report_product_rating_extremes": product_rating_extremes,
    "report_rating_vs_sales": rating_vs_sales,
    "report_most_reviewed_products": most_reviewed_products,
}


def register_reports(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Publish every report as a temporary view under its own name, replacing older ones.

    Returns one row per registered view, read back from the session catalog.
    """
    for name, report in REPORTS.items():
        report(wide).createOrReplaceTempView(name)
    registered = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    names = [n for n in REPORTS if n in registered]
    return spark.createDataFrame([(n,) for n in names], "view_name string")


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the stored sale_records table, one per report.


def _duck_rounded_mean(col: str) -> str:
    # Exact mean rounded half away from zero: integer cents and integer division.
    cents = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    n = f"count({col})"
    return f"(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100.0)::DOUBLE"


_RM_TOTAL = _duck_rounded_mean("sale_total_price")
_RM_QTY = _duck_rounded_mean("sale_quantity")
_RM_RATING = _duck_rounded_mean("product_rating")
_RM_PRICE = _duck_rounded_mean("product_price")
_REV = "sum(sale_total_price)::DECIMAL(22,2)"
_QTY = "sum(sale_quantity)::BIGINT"
_PK = "sale_product_id, product_name, product_category, product_brand"

TOP10_PRODUCTS_BY_SALES_SQL = f"""
SELECT {_PK}, {_QTY} AS total_quantity_sold, {_REV} AS total_revenue,
       count(*) AS number_of_sales, {_RM_TOTAL} AS avg_sale_amount
FROM sale_records GROUP BY {_PK}
ORDER BY total_quantity_sold DESC, {_PK} LIMIT 10
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category, {_REV} AS total_revenue, {_QTY} AS total_quantity_sold,
       count(*) AS number_of_sales, {_RM_TOTAL} AS avg_sale_amount,
       count(DISTINCT sale_product_id) AS unique_products
FROM sale_records GROUP BY product_category
"""

PRODUCT_RATINGS_SQL = f"""
SELECT {_PK}, {_RM_RATING} AS avg_rating, max(product_reviews) AS total_reviews,
       {_REV} AS total_revenue, {_QTY} AS total_quantity_sold
FROM sale_records GROUP BY {_PK}
"""

TOP10_CUSTOMERS_SQL = f"""
SELECT sale_customer_id, customer_first_name, customer_last_name, customer_email,
       customer_country, customer_age, {_REV} AS total_spent, count(*) AS number_of_orders,
       {_RM_TOTAL} AS avg_order_amount, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
FROM sale_records
GROUP BY sale_customer_id, customer_first_name, customer_last_name, customer_email, customer_country, customer_age
ORDER BY total_spent DESC, sale_customer_id, customer_first_name, customer_last_name, customer_email,
         customer_country, customer_age
LIMIT 10
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT customer_country, count(DISTINCT sale_customer_id) AS unique_customers, {_REV} AS total_revenue,
       {_RM_TOTAL} AS avg_order_amount, {_QTY} AS total_items_bought
FROM sale_records GROUP BY customer_country
"""

CUSTOMER_AVG_CHECK_SQL = f"""
SELECT sale_customer_id, customer_first_name || ' ' || customer_last_name AS customer_name,
       customer_country, count(*) AS number_of_orders, {_REV} AS total_spent,
       {_RM_TOTAL} AS avg_check, {_RM_QTY} AS avg_items_per_order
FROM sale_records
GROUP BY sale_customer_id, customer_first_name, customer_last_name, customer_country
"""

MONTHLY_SALES_SQL = f"""
SELECT year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
       strftime(min(sale_date), '%Y-%m') AS year_month, {_REV} AS total_revenue, {_QTY} AS total_quantity,
       count(*) AS number_of_sales, {_RM_TOTAL} AS avg_order_amount,
       count(DISTINCT sale_customer_id) AS unique_customers
FROM sale_records GROUP BY 1, 2
"""

YEARLY_SALES_SQL = f"""
WITH y AS (
  SELECT year(sale_date)::INTEGER AS sale_year, {_REV} AS total_revenue, {_QTY} AS total_quantity,
         count(*) AS number_of_sales, {_RM_TOTAL} AS avg_order_amount,
         count(DISTINCT sale_customer_id) AS unique_customers,
         count(DISTINCT sale_product_id) AS unique_products
  FROM sale_records GROUP BY 1)
SELECT *, lag(total_revenue) OVER (ORDER BY sale_year) AS prev_year_revenue,
       CASE WHEN lag(total_revenue) OVER (ORDER BY sale_year) <> 0 THEN
         round((total_revenue - lag(total_revenue) OVER (ORDER BY sale_year))::DECIMAL(38,10)
               / lag(total_revenue) OVER (ORDER BY sale_year) * 100, 2)::DOUBLE END AS revenue_growth_pct
FROM y
"""

AVG_ORDER_BY_MONTH_SQL = f"""
SELECT month(sale_date)::INTEGER AS month_number, rpad(monthname(min(sale_date)), 9, ' ') AS month_name,
       {_RM_TOTAL} AS avg_order_amount, {_RM_QTY} AS avg_items_per_order,
       {_REV} AS total_revenue, count(*) AS number_of_orders
FROM sale_records GROUP BY 1
"""

TOP5_STORES_SQL = f"""
SELECT store_name, store_city, store_state, store_country, {_REV} AS total_revenue,
       {_QTY} AS total_quantity, count(*) AS number_of_sales, {_RM_TOTAL} AS avg_sale_amount,
       count(DISTINCT sale_customer_id) AS unique_customers
FROM sale_records GROUP BY store_name, store_city, store_state, store_country
ORDER BY total_revenue DESC, store_name, store_city, store_state, store_country LIMIT 5
"""

SALES_BY_STORE_LOCATION_SQL = f"""
SELECT store_country, store_city, count(DISTINCT store_name) AS stores_count, {_REV} AS total_revenue,
       {_QTY} AS total_quantity, count(*) AS number_of_sales, {_RM_TOTAL} AS avg_sale_amount
FROM sale_records GROUP BY store_country, store_city
"""

STORE_AVG_CHECK_SQL = f"""
SELECT store_name, store_city, store_country, count(*) AS number_of_orders, {_REV} AS total_revenue,
       {_RM_TOTAL} AS avg_check, {_RM_QTY} AS avg_items_per_order,
       count(DISTINCT sale_customer_id) AS unique_customers
FROM sale_records GROUP BY store_name, store_city, store_country
"""

TOP5_SUPPLIERS_SQL = f"""
SELECT supplier_name, supplier_city, supplier_country, supplier_contact, {_REV} AS total_revenue,
       {_QTY} AS total_quantity, count(*) AS number_of_sales,
       count(DISTINCT sale_product_id) AS unique_products
FROM sale_records GROUP BY supplier_name, supplier_city, supplier_country, supplier_contact
ORDER BY total_revenue DESC, supplier_name, supplier_city, supplier_country, supplier_contact LIMIT 5
"""

SUPPLIER_AVG_PRICE_SQL = f"""
SELECT supplier_name, supplier_country, count(DISTINCT sale_product_id) AS unique_products,
       {_RM_PRICE} AS avg_product_price, min(product_price) AS min_product_price,
       max(product_price) AS max_product_price, {_REV} AS total_revenue
FROM sale_records GROUP BY supplier_name, supplier_country
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
SELECT supplier_country, count(DISTINCT supplier_name) AS unique_suppliers, {_REV} AS total_revenue,
       {_QTY} AS total_quantity, count(*) AS number_of_sales, {_RM_PRICE} AS avg_product_price,
       count(DISTINCT sale_product_id) AS unique_products
FROM sale_records GROUP BY supplier_country
"""

PRODUCT_RATING_EXTREMES_SQL = f"""
WITH p AS (
  SELECT {_PK}, {_RM_RATING} AS avg_rating, max(product_reviews) AS total_reviews, {_REV} AS total_revenue
  FROM sale_records GROUP BY {_PK})
(SELECT 'top' AS rating_group, * FROM p ORDER BY avg_rating DESC, {_PK} LIMIT 10)
UNION ALL
(SELECT 'bottom' AS rating_group, * FROM p ORDER BY avg_rating ASC, {_PK} LIMIT 10)
"""

RATING_VS_SALES_SQL = f"""
SELECT CASE WHEN product_rating < 1 THEN '0.0 - 0.9' WHEN product_rating < 2 THEN '1.0 - 1.9'
            WHEN product_rating < 3 THEN '2.0 - 2.9' WHEN product_rating < 4 THEN '3.0 - 3.9'
            ELSE '4.0 - 5.0' END AS rating_bucket,
       min(product_rating) AS bucket_min_rating, count(*) AS number_of_sales, {_QTY} AS total_quantity,
       {_REV} AS total_revenue, {_RM_TOTAL} AS avg_sale_amount,
       count(DISTINCT sale_product_id) AS unique_products
FROM sale_records GROUP BY 1
"""

MOST_REVIEWED_PRODUCTS_SQL = f"""
SELECT {_PK}, max(product_reviews) AS total_reviews, {_RM_RATING} AS avg_rating,
       {_REV} AS total_revenue, {_QTY} AS total_quantity_sold
FROM sale_records GROUP BY {_PK}
ORDER BY total_reviews DESC, {_PK} LIMIT 20
"""

REPORT_SQL: dict[str, str] = {
    "report_top10_products_by_sales": TOP10_PRODUCTS_BY_SALES_SQL,
    "report_revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "report_product_ratings": PRODUCT_RATINGS_SQL,
    "report_top10_customers": TOP10_CUSTOMERS_SQL,
    "report_customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "report_customer_avg_check": CUSTOMER_AVG_CHECK_SQL,
    "report_monthly_sales": MONTHLY_SALES_SQL,
    "report_yearly_sales": YEARLY_SALES_SQL,
    "report_avg_order_by_month": AVG_ORDER_BY_MONTH_SQL,
    "report_top5_stores": TOP5_STORES_SQL,
    "report_sales_by_store_location": SALES_BY_STORE_LOCATION_SQL,
    "report_store_avg_check": STORE_AVG_CHECK_SQL,
    "report_top5_suppliers": TOP5_SUPPLIERS_SQL,
    "report_supplier_avg_price": SUPPLIER_AVG_PRICE_SQL,
    "report_sales_by_supplier_country": SALES_BY_SUPPLIER_COUNTRY_SQL,
    "report_product_rating_extremes": PRODUCT_RATING_EXTREMES_SQL,
    "report_rating_vs_sales": RATING_VS_SALES_SQL,
    "report_most_reviewed_products": MOST_REVIEWED_PRODUCTS_SQL,
}
