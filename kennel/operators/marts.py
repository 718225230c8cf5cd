"""Six ranked data marts over a star: product, customer, time, store, supplier and quality.

Plan shape, chosen for scale:

* The fact is aggregated by its foreign key before it meets a dimension. Partial aggregation
  collapses a hot key (one product can hold a tenth of all sales) inside each map task, and the
  join then sees one row per key. Dimension keys are unique, so this equals joining first and
  grouping by the key and its attributes; inner-join semantics are kept (a key with no dimension
  row, or a null key, drops out).
* Group totals over few keys (per category, country, city) are aggregated and joined back on
  null-safe equality rather than computed with a window, which would put each whole group in
  one task. Adaptive execution broadcasts the totals when they are measured small.
* Global ranks come from `assign_sequence`, which never funnels rows into a single task. It
  writes the ranked rows to the shared folder, so group totals are computed from that stored
  table afterwards instead of scanning and aggregating the fact a second time.
* Sums skip nulls and are null when every value is null; means are over non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions.measures import exact_quotient, pct_change
from kennel.operators.keys import rank_rows
from kennel.schema import MONEY_SUM


def exact_mean(total: Column, count: Column) -> Column:
    """total / count as a double, divided exactly in decimals; null when count is 0."""
    return exact_quotient(total, count).cast("double")


def _fact_by(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Fact measures pre-aggregated by the given foreign keys (null keys kept for the inner join to drop)."""
    return fact.groupBy(*keys).agg(
        F.sum("sale_quantity").cast("bigint").alias("_qty"),
        F.sum("sale_total_price").cast(MONEY_SUM).alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
        F.count("sale_total_price").alias("_n_rev"),
    )


def with_group_totals(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates of df's own rows to every row, null keys forming a group."""
    totals = df.groupBy(*keys).agg(*aggs)
    renamed = totals.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                            *[c for c in totals.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = eq if cond is None else cond & eq
    return df.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def _flag(rank: str, k: int) -> Column:
    return F.when(F.col(rank) <= k, 1).otherwise(0).cast("int")


def product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product: quantity, revenue, rating, reviews, category revenue, sales rank, top-10 flag."""
    per = _fact_by(fact, ["sale_product_id"]).join(
        product.select("product_id", "product_name", "product_category", "product_rating", "product_reviews"),
        F.col("sale_product_id") == F.col("product_id"),
    )
    mart = per.select(
        "product_id", "product_name", "product_category",
        F.col("_qty").alias("total_sales_quantity"),
        F.col("_rev").alias("total_sales_revenue"),
        F.col("product_rating").cast("double").alias("product_avg_rating"),
        F.col("product_reviews"),
    )
    ranked = rank_rows(mart, [F.col("total_sales_quantity").desc_nulls_last(),
                              F.col("total_sales_revenue").desc_nulls_last(),
                              F.col("product_id").asc_nulls_last()], "sales_rank", name="mart-product")
    ranked = with_group_totals(
        ranked, ["product_category"], F.sum("total_sales_revenue").cast(MONEY_SUM).alias("category_total_revenue")
    )
    return ranked.select(
        "product_id", "product_name", "product_category", "total_sales_quantity", "total_sales_revenue",
        "product_avg_rating", "product_reviews", "category_total_revenue", "sales_rank",
        _flag("sales_rank", 10).alias("is_top_10"),
    )


def customer_sales(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per customer: spend, orders, average order, items, country totals, spending rank, top-10 flag."""
    per = _fact_by(fact, ["sale_customer_id"]).join(
        customer.select("customer_id", "customer_first_name", "customer_last_name", "customer_country"),
        F.col("sale_customer_id") == F.col("customer_id"),
    )
    mart = per.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country",
        F.col("_rev").alias("total_spent"),
        F.col("_n").alias("total_orders"),
        exact_mean(F.col("_rev"), F.col("_n_rev")).alias("avg_order_value"),
        F.col("_qty").alias("total_items_bought"),
    )
    ranked = rank_rows(mart, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
                       "spending_rank", name="mart-customer")
    ranked = with_group_totals(
        ranked, ["customer_country"],
        F.count(F.lit(1)).alias("country_customer_count"),
        F.sum("total_spent").cast(MONEY_SUM).alias("country_total_spent"),
    )
    return ranked.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country", "total_spent",
        "total_orders", "avg_order_value", "total_items_bought", "country_customer_count",
        "country_total_spent", "spending_rank", _flag("spending_rank", 10).alias("is_top_10"),
    )


def time_sales(fact: DataFrame) -> DataFrame:
    """Per calendar month with sales: totals, year totals, year-to-date and change on the prior month.

    After the monthly aggregate there is one row per month, a table bounded by the calendar, so
    its year and running windows are cheap at any data size.
    """
    monthly = (
        fact.filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
        .agg(
            F.sum("sale_total_price").cast(MONEY_SUM).alias("monthly_revenue"),
            F.count(F.lit(1)).alias("monthly_orders"),
            F.sum("sale_quantity").cast("bigint").alias("monthly_items_sold"),
            F.sum("sale_total_price").alias("_rev"),
            F.count("sale_total_price").alias("_n_rev"),
        )
    )
    year = Window.partitionBy("sale_year")
    ytd = Window.partitionBy("sale_year").orderBy("sale_month").rowsBetween(Window.unboundedPreceding, 0)
    timeline = Window.orderBy("sale_year", "sale_month")
    prev = F.lag("monthly_revenue", 1).over(timeline).cast(MONEY_SUM)
    out = monthly.select(
        "sale_year", "sale_month",
        F.date_format(F.make_date("sale_year", "sale_month", F.lit(1)), "yyyy-MM").alias("sale_year_month"),
        "monthly_revenue", "monthly_orders", "monthly_items_sold",
        exact_mean(F.col("_rev"), F.col("_n_rev")).alias("avg_order_value"),
        F.sum("monthly_revenue").over(year).cast(MONEY_SUM).alias("yearly_revenue"),
        F.sum("monthly_orders").over(year).cast("bigint").alias("yearly_orders"),
        F.sum("monthly_revenue").over(ytd).cast(MONEY_SUM).alias("revenue_cumulative_ytd"),
        prev.alias("prev_month_revenue"),
    )
    return out.withColumn("revenue_mom_change", pct_change(F.col("monthly_revenue"), F.col("prev_month_revenue")))


def store_sales(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Per store: revenue, orders, items, city and country totals, store counts, rank, top-5 flag."""
    per = _fact_by(fact, ["sale_store_id"]).join(
        store.select("store_id", "store_name", "store_city", "store_country"),
        F.col("sale_store_id") == F.col("store_id"),
    )
    mart = per.select(
        "store_id", "store_name", "store_city", "store_country",
        F.col("_rev").alias("total_revenue"),
        F.col("_n").alias("total_orders"),
        F.col("_qty").alias("total_items_sold"),
        exact_mean(F.col("_rev"), F.col("_n_rev")).alias("avg_order_value"),
    )
    ranked = rank_rows(mart, [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()],
                       "revenue_rank", name="mart-store")
    ranked = with_group_totals(
        ranked, ["store_country"],
        F.sum("total_revenue").cast(MONEY_SUM).alias("country_total_revenue"),
        F.count(F.lit(1)).alias("country_store_count"),
    )
    ranked = with_group_totals(
        ranked, ["store_country", "store_city"], F.sum("total_revenue").cast(MONEY_SUM).alias("city_total_revenue")
    )
    return ranked.select(
        "store_id", "store_name", "store_city", "store_country", "total_revenue", "total_orders",
        "total_items_sold", "avg_order_value", "country_total_revenue", "city_total_revenue",
        "country_store_count", "revenue_rank", _flag("revenue_rank", 5).alias("is_top_5"),
    )


def supplier_sales(fact: DataFrame, product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per supplier: revenue, orders, items, sales-weighted average price, products, country totals, rank.

    The fact is pre-aggregated by (supplier, product); each pair then carries the product's
    price once with its sale count, which gives the sales-weighted mean exactly.
    """
    pairs = _fact_by(fact, ["sale_supplier_id", "sale_product_id"]).join(
        product.select("product_id", "product_price"), F.col("sale_product_id") == F.col("product_id")
    ).join(
        supplier.select("supplier_id", "supplier_name", "supplier_country"),
        F.col("sale_supplier_id") == F.col("supplier_id"),
    )
    priced_n = F.when(F.col("product_price").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    mart = pairs.groupBy("supplier_id", "supplier_name", "supplier_country").agg(
        F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("_n").cast("bigint").alias("total_orders"),
        F.sum("_qty").cast("bigint").alias("total_items_sold"),
        exact_mean(F.sum(F.col("product_price") * F.col("_n")), F.sum(priced_n)).alias("avg_product_price"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    ranked = rank_rows(mart, [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()],
                       "revenue_rank", name="mart-supplier")
    ranked = with_group_totals(
        ranked, ["supplier_country"],
        F.sum("total_revenue").cast(MONEY_SUM).alias("country_total_revenue"),
        F.count(F.lit(1)).alias("country_supplier_count"),
    )
    return ranked.select(
        "supplier_id", "supplier_name", "supplier_country", "total_revenue", "total_orders",
        "total_items_sold", "avg_product_price", "unique_products", "country_total_revenue",
        "country_supplier_count", "revenue_rank", _flag("revenue_rank", 5).alias("is_top_5"),
    )


def product_quality(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product: rating, reviews, sales, category averages and three global ranks with flags."""
    per = _fact_by(fact, ["sale_product_id"]).join(
        product.select("product_id", "product_name", "product_category", "product_rating", "product_reviews"),
        F.col("sale_product_id") == F.col("product_id"),
    )
    mart = per.select(
        "product_id", "product_name", "product_category", "product_rating", "product_reviews",
        F.col("_qty").alias("total_sales_quantity"),
        F.col("_rev").alias("total_sales_revenue"),
        F.col("_n").alias("total_orders"),
    )
    rating, reviews, pid = F.col("product_rating"), F.col("product_reviews"), F.col("product_id")
    # The stored order is rating_rank_high, so that rank is taken last: its range partitions
    # are the ones the rows keep.
    mart = rank_rows(mart, [rating.asc_nulls_last(), reviews.desc_nulls_last(), pid.asc_nulls_last()],
                     "rating_rank_low", name="mart-quality-low")
    mart = rank_rows(mart, [reviews.desc_nulls_last(), pid.asc_nulls_last()], "reviews_rank",
                     name="mart-quality-reviews")
    mart = rank_rows(mart, [rating.desc_nulls_last(), reviews.desc_nulls_last(), pid.asc_nulls_last()],
                     "rating_rank_high", name="mart-quality-high")
    mart = with_group_totals(
        mart, ["product_category"],
        exact_mean(F.sum("product_rating"), F.count("product_rating")).alias("category_avg_rating"),
        exact_mean(F.sum("total_sales_quantity"), F.count("total_sales_quantity")).alias("category_avg_sales"),
    )
    return mart.select(
        "product_id", "product_name", "product_category", "product_rating", "product_reviews",
        "total_sales_quantity", "total_sales_revenue", "total_orders", "category_avg_rating",
        "category_avg_sales", "rating_rank_high", "rating_rank_low", "reviews_rank",
        _flag("rating_rank_high", 10).alias("is_top_rated"),
        _flag("rating_rank_low", 10).alias("is_lowest_rated"),
        _flag("reviews_rank", 10).alias("is_most_reviewed"),
    )



# Mart name -> (stored table name, sort order of the stored table).
MART_STORAGE: dict[str, tuple[str, list[str]]] = {
    "mart_product_sales": ("sale_report", ["product_category", "sales_rank"]),
    "mart_customer_sales": ("customer_sales_report", ["spending_rank"]),
    "mart_time_sales": ("time_sales_report", ["sale_year", "sale_month"]),
    "mart_store_sales": ("store_sales_report", ["revenue_rank"]),
    "mart_supplier_sales": ("supplier_sales_report", ["revenue_rank"]),
    "mart_product_quality": ("product_quality_report", ["rating_rank_high"]),
}


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the stored star (sale_fact and the *_dim tables), one per mart.

MART_PRODUCT_SALES_SQL = """
WITH m AS (
  SELECT p.product_id, p.product_name, p.product_category,
         sum(f.sale_quantity)::BIGINT AS total_sales_quantity,
         sum(f.sale_total_price)::DECIMAL(22,2) AS total_sales_revenue,
         avg(p.product_rating)::DOUBLE AS product_avg_rating, max(p.product_reviews) AS product_reviews
  FROM sale_fact f JOIN product_dim p ON f.sale_product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category),
r AS (
  SELECT *, sum(total_sales_revenue) OVER (PARTITION BY product_category)::DECIMAL(22,2) AS category_total_revenue,
         row_number() OVER (ORDER BY total_sales_quantity DESC NULLS LAST, total_sales_revenue DESC NULLS LAST,
                                     product_id)::INTEGER AS sales_rank
  FROM m)
SELECT *, CASE WHEN sales_rank <= 10 THEN 1 ELSE 0 END AS is_top_10 FROM r
"""

MART_CUSTOMER_SALES_SQL = """
WITH m AS (
  SELECT c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country,
         sum(f.sale_total_price)::DECIMAL(22,2) AS total_spent, count(f.sale_id) AS total_orders,
         avg(f.sale_total_price)::DOUBLE AS avg_order_value, sum(f.sale_quantity)::BIGINT AS total_items_bought
  FROM sale_fact f JOIN customer_dim c ON f.sale_customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country),
r AS (
  SELECT *, count(*) OVER (PARTITION BY customer_country) AS country_customer_count,
         sum(total_spent) OVER (PARTITION BY customer_country)::DECIMAL(22,2) AS country_total_spent,
         row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id)::INTEGER AS spending_rank
  FROM m)
SELECT *, CASE WHEN spending_rank <= 10 THEN 1 ELSE 0 END AS is_top_10 FROM r
"""

MART_TIME_SALES_SQL = """
WITH m AS (
  SELECT year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
         strftime(min(sale_date), '%Y-%m') AS sale_year_month,
         sum(sale_total_price)::DECIMAL(22,2) AS monthly_revenue, count(sale_id) AS monthly_orders,
         sum(sale_quantity)::BIGINT AS monthly_items_sold, avg(sale_total_price)::DOUBLE AS avg_order_value
  FROM sale_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, sum(monthly_revenue) OVER (PARTITION BY sale_year)::DECIMAL(22,2) AS yearly_revenue,
         sum(monthly_orders) OVER (PARTITION BY sale_year)::BIGINT AS yearly_orders,
         sum(monthly_revenue) OVER (PARTITION BY sale_year ORDER BY sale_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(22,2)
           AS revenue_cumulative_ytd,
         lag(monthly_revenue) OVER (ORDER BY sale_year, sale_month) AS prev_month_revenue
  FROM m)
SELECT *, CASE WHEN prev_month_revenue <> 0 THEN
  round((monthly_revenue - prev_month_revenue)::DECIMAL(38,10) / prev_month_revenue * 100, 2)::DOUBLE END
  AS revenue_mom_change
FROM w
"""

MART_STORE_SALES_SQL = """
WITH m AS (
  SELECT s.store_id, s.store_name, s.store_city, s.store_country,
         sum(f.sale_total_price)::DECIMAL(22,2) AS total_revenue, count(f.sale_id) AS total_orders,
         sum(f.sale_quantity)::BIGINT AS total_items_sold, avg(f.sale_total_price)::DOUBLE AS avg_order_value
  FROM sale_fact f JOIN store_dim s ON f.sale_store_id = s.store_id
  GROUP BY s.store_id, s.store_name, s.store_city, s.store_country),
r AS (
  SELECT *, sum(total_revenue) OVER (PARTITION BY store_country)::DECIMAL(22,2) AS country_total_revenue,
         sum(total_revenue) OVER (PARTITION BY store_country, store_city)::DECIMAL(22,2) AS city_total_revenue,
         count(*) OVER (PARTITION BY store_country) AS country_store_count,
         row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id)::INTEGER AS revenue_rank
  FROM m)
SELECT *, CASE WHEN revenue_rank <= 5 THEN 1 ELSE 0 END AS is_top_5 FROM r
"""

MART_SUPPLIER_SALES_SQL = """
WITH m AS (
  SELECT s.supplier_id, s.supplier_name, s.supplier_country,
         sum(f.sale_total_price)::DECIMAL(22,2) AS total_revenue, count(f.sale_id) AS total_orders,
         sum(f.sale_quantity)::BIGINT AS total_items_sold, avg(p.product_price)::DOUBLE AS avg_product_price,
         count(DISTINCT p.product_id) AS unique_products
  FROM sale_fact f JOIN product_dim p ON f.sale_product_id = p.product_id
  JOIN supplier_dim s ON f.sale_supplier_id = s.supplier_id
  GROUP BY s.supplier_id, s.supplier_name, s.supplier_country),
r AS (
  SELECT *, sum(total_revenue) OVER (PARTITION BY supplier_country)::DECIMAL(22,2) AS country_total_revenue,
         count(*) OVER (PARTITION BY supplier_country) AS country_supplier_count,
         row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, supplier_id)::INTEGER AS revenue_rank
  FROM m)
SELECT *, CASE WHEN revenue_rank <= 5 THEN 1 ELSE 0 END AS is_top_5 FROM r
"""

MART_PRODUCT_QUALITY_SQL = """
WITH m AS (
  SELECT p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews,
         sum(f.sale_quantity)::BIGINT AS total_sales_quantity,
         sum(f.sale_total_price)::DECIMAL(22,2) AS total_sales_revenue, count(f.sale_id) AS total_orders
  FROM sale_fact f JOIN product_dim p ON f.sale_product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews),
r AS (
  SELECT *, avg(product_rating) OVER (PARTITION BY product_category)::DOUBLE AS category_avg_rating,
         avg(total_sales_quantity) OVER (PARTITION BY product_category)::DOUBLE AS category_avg_sales,
         row_number() OVER (ORDER BY product_rating DESC NULLS LAST, product_reviews DESC NULLS LAST,
                                     product_id)::INTEGER AS rating_rank_high,
         row_number() OVER (ORDER BY product_rating ASC NULLS LAST, product_reviews DESC NULLS LAST,
                                     product_id)::INTEGER AS rating_rank_low,
         row_number() OVER (ORDER BY product_reviews DESC NULLS LAST, product_id)::INTEGER AS reviews_rank
  FROM m)
SELECT *, CASE WHEN rating_rank_high <= 10 THEN 1 ELSE 0 END AS is_top_rated,
       CASE WHEN rating_rank_low <= 10 THEN 1 ELSE 0 END AS is_lowest_rated,
       CASE WHEN reviews_rank <= 10 THEN 1 ELSE 0 END AS is_most_reviewed
FROM r
"""

MART_SQL: dict[str, str] = {
    "mart_product_sales": MART_PRODUCT_SALES_SQL,
    "mart_customer_sales": MART_CUSTOMER_SALES_SQL,
    "mart_time_sales": MART_TIME_SALES_SQL,
    "mart_store_sales": MART_STORE_SALES_SQL,
    "mart_supplier_sales": MART_SUPPLIER_SALES_SQL,
    "mart_product_quality": MART_PRODUCT_QUALITY_SQL,
}
