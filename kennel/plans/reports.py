"""Report jobs: read the stored wide sales table from a folder and run one report.

Each function takes (spark, tables_dir) and returns a lazy DataFrame; only the columns a
report needs are read from parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kennel.operators import repeats
from kennel.operators import reports as R
from kennel.sources.tables import read_table


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_records")


def _stored(report: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The report as a job over the stored wide table."""
    return lambda spark, tables_dir: report(_wide(spark, tables_dir))


top10_products_by_sales = _stored(R.top10_products_by_sales)
revenue_by_category = _stored(R.revenue_by_category)
product_ratings = _stored(R.product_ratings)
top10_customers = _stored(R.top10_customers)
customers_by_country = _stored(R.customers_by_country)
customer_avg_check = _stored(R.customer_avg_check)
monthly_sales = _stored(R.monthly_sales)
yearly_sales = _stored(R.yearly_sales)
avg_order_by_month = _stored(R.avg_order_by_month)
top5_stores = _stored(R.top5_stores)
sales_by_store_location = _stored(R.sales_by_store_location)
store_avg_check = _stored(R.store_avg_check)
top5_suppliers = _stored(R.top5_suppliers)
supplier_avg_price = _stored(R.supplier_avg_price)
sales_by_supplier_country = _stored(R.sales_by_supplier_country)
product_rating_extremes = _stored(R.product_rating_extremes)
rating_vs_sales = _stored(R.rating_vs_sales)
most_reviewed_products = _stored(R.most_reviewed_products)


def register_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all eighteen reports as temporary views over the stored wide table."""
    return R.register_reports(spark, _wide(spark, tables_dir))


def revenue_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every report row with repeated exports counted once, and what the repeats would have added."""
    return repeats.revenue_without_repeats(_wide(spark, tables_dir))
