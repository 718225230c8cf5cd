"""The sales reports' revenue with repeated exports counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.quality import repeated_sales
from kennel.operators.reports import PRODUCT_KEYS, REPORTS, rating_bucket
from kennel.schema import MONEY_SUM
from kennel.sources.sinks import staged

# What the rows of each report stand for.
REPORT_KEYS: dict[str, list[str]] = {
    "report_top10_products_by_sales": PRODUCT_KEYS,
    "report_revenue_by_category": ["product_category"],
    "report_product_ratings": PRODUCT_KEYS,
    "report_top10_customers": ["sale_customer_id", "customer_first_name", "customer_last_name", "customer_email",
                               "customer_country", "customer_age"],
    "report_customers_by_country": ["customer_country"],
    "report_customer_avg_check": ["sale_customer_id", "customer_first_name", "customer_last_name", "customer_country"],
    "report_monthly_sales": ["sale_year", "sale_month"],
    "report_yearly_sales": ["sale_year"],
    "report_avg_order_by_month": ["month_number"],
    "report_top5_stores": ["store_name", "store_city", "store_state", "store_country"],
    "report_sales_by_store_location": ["store_country", "store_city"],
    "report_store_avg_check": ["store_name", "store_city", "store_country"],
    "report_top5_suppliers": ["supplier_name", "supplier_city", "supplier_country", "supplier_contact"],
    "report_supplier_avg_price": ["supplier_name", "supplier_country"],
    "report_sales_by_supplier_country": ["supplier_country"],
    "report_product_rating_extremes": PRODUCT_KEYS,
    "report_rating_vs_sales": ["rating_bucket"],
    "report_most_reviewed_products": PRODUCT_KEYS,
}
# Reports that show only their first rows.
SHORT_REPORTS = ["report_top10_products_by_sales", "report_top10_customers", "report_top5_stores", "report_top5_suppliers",
                 "report_product_rating_extremes", "report_most_reviewed_products"]
MEASURES = ["sale_date", "sale_quantity", "sale_total_price", "product_rating", "product_reviews"]


def revenue_without_repeats(wide: DataFrame) -> DataFrame:
    """Each row of the eighteen reports over sales counted once, with the revenue that their repeats would add.

    A repeat equals a sale with a lower load number in all columns but that number. group_text holds the
    row's key values, joined by ' | '. The columns that the reports use are stored once with a mark on
    repeats, and every report reads that narrow table.
    """
    columns = sorted({*MEASURES, *(k for keys in REPORT_KEYS.values() for k in keys if k in wide.columns)})
    repeats = repeated_sales(wide).select(F.col("internal_id").alias("repeat_id"))
    sales = staged(wide.select("internal_id", *columns).join(repeats, F.col("internal_id") == F.col("repeat_id"), "left").select(
        *columns, F.col("repeat_id").isNotNull().alias("repeated")), "sales-with-repeats")
    keyed = sales.withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date"), "month_number": F.month("sale_date"),
                               "rating_bucket": rating_bucket(F.col("product_rating"))})
    once = sales.filter("not repeated")

    def report(name: str, keys: list[str]) -> DataFrame:
        rows = keyed.groupBy(*keys).agg(
            F.sum(F.when(~F.col("repeated"), F.col("sale_total_price"))).cast(MONEY_SUM).alias("total_revenue"),
            F.coalesce(F.sum(F.when(F.col("repeated"), F.col("sale_total_price"))), F.lit(0)).cast(MONEY_SUM).alias("repeated_revenue"))
        if name in SHORT_REPORTS:
            # A product among both the best and the worst rated has two rows.
            shown = REPORTS[name](once).select(*[F.col(k).alias(f"shown_{k}") for k in keys])
            rows = rows.join(shown, [F.col(k).eqNullSafe(F.col(f"shown_{k}")) for k in keys])
        text = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
        return rows.select(F.lit(name).alias("report_name"), text.alias("group_text"), "total_revenue", "repeated_revenue")

    return reduce(DataFrame.unionByName, [report(name, keys) for name, keys in REPORT_KEYS.items()])
