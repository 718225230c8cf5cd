"""Reports match their DuckDB statements on the stored wide table, plus hand-checked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_same_rows
from kennel.operators import reports as R
from kennel.schema import WIDE_SCHEMA
from kennel.sources.tables import read_table


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_report_matches_sql(spark, sf001, name):
    wide = read_table(spark, sf001, "sale_records")
    assert_same_rows(R.REPORTS[name](wide), R.REPORT_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    wide = read_table(spark, odd, "sale_records")
    assert_same_rows(R.REPORTS[name](wide), R.REPORT_SQL[name], odd)


def _six_sales(spark):
    base = {c.name: None for c in WIDE_SCHEMA.fields}
    rows = []
    spec = [
        (1, dt.date(2020, 11, 5), 1, 10, "Food", "4.00", 2, "100.00"),
        (2, dt.date(2020, 12, 1), 1, 10, "Food", "4.00", 1, "50.01"),
        (3, dt.date(2020, 12, 31), 2, 11, "Toy", "0.90", 3, "100.00"),
        (4, dt.date(2021, 2, 14), 2, 12, "Toy", "1.00", 3, "0.00"),
        (5, dt.date(2021, 5, 1), 3, 11, "Toy", "0.90", 1, "30.00"),
        (6, dt.date(2021, 12, 9), 3, 13, "Cage", "3.99", 4, "130.00"),
    ]
    for iid, day, cust, prod, cat, rating, qty, total in spec:
        row = dict(base)
        row.update(internal_id=iid, sale_date=day, sale_customer_id=cust, sale_product_id=prod,
                   product_category=cat, product_rating=Decimal(rating), sale_quantity=qty,
                   sale_total_price=Decimal(total), product_price=Decimal("10.00"))
        rows.append(row)
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def test_rounding_and_growth_by_hand(spark):
    wide = _six_sales(spark)
    cats = {r.product_category: r for r in R.revenue_by_category(wide).collect()}
    assert cats["Food"].avg_sale_amount == 75.01  # 150.01 / 2 = 75.005 rounds away from zero
    assert cats["Toy"].avg_sale_amount == 43.33
    years = {r.sale_year: r for r in R.yearly_sales(wide).collect()}
    assert years[2020].total_revenue == Decimal("250.01")
    assert years[2021].revenue_growth_pct == -36.0
    assert years[2020].revenue_growth_pct is None
    months = {r.month_number: r for r in R.avg_order_by_month(wide).collect()}
    assert months[12].number_of_orders == 3 and months[12].avg_order_amount == 93.34
    assert months[5].month_name == "May      "
    bands = [(r.rating_bucket, r.number_of_sales) for r in R.rating_vs_sales(wide).collect()]
    assert bands == [("0.0 - 0.9", 2), ("1.0 - 1.9", 1), ("3.0 - 3.9", 1), ("4.0 - 5.0", 2)]


def test_register_reports_replaces_views(spark, sf0001):
    wide = read_table(spark, sf0001, "sale_records")
    first = {r.view_name for r in R.register_reports(spark, wide).collect()}
    again = {r.view_name for r in R.register_reports(spark, wide).collect()}
    assert first == again == set(R.REPORTS)
    via_sql = spark.sql("SELECT * FROM report_revenue_by_category").collect()
    direct = R.revenue_by_category(wide).collect()
    assert sorted(map(tuple, via_sql)) == sorted(map(tuple, direct))
