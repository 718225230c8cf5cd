"""Demand forecasts, seller discounts and customer scores on stored tables and small hand-made ones."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_same_rows
from kennel.operators import buyers, discounts, forecast
from kennel.plans import snowflake as jobs
from kennel.sources.tables import read_table
from pyspark.sql import functions as F

SALES = "sale_product_id bigint, sale_date date, sale_quantity int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_and_discounts_equal_their_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(jobs.customer_rfm_scores(spark, tables), buyers.RFM_SCORES_SQL, tables)
    assert_same_rows(jobs.seller_discount_audit(spark, tables), discounts.SELLER_DISCOUNTS_SQL, tables)


def test_scores_of_few_customers(spark):
    schema = "sale_customer_id bigint, sale_date date, sale_total_price decimal(12,2)"
    day = dt.date(2024, 1, 1)
    rows = [(c, day, Decimal(c)) for c in range(1, 6)] + [(6, day, None), (None, day, Decimal(9)), (7, None, Decimal(9))]
    got = {r.customer_id: tuple(r)[3:] for r in buyers.rfm_scores(spark.createDataFrame(rows, schema)).collect()}
    # Six customers: with k of them lower, the score is 1 + 5 * k // 6.
    assert got == {c: (Decimal(c % 6), 1, 1, 1 + 5 * (c % 6) // 6) for c in range(1, 7)}
    assert buyers.rfm_scores(spark.createDataFrame([], schema)).count() == 0


def test_discounts_of_two_sellers(spark):
    schema = ("sale_seller_id bigint, sale_product_id bigint, product_price decimal(12,2), sale_quantity int, "
              "sale_total_price decimal(12,2)")
    rows = [(1, 1, Decimal(10), 2, Decimal(20)), (2, 1, Decimal(10), 2, Decimal(0)), (2, 2, Decimal(0), 1, Decimal(3))]
    sellers = spark.createDataFrame([(1, "Ada", "Li")], "seller_id bigint, seller_first_name string, seller_last_name string")
    got = discounts.seller_discounts(spark.createDataFrame(rows, schema), sellers).collect()
    # Half of product 1's list value is given away; product 2 has none, so nothing is expected for it.
    assert {tuple(r) for r in got} == {(1, "Ada", "Li", 1, Decimal(20), Decimal(0), 0, 10.0),
                                       (2, None, None, 2, Decimal(20), Decimal(17), 1, 10.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecasts_beat_last_year_and_ignore_the_tested_year(spark, request, folder, tmp_path):
    fact = read_table(spark, request.getfixturevalue(folder), "sale_fact")
    rows = jobs.forecast_demand(fact, str(tmp_path / "coming"))
    got = {(r.product_id, r.forecast_month): r for r in rows.collect()}
    sales = fact.filter("sale_product_id is not null and sale_date is not null").collect()
    last = max(s.sale_date for s in sales)
    start = dt.date(last.year - (last.month < 12), last.month % 12 + 1, 1)
    months = [f"{start.year + (start.month + k - 1) // 12}-{(start.month + k - 1) % 12 + 1:02d}" for k in range(12)]
    sold = {}
    for s in sales:
        key = s.sale_product_id, f"{s.sale_date:%Y-%m}"
        sold[key] = sold.get(key, 0) + (s.sale_quantity or 0)
    assert set(got) == {(s.sale_product_id, m) for s in sales if s.sale_date < start for m in months}
    for (product, month), r in got.items():
        year_before = f"{int(month[:4]) - 1}{month[4:]}"
        assert (r.actual_quantity, r.last_year_quantity) == (sold.get((product, month), 0), sold.get((product, year_before), 0))
        assert 0 <= r.forecast_quantity < float("inf")
    error = lambda column: sum((r[column] - r.actual_quantity) ** 2 for r in got.values())
    assert error("forecast_quantity") <= 0.8 * error("last_year_quantity")

    changed = fact.withColumn("sale_quantity", F.when(F.col("sale_date") < F.lit(start), F.col("sale_quantity")).otherwise(99))
    again = jobs.forecast_demand(changed, str(tmp_path / "again"))
    assert {(r.product_id, r.forecast_month): round(r.forecast_quantity, 9) for r in again.collect()} == {
        key: round(r.forecast_quantity, 9) for key, r in got.items()}
    coming = spark.read.parquet(str(tmp_path / "coming"))
    assert coming.count() == 12 * len({s.sale_product_id for s in sales})
    assert coming.agg(F.min("forecast_month")).first()[0] > f"{last:%Y-%m}"


def test_forecasts_of_little_or_no_history(spark, tmp_path):
    day = dt.date(2024, 5, 3)
    for rows, n in [([], 0), ([(1, None, 3), (None, day, 3)], 0), ([(1, day, 3)], 0), ([(1, day.replace(year=2020), None), (2, day, 1)], 12)]:
        got = jobs.forecast_demand(spark.createDataFrame(rows, SALES), str(tmp_path / f"{len(rows)}-{n}")).collect()
        assert len(got) == n and all(r.forecast_quantity == 0 for r in got)
    steady = [(1, dt.date(2020 + k // 12, k % 12 + 1, 5), 4) for k in range(48)]
    got = forecast.forecast_year(forecast.monthly_demand(spark.createDataFrame(steady, SALES)), 2024 * 12).collect()
    assert [round(r.forecast_quantity, 6) for r in got] == [4.0] * 12
