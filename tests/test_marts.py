"""Marts and the distributed numbering that ranks them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from kennel.operators import marts as M
from kennel.operators.keys import assign_sequence, rank_rows
from kennel.sources.tables import read_star

MARTS = {
    "mart_product_sales": lambda t: M.product_sales(t["sale_fact"], t["product_dim"]),
    "mart_customer_sales": lambda t: M.customer_sales(t["sale_fact"], t["customer_dim"]),
    "mart_time_sales": lambda t: M.time_sales(t["sale_fact"]),
    "mart_store_sales": lambda t: M.store_sales(t["sale_fact"], t["store_dim"]),
    "mart_supplier_sales": lambda t: M.supplier_sales(t["sale_fact"], t["product_dim"], t["supplier_dim"]),
    "mart_product_quality": lambda t: M.product_quality(t["sale_fact"], t["product_dim"]),
}


@pytest.mark.parametrize("name", sorted(MARTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_sql(spark, folder, name, request):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(MARTS[name](read_star(spark, tables_dir)), M.MART_SQL[name], tables_dir)


def test_sequence_matches_row_number_for_any_split(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    want = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy(F.desc("g"), "k")).alias("n"))
            .collect()}
    for parts in (1, 3, 16):
        got = assign_sequence(df.repartition(parts), [F.desc("g"), F.col("k")], "n", num_partitions=parts)
        assert {r.k: r.n for r in got.collect()} == want


def test_sequence_on_hot_key_and_empty_input(spark):
    # A third of the rows share one ordering value; the unique tie-breaker still gives 1..n.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("v"), "id")
    got = rank_rows(df, [F.col("v"), F.col("id")], "r").select("r").collect()
    assert sorted(r.r for r in got) == list(range(1, 3001))
    empty = rank_rows(df.limit(0), [F.col("v")], "r")
    assert empty.count() == 0 and empty.schema["r"].dataType.simpleString() == "bigint"


def test_time_mart_golden(spark):
    rows = [(1, dt.date(2020, 11, 5), "100.00"), (2, dt.date(2020, 12, 1), "50.01"),
            (3, dt.date(2020, 12, 31), "100.00"), (4, dt.date(2021, 2, 14), "0.00"),
            (5, dt.date(2021, 5, 1), "30.00"), (6, dt.date(2021, 12, 9), "130.00"), (7, None, "5.00")]
    fact = spark.createDataFrame([(i, d, 1, Decimal(p)) for i, d, p in rows],
                                 "sale_id bigint, sale_date date, sale_quantity int, sale_total_price decimal(12,2)")
    out = {r.sale_year_month: r for r in M.time_sales(fact).collect()}
    assert list(sorted(out)) == ["2020-11", "2020-12", "2021-02", "2021-05", "2021-12"]
    assert out["2020-12"].revenue_cumulative_ytd == Decimal("250.01")
    assert out["2020-12"].revenue_mom_change == 50.01
    assert out["2021-02"].revenue_cumulative_ytd == Decimal("0.00")
    assert out["2021-02"].prev_month_revenue == Decimal("150.01")
    assert out["2021-02"].revenue_mom_change == -100.0
    assert out["2021-05"].revenue_mom_change is None
    assert out["2021-12"].revenue_mom_change == 333.33
    assert out["2020-11"].prev_month_revenue is None


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from kennel.operators import reports as R
    from kennel.sources.tables import read_table

    def collect_all():
        t = read_star(spark, sf001)
        wide = read_table(spark, sf001, "sale_records")
        out = {name: sorted(map(tuple, build(t).collect())) for name, build in MARTS.items()}
        out["yearly"] = sorted(map(tuple, R.yearly_sales(wide).collect()))
        out["top10"] = [tuple(r) for r in R.top10_products_by_sales(wide.repartition(5)).collect()]
        return out

    before = collect_all()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = collect_all()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_rank_ordered_mart_files_hold_disjoint_ascending_ranges(spark, sf001):
    from pyspark.sql import functions as F

    from kennel.plans.marts import mart_customer_sales

    stored = mart_customer_sales(spark, sf001)
    spans = stored.groupBy(F.input_file_name().alias("f")).agg(F.min("spending_rank"), F.max("spending_rank")).orderBy("f").collect()
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
