"""Profiling: exact counts against DuckDB, estimates within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from kennel.operators import profile as P
from kennel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_profiles_match_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    rows = read_table(spark, tables_dir, "sale_csv_rows")
    assert P.id_like_columns(rows) == ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]
    assert_same_rows(P.cardinality(rows), P.PROFILE_CARDINALITY_SQL, tables_dir)
    assert_same_rows(P.cardinality_by_file(rows), P.PROFILE_CARDINALITY_BY_FILE_SQL, tables_dir)
    assert_same_rows(P.key_agreement(rows), P.PROFILE_KEY_AGREEMENT_SQL, tables_dir)


def test_key_agreement_edge_cases(spark):
    # Made-up id texts: padding and signs agree, nulls and junk never do.
    rows = spark.createDataFrame(
        [("f", " 7", "+7", "007", "7"), ("f", None, None, None, None), ("f", "x", "x", "x", "x"),
         ("f", "1", "1", "1", "0"), ("g", "-2", "-2", "-2", "-2")],
        "source_file string, id string, sale_customer_id string, sale_seller_id string, sale_product_id string")
    got = {r.source_file: (r.rows, r.agreeing_rows) for r in P.key_agreement(rows).collect()}
    assert got == {"f": (4, 1), "g": (1, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_within_five_percent(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    wide = read_table(spark, tables_dir, "sale_records")
    for parts in (1, 7):
        est = {r.column_name: r.approx_distinct for r in P.approx_cardinality(wide.repartition(parts)).collect()}
        for c, v in est.items():
            exact = wide.select(F.count_distinct(c)).first()[0]
            assert abs(v - exact) <= 0.05 * exact, (c, v, exact)
    monthly = P.approx_monthly_unique_customers(wide).collect()
    exact = {(r.y, r.m): (r.n, r.u) for r in wide.groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sale_customer_id").alias("u")).collect()}
    assert len(monthly) == len(exact)
    for r in monthly:
        n, u = exact[(r.sale_year, r.sale_month)]
        assert r.number_of_sales == n
        assert abs(r.approx_unique_customers - u) <= 0.05 * u
