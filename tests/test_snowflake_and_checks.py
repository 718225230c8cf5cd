"""Snowflake projections, denormalization and constraint checks against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from kennel.operators import quality
from kennel.operators import snowflake as S
from kennel.sources.tables import read_star, read_table


@pytest.mark.parametrize("table", sorted(S.PROJECTIONS))
def test_projection_matches_sql(spark, sf001, table):
    wide = read_table(spark, sf001, "sale_records")
    assert_same_rows(S.PROJECTIONS[table](wide), S.PROJECTION_SQL[table], sf001)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_star_denormalize_matches_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = read_star(spark, tables_dir)
    out = S.denormalize(t["sale_fact"], t["customer_dim"], t["pet_dim"], t["seller_dim"],
                        t["product_dim"], t["store_dim"], t["supplier_dim"])
    assert out.count() == t["sale_fact"].count()
    assert_same_rows(out, S.STAR_DENORMALIZE_SQL, tables_dir)


def test_split_star_rejoins_losslessly(spark, sf0001):
    wide = read_table(spark, sf0001, "sale_records")
    star = S.split_star(wide)
    back = S.denormalize(star["fact_sale"], star["dim_customer"], star["dim_customer_pet"], star["dim_seller"],
                         star["dim_product"], star["dim_store"], star["dim_supplier"])
    cols = [c for c in back.columns if c != "sale_id"]
    original = wide.withColumnRenamed("internal_id", "sale_id").select("sale_id", *cols)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checks_match_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = read_star(spark, tables_dir)
    assert_same_rows(quality.check_not_null({n: t[n] for n in quality.STORED_DIMENSIONS}),
                     quality.CHECK_NOT_NULL_SQL, tables_dir)
    assert_same_rows(quality.check_unique(read_table(spark, tables_dir, "sale_records")),
                     quality.CHECK_UNIQUE_SQL, tables_dir)
    assert_same_rows(quality.check_foreign_keys(t), quality.CHECK_FOREIGN_KEYS_SQL, tables_dir)


def test_checks_find_planted_violations(spark):
    # Made-up rows: a repeated email differing only by case, a null mandatory name and an orphan key.
    dims = {
        "customer_dim": spark.createDataFrame(
            [(1, "Ann", None, 30, "a@x.test", "Chile", None, 10), (2, "Bo", "Li", 40, "A@x.test", "Chile", None, 99)],
            "customer_id bigint, customer_first_name string, customer_last_name string, customer_age int, "
            "customer_email string, customer_country string, customer_postal_code string, customer_pet_id bigint"),
        "pet_dim": spark.createDataFrame([(10, "cat", "Tom", "Tabby")],
                                         "pet_id bigint, customer_pet_type string, customer_pet_name string, "
                                         "customer_pet_breed string"),
    }
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.check_not_null(dims).collect()}
    assert nulls == {("customer_dim", "customer_last_name"): 1}
    fact = spark.createDataFrame([(1, 1, None), (2, 3, None), (3, 3, None)],
                                 "sale_id bigint, sale_customer_id bigint, sale_seller_id bigint")
    tables = {**dims, "sale_fact": fact}
    for name, col in [("seller_dim", "seller_id"), ("product_dim", "product_id"), ("store_dim", "store_id"),
                      ("supplier_dim", "supplier_id")]:
        tables[name] = spark.createDataFrame([], f"{col} bigint")
    fact = fact.selectExpr("*", "CAST(NULL AS BIGINT) sale_product_id", "CAST(NULL AS BIGINT) sale_store_id",
                           "CAST(NULL AS BIGINT) sale_supplier_id")
    tables["sale_fact"] = fact
    orphans = {(r.fk_column, r.key_value): r.child_rows for r in quality.check_foreign_keys(tables).collect()}
    assert orphans == {("sale_fact.sale_customer_id", 3): 2, ("customer_dim.customer_pet_id", 99): 1}
    wide = spark.createDataFrame([(1, "a@x.test"), (2, "A@x.test"), (3, "a@x.test"), (3, None), (4, None)],
                                 "internal_id bigint, customer_email string")
    dup = {(r.column_name, r.value): r.occurrences
           for r in quality.check_unique(wide, ["internal_id", "customer_email"]).collect()}
    assert dup == {("internal_id", "3"): 2, ("customer_email", "a@x.test"): 2}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repeated_sales_match_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    out = quality.check_repeated_sales(read_table(spark, tables_dir, "sale_records"))
    assert_same_rows(out, quality.CHECK_REPEATED_SALES_SQL, tables_dir)


def test_repeated_sales_with_a_hot_group(spark):
    # Made-up rows: one sale copied many times, one copied once with a null field, one unique.
    rows = [(i, "a", None) for i in range(1, 40)] + [(40, "b", None), (41, "b", None), (42, "c", "x")]
    wide = spark.createDataFrame(rows, "internal_id bigint, product_name string, store_state string")
    for c in ["id", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity"]:
        wide = wide.withColumn(c, F.lit(None).cast("bigint"))
    wide = wide.withColumn("sale_date", F.lit(None).cast("date")).withColumn(
        "sale_total_price", F.lit(None).cast("decimal(12,2)"))
    got = sorted((r.first_internal_id, r.last_internal_id, r.copies)
                 for r in quality.check_repeated_sales(wide).collect())
    assert got == [(1, 39, 39), (40, 41, 2)]
