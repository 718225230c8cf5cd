"""The batch warehouse build: stored tables, their sizes, and marts over the row-keyed star."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from conftest import assert_same_rows, duck_connect
from kennel.operators import marts as M
from kennel.operators import snowflake as S
from kennel.plans.marts import build_warehouse
from kennel.sources.tables import read_table

STORED_AS = {"dim_customer_pet": "pet_dim", "dim_customer": "customer_dim", "dim_store": "store_dim",
             "dim_supplier": "supplier_dim", "dim_product": "product_dim", "dim_seller": "seller_dim",
             "fact_sale": "sale_fact"}


def test_build_and_rerun(spark, sf0001, tmp_path):
    wide = read_table(spark, sf0001, "sale_records")
    n = pq.read_metadata(f"{sf0001}/sale_records.parquet").num_rows
    months = {(d.year, d.month) for d in pq.read_table(f"{sf0001}/sale_records.parquet").column("sale_date")
              .to_pylist() if d is not None}
    for _ in range(2):  # a rerun replaces every table
        counts = {r.table_name: r.row_count for r in build_warehouse(spark, wide, str(tmp_path)).collect()}
        assert counts == {**{t: n for t in STORED_AS}, "sale_report": n, "customer_sales_report": n,
                          "store_sales_report": n, "supplier_sales_report": n, "product_quality_report": n,
                          "time_sales_report": len(months)}
    # The stored marts equal the mart statements evaluated over the row-keyed projections,
    # and every stored file holds its rows in the mart's sort order.
    con = duck_connect(sf0001)
    for table, stored in STORED_AS.items():
        con.execute(f"CREATE OR REPLACE VIEW {stored} AS {S.PROJECTION_SQL[table]}")
    for mart, (table, order) in M.MART_STORAGE.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/marts/{table}"), M.MART_SQL[mart], sf0001, con)
        for part in glob.glob(f"{tmp_path}/marts/{table}/*.parquet"):
            keys = list(zip(*[pq.read_table(part, columns=[c]).column(c).to_pylist() for c in order]))
            assert keys == sorted(keys), (table, part)
