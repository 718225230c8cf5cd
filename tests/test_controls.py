"""Control totals of marts, marts that are replaced together, and revenue without repeated exports."""

from collections import Counter
from decimal import Decimal

import pytest
from conftest import duck_connect
from kennel.operators import quality
from kennel.operators.reconcile import CONTROLS, reconcile
from kennel.operators.reports import REPORT_SQL
from kennel.operators.repeats import REPORT_KEYS, SHORT_REPORTS
from kennel.plans import marts, reports
from kennel.sources.tables import read_star
from pyspark.sql import functions as F


def _builders(tables: dict, fact=None) -> dict:
    return marts.mart_builders(fact if fact is not None else tables["sale_fact"], tables["customer_dim"], tables["product_dim"],
                               tables["store_dim"], tables["supplier_dim"])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_all_marts_balance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {r.mart_name: r for r in marts.warehouse_reconcile(spark, tables).collect()}
    assert set(rows) == set(CONTROLS) and all(r.balanced for r in rows.values())
    con = duck_connect(tables)
    left_out, revenue = con.sql("""SELECT count(*), coalesce(sum(sale_total_price), 0) FROM sale_fact
        WHERE sale_product_id IS NULL OR sale_supplier_id IS NULL OR sale_product_id NOT IN (SELECT product_id FROM product_dim)
           OR sale_supplier_id NOT IN (SELECT supplier_id FROM supplier_dim)""").fetchall()[0]
    supplier = rows["supplier_sales_report"]
    assert (supplier.left_out_sales, supplier.left_out_revenue) == (left_out, revenue)
    assert {r.fact_revenue for r in rows.values()} == {con.sql("SELECT sum(sale_total_price) FROM sale_fact").fetchall()[0][0]}


def test_damaged_marts_do_not_balance(spark, sf0001, tmp_path):
    tables = read_star(spark, sf0001)
    dimensions = {f"{n}_id": tables[f"{n}_dim"] for n in ("customer", "product", "store", "supplier")}
    marts.publish_marts(spark, _builders(tables), str(tmp_path))
    stored = marts.read_marts(spark, str(tmp_path))
    # Made-up damage: a row lost, one doubled, and revenue changed.
    lost = stored["store_sales_report"].orderBy("store_id").limit(stored["store_sales_report"].count() - 1)
    doubled = stored["time_sales_report"].unionByName(stored["time_sales_report"].limit(1))
    changed = stored["sale_report"].withColumn("total_sales_revenue", F.col("total_sales_revenue") + F.when(F.col("sales_rank") == 1, 1).otherwise(0))
    found = reconcile({**stored, "store_sales_report": lost, "time_sales_report": doubled, "sale_report": changed}, tables["sale_fact"], dimensions)
    assert {r.mart_name for r in found.filter("not balanced").collect()} == {"store_sales_report", "time_sales_report", "sale_report"}
    nothing = marts.mart_builders(tables["sale_fact"].limit(0), *(dimensions[f"{n}_id"] for n in ("customer", "product", "store", "supplier")))
    marts.publish_marts(spark, nothing, str(tmp_path))
    empty = reconcile(marts.read_marts(spark, str(tmp_path)), tables["sale_fact"].limit(0), dimensions)
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, 0, Decimal(0), 0, Decimal(0), Decimal(0), True)}


def test_readers_find_old_marts_until_all_new_ones_are_complete(spark, sf0001, tmp_path):
    folder, tables = str(tmp_path), read_star(spark, sf0001)
    assert marts.read_marts(spark, folder) == {}
    revenue = lambda: {name: df.agg(F.sum(CONTROLS[name][0])).first()[0] for name, df in marts.read_marts(spark, folder).items()}
    marts.publish_marts(spark, _builders(tables, tables["sale_fact"].filter("sale_date < '2022-01-01'")), folder)
    old = revenue()

    def failing():
        raise RuntimeError("made to fail")

    with pytest.raises(RuntimeError, match="made to fail"):
        marts.publish_marts(spark, {**_builders(tables), "mart_product_quality": failing}, folder)
    assert revenue() == old and len(old) == 6
    marts.publish_marts(spark, _builders(tables), folder)
    assert all(new > old[name] for name, new in revenue().items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_without_repeats_equals_reports_over_single_sales(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duck_connect(tables)
    columns = [c for c, *_ in con.execute("DESCRIBE sale_records").fetchall() if c != "internal_id"]
    total = con.sql("SELECT sum(sale_total_price) FROM sale_records").fetchall()[0][0]
    con.execute(f"CREATE TEMP TABLE single AS SELECT min(internal_id) AS internal_id, {', '.join(columns)} FROM sale_records GROUP BY ALL")
    con.execute("DROP VIEW sale_records; CREATE TEMP VIEW sale_records AS SELECT * FROM single")
    rows = reports.revenue_without_repeats(spark, tables).collect()
    for name in REPORT_KEYS:
        own = [r for r in rows if r.report_name == name]
        want = con.sql(REPORT_SQL[name])
        money = want.columns.index("total_spent" if "total_spent" in want.columns else "total_revenue")
        assert Counter(r.total_revenue for r in own) == Counter(r[money] for r in want.fetchall())
        if name not in SHORT_REPORTS:
            assert sum((r.total_revenue or 0) + r.repeated_revenue for r in own) == total
    assert {r.group_text for r in rows if r.report_name == "report_yearly_sales"} == {str(y) for y, in con.sql("SELECT DISTINCT year(sale_date) FROM sale_records").fetchall()}


def test_repeats_are_all_rows_but_the_first(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", "x"), (4, "b", "x"), (5, "a", None), (6, "A", None)]
    wide = spark.createDataFrame(rows, "internal_id bigint, name string, state string").repartition(3)
    assert sorted(r.internal_id for r in quality.repeated_sales(wide).collect()) == [2, 5]
