"""Physical plans: work stays in JVM expressions and scans read only the columns they need."""

from __future__ import annotations

import pytest

from kennel.operators import cleaning as C
from kennel.operators import marts as M
from kennel.operators import profile as P
from kennel.operators import quality as Q
from kennel.operators import reports as R
from kennel.operators import snowflake as S
from kennel.sources.tables import read_star, read_table
from kennel.streaming.decode import decode

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plans(spark, tables_dir):
    wide = read_table(spark, tables_dir, "sale_records")
    rows = read_table(spark, tables_dir, "sale_csv_rows")
    t = read_star(spark, tables_dir)
    out = {name: op(wide) for name, op in R.REPORTS.items()}
    out.update({
        "denormalize": S.denormalize(t["sale_fact"], t["customer_dim"], t["pet_dim"], t["seller_dim"],
                                     t["product_dim"], t["store_dim"], t["supplier_dim"]),
        "time_sales": M.time_sales(t["sale_fact"]),
        "check_unique": Q.check_unique(wide),
        "check_foreign_keys": Q.check_foreign_keys(t),
        "repeated": Q.check_repeated_sales(wide),
        "validate": C.validate_required(rows),
        "parse_dates": C.parse_date_columns(rows),
        "cardinality": P.cardinality(rows),
        "approx": P.approx_cardinality(wide),
        "decode": decode(read_table(spark, tables_dir, "sale_messages")),
    })
    return out


def test_no_python_evaluation(spark, sf0001):
    for name, df in _plans(spark, sf0001).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["report_top10_products_by_sales", "report_monthly_sales", "report_top5_stores"])
def test_reports_prune_columns(spark, sf0001, name):
    plan = _plan(R.REPORTS[name](read_table(spark, sf0001, "sale_records")))
    assert "product_description" not in plan
    assert "supplier_address" not in plan


def test_aggregates_are_partial_before_the_exchange(spark, sf0001):
    plan = _plan(R.top10_products_by_sales(read_table(spark, sf0001, "sale_records")))
    assert plan.count("HashAggregate") >= 2
    assert "TakeOrderedAndProject" in plan
