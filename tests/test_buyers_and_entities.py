"""Recommendations, cohorts and the entity-keyed snowflake against plain Python and DuckDB."""

import random
import unicodedata
from collections import defaultdict

import pytest
from conftest import assert_same_rows
from kennel.operators import buyers, entities
from kennel.plans import snowflake as jobs
from kennel.schema import DIMENSIONS
from pyspark.sql import functions as F

FACT = "sale_customer_id bigint, sale_product_id bigint"


@pytest.mark.parametrize("part_products", [buyers.PART_PRODUCTS, 7])
def test_also_bought_equals_brute_force(spark, part_products):
    rng = random.Random(1)
    # One customer has bought every product, one product is in most baskets.
    rows = [(1, p) for p in range(60)] + [(c, rng.choice([0, rng.randrange(60)])) for c in range(40) for _ in range(6)]
    rows += [(None, 3), (5, None), (900, 901), *rows[:20]]
    owners = defaultdict(set)
    for c, p in rows:
        if c is not None and p is not None:
            owners[p].add(c)
    want = set()
    for p in owners:
        shared = [(len(owners[p] & owners[o]), len(owners[p] | owners[o]), o) for o in owners if o != p]
        best = sorted((x for x in shared if x[0]), key=lambda x: (-x[0] / x[1], x[2]))[:10]
        want |= {(p, o, k, n, n / united) for k, (n, united, o) in enumerate(best, 1)}
    got = buyers.also_bought(spark.createDataFrame(rows, FACT).repartition(3), part_products=part_products).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommendations_and_cohorts_equal_their_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(jobs.product_also_bought(spark, tables), buyers.ALSO_BOUGHT_SQL, tables)
    assert_same_rows(jobs.customer_cohort_retention(spark, tables), buyers.COHORT_RETENTION_SQL, tables)


def test_cohorts_by_hand(spark):
    rows = [(1, "2020-01-05", "10.00"), (1, "2020-01-20", None), (1, "2021-02-01", "5.00"), (2, "2020-01-31", None),
            (3, "2020-02-01", None), (None, "2019-01-01", "1.00"), (4, None, "1.00")]
    fact = spark.createDataFrame(rows, "sale_customer_id bigint, sale_date string, sale_total_price string").selectExpr(
        "sale_customer_id", "cast(sale_date as date) as sale_date", "cast(sale_total_price as decimal(12,2)) as sale_total_price")
    got = [(r[0], r[1], r[2], r[3], r[4], r[5] and float(r[5])) for r in buyers.cohort_retention(fact).orderBy("cohort_month", "months_since").collect()]
    assert got == [("2020-01", 0, 2, 2, 1.0, 10.0), ("2020-01", 13, 2, 1, 0.5, 5.0), ("2020-02", 0, 1, 1, 1.0, None)]


def _place(row: dict, columns: list[str]) -> tuple:
    controls = "".join(map(chr, range(33)))
    return tuple(row[c] and unicodedata.normalize("NFC", row[c]).lower().strip(controls) for c in columns)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_entity_star_equals_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/sale_records.parquet").collect()]
    keys = {t: (lambda r, c=c: r[c]) for t, c in entities.BY_SOURCE_ID.items()}
    keys |= {t: (lambda r, c=c: _place(r, c)) for t, c in entities.BY_PLACE.items()}
    first = {t: {} for t in keys}
    for row in sorted(rows, key=lambda r: r["internal_id"]):
        for t, key in keys.items():
            first[t].setdefault(key(row), row)
    got = {r.sale_id: r.asDict() for r in jobs.star_entity_build(spark, tables).collect()}
    assert len(got) == len(rows)
    for row in rows:
        own = got[row["internal_id"]]
        for t, key in keys.items():
            assert all(own[a] == first[t][key(row)][a] for a in DIMENSIONS[t][1])
        assert all(own[c] == row[c] for c in ("sale_date", "sale_quantity", "sale_total_price", "pet_category", "sale_customer_id"))
        assert own["sale_store_id"] == first["dim_store"][keys["dim_store"](row)]["internal_id"]
        assert own["sale_supplier_id"] == first["dim_supplier"][keys["dim_supplier"](row)]["internal_id"]


def test_entity_star_is_replaced_by_a_rerun(spark, sf0001, tmp_path):
    wide = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    for _ in range(2):
        star = jobs.build_entity_star(wide.repartition(5), str(tmp_path))
    assert star["fact_sale"].count() == wide.count()
    for table, (key, _) in DIMENSIONS.items():
        assert star[table].count() == star[table].select(F.count_distinct(key)).first()[0]
