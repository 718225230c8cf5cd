"""Mart jobs over the stored entity-keyed star, and the whole batch warehouse build.

Each mart job computes its mart, stores it sorted under its table name in a fresh folder of
the shared working area (replacing any earlier version there) and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.operators import marts as M
from kennel.operators.reconcile import reconcile
from kennel.operators.snowflake import split_star
from kennel.schema import STAR_WRITE_LEVELS, STAR_WRITE_ORDER
from kennel.session import scratch_scope, work_dir
from kennel.sources.sinks import read_back, write_sorted, write_tables
from kennel.sources.tables import read_star, read_table
from kennel.sources.versions import current_version, publish_version


def store_mart(spark: SparkSession, mart_name: str, df: DataFrame, target_dir: str) -> DataFrame:
    """Overwrite the mart's table under target_dir, sorted by its rank or period, and read it back."""
    table, order = M.MART_STORAGE[mart_name]
    path = f"{target_dir.rstrip('/')}/{table}"
    write_sorted(df, path, order)
    return read_back(spark, path)


def _run(spark: SparkSession, mart_name: str, build) -> DataFrame:
    """Store one entity mart and return it. Entities number far fewer than sales, so ranks are returned as int."""
    target = work_dir(spark, "marts")
    with scratch_scope(spark):
        mart = store_mart(spark, mart_name, build(), target)
    return mart.withColumns({c: F.col(c).cast("int") for c in mart.columns if c.endswith("_rank") or "_rank_" in c})


def mart_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_product_sales", lambda: M.product_sales(t["sale_fact"], t["product_dim"]))


def mart_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_customer_sales", lambda: M.customer_sales(t["sale_fact"], t["customer_dim"]))


def mart_time_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_time_sales", lambda: M.time_sales(t["sale_fact"]))


def mart_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_store_sales", lambda: M.store_sales(t["sale_fact"], t["store_dim"]))


def mart_supplier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_supplier_sales",
                lambda: M.supplier_sales(t["sale_fact"], t["product_dim"], t["supplier_dim"]))


def mart_product_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return _run(spark, "mart_product_quality", lambda: M.product_quality(t["sale_fact"], t["product_dim"]))


def build_warehouse(spark: SparkSession, wide: DataFrame, target_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Split the wide table into the seven row-keyed snowflake tables, store them parents first,
    read them back and store the six marts computed over them.

    Each projection scans only its own columns of the wide table, so the seven writes together
    read the input about once. The marts depend only on the stored star, so up to
    `parallel_jobs` of them run as concurrent Spark jobs. Reruns overwrite every table.
    Returns table_name and row_count for each stored table.
    """
    paths = write_tables(split_star(wide), f"{target_dir}/star", STAR_WRITE_LEVELS, parallel_jobs=parallel_jobs)
    star = {name: read_back(spark, path) for name, path in paths.items()}
    builders = mart_builders(star["fact_sale"], star["dim_customer"], star["dim_product"], star["dim_store"], star["dim_supplier"])
    stored = {**star, **store_marts(spark, builders, f"{target_dir}/marts", parallel_jobs)}
    counts = [(name, df.count()) for name, df in stored.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def mart_builders(fact: DataFrame, customer: DataFrame, product: DataFrame, store: DataFrame,
                  supplier: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """What computes each of the six marts over a star."""
    return {
        "mart_product_sales": lambda: M.product_sales(fact, product),
        "mart_customer_sales": lambda: M.customer_sales(fact, customer),
        "mart_time_sales": lambda: M.time_sales(fact),
        "mart_store_sales": lambda: M.store_sales(fact, store),
        "mart_supplier_sales": lambda: M.supplier_sales(fact, product, supplier),
        "mart_product_quality": lambda: M.product_quality(fact, product),
    }


def store_marts(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], target_dir: str,
                parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Compute and store marts, up to parallel_jobs at once, and return the stored tables by table name."""
    def build(name: str) -> tuple[str, DataFrame]:
        with scratch_scope(spark):
            return M.MART_STORAGE[name][0], store_mart(spark, name, builders[name](), target_dir)

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return dict(pool.map(build, builders))


def publish_marts(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], folder: str) -> None:
    """Rebuild all marts under `folder`. Readers find the old ones until all new ones are complete, also if this fails."""
    publish_version(spark, folder, lambda path: store_marts(spark, builders, path))


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The marts last published under `folder`, by table name; none before the first."""
    path = current_version(spark, folder)
    return {table: read_back(spark, f"{path}/{table}") for table, _ in M.MART_STORAGE.values()} if path else {}


def warehouse_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each mart, built, stored and read back, holds all rows and revenue of the stored fact."""
    t = read_star(spark, tables_dir)
    folder = work_dir(spark, "reconciled-marts")
    publish_marts(spark, mart_builders(t["sale_fact"], t["customer_dim"], t["product_dim"], t["store_dim"], t["supplier_dim"]), folder)
    dimensions = {"customer_id": t["customer_dim"], "product_id": t["product_dim"], "store_id": t["store_dim"], "supplier_id": t["supplier_dim"]}
    return reconcile(read_marts(spark, folder), t["sale_fact"], dimensions)


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(spark, read_table(spark, tables_dir, "sale_records"), work_dir(spark, "warehouse"))


# Rows stored by a warehouse build over sale_records: the row-keyed star and entity marts have
# one row per sale, the time mart one per calendar month with sales.
WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count FROM sale_records" for t in STAR_WRITE_ORDER]
    + [f"SELECT '{M.MART_STORAGE[m][0]}' AS table_name, count(*) AS row_count FROM sale_records"
       for m in M.MART_STORAGE if m != "mart_time_sales"]
    + ["SELECT 'time_sales_report' AS table_name, count(DISTINCT (year(sale_date), month(sale_date))) AS row_count "
       "FROM sale_records WHERE sale_date IS NOT NULL"]
)
