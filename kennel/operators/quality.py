"""Constraint checks that a relational store would enforce but parquet tables do not.

Each check is one set-based job that reports violations as rows, so it runs over whole tables
and never collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schema import DIMENSIONS, SOURCE_FIELDS

# Dimension columns that may hold nulls; every other dimension column is mandatory.
NULLABLE_DIMENSION_COLUMNS = {
    "customer_email", "customer_postal_code", "product_weight", "store_state", "store_phone",
    "store_email", "supplier_email", "supplier_phone", "seller_email", "seller_postal_code",
}

# Columns of the wide table that must not repeat: the key and six contact columns.
UNIQUE_WIDE_COLUMNS = ["internal_id", "customer_email", "seller_email", "store_phone", "store_email",
                       "supplier_email", "supplier_phone"]


def _stack(pairs: list[tuple[str, str]], name_col: str, value_col: str) -> str:
    args = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {args}) AS ({name_col}, {value_col})"


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Mandatory columns that hold nulls: table_name, column_name, null_count.

    One aggregate pass per table counts nulls of all its mandatory columns at once.
    """
    parts = []
    for table, df in tables.items():
        cols = [c for c in df.columns if c not in NULLABLE_DIMENSION_COLUMNS]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.selectExpr(_stack([(c, f"`{c}`") for c in cols], "column_name", "null_count"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                    F.col("null_count").cast("bigint").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("null_count") > 0)


def check_unique(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-null values that occur in more than one row: column_name, value, occurrences.

    All checked columns are stacked into (column, value) pairs and counted in one shuffle;
    partial aggregation collapses a hot value inside each task before the exchange.
    """
    columns = columns or UNIQUE_WIDE_COLUMNS
    pairs = wide.selectExpr(_stack([(c, f"CAST(`{c}` AS STRING)") for c in columns], "column_name", "value"))
    return (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


# Foreign key edges of the stored snowflake: child table, child column, parent table, parent key.
FOREIGN_KEYS = [
    ("sale_fact", "sale_customer_id", "customer_dim", "customer_id"),
    ("sale_fact", "sale_seller_id", "seller_dim", "seller_id"),
    ("sale_fact", "sale_product_id", "product_dim", "product_id"),
    ("sale_fact", "sale_store_id", "store_dim", "store_id"),
    ("sale_fact", "sale_supplier_id", "supplier_dim", "supplier_id"),
    ("customer_dim", "customer_pet_id", "pet_dim", "pet_id"),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child key values with no parent row: fk_column ('table.column'), key_value, child_rows.

    Child keys are counted first (partial aggregation shrinks the fact to its distinct keys),
    then anti-joined to the parent keys. A null child key is allowed and never reported.
    """
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        counted = (
            tables[child].select(F.col(col).alias("key_value")).filter(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parents = tables[parent].select(F.col(key).alias("key_value"))
        orphans = counted.join(parents, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{col}").alias("fk_column"),
                                    F.col("key_value").cast("bigint").alias("key_value"), "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Stored dimension tables and their columns, in stored order.
STORED_DIMENSIONS: dict[str, list[str]] = {
    "customer_dim": ["customer_id", *DIMENSIONS["dim_customer"][1], "customer_pet_id"],
    "pet_dim": ["pet_id", *DIMENSIONS["dim_customer_pet"][1]],
    "product_dim": ["product_id", *DIMENSIONS["dim_product"][1]],
    "store_dim": ["store_id", *DIMENSIONS["dim_store"][1]],
    "supplier_dim": ["supplier_id", *DIMENSIONS["dim_supplier"][1]],
    "seller_dim": ["seller_id", *DIMENSIONS["dim_seller"][1]],
}

CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS null_count FROM {t}"
    for t, cols in STORED_DIMENSIONS.items() for c in cols if c not in NULLABLE_DIMENSION_COLUMNS
) + "\n) WHERE null_count > 0"

CHECK_UNIQUE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM sale_records WHERE {c} IS NOT NULL GROUP BY 2"
    for c in UNIQUE_WIDE_COLUMNS
) + "\n) WHERE occurrences > 1"

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS fk_column, {col}::BIGINT AS key_value, count(*) AS child_rows FROM {child} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY 2"
    for child, col, parent, key in FOREIGN_KEYS
)


def _alike(wide: DataFrame) -> DataFrame:
    """The few wide rows whose fingerprint over all columns but internal_id occurs more than once."""
    cols = [c for c in wide.columns if c != "internal_id"]
    fingerprint = F.struct(F.xxhash64(*cols).alias("a"), F.hash(*reversed(cols)).alias("b"))
    printed = wide.select("*", fingerprint.alias("_fp"))
    candidates = (printed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select("_fp"))
    return printed.join(candidates, "_fp", "left_semi").drop("_fp")


def repeated_sales(wide: DataFrame) -> DataFrame:
    """internal_id of every row that repeats one with a lower internal_id in all other columns, nulls equal to nulls."""
    alike = _alike(wide)
    first = alike.groupBy(*[c for c in wide.columns if c != "internal_id"]).agg(F.min("internal_id").alias("first"))
    return alike.select("internal_id").join(first.select("first"), F.col("internal_id") == F.col("first"), "left_anti")


def check_repeated_sales(wide: DataFrame) -> DataFrame:
    """Sales exported more than once: groups of wide rows equal in every column but internal_id.

    One row per group: first_internal_id and last_internal_id (smallest and largest load
    number), copies (the group's row count), and the sale's source ids, date and total. Each
    repeat double-counts revenue in every report built on the wide table.

    Only a 128-bit fingerprint of each row is shuffled to find candidate groups; the exact
    comparison on full rows then runs on the candidates alone. Both steps aggregate partially,
    so a group of many copies collapses inside each task before any exchange.
    """
    cols = [c for c in wide.columns if c != "internal_id"]
    groups = _alike(wide).groupBy(*cols).agg(
        F.min("internal_id").alias("first_internal_id"),
        F.max("internal_id").alias("last_internal_id"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    return groups.select("first_internal_id", "last_internal_id", "copies", "id", "sale_customer_id",
                         "sale_seller_id", "sale_product_id", "sale_date", "sale_quantity", "sale_total_price")


CHECK_REPEATED_SALES_SQL = f"""
SELECT min(internal_id) AS first_internal_id, max(internal_id) AS last_internal_id, count(*) AS copies,
       id, sale_customer_id, sale_seller_id, sale_product_id, sale_date, sale_quantity, sale_total_price
FROM sale_records
GROUP BY {', '.join(c for c in ['id', *[f.name for f in SOURCE_FIELDS if f.name != 'id']])}
HAVING count(*) > 1
"""
