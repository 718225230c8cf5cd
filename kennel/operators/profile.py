"""Profiling of id columns: exact distinct counts over all files and per file, agreement of
the four id columns, and bounded-error estimates for very large tables.

Columns are stacked into (column_name, value) pairs so all columns are profiled in one pass;
distinct counting dedups (column, value) pairs with partial aggregation before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.text import blank_to_null
from kennel.functions.parsing import INTEGER_TEXT


def id_like_columns(df: DataFrame, like: str = "id") -> list[str]:
    """Columns whose name contains the substring, in table order."""
    return [c for c in df.columns if like in c and c not in ("source_file", "row_in_file")]


def _pairs(rows: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return rows.select(*keep, *[blank_to_null(c).alias(c) for c in cols]).selectExpr(
        *[f"`{k}`" for k in keep], f"stack({len(cols)}, {stacked}) AS (column_name, value)"
    )


def cardinality(rows: DataFrame, like: str = "id") -> DataFrame:
    """Distinct non-missing (trimmed, non-empty) values of each id-like column over all rows."""
    cols = id_like_columns(rows, like)
    # One missing value per column keeps its row when the table is empty.
    none = rows.sparkSession.createDataFrame([(c, None) for c in cols], "column_name string, value string")
    pairs = _pairs(rows, cols, []).unionByName(none)
    return pairs.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))


def cardinality_by_file(rows: DataFrame, like: str = "id") -> DataFrame:
    """Per file and id-like column: the file's row count and its distinct non-missing values.

    A column is a key within the file exactly when distinct_values equals rows.
    """
    cols = id_like_columns(rows, like)
    per_file_rows = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    distinct = _pairs(rows, cols, ["source_file"]).groupBy("source_file", "column_name").agg(
        F.count_distinct("value").alias("distinct_values"))
    return distinct.join(per_file_rows, "source_file").select("source_file", "column_name", "rows",
                                                              "distinct_values")


def key_agreement(rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per file: rows, and rows whose id columns all parse as integers and are equal as numbers."""
    cols = cols or ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]
    nums = [F.when(blank_to_null(c).rlike(INTEGER_TEXT), blank_to_null(c).try_cast("decimal(38,0)")) for c in cols]
    agree = F.lit(True)
    for a, b in zip(nums, nums[1:]):
        agree = agree & (a == b)
    agree = F.coalesce(agree & nums[0].isNotNull(), F.lit(False))
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(agree).alias("agreeing_rows"))


# Sketch size for distinct estimates: DataSketches HLL with 2**14 buckets has a relative
# standard error near 0.8%, so the 5% bound is about six standard errors; small counts are
# exact because the sketch keeps exact coupons until it fills. The sketch is an object buffer,
# so the aggregate stays cheap to compile and to merge across tasks.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_cardinality(wide: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Estimated distinct non-null values of each id column, one sketch per column in one pass."""
    cols = cols or ["internal_id", "id", "sale_customer_id", "sale_seller_id", "sale_product_id"]
    est = wide.agg(*[approx_distinct(c).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return est.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, approx_distinct)")


def approx_monthly_unique_customers(wide: DataFrame) -> DataFrame:
    """Per calendar month: exact sale count and estimated distinct customers."""
    return wide.groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        approx_distinct("sale_customer_id").alias("approx_unique_customers"),
    )


_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _duck_value(c: str) -> str:
    return f"nullif({_TRIM.format(c=c)}, '')"


_IDS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]

PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_duck_value(c)}) AS distinct_values FROM sale_csv_rows"
    for c in _IDS
)

PROFILE_CARDINALITY_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, count(DISTINCT {_duck_value(c)}) AS distinct_values "
    f"FROM sale_csv_rows GROUP BY source_file"
    for c in _IDS
)

_NUM = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS DECIMAL(38,0)) END"
_N = [_NUM.format(v=_duck_value(c)) for c in _IDS]
PROFILE_KEY_AGREEMENT_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {_N[0]} IS NOT NULL AND {_N[0]} = {_N[1]} AND {_N[1]} = {_N[2]} AND {_N[2]} = {_N[3]})
         AS agreeing_rows
FROM sale_csv_rows GROUP BY source_file
"""
