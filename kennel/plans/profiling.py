"""Profiling jobs over the raw export rows and the stored wide table. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kennel.operators import profile as P
from kennel.sources.tables import read_table


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cardinality(read_table(spark, tables_dir, "sale_csv_rows"))


def profile_cardinality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cardinality_by_file(read_table(spark, tables_dir, "sale_csv_rows"))


def profile_key_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_agreement(read_table(spark, tables_dir, "sale_csv_rows"))


def approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_cardinality(read_table(spark, tables_dir, "sale_records"))


def approx_monthly_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_monthly_unique_customers(read_table(spark, tables_dir, "sale_records"))
