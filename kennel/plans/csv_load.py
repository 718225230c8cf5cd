"""CSV export jobs: number, clean, validate, type and load the raw text rows of export files.

The raw rows come either from CSV files (`kennel.sources.csv.read_csv_exports`) or from a
stored table of text rows; both have `source_file`, `row_in_file` and the 50 text fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.operators import cleaning as C
from kennel.operators.keys import key_assign_sequential as number_rows
from kennel.operators.keys import running_total
from kennel.session import scratch_scope, work_dir
from kennel.sources.csv import read_csv_directory
from kennel.sources.sinks import read_back, staged
from kennel.sources.tables import read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_csv_rows")


def key_assign_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row numbered from 1 in load order (file name, then position in the file)."""
    keys = _rows(spark, tables_dir).select("source_file", "row_in_file")
    return number_rows(keys).select("source_file", "row_in_file", "internal_id")


def clean_optional_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_optional_text(_rows(spark, tables_dir))


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_required(_rows(spark, tables_dir))


def parse_int_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_int_columns(_rows(spark, tables_dir))


def parse_decimal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_decimal_columns(_rows(spark, tables_dir))


def parse_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_date_columns(_rows(spark, tables_dir))


def ingest_audit(typed: DataFrame) -> DataFrame:
    """Per file: rows read, accepted and rejected, and accepted rows so far in load order."""
    per_file = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("error_field").isNull()).alias("rows_accepted"),
        F.count_if(F.col("error_field").isNotNull()).alias("rows_rejected"),
    )
    audited = running_total(per_file, [F.col("source_file")], "rows_accepted", "accepted_so_far", name="audit")
    return audited.select("source_file", "rows_read", "rows_accepted", "rows_rejected",
                          F.col("accepted_so_far").cast("bigint").alias("accepted_so_far"))


def load_exports(rows: DataFrame, target_dir: str, start: int = 1) -> dict[str, DataFrame]:
    """Load raw export rows into the typed wide table.

    Rows are numbered in load order before validation (a rejected row uses up its number),
    trimmed, checked and typed. Accepted rows are written to `wide`, refused rows with their
    first error to `rejects`, and the per-file counts to `audit`. Returns the three stored tables.
    """
    spark = rows.sparkSession
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in ("wide", "rejects", "audit")}
    with scratch_scope(spark):
        typed = staged_typed_rows(rows, start)
        C.accepted(typed).write.mode("overwrite").parquet(paths["wide"])
        C.rejected(typed).write.mode("overwrite").parquet(paths["rejects"])
        ingest_audit(typed).write.mode("overwrite").parquet(paths["audit"])
    return {name: read_back(spark, path) for name, path in paths.items()}


def staged_typed_rows(rows: DataFrame, start: int = 1) -> DataFrame:
    """Rows numbered in load order and typed, stored in the shared folder.

    Several outputs read them, so the text is parsed once, and a lost executor loses nothing.
    """
    spark = rows.sparkSession
    path = f"{work_dir(spark, 'typed-rows')}/typed"
    C.type_rows(number_rows(rows, start=start)).write.parquet(path)
    return read_back(spark, path)


def csv_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_exports(_rows(spark, tables_dir), work_dir(spark, "csv-load"))["wide"]


def csv_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refused rows with their first error, without storing the wide table."""
    return C.rejected(C.type_rows(number_rows(_rows(spark, tables_dir))))


def csv_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per file under the load rules, without storing the wide table."""
    typed = C.type_rows(number_rows(_rows(spark, tables_dir)))
    return ingest_audit(typed)


def publish_exports(rows: DataFrame, target: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Validate rows as the message producer does and publish each valid row as a keyed message.

    Rows are numbered in load order first (skipped rows use up numbers). Valid rows are written
    as (key, value) records to `target`: a folder, or with fmt="kafka" a topic (pass
    "kafka.bootstrap.servers" and "topic" in options; "kafka.acks" defaults to "all"). Skipped
    rows, with id, file and first failing field, go to a `rejects` folder beside a folder target,
    and the number of published rows to `summary`.
    Returns the published messages (msg_key, internal_id, msg_value), the rejects and the summary.
    """
    return publish_checked(C.producer_check(number_rows(rows)), target, fmt, options)


def publish_checked(checked: DataFrame, target: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """publish_exports for rows that are numbered and checked already."""
    spark = checked.sparkSession
    good = checked.filter(F.col("error_field").isNull()).select(
        F.col("internal_id").cast("string").alias("key"), "internal_id", F.col("msg_value").alias("value"))
    bad = checked.filter(F.col("error_field").isNotNull()).select("internal_id", "source_file", "row_in_file",
                                                                  "error_field", "error")
    if fmt == "kafka":
        good.select("key", "value").write.format("kafka").options(**{"kafka.acks": "all", **(options or {})}).save()
        published = good
    else:
        good.write.mode("overwrite").format(fmt).options(**(options or {})).save(f"{target}/messages")
        published = read_back(spark, f"{target}/messages", fmt)
    bad_path = f"{target}/rejects" if fmt != "kafka" else (options or {}).get("rejectsPath")
    if bad_path:
        bad.write.mode("overwrite").parquet(bad_path)
    summary = spark.createDataFrame([(published.count(),)], "published bigint")
    if fmt != "kafka":
        summary.write.mode("overwrite").parquet(f"{target}/summary")
    return {
        "messages": published.select(F.col("key").alias("msg_key"), "internal_id", F.col("value").alias("msg_value")),
        "rejects": bad,
        "summary": summary,
    }


def publish_directory(spark: SparkSession, directory: str, target: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Publish all `*.csv` files of a folder as sale messages, and log what became of every record.

    Messages, skipped records and the final count are stored as by publish_exports. The log, stored in
    `log` under target or under options["logPath"], has a row per record: internal_id, source_file,
    published, error (null if published) and published_so_far, the messages up to this record.
    """
    log_path = (options or {}).get("logPath", f"{target}/log")
    with scratch_scope(spark):
        # Checked rows are stored once: messages, skipped records and log agree, and the files are parsed once.
        checked = staged(C.producer_check(staged_numbers(read_csv_directory(spark, directory))), "checked-exports")
        publish_checked(checked, target, fmt, options)
        outcome = checked.select("internal_id", "source_file", F.col("error").isNull().alias("published"), "error")
        log = running_total(outcome.withColumn("one", F.col("published").cast("int")), [F.col("internal_id")], "one",
                            "published_so_far", name="publish-log")
        log.select(*outcome.columns, F.col("published_so_far").cast("bigint")).write.mode("overwrite").parquet(log_path)
    return read_back(spark, log_path)


def staged_numbers(rows: DataFrame) -> DataFrame:
    """Rows numbered in load order, from a stored copy, since numbering reads them twice."""
    return number_rows(staged(rows, "export-rows"))


def csv_publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_exports(_rows(spark, tables_dir), work_dir(spark, "csv-publish"))["messages"]


# Load-order numbers over the stored text rows, for checking the distributed numbering.
KEY_ASSIGN_SEQUENTIAL_SQL = """
SELECT source_file, row_in_file, row_number() OVER (ORDER BY source_file, row_in_file) AS internal_id
FROM sale_csv_rows
"""
