"""Streaming jobs over the stored sale tables. Each takes (spark, tables_dir), runs its stream
over everything available (checkpointed in a fresh folder of the shared working area), and
returns the resulting table.

The message topic is read from `sale_messages.parquet` in tables_dir, the export rows from
`sale_csv_rows.parquet`; with Kafka or a landing folder the same writers apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.operators.cleaning import messages_from_records
from kennel.session import work_dir
from kennel.sources.sinks import read_back
from kennel.schema import WIDE_SCHEMA
from kennel.sources.streams import MESSAGE_SCHEMA, read_export_row_stream, read_message_stream
from kennel.sources.tables import read_table, stream_path
from kennel.streaming import batches, sale_history
from kennel.streaming import snowflake_load as SL
from kennel.streaming.decode import decode, decoded_records, refused
from kennel.streaming.wide_ingest import read_wide, start_wide_ingest


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, stream_path(tables_dir, "sale_messages"))


def _no_messages(spark: SparkSession) -> DataFrame:
    """Decoded rows of an empty topic: the shapes of every output when nothing has arrived.

    Only the columns are taken from decoding. Its many expressions, repeated in every later step, would
    take hundreds of megabytes to plan.
    """
    return spark.createDataFrame([], decode(spark.createDataFrame([], MESSAGE_SCHEMA)).schema)


def _empty_load_table(spark: SparkSession, table: str) -> DataFrame:
    typed = SL._typed(_no_messages(spark))
    if table == "fact_conflicts":
        return typed.select("msg_partition", "msg_offset", F.col("internal_id").alias("sale_id"))
    df = SL.project_tables(SL.first_per_id(typed))[table]
    return df.drop(*[c for c in df.columns if c.startswith("_msg_")])


class DecodeBatchWriter:
    """foreachBatch function storing decoded messages and refused ones per micro-batch."""

    def __init__(self, target: str, on_error: str = "quarantine"):
        self.target = target
        self.on_error = on_error

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(decode(batch), self.target, "staging", batch_id)
        decoded = batch.sparkSession.read.parquet(batches.batch_path(self.target, "staging", batch_id))
        bad = refused(decoded)
        if self.on_error == "fail":
            first = bad.filter(F.col("reason") != "invalid_date").limit(1).collect()
            if first:
                raise SL.RefusedMessages(f"message {first[0].msg_partition}/{first[0].msg_offset} "
                                         f"does not decode: {first[0].reason}")
        batches.write_batch(bad, self.target, "quarantine", batch_id)
        batches.write_batch(decoded_records(decoded), self.target, "decoded", batch_id)
        batches.remove_batch(batch.sparkSession, self.target, "staging", batch_id)


def run_decode(spark: SparkSession, messages: DataFrame, target: str, on_error: str = "quarantine") -> None:
    query = (messages.writeStream.foreachBatch(DecodeBatchWriter(target, on_error))
             .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def stream_decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that decodes, typed, with its topic position."""
    target = work_dir(spark, "stream-decode")
    run_decode(spark, _messages(spark, tables_dir), target)
    out = batches.read_all(spark, target, "decoded")
    return decoded_records(_no_messages(spark)) if out is None else out.drop("batch_id")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the stream load refuses, with the first reason."""
    target = work_dir(spark, "stream-quarantine")
    run_decode(spark, _messages(spark, tables_dir), target)
    out = batches.read_all(spark, target, "quarantine")
    return refused(_no_messages(spark)) if out is None else out.drop("batch_id")


def run_snowflake_load(spark: SparkSession, tables_dir: str) -> str:
    target = work_dir(spark, "stream-snowflake")
    query = SL.start_snowflake_load(_messages(spark, tables_dir), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return target


def stream_snowflake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table loaded from the message stream."""
    out = SL.read_table(spark, run_snowflake_load(spark, tables_dir), "fact_sale")
    return _empty_load_table(spark, "fact_sale") if out is None else out


def stream_dim_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension loaded from the message stream: the first version of each id."""
    out = SL.read_table(spark, run_snowflake_load(spark, tables_dir), "dim_store")
    return _empty_load_table(spark, "dim_store") if out is None else out


def stream_fact_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later messages that repeat a loaded sale id with different sale values."""
    target = run_snowflake_load(spark, tables_dir)
    out = batches.read_committed(spark, target, "fact_conflicts", SL.MARKER)
    return _empty_load_table(spark, "fact_conflicts") if out is None else out.drop("batch_id")


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, sale and quantity totals kept up to date by the message stream."""
    out = SL.monthly_totals(spark, run_snowflake_load(spark, tables_dir))
    if out is None:
        empty = spark.createDataFrame([], "sale_year int, sale_month int, total_revenue decimal(22,2), "
                                          "number_of_sales bigint, total_quantity bigint")
        return empty
    return out


def stream_wide_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows streamed into the typed wide table."""
    target = work_dir(spark, "stream-wide")
    rows = read_export_row_stream(spark, stream_path(tables_dir, "sale_csv_rows"))
    start_wide_ingest(rows, target, f"{target}/_checkpoint").awaitTermination()
    out = read_wide(spark, target)
    return spark.createDataFrame([], WIDE_SCHEMA) if out is None else out


def publish_records(wide: DataFrame, target: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Publish each valid wide-table row as a keyed JSON sale message.

    With fmt="kafka", options name the servers and topic; "kafka.acks" defaults to "all" so
    every message is acknowledged by all in-sync replicas. Otherwise messages are written as
    (key, value) files to `target`. Returns the messages written.
    """
    msgs = messages_from_records(wide)
    out = msgs.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if fmt == "kafka":
        opts = {"kafka.acks": "all", **(options or {})}
        out.write.format("kafka").options(**opts).save()
        return msgs
    out.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)
    return read_back(wide.sparkSession, target, fmt).select(F.col("key").alias("msg_key"),
                                                           F.col("value").alias("msg_value"))


def stream_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_records(read_table(spark, tables_dir, "sale_records"), work_dir(spark, "publish"))


def stream_sale_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each sale in the message stream, with the columns that changed."""
    target = work_dir(spark, "sale-history")
    sale_history.start_sale_history(_messages(spark, tables_dir), target, f"{target}/_checkpoint").awaitTermination()
    stored = sale_history.stored_messages(spark, target)
    return sale_history.sale_versions(sale_history.valid_messages(_no_messages(spark)) if stored is None else stored)
