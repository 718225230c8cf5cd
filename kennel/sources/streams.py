"""Streaming sources: the sale message topic and arriving export rows.

Messages come from Kafka (format "kafka") or from a folder of parquet files with the topic's
columns (msg_partition, msg_offset, msg_key, msg_value, msg_time), read from the earliest data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.schema import CSV_ROW_SCHEMA

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampNTZType()),
])


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet", file_glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """The message topic as a stream of (msg_partition, msg_offset, msg_key, msg_value, msg_time).

    For Kafka, `source` is the topic and options carry "kafka.bootstrap.servers"; reading starts
    at the earliest offset and `maxOffsetsPerTrigger` bounds each micro-batch. For files,
    `source` is a folder and `file_glob` selects the files to take.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").option("subscribe", source).options(**opts).load()
        return raw.select(
            F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**opts)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source)


def read_export_row_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export rows (source_file, row_in_file and 50 text fields) arriving as parquet files."""
    reader = spark.readStream.schema(CSV_ROW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
