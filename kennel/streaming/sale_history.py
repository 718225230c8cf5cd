"""Every version of each sale that messages bring.

`HistoryBatchWriter` stores the valid messages of each micro-batch, with all their fields, in a segment: a
folder named by its first and last batch. Whenever `fan` segments of one size are complete, they are merged into
one of the next size, so a message is rewritten once per size and readers open few files, however long the
stream runs. A segment counts once its `complete` file exists. A batch that is repeated after a restart finds
its segment complete, or writes it anew. Merged segments stay on disk, for readers that still use them, until
someone removes them.

`sale_versions` compares each sale's messages in topic order, so batch sizes and order of arrival don't matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennel.streaming import batches
from kennel.streaming.decode import DECODED_FIELDS, decode, refused, valid

FAN = 8
# Messages of one sale in one topic partition that are compared in one task.
PIECE_OFFSETS = 1_000_000
SHOWN = ["sale_date", "sale_quantity", "sale_total_price", "store_name", "customer_country"]


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Messages that are not refused: position, sale, the 46 fields as received and the date of sale."""
    return valid(decoded).select("internal_id", "msg_partition", "msg_offset", *DECODED_FIELDS, "sale_date_value")


def _complete(spark: SparkSession, segment: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{segment}/complete")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_complete(spark: SparkSession, segment: str) -> bool:
    files, path = _complete(spark, segment)
    return files.exists(path)


def segment_path(root: str, first: int, last: int) -> str:
    return f"{root}/messages/{first}-{last}"


def segments(spark: SparkSession, root: str, fan: int = FAN) -> list[str]:
    """The fewest complete segments that hold all stored batches."""
    found, first = [], 0
    while True:
        size = 1
        while first % (size * fan) == 0 and is_complete(spark, segment_path(root, first, first + size * fan - 1)):
            size *= fan
        path = segment_path(root, first, first + size - 1)
        if not is_complete(spark, path):
            return found
        found.append(path)
        first += size


class HistoryBatchWriter:
    """foreachBatch function that keeps all valid messages, quarantines refused ones and merges old segments."""

    def __init__(self, target: str, fan: int = FAN):
        if fan < 2:
            raise ValueError("fan must be at least 2")
        self.target = target.rstrip("/")
        self.fan = fan

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        one = segment_path(self.target, batch_id, batch_id)
        if not is_complete(spark, one):
            batches.write_batch(decode(batch), self.target, "staging", batch_id)
            decoded = spark.read.parquet(batches.batch_path(self.target, "staging", batch_id))
            batches.write_batch(refused(decoded), self.target, "quarantine", batch_id)
            self._store(valid_messages(decoded), one)
            batches.remove_batch(spark, self.target, "staging", batch_id)
        size = self.fan
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // self.fan
            merged = segment_path(self.target, first, batch_id)
            if not is_complete(spark, merged):
                parts = [segment_path(self.target, k, k + part - 1) for k in range(first, batch_id + 1, part)]
                self._store(_read(spark, parts), merged)
            size *= self.fan

    def _store(self, messages: DataFrame, segment: str) -> None:
        """Store messages sorted by sale; equal texts of one sale then lie together and take little space."""
        messages.sort("internal_id", "msg_partition", "msg_offset").write.mode("overwrite").parquet(f"{segment}/rows")
        files, path = _complete(messages.sparkSession, segment)
        files.create(path, True).close()


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/rows") for path in paths])


def stored_messages(spark: SparkSession, root: str, fan: int = FAN) -> DataFrame | None:
    """All valid messages stored so far, None before the first batch."""
    paths = segments(spark, root.rstrip("/"), fan)
    return _read(spark, paths) if paths else None


def sale_versions(messages: DataFrame, piece_offsets: int = PIECE_OFFSETS) -> DataFrame:
    """Versions of each sale: a new one starts wherever a message differs in any field from the one before it.

    A sale's messages are compared in pieces of the topic, so one that is sent over and over is spread over
    many tasks. What a piece needs of earlier ones, their last message and number of versions, takes one row a
    piece.
    """
    piece = ["internal_id", "msg_partition", "piece"]
    inside = Window.partitionBy(*piece).orderBy("msg_offset")
    across = Window.partitionBy("internal_id").orderBy("msg_partition", "piece")
    rows = messages.select("internal_id", "msg_partition", F.floor(F.col("msg_offset") / piece_offsets).alias("piece"), "msg_offset",
                           "sale_date_value", F.struct(*DECODED_FIELDS).alias("now"))
    rows = rows.withColumn("earlier", F.lag("now").over(inside)).withColumn("ends", F.lead("msg_offset").over(inside).isNull())
    before = rows.filter("ends").select(*piece, F.lag("now").over(across).alias("before"))
    rows = rows.join(before, piece).withColumn("earlier", F.coalesce("earlier", "before"))
    changed = F.concat_ws(",", *[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"earlier.{c}")), F.lit(c)) for c in DECODED_FIELDS])
    # From here on a message is its place, what changed and the few fields that are shown.
    rows = rows.select(*piece, "msg_offset", F.when(F.col("earlier").isNotNull(), changed).alias("changed_columns"),
                       F.col("sale_date_value").alias("sale_date"), *[F.col(f"now.{c}").alias(c) for c in SHOWN[1:]])
    starts = F.when(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""), 1).otherwise(0)
    rows = rows.withColumn("here", F.sum(starts).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("ends", F.lead("msg_offset").over(inside).isNull())
    counts = rows.filter("ends").select(
        *piece, (F.sum("here").over(across) - F.col("here")).alias("so_far"),
        F.sum("here").over(Window.partitionBy("internal_id")).alias("versions"))
    rows = rows.join(counts, piece).withColumn("version", (F.col("here") + F.col("so_far")).cast("int"))
    first = F.min(F.struct("msg_partition", "msg_offset", "changed_columns", *SHOWN)).alias("first")
    return rows.groupBy("internal_id", "version", "versions").agg(F.count("*").alias("message_count"), first).select(
        "internal_id", "version", "first.msg_partition", "first.msg_offset", "message_count", "first.changed_columns",
        (F.col("version") == F.col("versions")).alias("is_current"), *[f"first.{c}" for c in SHOWN])


def start_sale_history(messages: DataFrame, target: str, checkpoint: str, fan: int = FAN, trigger: dict | None = None):
    """Start keeping the history of `messages` under `target`; progress is recorded at `checkpoint`."""
    writer = messages.writeStream.foreachBatch(HistoryBatchWriter(target, fan)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
