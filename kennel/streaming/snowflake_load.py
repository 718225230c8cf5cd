"""Stream sale messages into the seven snowflake tables, each record into all tables or none.

`SnowflakeBatchWriter` is a `foreachBatch` function. For micro-batch N it:

1. decodes and validates every message; refused ones go to `quarantine` (or the query stops
   under on_error="fail") and never reach a table;
2. stages the decoded messages, cutting the batch's lineage;
3. keeps the first valid message per internal id, by (msg_partition, msg_offset), with a
   min-aggregate (partial aggregation collapses replays of a hot id inside each task);
4. drops ids already stored by earlier committed batches, so replays change nothing and the first
   version wins; facts are stored in folders by a hash of their id, and only the folders and the id range
   that the batch has ids in are read;
5. reports later messages whose sale values differ from the stored or first version;
6. writes the six dimensions and the monthly totals, then the fact, and last a commit record of one row.

Every table is written to its `batch_id=N` folder with overwrite, so a restart that re-runs
batch N after a crash replaces its partial output; readers only see batches with a fact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.schema import DIMENSIONS, MONEY_SUM, STAR_WRITE_LEVELS
from kennel.streaming import batches
from kennel.streaming.decode import DECODED_FIELDS, decode, refused, valid

FACT = "fact_sale"
MARKER = "commits"
STAR_TABLES = ["dim_customer_pet", "dim_customer", "dim_store", "dim_supplier", "dim_product", "dim_seller"]
# Folders that the stored facts are dealt to by their id.
BUCKET, BUCKETS = "_msg_bucket", 64
SALE_VALUES = ["sale_date", "sale_quantity", "sale_total_price", "pet_category"]


class RefusedMessages(Exception):
    """Raised under on_error="fail" when a micro-batch holds a message that does not load."""


def _typed(messages: DataFrame) -> DataFrame:
    """Valid messages with dates as dates, ready to project into tables."""
    fields = [c for c in DECODED_FIELDS if c not in ("sale_date", "product_release_date", "product_expiry_date")]
    return valid(messages).select(
        "msg_partition", "msg_offset", "internal_id", *fields,
        F.col("sale_date_value").alias("sale_date"),
        F.col("release_date_value").alias("product_release_date"),
        F.col("expiry_date_value").alias("product_expiry_date"),
    )


def first_per_id(typed: DataFrame) -> DataFrame:
    """The first message of each internal id by (msg_partition, msg_offset)."""
    cols = [c for c in typed.columns if c != "internal_id"]
    first = typed.groupBy("internal_id").agg(F.min(F.struct(*cols)).alias("_first"))
    return first.select("internal_id", *[F.col(f"_first.{c}").alias(c) for c in cols])


def bucket_of(sale_id: str) -> Column:
    return F.pmod(F.xxhash64(sale_id), F.lit(BUCKETS)).cast("int")


def stored_sales(spark: SparkSession, root: str, batch_id: int, ids: DataFrame) -> DataFrame | None:
    """Facts of earlier committed batches that may share an internal_id with ids; None if there can't be any."""
    stored = batches.read_committed(spark, root, FACT, MARKER, before=batch_id)
    found = ids.groupBy(bucket_of("internal_id").alias("bucket")).agg(
        F.min("internal_id").alias("lo"), F.max("internal_id").alias("hi")).collect()  # BUCKETS rows at most
    if stored is None or not found:
        return None
    return stored.filter(F.col(BUCKET).isin([r.bucket for r in found])
                         & F.col("sale_id").between(min(r.lo for r in found), max(r.hi for r in found)))


def project_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The seven row-keyed tables of new records, keyed by internal id."""
    iid = F.col("internal_id")
    tables = {}
    for table in STAR_TABLES:
        key, attrs = DIMENSIONS[table]
        cols = [iid.alias(key), *attrs]
        if table == "dim_customer":
            cols.append(iid.alias("customer_pet_id"))
        tables[table] = rows.select(*cols)
    # Facts are stored sorted by sale_id so each file's min/max statistics are tight, which lets
    # the duplicate check of later batches skip files outside their id range.
    tables["fact_sale"] = rows.select(
        iid.alias("sale_id"), "sale_date", iid.alias("sale_customer_id"), iid.alias("sale_seller_id"),
        iid.alias("sale_product_id"), iid.alias("sale_store_id"), iid.alias("sale_supplier_id"),
        "sale_quantity", "sale_total_price", "pet_category",
        F.col("msg_partition").alias("_msg_partition"), F.col("msg_offset").alias("_msg_offset"),
        bucket_of("internal_id").alias(BUCKET),
    ).repartition(BUCKET).sortWithinPartitions(BUCKET, "sale_id")
    return tables


def _differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


class SnowflakeBatchWriter:
    """foreachBatch function loading validated sale messages into a batch-partitioned snowflake."""

    def __init__(self, target: str, on_error: str = "quarantine", parallel_jobs: int = 4):
        if on_error not in ("quarantine", "fail"):
            raise ValueError("on_error must be 'quarantine' or 'fail'")
        self.target = target.rstrip("/")
        self.on_error = on_error
        self.parallel_jobs = max(1, parallel_jobs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = self.target
        # Decode once and stage the result: it cuts the batch's lineage and every later step
        # reads the staged rows instead of parsing the messages again.
        batches.write_batch(decode(batch), root, "staging", batch_id)
        decoded = spark.read.parquet(batches.batch_path(root, "staging", batch_id))
        bad = refused(decoded)
        if self.on_error == "fail":
            first_bad = bad.limit(1).collect()
            if first_bad:
                r = first_bad[0]
                raise RefusedMessages(f"message {r.msg_partition}/{r.msg_offset} refused: {r.reason}")
        batches.write_batch(bad, root, "quarantine", batch_id)

        staged = _typed(decoded)
        firsts = first_per_id(staged)

        stored = stored_sales(spark, root, batch_id, staged)
        if stored is not None:
            new = firsts.join(stored.select(F.col("sale_id").alias("internal_id")), "internal_id", "left_anti")
            known = stored.select(
                F.col("sale_id").alias("internal_id"), "_msg_partition", "_msg_offset",
                *[F.col(c).alias(f"_first_{c}") for c in SALE_VALUES])
        else:
            new = firsts
            known = None
        new_firsts = new.select(
            "internal_id", F.col("msg_partition").alias("_msg_partition"), F.col("msg_offset").alias("_msg_offset"),
            *[F.col(c).alias(f"_first_{c}") for c in SALE_VALUES])
        first_values = new_firsts if known is None else new_firsts.unionByName(known)
        later = staged.join(first_values, "internal_id").filter(
            ~((F.col("msg_partition") == F.col("_msg_partition")) & (F.col("msg_offset") == F.col("_msg_offset"))))
        differ = F.lit(False)
        for c in SALE_VALUES:
            differ = differ | _differs(c, f"_first_{c}")
        conflicts = later.filter(differ).select("msg_partition", "msg_offset", F.col("internal_id").alias("sale_id"))
        batches.write_batch(conflicts, root, "fact_conflicts", batch_id)

        # Stage the batch's new records once; the seven tables and the totals are projections of it.
        batches.write_batch(new, root, "staging_new", batch_id)
        new = spark.read.parquet(batches.batch_path(root, "staging_new", batch_id))
        tables = project_tables(new)
        tables["monthly_sales"] = new.filter(F.col("sale_date").isNotNull()).groupBy(
            F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")).agg(
            F.sum("sale_total_price").cast(MONEY_SUM).alias("total_revenue"),
            F.count(F.lit(1)).alias("number_of_sales"),
            F.sum("sale_quantity").cast("bigint").alias("total_quantity"),
        )
        # Parents before children, level by level; tables of one level are written as concurrent
        # jobs. The commit record comes last; a batch without new sales has one too.
        levels = [[*STAR_WRITE_LEVELS[0], "monthly_sales"], *STAR_WRITE_LEVELS[1:]]
        with ThreadPoolExecutor(max_workers=self.parallel_jobs) as pool:
            for level in levels:
                list(pool.map(lambda t: batches.write_batch(tables[t], root, t, batch_id, [BUCKET] if t == FACT else None), level))
        batches.write_batch(spark.range(1).coalesce(1), root, MARKER, batch_id)
        # The batch is committed; its staged rows are no longer read.
        for table in ("staging", "staging_new"):
            batches.remove_batch(spark, root, table, batch_id)


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """A loaded table as readers should see it: committed batches only, without bookkeeping columns."""
    rows = batches.read_committed(spark, target, table, MARKER)
    if rows is None:
        return None
    return rows.drop("batch_id", *[c for c in rows.columns if c.startswith("_msg_")])


def monthly_totals(spark: SparkSession, target: str) -> DataFrame | None:
    """Current monthly revenue, sale and quantity totals: the committed per-batch deltas summed."""
    deltas = batches.read_committed(spark, target, "monthly_sales", MARKER)
    if deltas is None:
        return None
    return deltas.groupBy("sale_year", "sale_month").agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("number_of_sales").cast("bigint").alias("number_of_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
    )


def start_snowflake_load(messages: DataFrame, target: str, checkpoint: str, on_error: str = "quarantine",
                         trigger: dict | None = None):
    """Start the streaming load of `messages` into the snowflake under `target`.

    Progress is recorded at `checkpoint`, so a restarted query neither loses nor repeats
    records. `trigger` is passed to `DataStreamWriter.trigger` (default: process what is
    available, then stop).
    """
    writer = messages.writeStream.foreachBatch(SnowflakeBatchWriter(target, on_error)).option(
        "checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
