"""Stream export files into the typed wide table, continuing ids across batches and restarts.

`WideIngestBatchWriter` is a `foreachBatch` function. Files arrive whole and in name order.
For micro-batch N it drops rows of files an earlier committed batch already took, numbers the
rest from one past the rows already numbered (rejected rows use up numbers, as in the batch
load), types and validates them, and writes `rejects`, then `wide`, then the per-file `audit`
table, which is the commit marker. Overwriting `batch_id=N` folders makes a re-run batch
replace its own partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.operators import cleaning as C
from kennel.plans.csv_load import ingest_audit, staged_typed_rows
from kennel.schema import WIDE_COLUMNS
from kennel.session import scratch_scope
from kennel.streaming import batches

MARKER = "audit"


class WideIngestBatchWriter:
    """foreachBatch function appending accepted export rows to a batch-partitioned wide table."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = self.target
        done = batches.read_committed(spark, root, MARKER, MARKER, before=batch_id)
        if done is None:
            rows, start = batch, 1
        else:
            rows = batch.join(done.select("source_file").distinct(), "source_file", "left_anti")
            taken = done.agg(F.sum("rows_read")).first()[0] or 0
            start = taken + 1
        with scratch_scope(spark):
            typed = staged_typed_rows(rows, start)
            batches.write_batch(C.rejected(typed), root, "rejects", batch_id)
            batches.write_batch(C.accepted(typed), root, "wide", batch_id)
            batches.write_batch(ingest_audit(typed).drop("accepted_so_far"), root, MARKER, batch_id)


def read_wide(spark: SparkSession, target: str) -> DataFrame | None:
    """The wide table as loaded so far (committed batches only)."""
    rows = batches.read_committed(spark, target, "wide", MARKER)
    return None if rows is None else rows.select(*WIDE_COLUMNS)


def start_wide_ingest(rows: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming load of arriving export rows into the wide table under `target`."""
    writer = rows.writeStream.foreachBatch(WideIngestBatchWriter(target)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
