"""Streaming loads: results against plain-Python rules, multi-batch runs, crash and restart."""

from __future__ import annotations

import datetime as dt
import json
import re
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as B
from kennel.sources.streams import read_export_row_stream, read_message_stream
from kennel.sources.tables import read_table
from kennel.streaming import jobs
from kennel.streaming import snowflake_load as SL
from kennel.streaming.wide_ingest import WideIngestBatchWriter, read_wide


def _fact_rows(df):
    return {r.sale_id: r.asDict() for r in df.collect()}


def _want_fact(first):
    out = {}
    for iid, (_, v) in first.items():
        out[iid] = {"sale_id": iid, "sale_date": B.us_date_of(B.trim(v["sale_date"])),
                    "sale_customer_id": iid, "sale_seller_id": iid, "sale_product_id": iid,
                    "sale_store_id": iid, "sale_supplier_id": iid, "sale_quantity": v["sale_quantity"],
                    "sale_total_price": v["sale_total_price"], "pet_category": v["pet_category"]}
    return out


def _want_conflicts(messages, first):
    out = set()
    for m in messages:
        reason, v, iid = B.decode_message(m["msg_value"])
        if reason is not None:
            continue
        fm, fv = first[iid]
        if (m["msg_partition"], m["msg_offset"]) == (fm["msg_partition"], fm["msg_offset"]):
            continue
        keys = ["sale_quantity", "sale_total_price", "pet_category"]
        if any(v[k] != fv[k] for k in keys) or B.us_date_of(B.trim(v["sale_date"])) != B.us_date_of(
                B.trim(fv["sale_date"])):
            out.add((m["msg_partition"], m["msg_offset"], iid))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_jobs_match_rules(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    messages = B.load_messages(tables_dir)
    first = B.first_valid(messages)
    target = jobs.run_snowflake_load(spark, tables_dir)
    assert _fact_rows(SL.read_table(spark, target, "fact_sale")) == _want_fact(first)
    stores = {r.store_id: r.asDict() for r in SL.read_table(spark, target, "dim_store").collect()}
    want_stores = {iid: {"store_id": iid, **{c: v[c] for c in ["store_name", "store_location", "store_city",
                                                                 "store_state", "store_country", "store_phone",
                                                                 "store_email"]}}
                   for iid, (_, v) in first.items()}
    assert stores == want_stores
    conflicts = {(r.msg_partition, r.msg_offset, r.sale_id)
                 for r in jobs.batches.read_committed(spark, target, "fact_conflicts", SL.MARKER).collect()}
    assert conflicts == _want_conflicts(messages, first)
    monthly = {(r.sale_year, r.sale_month): (r.total_revenue, r.number_of_sales, r.total_quantity)
               for r in SL.monthly_totals(spark, target).collect()}
    want = {}
    for f in _want_fact(first).values():
        k = (f["sale_date"].year, f["sale_date"].month)
        rev, n, q = want.get(k, (Decimal(0), 0, 0))
        want[k] = (rev + f["sale_total_price"], n + 1, q + f["sale_quantity"])
    assert monthly == want
    for table in SL.STAR_TABLES:
        assert SL.read_table(spark, target, table).count() == len(first)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_and_quarantine_jobs(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    messages = B.load_messages(tables_dir)
    refused = {(m["msg_partition"], m["msg_offset"]): B.decode_message(m["msg_value"])[0] for m in messages}
    got = {(r.msg_partition, r.msg_offset): r.reason for r in jobs.stream_quarantine(spark, tables_dir).collect()}
    assert got == {k: v for k, v in refused.items() if v is not None}
    decoded = jobs.stream_decode_records(spark, tables_dir)
    keys = {(r.msg_partition, r.msg_offset) for r in decoded.select("msg_partition", "msg_offset").collect()}
    assert keys == {k for k, v in refused.items() if v in (None, "invalid_date")}


def _split_messages(tables_dir, folder, parts):
    table = pq.read_table(f"{tables_dir}/sale_messages.parquet").sort_by([("msg_time", "ascending")])
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       f"{folder}/part-{i:03d}.parquet")
    return table


class CrashAfterDimensions(SL.SnowflakeBatchWriter):
    """Writes a batch's dimensions, then fails before the fact, once."""

    crashed = False

    def __call__(self, batch, batch_id):
        if batch_id == 1 and not CrashAfterDimensions.crashed:
            CrashAfterDimensions.crashed = True
            original = SL.batches.write_batch

            def failing(df, root, table, bid, folders=None):
                if table == SL.MARKER:
                    raise RuntimeError("simulated crash before the fact")
                original(df, root, table, bid, folders)

            SL.batches.write_batch = failing
            try:
                super().__call__(batch, batch_id)
            finally:
                SL.batches.write_batch = original
        super().__call__(batch, batch_id)


def test_snowflake_stream_restart_and_replay(spark, sf001, tmp_path):
    src = tmp_path / "topic"
    src.mkdir()
    table = _split_messages(sf001, src, 4)
    first = B.first_valid(table.to_pylist())
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = read_message_stream(spark, str(src), max_files_per_trigger=1)
    q = stream.writeStream.foreachBatch(CrashAfterDimensions(target)).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    partial = SL.read_table(spark, target, "dim_store")
    loaded = SL.read_table(spark, target, "fact_sale")
    assert partial.count() == loaded.count()  # the crashed batch is invisible in every table
    SL.start_snowflake_load(read_message_stream(spark, str(src), max_files_per_trigger=1), target, ckpt) \
        .awaitTermination()
    assert _fact_rows(SL.read_table(spark, target, "fact_sale")) == _want_fact(first)
    # Replaying every message as a new file changes no table.
    pq.write_table(table, f"{src}/part-999.parquet")
    SL.start_snowflake_load(read_message_stream(spark, str(src), max_files_per_trigger=1), target, ckpt) \
        .awaitTermination()
    assert _fact_rows(SL.read_table(spark, target, "fact_sale")) == _want_fact(first)
    assert SL.read_table(spark, target, "dim_customer").count() == len(first)


def test_only_the_folders_of_a_batch_s_ids_are_read(spark, sf0001, tmp_path):
    stream = read_message_stream(spark, sf0001, file_glob="sale_messages.parquet")
    SL.start_snowflake_load(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    fact = jobs.batches.read_all(spark, str(tmp_path / "out"), SL.FACT)
    assert fact.filter(F.col(SL.BUCKET) != SL.bucket_of("sale_id")).isEmpty() and fact.select(SL.BUCKET).distinct().count() > 10
    old = fact.agg(F.min("sale_id")).first()[0]
    ids = spark.createDataFrame([(old,), (10**12,)], "internal_id bigint")
    buckets = {r[0] for r in ids.select(SL.bucket_of("internal_id")).collect()}
    stored = SL.stored_sales(spark, str(tmp_path / "out"), 1, ids)
    assert {r[0] for r in stored.select(SL.BUCKET).distinct().collect()} <= buckets and not stored.filter(F.col("sale_id") == old).isEmpty()
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: [^\n]*{SL.BUCKET}#\d+ (IN|=)", plan)
    assert SL.stored_sales(spark, str(tmp_path / "out"), 1, ids.limit(0)) is None


def test_fail_option_stops_on_a_refused_message(spark, sf0001, tmp_path):
    stream = read_message_stream(spark, sf0001, file_glob="sale_messages.parquet")
    q = SL.start_snowflake_load(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), on_error="fail")
    with pytest.raises(Exception, match="refused"):
        q.awaitTermination()


class StopAfterFirstBatch(WideIngestBatchWriter):
    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 0:
            raise RuntimeError("simulated stop after the first batch")


def test_wide_ingest_continues_ids_across_batches_and_restarts(spark, sf001, tmp_path):
    rows = pq.read_table(f"{sf001}/sale_csv_rows.parquet")
    src = tmp_path / "landing"
    src.mkdir()
    files = sorted(set(rows.column("source_file").to_pylist()), key=lambda s: s.encode())
    for i, name in enumerate(files):
        part = rows.filter(pa.compute.equal(rows.column("source_file"), name))
        pq.write_table(part, f"{src}/{i:04d}.parquet")
        time.sleep(0.05)  # files arrive one after another, in name order
    target, ckpt = str(tmp_path / "wide"), str(tmp_path / "ckpt")
    q = read_export_row_stream(spark, str(src), max_files_per_trigger=1).writeStream \
        .foreachBatch(StopAfterFirstBatch(target)).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    q = read_export_row_stream(spark, str(src), max_files_per_trigger=1).writeStream \
        .foreachBatch(WideIngestBatchWriter(target)).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    got = {r.internal_id: r.asDict() for r in read_wide(spark, target).collect()}
    good, _ = B.batch_load(rows.to_pylist())
    assert got == {g["internal_id"]: g for g in good}


def test_publish_records(spark, sf001, tmp_path):
    wide = read_table(spark, sf001, "sale_records")
    msgs = {r.msg_key: json.loads(r.msg_value, parse_float=Decimal)
            for r in jobs.publish_records(wide, str(tmp_path / "msgs")).collect()}
    rows = pq.read_table(f"{sf001}/sale_records.parquet").to_pylist()
    valid = [r for r in rows if all(r[f.name] is not None and (not isinstance(r[f.name], str) or B.trim(r[f.name]))
                                    for f in B.REQUIRED_MESSAGE_FIELDS)]
    assert set(msgs) == {str(r["internal_id"]) for r in valid}
    for r in valid:
        m = msgs[str(r["internal_id"])]
        assert list(m) == ["internalId", *[f.json for f in B.MESSAGE_FIELDS]]
        for f in B.MESSAGE_FIELDS:
            v = r[f.name]
            if isinstance(v, dt.date):
                v = f"{v.month}/{v.day}/{v.year}"
            if isinstance(m[f.json], Decimal) or isinstance(v, Decimal):
                assert Decimal(m[f.json]) == v
            else:
                assert m[f.json] == v


def test_stream_jobs_on_an_empty_folder(spark, tmp_path):
    # No topic file and no export file: every job returns an empty table of the right shape.
    empty = str(tmp_path)
    for job, cols in [(jobs.stream_snowflake_load, 10), (jobs.stream_dim_insert_if_absent, 8),
                      (jobs.stream_fact_conflicts, 3), (jobs.stream_monthly_sales, 5),
                      (jobs.stream_decode_records, 49), (jobs.stream_quarantine, 4), (jobs.stream_wide_ingest, 51),
                      (jobs.stream_sale_versions, 12)]:
        out = job(spark, empty)
        assert out.count() == 0 and len(out.columns) == cols, job.__name__


def test_stream_jobs_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("sale_messages", "sale_csv_rows"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        for k in range(2):
            pq.write_table(table.slice(k * (table.num_rows // 2), table.num_rows if k else table.num_rows // 2), folder / f"part-{k}.parquet")
    for job in (jobs.stream_sale_versions, jobs.stream_quarantine, jobs.stream_wide_ingest):
        rows = lambda tables: sorted(job(spark, tables).drop("created_at").collect(), key=str)
        want = rows(sf0001)
        assert want and rows(str(tmp_path)) == want, job.__name__


def test_an_empty_topic_needs_no_decoding(spark):
    # Decoding left in the plan would be repeated in every later step, at the cost of the driver's memory.
    assert "from_json" not in jobs._no_messages(spark)._jdf.queryExecution().analyzed().toString()
