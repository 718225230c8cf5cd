"""Reading export CSV files: exact text, record positions and file names, then loading them."""

from __future__ import annotations

import csv
import time

import brute_force as B
import pyarrow.parquet as pq
import pytest

from kennel.plans import csv_load
from kennel.schema import SOURCE_COLUMNS
from kennel.sources.csv import read_csv_directory, read_csv_exports, read_csv_stream
from kennel.streaming.wide_ingest import read_wide, start_wide_ingest


def _write_exports(folder, rows_by_file):
    for name, rows in rows_by_file.items():
        with open(folder / name, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
            w.writerow(SOURCE_COLUMNS)
            for r in rows:
                w.writerow(["" if r[c] is None else r[c] for c in SOURCE_COLUMNS])


def test_csv_round_trip(spark, sf0001, tmp_path):
    source = pq.read_table(f"{sf0001}/sale_csv_rows.parquet").to_pylist()[:60]
    # Made-up edge values: separators, quotes and a line break inside one field, and padding.
    source[0]["product_description"] = 'Soft, "cosy"\nbed'
    source[1]["store_state"] = "\tPadded "
    by_file = {"exp (10).csv": source[:25], "exp (2).csv": source[25:]}
    _write_exports(tmp_path, by_file)
    (tmp_path / "notes.txt").write_text("not an export")
    got = read_csv_directory(spark, str(tmp_path)).collect()
    assert len(got) == 60
    by_key = {(r.source_file, r.row_in_file): r for r in got}
    for name, rows in by_file.items():
        for i, r in enumerate(rows, start=1):
            g = by_key[(name, i)]
            for c in SOURCE_COLUMNS:
                want = r[c] if r[c] not in (None, "") else None
                assert (g[c] if g[c] != "" else None) == want, (name, i, c)
    listed = read_csv_exports(spark, [str(tmp_path / "exp (2).csv")]).count()
    assert listed == 35
    loaded = csv_load.load_exports(read_csv_directory(spark, str(tmp_path)), str(tmp_path / "out"))
    audit = {r.source_file: r.rows_read for r in loaded["audit"].collect()}
    assert audit == {"exp (10).csv": 25, "exp (2).csv": 35}
    assert loaded["wide"].count() + loaded["rejects"].count() == 60


def test_columns_are_bound_by_header_name(spark, tmp_path):
    # Made-up cells: one file in reverse order with a column of its own, one with two columns only.
    (tmp_path / "a.csv").write_text(",".join(["extra", *reversed(SOURCE_COLUMNS)]) + "\n"
                                    + ",".join(["x", *[f"<{c}>" for c in reversed(SOURCE_COLUMNS)]]) + "\n")
    (tmp_path / "b.csv").write_text("sale_date,id\n1/2/2021,7\n,sale_date\n")
    got = {(r.source_file, r.row_in_file): r for r in read_csv_directory(spark, str(tmp_path)).collect()}
    assert set(got) == {("a.csv", 1), ("b.csv", 1), ("b.csv", 2)}
    assert all(got["a.csv", 1][c] == f"<{c}>" for c in SOURCE_COLUMNS)
    assert {c: v for c, v in got["b.csv", 1].asDict().items() if v is not None} == {
        "source_file": "b.csv", "row_in_file": 1, "id": "7", "sale_date": "1/2/2021"}
    assert got["b.csv", 2].id == "sale_date" and got["b.csv", 2].sale_date is None


def test_missing_directory_gives_no_rows(spark, tmp_path):
    df = read_csv_directory(spark, str(tmp_path / "absent"))
    assert df.count() == 0
    assert df.columns[:2] == ["source_file", "row_in_file"]


def test_files_without_known_or_with_too_many_columns_are_refused(spark, tmp_path):
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "a.csv").write_text("what,ever\n1,2\n")
    (tmp_path / "many").mkdir()
    (tmp_path / "many" / "a.csv").write_text(",".join(["id", *[f"x{i}" for i in range(100)]]) + "\n")
    for folder, message in (("none", "No known column"), ("many", "Too many columns")):
        with pytest.raises(Exception, match=message):
            read_csv_directory(spark, str(tmp_path / folder)).count()


def _mixed_files(folder, source):
    """Files of about 40 records each, every other one with its columns reversed and without store_state."""
    by_file = {}
    for i in range(0, len(source), 40):
        name = f"part (1) {i:05d}.csv"
        by_file[name] = [dict(r, source_file=name, row_in_file=k) for k, r in enumerate(source[i:i + 40], 1)]
    folder.mkdir()
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        columns = SOURCE_COLUMNS if i % 2 else [c for c in reversed(SOURCE_COLUMNS) if c != "store_state"]
        with open(folder / name, "w", newline="", encoding="utf-8") as fh:
            writer = csv.DictWriter(fh, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
        if i % 2 == 0:
            for r in rows:
                r["store_state"] = None
        time.sleep(0.02)  # files arrive one after another, in name order
    return [r for rows in by_file.values() for r in rows]


def test_streamed_files_load_as_in_a_batch(spark, sf0001, tmp_path):
    rows = _mixed_files(tmp_path / "in", pq.read_table(f"{sf0001}/sale_csv_rows.parquet").to_pylist()[:400])
    target, checkpoint = str(tmp_path / "wide"), str(tmp_path / "progress")
    for _ in range(2):  # the second start finds nothing new
        start_wide_ingest(read_csv_stream(spark, str(tmp_path / "in"), max_files_per_trigger=3), target, checkpoint).awaitTermination()
    good, bad = B.batch_load(rows)
    assert {r.internal_id: r.asDict() for r in read_wide(spark, target).collect()} == {g["internal_id"]: g for g in good}
    assert spark.read.parquet(f"{target}/rejects").count() == len(bad) > 0


def test_directory_is_published_with_a_log_of_every_record(spark, sf0001, tmp_path):
    source = pq.read_table(f"{sf0001}/sale_csv_rows.parquet").to_pylist()[:200]
    # Made-up faults in otherwise valid records.
    source[3] |= {"customer_age": " x", "product_price": "1,5"}
    source[4]["product_weight"] = None
    source[5]["store_name"] = "\t"
    rows = _mixed_files(tmp_path / "in", source)
    log = {r.internal_id: r for r in csv_load.publish_directory(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert sorted(log) == list(range(1, len(rows) + 1)) and all(log[i].source_file == r["source_file"] for i, r in enumerate(rows, 1))
    assert log[4].error == "Invalid int in field 'customer_age': ' x'"
    assert log[5].error == "Invalid decimal in field 'product_weight': ''"
    assert log[6].error == "Missing required field: store_name"
    so_far = 0
    for i in sorted(log):
        so_far += log[i].published
        assert log[i].published_so_far == so_far and log[i].published == (log[i].error is None)
    messages = {r.internal_id for r in spark.read.parquet(str(tmp_path / "out" / "messages")).collect()}
    assert messages == {i for i, r in log.items() if r.published}
    assert spark.read.parquet(str(tmp_path / "out" / "summary")).first()[0] == so_far
    skipped = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert {(r.internal_id, r.source_file, r.error) for r in skipped} == {(i, r.source_file, r.error) for i, r in log.items() if r.error}
