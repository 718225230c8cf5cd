"""CSV export rows: cleaning, parsing, numbering, loading, rejects, audit and publishing,
checked row by row against plain-Python statements of the rules."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute_force as B
from kennel.operators import cleaning as C
from kennel.operators.keys import key_assign_sequential
from kennel.plans import csv_load
from kennel.schema import DATE_FIELDS, INT_FIELDS, OPTIONAL_TEXT, SOURCE_COLUMNS
from kennel.sources.tables import read_table

FOLDERS = ["sf001", "odd"]


def _by_key(rows):
    return {(r["source_file"], r["row_in_file"]): r for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_and_validate(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    raw = B.load_rows(tables_dir)
    rows = read_table(spark, tables_dir, "sale_csv_rows")
    cleaned = _by_key(r.asDict() for r in C.clean_optional_text(rows).collect())
    missing = _by_key(r.asDict() for r in C.validate_required(rows).collect())
    assert len(cleaned) == len(missing) == len({(r["source_file"], r["row_in_file"]) for r in raw})
    for r in raw:
        key = (r["source_file"], r["row_in_file"])
        for c in OPTIONAL_TEXT:
            assert cleaned[key][c] == B.blank_to_none(r[c]), (key, c)
        want = [c for c in C.REQUIRED_FIELDS if B.blank_to_none(r[c]) is None]
        assert missing[key]["missing_fields"] == want, key


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsers(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    raw = B.load_rows(tables_dir)
    rows = read_table(spark, tables_dir, "sale_csv_rows")
    for op, cols, parse in [
        (C.parse_int_columns, INT_FIELDS, B.int_of),
        (C.parse_decimal_columns, C.DECIMAL_REPORT_ORDER, B.money_of),
        (C.parse_date_columns, DATE_FIELDS, B.date_of),
    ]:
        got = _by_key(r.asDict() for r in op(rows).collect())
        for r in raw:
            key = (r["source_file"], r["row_in_file"])
            want = {c: parse(B.trim(r[c])) if B.trim(r[c]) else None for c in cols}
            for c in cols:
                assert got[key][c] == want[c], (key, c, r[c])
            assert got[key]["errors"] == [c for c in cols if want[c] is None]


def test_parser_edge_cases(spark):
    # Made-up field texts covering each accept and refuse rule.
    texts = ["+7", "-3", " 27 ", "\t42\n", "42.0", "1e3", "2147483648", "-2147483648", "x", "", None, " 7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from kennel.functions.parsing import parse_date, parse_int32, parse_money
    from kennel.functions.text import trim_controls
    got = [r.v for r in df.select(parse_int32(trim_controls("t")).alias("v")).collect()]
    assert got == [7, -3, 27, 42, None, None, None, -2147483648, None, None, None, None]
    dec = ["1e2", "1.005", "12.345", "1,5", "$4.00", "9999999999.99", "99999999999", ".5", "-0.005", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in dec], "t string")
    got = [r.v for r in df.select(parse_money(F.col("t")).alias("v")).collect()]
    assert got == [Decimal("100.00"), Decimal("1.01"), Decimal("12.35"), None, None, Decimal("9999999999.99"),
                   None, Decimal("0.50"), Decimal("-0.01"), None]
    dates = ["1/5/2021", "01/05/2021", "2/30/2021", "13/1/2021", "1/5/21", "2021-01-05", "31.12.2019", "2/29/2020"]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    got = [str(r.v) if r.v else None for r in df.select(parse_date(F.col("t")).alias("v")).collect()]
    assert got == ["2021-01-05", "2021-01-05", None, None, None, "2021-01-05", None, "2020-02-29"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_assign_sequential(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    raw = B.load_rows(tables_dir)
    want = {(r["source_file"], r["row_in_file"]): iid for iid, r in B.numbered(raw)}
    for parts in (1, 5):
        rows = read_table(spark, tables_dir, "sale_csv_rows").select("source_file", "row_in_file").repartition(parts)
        got = {(r.source_file, r.row_in_file): r.internal_id for r in key_assign_sequential(rows).collect()}
        assert got == want


def test_file_order_is_by_code_point(spark):
    rows = spark.createDataFrame([("x (2).csv", 1), ("x (10).csv", 2), ("x (10).csv", 1), ("X.csv", 1)],
                                 "source_file string, row_in_file bigint")
    got = [(r.source_file, r.row_in_file) for r in key_assign_sequential(rows).orderBy("internal_id").collect()]
    assert got == [("X.csv", 1), ("x (10).csv", 1), ("x (10).csv", 2), ("x (2).csv", 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_load_rejects_and_audit(spark, folder, request, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    raw = B.load_rows(tables_dir)
    good, bad = B.batch_load(raw)
    out = csv_load.load_exports(read_table(spark, tables_dir, "sale_csv_rows"), str(tmp_path / "load"))
    wide = {r.internal_id: r.asDict() for r in out["wide"].collect()}
    assert out["wide"].columns == ["internal_id", *SOURCE_COLUMNS]
    assert set(wide) == {g["internal_id"] for g in good}
    for g in good:
        assert wide[g["internal_id"]] == g, g["internal_id"]
    rejects = {r.internal_id: r.asDict() for r in out["rejects"].collect()}
    assert rejects == {b["internal_id"]: b for b in bad}
    audit = {r.source_file: r for r in out["audit"].collect()}
    files = sorted({r["source_file"] for r in raw}, key=lambda s: s.encode())
    so_far = 0
    for f in files:
        read = sum(1 for r in raw if r["source_file"] == f)
        rej = sum(1 for b in bad if b["source_file"] == f)
        acc = read - rej
        so_far += acc
        a = audit[f]
        assert (a.rows_read, a.rows_accepted, a.rows_rejected, a.accepted_so_far) == (read, acc, rej, so_far)
    assert so_far == len(good)


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_messages(spark, folder, request, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    want = B.producer_messages(B.load_rows(tables_dir))
    out = csv_load.publish_exports(read_table(spark, tables_dir, "sale_csv_rows"), str(tmp_path / "pub"))
    got = {r.internal_id: (r.msg_key, json.loads(r.msg_value, parse_float=Decimal)) for r in out["messages"].collect()}
    assert set(got) == set(want)
    for iid, (key, value) in want.items():
        assert got[iid][0] == key
        assert list(got[iid][1]) == list(value)
        for k, v in value.items():
            g = got[iid][1][k]
            if isinstance(v, Decimal):
                assert Decimal(g) == v, (iid, k)
            else:
                assert g == v, (iid, k)
    assert out["rejects"].count() + len(got) == len(B.load_rows(tables_dir))


def test_numbering_with_gaps_and_a_hot_file(spark):
    # Made-up positions: one large file, one with gaps and copies at different positions, one small.
    rows = [("big.csv", i) for i in range(1, 3001)] + [("gaps.csv", p) for p in (3, 7, 8, 20)] + [("a.csv", 1)]
    df = spark.createDataFrame(rows, "source_file string, row_in_file bigint").repartition(7)
    got = {(r.source_file, r.row_in_file): r.internal_id for r in key_assign_sequential(df, start=101).collect()}
    ordered = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert got == {r: 101 + i for i, r in enumerate(ordered)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_and_numbering_match_sql(spark, folder, request):
    from conftest import assert_same_rows
    tables_dir = request.getfixturevalue(folder)
    rows = read_table(spark, tables_dir, "sale_csv_rows")
    assert_same_rows(C.clean_optional_text(rows), C.CLEAN_OPTIONAL_TEXT_SQL, tables_dir)
    assert_same_rows(C.validate_required(rows), C.VALIDATE_REQUIRED_SQL, tables_dir)
    assert_same_rows(C.parse_int_columns(rows), C.PARSE_INT_COLUMNS_SQL, tables_dir)
    assert_same_rows(C.parse_date_columns(rows), C.PARSE_DATE_COLUMNS_SQL, tables_dir)
    assert_same_rows(C.parse_decimal_columns(rows), C.PARSE_DECIMAL_COLUMNS_SQL, tables_dir)
    assert_same_rows(key_assign_sequential(rows.select("source_file", "row_in_file")),
                     csv_load.KEY_ASSIGN_SEQUENTIAL_SQL, tables_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_matches_sql(spark, folder, request, tmp_path):
    from conftest import assert_same_rows
    tables_dir = request.getfixturevalue(folder)
    out = csv_load.load_exports(read_table(spark, tables_dir, "sale_csv_rows"), str(tmp_path / "load"))
    assert_same_rows(out["wide"], C.CSV_BATCH_LOAD_SQL, tables_dir)
    assert_same_rows(out["rejects"], C.CSV_LOAD_REJECTS_SQL, tables_dir)
    assert_same_rows(out["audit"], C.CSV_INGEST_AUDIT_SQL, tables_dir)


def test_published_decimals_equal_their_text(spark, sf0001, tmp_path):
    texts = ["1e25", "123456789012345678901.5", "0.1234567890123456789", "1e-20", "+007.50", "-.5", "3.", "1.e2", "00"]
    row = C.accepted(C.type_rows(key_assign_sequential(read_table(spark, sf0001, "sale_csv_rows")))).select("internal_id").limit(1)
    valid = key_assign_sequential(read_table(spark, sf0001, "sale_csv_rows")).join(row, "internal_id").drop("internal_id")
    prices = spark.createDataFrame(list(enumerate([*texts, "1,5", "."], start=1)), "n bigint, price string")
    rows = valid.crossJoin(prices).withColumns({"row_in_file": F.col("n"), "product_price": F.col("price")}).drop("n", "price")
    out = csv_load.publish_exports(rows, str(tmp_path / "published"))
    got = {r.internal_id: json.loads(r.msg_value, parse_float=Decimal, parse_int=Decimal)["productPrice"]
           for r in out["messages"].collect()}
    assert got == {i: Decimal(t) for i, t in enumerate(texts, start=1)}
    assert spark.read.parquet(str(tmp_path / "published/summary")).first().published == len(texts)


def test_long_decimals_are_rounded_once(spark):
    from pyspark.sql import functions as F

    from kennel.functions.parsing import parse_money

    rows = [("1.00499" + "9" * 42, "1.00"), ("1.005" + "0" * 45, "1.01"), ("-0.005", "-0.01"), ("12.3", "12.30"), ("1e2", "100.00"), ("1,5", None)]
    got = spark.createDataFrame(rows, "text string, want string").select(parse_money(F.col("text")).cast("string"), "want").collect()
    assert all(have == want for have, want in got)
