"""Plain-Python statements of the text rules, row by row, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from kennel.schema import (
    FIELD_BY_NAME,
    LOAD_CHECK_ORDER,
    MESSAGE_FIELDS,
    REQUIRED_MESSAGE_FIELDS,
    SOURCE_COLUMNS,
)

CONTROLS = "".join(chr(i) for i in range(0x21))


def trim(v):
    return None if v is None else v.strip(CONTROLS)


def blank_to_none(v):
    t = trim(v)
    return t if t else None


def int_of(t, bits=32):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def exact_decimal(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def money_of(t):
    d = exact_decimal(t)
    if d is None:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 10 else None


def us_date_of(t):
    m = t and re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def date_of(t):
    d = us_date_of(t)
    if d is not None:
        return d
    m = t and re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def load_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/sale_csv_rows.parquet").to_pylist()


def numbered(rows):
    ordered = sorted(rows, key=lambda r: (r["source_file"].encode("utf-8"), r["row_in_file"]))
    return [(i + 1, r) for i, r in enumerate(ordered)]


def typed_value(name, text):
    kind = FIELD_BY_NAME[name].kind
    if kind == "int":
        return int_of(text)
    if kind == "id":
        return int_of(text, 64)
    if kind == "decimal":
        return money_of(text)
    if kind == "date":
        return date_of(text)
    return text


def first_load_error(row):
    for f in LOAD_CHECK_ORDER:
        t = blank_to_none(row[f.name])
        if f.kind == "text":
            if t is None:
                return f.name, "missing"
        elif f.kind == "date":
            if t is None:
                return f.name, "missing"
            if date_of(t) is None:
                return f.name, "invalid_date"
        else:
            kind = "invalid_decimal" if f.kind == "decimal" else "invalid_int"
            if t is None:
                if not f.optional:
                    return f.name, kind
            elif typed_value(f.name, t) is None:
                return f.name, kind
    return None


def batch_load(rows):
    """(accepted typed rows, rejects) under the load rules."""
    good, bad = [], []
    for iid, r in numbered(rows):
        err = first_load_error(r)
        if err:
            bad.append({"internal_id": iid, "source_file": r["source_file"], "row_in_file": r["row_in_file"],
                        "error_field": err[0], "error_kind": err[1]})
        else:
            out = {"internal_id": iid}
            for c in SOURCE_COLUMNS:
                out[c] = typed_value(c, blank_to_none(r[c]))
            good.append(out)
    return good, bad


def producer_messages(rows):
    """Published messages as {internal_id: (key, parsed value dict)}."""
    out = {}
    for iid, r in numbered(rows):
        ok = True
        for f in REQUIRED_MESSAGE_FIELDS:
            t = blank_to_none(r[f.name])
            if t is None or (f.kind == "int" and int_of(t) is None) or (f.kind == "decimal" and exact_decimal(t) is None):
                ok = False
                break
        if not ok:
            continue
        value = {"internalId": iid}
        for f in MESSAGE_FIELDS:
            t = blank_to_none(r[f.name])
            if f.kind == "int":
                value[f.json] = int_of(t)
            elif f.kind == "decimal":
                value[f.json] = exact_decimal(t)
            else:
                value[f.json] = t
        out[iid] = (str(iid), value)
    return out


def decode_message(raw):
    """(reason or None, {wide column: value}, internal_id) of one message value under the rules."""
    try:
        obj = json.loads(raw, parse_float=Decimal, parse_constant=lambda c: None) if raw is not None else None
    except ValueError:
        return "malformed", {}, None
    if not isinstance(obj, dict):
        return "malformed", {}, None
    values, missing, wrong = {}, False, False
    iid = obj.get("internalId")
    if iid is None:
        missing = True
    elif not (isinstance(iid, int) and not isinstance(iid, bool) and -(2 ** 63) <= iid < 2 ** 63):
        wrong = True
    for f in MESSAGE_FIELDS:
        v = obj.get(f.json)
        if v is None:
            if not f.optional:
                missing = True
            values[f.name] = None
            continue
        if f.kind == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** 31) <= v < 2 ** 31
        elif f.kind == "decimal":
            ok = isinstance(v, (int, Decimal)) and not isinstance(v, bool)
            if ok:
                v = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                ok = abs(v) < Decimal(10) ** 10
        else:
            ok = isinstance(v, str)
        if not ok:
            wrong = True
        values[f.name] = v if ok else None
    if missing:
        return "missing_field", values, iid
    if wrong:
        return "wrong_type", values, iid
    for c in ("sale_date", "product_release_date", "product_expiry_date"):
        if us_date_of(trim(values[c])) is None:
            return "invalid_date", values, iid
    return None, values, iid


def load_messages(tables_dir):
    return pq.read_table(f"{tables_dir}/sale_messages.parquet").to_pylist()


def first_valid(messages):
    """{internal_id: (message, values)} of the first valid message of each id, by (partition, offset)."""
    out = {}
    for m in sorted(messages, key=lambda m: (m["msg_partition"], m["msg_offset"])):
        reason, values, iid = decode_message(m["msg_value"])
        if reason is None and iid not in out:
            out[iid] = (m, values)
    return out
