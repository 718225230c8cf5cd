"""Decoding and validation of JSON sale messages.

A message value is parsed once, each field into Spark's VARIANT type, which keeps the JSON token's type:
integers, decimals, strings and nulls stay distinguishable, so `"5"` for an int field or a
number for a text field is refused. All checks are JVM-side column expressions, usable in
batch and streaming plans alike.

Refusal reasons, first that applies: 'malformed' (not a JSON object), 'missing_field' (a
required field or internalId absent or null), 'wrong_type' (ints not JSON integers within 32
bits, decimals not JSON numbers of at most ten integer digits, text not JSON strings,
internalId not an integer), 'invalid_date' (a date that is not a real M/d/yyyy date after
trimming). Messages refused only for 'invalid_date' still decode; they are not loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.functions.parsing import US_DATE_TEXT
from kennel.schema import FIELD_BY_NAME, MESSAGE_FIELDS, MONEY, SOURCE_COLUMNS, Field

MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "msg_value"]
# Decoded message fields under their wide-table names, in wide-table order.
DECODED_FIELDS: list[str] = [c for c in SOURCE_COLUMNS if FIELD_BY_NAME[c].json]


_CORRUPT = "_corrupt_record"
_STRICT_JSON = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Every message field read as a VARIANT, which keeps the JSON token's type, plus the column
# where the JSON reader puts text that is not a JSON object.
_PARSE_SCHEMA = (
    "struct<internalId: variant, "
    + ", ".join(f"{f.json}: variant" for f in MESSAGE_FIELDS)
    + f", {_CORRUPT}: string>"
)


def _value_sql(f: Field) -> str:
    """SQL for a field's value in its target type, null if it does not fit."""
    value = f"try_variant_get(_m.{f.json}, '$', '{_target_type(f)}')"
    if f.kind != "decimal":
        return value
    # A number of more than 38 digits has become a double, which may round over a half. Its text is taken
    # from the message instead; quotes inside JSON strings are escaped, so the name can't be part of one.
    # A like-named field of a nested object is told by its value. As in kennel.functions.parsing.short_fraction,
    # digits are cut off so that only the cast rounds.
    text = f"""regexp_extract(msg_value, '"{f.json}"[ \\t\\r\\n]*:[ \\t\\r\\n]*([-+.0-9eE]+)', 1)"""
    exact = f"try_cast(regexp_replace({text}, '([.][0-9]{{30}})[0-9]+', '$1') AS {_target_type(f)})"
    same = f"try_cast({text} AS double) = try_variant_get(_m.{f.json}, '$', 'double')"
    return f"CASE WHEN schema_of_variant(_m.{f.json}) = 'DOUBLE' AND {same} THEN {exact} ELSE {value} END"


def _target_type(f: Field) -> str:
    return {"int": "int", "id": "bigint", "decimal": MONEY.simpleString()}.get(f.kind, "string")


def _checked_sql(f: Field, name: str) -> tuple[str, str, str]:
    """SQL for (value, absent flag, wrong-type flag) of one field.

    Reads the field's variant (`_v_`), its JSON type name (`_k_`) and its value cast to the
    target type (`_x_`), all computed once in an earlier projection.
    """
    fv, kind, value = f"`_v_{name}`", f"`_k_{name}`", f"`_x_{name}`"
    absent = f"({fv} IS NULL OR coalesce(is_variant_null({fv}), true))"
    if f.kind in ("int", "id"):
        ok = f"({kind} = 'BIGINT' AND {value} IS NOT NULL)"
    elif f.kind == "decimal":
        ok = f"(({kind} = 'BIGINT' OR startswith({kind}, 'DECIMAL') OR {kind} = 'DOUBLE') AND {value} IS NOT NULL)"
    else:
        ok = f"({kind} = 'STRING')"
    wrong = f"(NOT {absent} AND NOT coalesce({ok}, false))"
    return f"CASE WHEN NOT {absent} AND NOT {wrong} THEN {value} END", absent, wrong


def _date_sql(col: str) -> str:
    text = f"btrim(`{col}`, '{_SQL_CONTROLS}')"
    return f"CASE WHEN {text} RLIKE '{US_DATE_TEXT}' THEN try_to_date({text}, 'M/d/yyyy') END"


# Characters U+0000..U+0020 as a SQL string literal (octal escapes), for trimming inside SQL text.
_SQL_CONTROLS = "".join(f"\\{code:03o}" for code in range(0x21))


def decode(messages: DataFrame) -> DataFrame:
    """Typed message rows with `reason` (null for a fully valid message) and parsed dates.

    Keeps msg_partition, msg_offset and msg_key; adds internal_id and the 46 fields under the
    wide table's names. Decimals, of any length, are rounded half away from zero to two places; dates and
    strings stay as received.

    Each message is parsed once, straight into one VARIANT per field; the type names are taken
    in a separate projection so that every later check reuses them. The expressions are
    generated as SQL text, which keeps building the plan cheap.
    """
    keep = ["msg_partition", "msg_offset", "msg_key"]
    parsed = messages.select(
        *keep, "msg_value", F.from_json("msg_value", _PARSE_SCHEMA, _STRICT_JSON).alias("_m"),
        # A parser stops at the end of the first object; as an array, the whole text must be one.
        F.expr("coalesce(json_array_length(concat('[', msg_value, ']')), 0) = 1").alias("_alone"))
    iid_field = Field("internal_id", "id", json="internalId")
    fields = {"internal_id": iid_field, **{f.name: f for f in MESSAGE_FIELDS}}
    kinds = parsed.selectExpr(
        *keep,
        f"(_alone AND _m IS NOT NULL AND _m.{_CORRUPT} IS NULL) AS _is_object",
        *[f"_m.{f.json} AS `_v_{n}`" for n, f in fields.items()],
        *[f"schema_of_variant(_m.{f.json}) AS `_k_{n}`" for n, f in fields.items()],
        *[f"{_value_sql(f)} AS `_x_{n}`" for n, f in fields.items()],
    )
    checked = {n: _checked_sql(f, n) for n, f in fields.items()}
    missing = [checked[n][1] for n, f in fields.items() if not f.optional]
    wrong = [checked[n][2] for n in fields]
    typed = kinds.selectExpr(
        *keep, "_is_object",
        f"CASE WHEN _is_object AND NOT {checked['internal_id'][2]} THEN {checked['internal_id'][0]} END"
        " AS internal_id",
        *[f"{checked[c][0]} AS `{c}`" for c in DECODED_FIELDS],
        f"({' OR '.join(f'coalesce({m}, false)' for m in missing)}) AS _missing",
        f"({' OR '.join(f'coalesce({w}, false)' for w in wrong)}) AS _wrong",
    )
    dated = typed.selectExpr(
        "*",
        f"{_date_sql('sale_date')} AS sale_date_value",
        f"{_date_sql('product_release_date')} AS release_date_value",
        f"{_date_sql('product_expiry_date')} AS expiry_date_value",
    )
    reason = ("CASE WHEN NOT _is_object THEN 'malformed' WHEN _missing THEN 'missing_field' "
              "WHEN _wrong THEN 'wrong_type' WHEN sale_date_value IS NULL OR release_date_value IS NULL "
              "OR expiry_date_value IS NULL THEN 'invalid_date' END AS reason")
    return dated.selectExpr(*keep, "internal_id", *[f"`{c}`" for c in DECODED_FIELDS], reason,
                            "sale_date_value", "release_date_value", "expiry_date_value")


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Messages that decode (date checks aside): position, internal_id and the 46 fields."""
    ok = F.col("reason").isNull() | (F.col("reason") == F.lit("invalid_date"))
    return decoded.filter(ok).select("msg_partition", "msg_offset", "internal_id", *DECODED_FIELDS)


def refused(decoded: DataFrame) -> DataFrame:
    """Messages the load refuses, with the first reason."""
    return decoded.filter(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "msg_key", "reason")


def valid(decoded: DataFrame) -> DataFrame:
    """Fully valid messages with dates parsed; what the snowflake load may store."""
    return decoded.filter(F.col("reason").isNull())
