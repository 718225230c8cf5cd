"""Cleaning, validation and typing of raw CSV export rows.

Input rows have `source_file`, `row_in_file` and the 50 source fields as text, exactly as in the
file. Every step is a column expression evaluated inside the scan's stage (no UDF, no
shuffle): trimming removes leading and trailing U+0000..U+0020, optional fields become null
when blank, and each typed field comes from a strict parser that yields null on failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.parsing import (
    error_list,
    json_number,
    parse_date,
    parse_int32,
    parse_int64,
    parse_money,
)
from kennel.functions.text import blank_to_null, is_blank, trim_controls
from kennel.schema import (
    DATE_FIELDS,
    INT_FIELDS,
    LOAD_CHECK_ORDER,
    MESSAGE_FIELDS,
    OPTIONAL_TEXT,
    REQUIRED_MESSAGE_FIELDS,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    WIDE_COLUMNS,
    Field,
)

ROW_KEY = ["source_file", "row_in_file"]

# Required text fields: every source field except the four ids and the nine optional ones.
REQUIRED_FIELDS = [f.name for f in SOURCE_FIELDS if not f.optional and f.kind != "id"]


def clean_optional_text(rows: DataFrame) -> DataFrame:
    """Trim the nine optional contact and address fields; blank or absent becomes null."""
    return rows.select(*ROW_KEY, *[blank_to_null(c).alias(c) for c in OPTIONAL_TEXT])


def validate_required(rows: DataFrame) -> DataFrame:
    """List, per row and in column order, the required fields that are absent or blank."""
    return rows.select(*ROW_KEY, error_list([(c, is_blank(c)) for c in REQUIRED_FIELDS]).alias("missing_fields"))


def _parsed(rows: DataFrame, cols: list[str], parser) -> DataFrame:
    trimmed = {c: trim_controls(c) for c in cols}
    values = {c: parser(trimmed[c]) for c in cols}
    return rows.select(
        *ROW_KEY,
        *[values[c].alias(c) for c in cols],
        error_list([(c, values[c].isNull()) for c in cols]).alias("errors"),
    )


def parse_int_columns(rows: DataFrame) -> DataFrame:
    """Parse the four 32-bit integer fields; failing or empty fields are null and listed in errors."""
    return _parsed(rows, INT_FIELDS, parse_int32)


# The decimal fields in the order the parsing report lists them: product measures, then the sale total.
DECIMAL_REPORT_ORDER = ["product_price", "product_weight", "product_rating", "sale_total_price"]


def parse_decimal_columns(rows: DataFrame) -> DataFrame:
    """Parse the four decimal fields to two places (half away from zero); failures are listed."""
    return _parsed(rows, DECIMAL_REPORT_ORDER, parse_money)


def parse_date_columns(rows: DataFrame) -> DataFrame:
    """Parse the three date fields (M/d/yyyy or yyyy-MM-dd, real dates only); failures are listed."""
    return _parsed(rows, DATE_FIELDS, parse_date)


def _typed_value(field: Field, text: Column) -> Column:
    if field.kind == "int":
        return parse_int32(text)
    if field.kind == "id":
        return parse_int64(text)
    if field.kind == "decimal":
        return parse_money(text)
    if field.kind == "date":
        return parse_date(text)
    return text


def _load_error(field: Field, text: Column, value: Column) -> tuple[Column, str]:
    """(failure flag, error kind) of one field under the wide-table load rules."""
    empty = text.isNull()
    if field.kind == "text":
        return (empty & F.lit(not field.optional)), "missing"
    if field.kind == "date":
        return None, ""  # dates carry two kinds; handled by the caller
    kind = "invalid_decimal" if field.kind == "decimal" else "invalid_int"
    if field.optional:
        return (~empty & value.isNull()), kind
    return value.isNull(), kind


def type_rows(rows: DataFrame) -> DataFrame:
    """Typed wide columns plus the first failing field and its kind (null when the row is valid).

    Expects an `internal_id` column. Fields are checked in message order, then the four ids.
    """
    text = {c: blank_to_null(c) for c in SOURCE_COLUMNS}
    typed = {f.name: _typed_value(f, text[f.name]) for f in SOURCE_FIELDS}
    checks: list[tuple[Column, str, str]] = []
    for f in LOAD_CHECK_ORDER:
        if f.kind == "date":
            checks.append((text[f.name].isNull(), f.name, "missing"))
            checks.append((typed[f.name].isNull(), f.name, "invalid_date"))
            continue
        flag, kind = _load_error(f, text[f.name], typed[f.name])
        checks.append((flag, f.name, kind))
    first = first_failure([(flag, F.struct(F.lit(name).alias("field"), F.lit(kind).alias("kind")))
                           for flag, name, kind in checks])
    return rows.select(
        F.col("internal_id").cast("bigint").alias("internal_id"),
        *ROW_KEY,
        *[typed[c].alias(c) for c in SOURCE_COLUMNS],
        first.alias("_error"),
    ).select("*", F.col("_error.field").alias("error_field"), F.col("_error.kind").alias("error_kind")).drop("_error")


def first_failure(checks: list[tuple[Column, Column]]) -> Column:
    """The value of the first check whose flag is true, or null; one flat array, not nested CASEs."""
    flagged = F.array(*[F.when(flag, value) for flag, value in checks])
    return F.get(F.filter(flagged, lambda x: x.isNotNull()), 0)


def accepted(typed: DataFrame) -> DataFrame:
    """The valid typed rows as the 51-column wide table."""
    return typed.filter(F.col("error_field").isNull()).select(*WIDE_COLUMNS)


def rejected(typed: DataFrame) -> DataFrame:
    """The refused rows with their first error."""
    return typed.filter(F.col("error_field").isNotNull()).select(
        "internal_id", *ROW_KEY, "error_field", "error_kind"
    )


def producer_check(rows: DataFrame) -> DataFrame:
    """Validate rows as the message producer does and build each valid row's message value.

    A row is published when its 37 required message fields are non-empty, the four ints parse
    as 32-bit integers and the four decimals parse as decimal text (dates need only be present).
    Adds `error_field` (first failing field in message order, or null), `error` (what is wrong with it, with
    the text of a number as it came) and `msg_value`.
    """
    text = {f.name: blank_to_null(f.name) for f in MESSAGE_FIELDS}
    checks = []
    for f in REQUIRED_MESSAGE_FIELDS:
        t = text[f.name]
        if f.kind == "int":
            checks.append((parse_int32(t).isNull(), f.name))
        elif f.kind == "decimal":
            checks.append((json_number(t).isNull(), f.name))
        else:
            checks.append((t.isNull(), f.name))
    first = first_failure([(flag, F.lit(name)) for flag, name in checks])
    kinds = {f.name: f.kind for f in REQUIRED_MESSAGE_FIELDS}
    error = first_failure([
        (flag, F.concat(F.lit(f"Invalid {kinds[name]} in field '{name}': '"), F.coalesce(name, F.lit("")), F.lit("'"))
         if kinds[name] in ("int", "decimal") else F.lit(f"Missing required field: {name}")) for flag, name in checks])

    # Decimals go into the message as text, since no decimal type holds them all; the fields
    # between them are written as objects whose braces are cut off.
    parts, run = [], [F.col("internal_id").alias("internalId")]

    def end_run() -> None:
        if run:
            fields = F.to_json(F.struct(*run), {"ignoreNullFields": "false"})
            parts.append(F.substring(fields, F.lit(2), F.length(fields) - 2))
            run.clear()

    for f in MESSAGE_FIELDS:
        if f.kind == "decimal":
            end_run()
            parts.append(F.concat(F.lit(f'"{f.json}":'), json_number(text[f.name])))
        else:
            run.append((parse_int32(text[f.name]) if f.kind == "int" else text[f.name]).alias(f.json))
    end_run()
    value = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return rows.select("internal_id", *ROW_KEY, first.alias("error_field"), error.alias("error"), value.alias("msg_value"))


def messages_from_records(wide: DataFrame) -> DataFrame:
    """Sale messages for the valid rows of the typed wide table: msg_key and msg_value.

    Valid means no required message field is blank after trimming. Decimals are JSON numbers,
    dates M/d/yyyy without leading zeros, and absent optional values explicit nulls.
    """
    blank = [is_blank(F.col(f.name).cast("string")) for f in REQUIRED_MESSAGE_FIELDS]
    valid = F.lit(True)
    for b in blank:
        valid = valid & ~b

    def json_value(f: Field) -> Column:
        if f.kind == "date":
            return F.date_format(f.name, "M/d/yyyy")
        return F.col(f.name)

    value = F.to_json(
        F.struct(F.col("internal_id").alias("internalId"), *[json_value(f).alias(f.json) for f in MESSAGE_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    return wide.filter(valid).select(F.col("internal_id").cast("string").alias("msg_key"), value.alias("msg_value"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the stored sale_csv_rows table.

_DUCK_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _duck_blank_to_null(c: str) -> str:
    return f"nullif({_DUCK_TRIM.format(c=c)}, '')"


CLEAN_OPTIONAL_TEXT_SQL = (
    "SELECT source_file, row_in_file, "
    + ", ".join(f"{_duck_blank_to_null(c)} AS {c}" for c in OPTIONAL_TEXT)
    + " FROM sale_csv_rows"
)

VALIDATE_REQUIRED_SQL = (
    "SELECT source_file, row_in_file, list_filter(["
    + ", ".join(f"CASE WHEN {_duck_blank_to_null(c)} IS NULL THEN '{c}' END" for c in REQUIRED_FIELDS)
    + "], lambda x: x IS NOT NULL)::VARCHAR[] AS missing_fields FROM sale_csv_rows"
)


def _duck_int(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


PARSE_INT_COLUMNS_SQL = (
    "SELECT source_file, row_in_file, "
    + ", ".join(f"{_duck_int(c)} AS {c}" for c in INT_FIELDS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {_duck_int(c)} IS NULL THEN '{c}' END" for c in INT_FIELDS)
    + "], lambda x: x IS NOT NULL)::VARCHAR[] AS errors FROM sale_csv_rows"
)


def _duck_date(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y')::DATE END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)")


PARSE_DATE_COLUMNS_SQL = (
    "SELECT source_file, row_in_file, "
    + ", ".join(f"{_duck_date(c)} AS {c}" for c in DATE_FIELDS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {_duck_date(c)} IS NULL THEN '{c}' END" for c in DATE_FIELDS)
    + "], lambda x: x IS NOT NULL)::VARCHAR[] AS errors FROM sale_csv_rows"
)


def _duck_decimal(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END")


def _duck_bigint(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


PARSE_DECIMAL_COLUMNS_SQL = (
    "SELECT source_file, row_in_file, "
    + ", ".join(f"{_duck_decimal(c)} AS {c}" for c in DECIMAL_REPORT_ORDER)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {_duck_decimal(c)} IS NULL THEN '{c}' END" for c in DECIMAL_REPORT_ORDER)
    + "], lambda x: x IS NOT NULL)::VARCHAR[] AS errors FROM sale_csv_rows"
)


def _duck_typed(f: Field) -> str:
    return {"int": _duck_int, "id": _duck_bigint, "decimal": _duck_decimal, "date": _duck_date}.get(
        f.kind, _duck_blank_to_null)(f.name)


def _duck_first_error() -> tuple[str, str]:
    field_cases, kind_cases = [], []
    for f in LOAD_CHECK_ORDER:
        text, value = _duck_blank_to_null(f.name), _duck_typed(f)
        if f.kind == "text":
            checks = [(f"{text} IS NULL", "missing")]
        elif f.kind == "date":
            checks = [(f"{text} IS NULL", "missing"), (f"{value} IS NULL", "invalid_date")]
        else:
            kind = "invalid_decimal" if f.kind == "decimal" else "invalid_int"
            cond = f"{text} IS NOT NULL AND {value} IS NULL" if f.optional else f"{value} IS NULL"
            checks = [(cond, kind)]
        for cond, kind in checks:
            field_cases.append(f"WHEN {cond} THEN '{f.name}'")
            kind_cases.append(f"WHEN {cond} THEN '{kind}'")
    return "CASE " + " ".join(field_cases) + " END", "CASE " + " ".join(kind_cases) + " END"


_FIELD_SQL, _KIND_SQL = _duck_first_error()
_LOADED_SQL = (
    "WITH loaded AS (SELECT row_number() OVER (ORDER BY source_file, row_in_file) AS internal_id, "
    "source_file, row_in_file, "
    + ", ".join(f"{_duck_typed(f)} AS {f.name}" for f in SOURCE_FIELDS)
    + f", {_FIELD_SQL} AS error_field, {_KIND_SQL} AS error_kind FROM sale_csv_rows) "
)

CSV_BATCH_LOAD_SQL = (
    _LOADED_SQL + "SELECT internal_id, " + ", ".join(f.name for f in SOURCE_FIELDS)
    + " FROM loaded WHERE error_field IS NULL"
)

CSV_LOAD_REJECTS_SQL = (
    _LOADED_SQL + "SELECT internal_id, source_file, row_in_file, error_field, error_kind "
    "FROM loaded WHERE error_field IS NOT NULL"
)

CSV_INGEST_AUDIT_SQL = (
    _LOADED_SQL + ", per_file AS (SELECT source_file, count(*) AS rows_read, "
    "count(*) FILTER (WHERE error_field IS NULL) AS rows_accepted, "
    "count(*) FILTER (WHERE error_field IS NOT NULL) AS rows_rejected FROM loaded GROUP BY source_file) "
    "SELECT *, sum(rows_accepted) OVER (ORDER BY source_file)::BIGINT AS accepted_so_far FROM per_file"
)
