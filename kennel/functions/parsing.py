"""Strict parsers for text fields, as JVM-side column expressions.

Each parser takes already trimmed text and returns null when the text does not parse, so the
same expression serves for typing a value and for reporting the field as an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kennel.schema import MONEY

# Optional sign and ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with at most one decimal point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Month/day/year with one- or two-digit month and day and a four-digit year.
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_int32(text: Column) -> Column:
    """Signed 32-bit integer, or null (out of range, decimals, exponents and junk fail)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """Signed 64-bit integer, or null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Decimal text rounded half away from zero to two places, or null.

    Fails when the rounded value needs more than ten integer digits.
    """
    return F.when(text.rlike(DECIMAL_TEXT), short_fraction(text).try_cast(MONEY))


def short_fraction(text: Column) -> Column:
    """Decimal text without the digits behind its thirtieth decimal place.

    A cast first rounds to the 38 digits that a decimal can hold, and rounding that again could carry
    1.00499... up to 1.01. Cutting digits off instead never moves a number over a half.
    """
    return F.when(F.length(text) > 30, F.regexp_replace(text, r"(\.[0-9]{30})[0-9]+", "$1")).otherwise(text)


def json_number(text: Column) -> Column:
    """Decimal text as a JSON number of the same value, whatever its length, or null.

    JSON allows no plus sign, no leading zeros, and digits on both sides of a decimal point.
    """
    number = F.regexp_replace(text, r"^\+", "")
    number = F.regexp_replace(number, r"^(-?)0+(?=[0-9])", "$1")
    number = F.regexp_replace(number, r"(?<![0-9])\.", "0.")
    number = F.regexp_replace(number, r"\.(?![0-9])", "")
    return F.when(text.rlike(DECIMAL_TEXT), number)


def parse_us_date(text: Column) -> Column:
    """A real calendar date written M/d/yyyy, or null ('2/30/2021' fails)."""
    return F.when(text.rlike(US_DATE_TEXT), F.try_to_date(text, "M/d/yyyy"))


def parse_date(text: Column) -> Column:
    """M/d/yyyy or yyyy-MM-dd, real dates only, or null."""
    return F.coalesce(
        parse_us_date(text),
        F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd")),
    )


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose failure flag is true, in the given order; empty when none."""
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]),
        lambda x: x.isNotNull(),
    )
