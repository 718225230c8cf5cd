"""Aggregate measures shared by reports and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kennel.schema import MONEY_SUM


def revenue(col: str = "sale_total_price") -> Column:
    """Exact decimal sum of the stored sale totals."""
    return F.sum(col).cast(MONEY_SUM)


def quantity(col: str = "sale_quantity") -> Column:
    """Integer sum as a 64-bit number."""
    return F.sum(col).cast("bigint")


def rounded_mean(col: str) -> Column:
    """The exact mean rounded half away from zero to two places, as a double.

    Spark's avg on decimals keeps only a few extra places before the final rounding, so the
    mean is taken as the exact decimal sum divided by the count and rounded once. The sum is
    held as decimal(26,2) so the quotient keeps 14 places, which decides the half-cent boundary
    exactly for any count below 10**12.
    """
    return F.round(exact_quotient(F.sum(col), F.count(col)), 2).cast("double")


def exact_quotient(total: Column, count: Column) -> Column:
    """total / count in decimals with 14 places; null when count is 0 or null."""
    return total.cast("decimal(26,2)") / F.nullif(count, F.lit(0)).cast("decimal(20,0)")


def pct_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, rounded half away from zero to two places.

    Null when previous is null or zero.
    """
    prev = F.nullif(previous.cast("decimal(22,2)"), F.lit(0))
    return F.round((current.cast("decimal(22,2)") - prev) / prev * 100, 2).cast("double")
