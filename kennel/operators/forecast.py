"""Monthly demand per product and its forecast.

A product's demand is taken as a level of its own times a factor for the month of the year, which all products
share. The level is the product's sales over what an average month's factors would add up to since its first
sale; recent months weigh more. Products with little history lean on the average of all products, as a Poisson
rate with a gamma prior does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.sources.sinks import staged

YEAR = 12
# Months after which a sale counts half.
HALF_LIFE = 36
# Months of average demand that every product's own history is mixed with.
PRIOR_MONTHS = 1.0

FORECAST_SCHEMA = "product_id bigint, month int, forecast_quantity double"


def monthly_demand(fact: DataFrame) -> DataFrame:
    """Quantity per product and calendar month with sales; months are numbered from January of year 0.

    Sales without a product or date are left out, and null quantities add nothing.
    """
    month = F.year("sale_date") * YEAR + F.month("sale_date") - 1
    return fact.filter("sale_product_id is not null and sale_date is not null").groupBy(
        F.col("sale_product_id").alias("product_id"), month.alias("month")).agg(
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).alias("quantity"))


def _calendar(totals: dict[int, int], start: int, half_life: float) -> tuple[list[tuple[int, float, float]], list[float]]:
    """Per month before start: its weight and the weighted factors from it on. And the factor of each month of the year."""
    months = range(min(totals), start)
    by_month = [[totals.get(m, 0) for m in months if m % YEAR == k] for k in range(YEAR)]
    average = sum(totals.values()) / len(months)
    # A month of the year that has not been seen yet is taken as an average one.
    factors = [sum(seen) / len(seen) / average if seen and average else 1.0 for seen in by_month]
    rows, exposure = [], 0.0
    for m in reversed(months):
        weight = 0.5 ** ((start - 1 - m) / half_life)
        exposure += weight * factors[m % YEAR]
        rows.append((m, weight, exposure))
    return rows, factors


def forecast_year(demand: DataFrame, start: int, half_life: float = HALF_LIFE, prior_months: float = PRIOR_MONTHS) -> DataFrame:
    """Forecasts for the twelve months from `start`, learnt only from demand before it.

    Returns one row per month and product with a sale before `start`. What reaches the driver and is broadcast
    has one row per calendar month.
    """
    spark = demand.sparkSession
    past = demand.filter(F.col("month") < start)
    totals = {r.month: r.quantity for r in past.groupBy("month").agg(F.sum("quantity").alias("quantity")).collect()}
    if not totals:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    rows, factors = _calendar(totals, start, half_life)
    calendar = F.broadcast(spark.createDataFrame(rows, "month int, weight double, exposure double"))
    # A product's first month has the largest exposure of its months.
    history = past.join(calendar, "month").groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("weight")).alias("sold"), F.max("exposure").alias("exposure"))
    history = staged(history, "demand-history")
    whole = history.agg(F.sum("sold").alias("sold"), F.sum("exposure").alias("exposure")).first()
    usual = whole.sold / whole.exposure if whole.exposure else 0.0
    level = (F.col("sold") + prior_months * usual) / (F.col("exposure") + prior_months)
    coming = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(factors[m % YEAR]).alias("factor")) for m in range(start, start + YEAR)])
    return history.select("product_id", level.alias("level"), F.explode(coming).alias("coming")).select(
        "product_id", "coming.month", F.greatest(F.col("level") * F.col("coming.factor"), F.lit(0.0)).alias("forecast_quantity"))


def last_month(demand: DataFrame) -> int | None:
    return demand.agg(F.max("month")).first()[0]


def month_text(month: str):
    return F.format_string("%04d-%02d", F.floor(F.col(month) / YEAR), F.col(month) % YEAR + 1)


def tested_forecasts(demand: DataFrame, start: int) -> DataFrame:
    """Forecasts for the twelve months from `start` next to the demand that came and that of the year before."""
    def actual(column: str, shift: int) -> DataFrame:
        return demand.filter(F.col("month").between(start - shift, start - shift + YEAR - 1)).select(
            "product_id", (F.col("month") + shift).alias("month"), F.col("quantity").alias(column))

    rows = forecast_year(demand, start).join(actual("actual_quantity", 0), ["product_id", "month"], "left").join(
        actual("last_year_quantity", YEAR), ["product_id", "month"], "left").fillna(0, ["actual_quantity", "last_year_quantity"])
    return rows.select("product_id", month_text("month").alias("forecast_month"), "actual_quantity", "last_year_quantity",
                       "forecast_quantity")
