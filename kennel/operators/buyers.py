"""What customers buy together, how long they stay and how much they are worth.

All operators work on the stored fact. Ids need no dimension row, and rows without the ids or date
that an operator needs are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.operators.keys import running_total
from kennel.schema import MONEY_SUM
from kennel.session import scratch_scope
from kennel.sources.sinks import staged

# Products of one customer that are paired in one task.
PART_PRODUCTS = 1000

# The measures that customers are scored by, and the columns of their scores.
RFM_SCORES = {"last_sale_date": "recency_score", "number_of_sales": "frequency_score", "total_spent": "spending_score"}


def also_bought(fact: DataFrame, top: int = 10, part_products: int = PART_PRODUCTS) -> DataFrame:
    """For every product, the products whose buyers overlap most with its own.

    similarity is the number of customers who bought both over the number who bought at least one.
    Equal ratios rank by other_product_id. Products without a shared customer don't appear.

    Every customer's distinct products are paired and the pairs counted with partial aggregation, so no
    task sees all pairs of a product. The products of a customer with very many are dealt into parts, and
    each two parts meet under a key of their own: such a customer is spread over many tasks.
    """
    baskets = staged(fact.select(F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product"))
                     .dropna().distinct(), "baskets")
    wide = baskets.groupBy("customer").agg(F.ceil(F.count("*") / part_products).cast("int").alias("parts")).filter("parts > 1")
    dealt = baskets.join(wide, "customer", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product"), "parts").cast("int"))
    low = dealt.select("customer", F.col("product").alias("a"), F.col("part").alias("low"),
                       F.explode(F.sequence("part", F.col("parts") - 1)).alias("high"))
    high = dealt.select("customer", F.col("product").alias("b"), F.explode(F.sequence(F.lit(0), "part")).alias("low"),
                        F.col("part").alias("high"))
    pairs = low.join(high, ["customer", "low", "high"]).filter("low < high or a < b").groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared_customers"))

    buyers = staged(baskets.groupBy("product").agg(F.count("*").alias("buyers")), "buyers")
    of = lambda column: buyers.select(F.col("product").alias(column), F.col("buyers").alias(f"{column}_buyers"))
    pairs = pairs.join(of("a"), "a").join(of("b"), "b")
    union = F.col("a_buyers") + F.col("b_buyers") - F.col("shared_customers")
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    pairs = pairs.select(both.alias("pair"), "shared_customers", (F.col("shared_customers") / union).alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return pairs.select("pair.*", "shared_customers", "similarity").withColumn(
        "similarity_rank", F.row_number().over(best)).filter(F.col("similarity_rank") <= top).select(
        "product_id", "other_product_id", "similarity_rank", "shared_customers", "similarity")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers won in each month, and how many of them buy again and for how much in each later month.

    A customer belongs to the cohort of the month of their first sale. There is a row for each cohort and
    month in which one of its customers has a sale. A month's revenue is null if none of its sales has a
    price.
    """
    month = F.trunc("sale_date", "month")
    # Sales are summed per customer and month first; a customer then has a row per month at most.
    active = fact.filter("sale_customer_id is not null and sale_date is not null").groupBy(
        "sale_customer_id", month.alias("month")).agg(F.sum("sale_total_price").alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("sale_customer_id")))
    cohorts = active.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
    # One row per pair of calendar months is left here.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return cohorts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), since.cast("int").alias("months_since"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_revenue")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Every customer's last sale, number of sales and spending, each scored 1 (lowest fifth) to 5 (highest).

    A score is 1 plus the whole part of 5 * L / N, for N customers of whom L have a strictly lower value, so
    equal values have equal scores. Sales without a customer or date are left out; null prices add nothing.

    Customers are never ranked one by one. Each measure's values are counted, and the lowest value of each
    score is read off their running total: four bounds a measure, however many customers there are.
    """
    spark = fact.sparkSession
    customers = staged(
        fact.filter("sale_customer_id is not null and sale_date is not null")
        .groupBy(F.col("sale_customer_id").alias("customer_id"))
        .agg(F.max("sale_date").alias("last_sale_date"), F.count("*").alias("number_of_sales"),
             F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast(MONEY_SUM).alias("total_spent")), "customers")
    total = customers.count()
    scores = {}
    with scratch_scope(spark):
        for measure, score in RFM_SCORES.items():
            values = customers.groupBy(measure).agg(F.count("*").alias("n"))
            below = running_total(values, [F.col(measure)], "n", "upto", name=measure).withColumn("lower", F.col("upto") - F.col("n"))
            bounds = below.agg(*[F.min(F.when(5 * F.col("lower") >= fifth * total, F.col(measure))) for fifth in range(1, 5)]).first()
            reached = [(F.col(measure) >= F.lit(bound)).cast("int") for bound in bounds if bound is not None]
            scores[score] = sum(reached, F.lit(1))
    return customers.select("*", *[value.alias(score) for score, value in scores.items()])


# The same results as DuckDB statements over the stored fact.
ALSO_BOUGHT_SQL = """
WITH bought AS (SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p FROM sale_fact
                WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL),
     buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
     pairs AS (SELECT x.p AS product_id, y.p AS other_product_id, count(*) AS shared_customers
               FROM bought x JOIN bought y ON x.c = y.c AND x.p <> y.p GROUP BY ALL),
     rated AS (SELECT *, shared_customers / (a.n + b.n - shared_customers) AS similarity
               FROM pairs JOIN buyers a ON a.p = product_id JOIN buyers b ON b.p = other_product_id)
SELECT product_id, other_product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT AS similarity_rank,
       shared_customers, similarity
FROM rated QUALIFY similarity_rank <= 10
"""

COHORT_RETENTION_SQL = """
WITH sales AS (SELECT sale_customer_id AS c, date_trunc('month', sale_date) AS m, sale_total_price FROM sale_fact
               WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
     won AS (SELECT c, min(m) AS cohort FROM sales GROUP BY c),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT c) AS active_customers, count(DISTINCT c) / any_value(cohort_size) AS retention,
       sum(sale_total_price)::DECIMAL(22,2) AS total_revenue
FROM sales JOIN won USING (c) JOIN sizes USING (cohort) GROUP BY cohort, m
"""

RFM_SCORES_SQL = """
WITH customers AS (SELECT sale_customer_id AS customer_id, max(sale_date) AS last_sale_date, count(*) AS number_of_sales,
                          coalesce(sum(sale_total_price), 0)::DECIMAL(22,2) AS total_spent
                   FROM sale_fact WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_sale_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY number_of_sales) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM customers
"""
