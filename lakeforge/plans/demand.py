"""Copies of books out at the same time, and customers who come back: reports over running levels and cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.constraints import live
from lakeforge.plans.star import load_star
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table


def copy_demand(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per live book: the most copies out on one day, the first such day, and the days with more out than owned.

    A loan takes a copy from its first day up to its return; one without a return is assumed back a week after it is
    due. Loans are reduced to one change per book and day before they are added up, so a popular book costs as many
    rows as there are days, not loans.
    """
    back = F.coalesce("return_date", F.date_add("due_date", 7))
    out = live(loans).select("book_id", F.col("loan_date").alias("first"), back.alias("back")).where("back > first")
    change = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("copies")),
                               F.struct(F.col("back").alias("day"), F.lit(-1).alias("copies"))))
    daily = (out.select("book_id", change.alias("change")).groupBy("book_id", F.col("change.day").alias("day"))
             .agg(F.sum("change.copies").alias("change")))
    by_day = Window.partitionBy("book_id").orderBy("day")
    levels = daily.select("book_id", "day", F.sum("change").over(by_day).alias("copies"),
                          F.date_diff(F.lead("day").over(by_day), "day").alias("days"))
    owned = live(books).select(F.col("id").alias("book_id"), "total_copies")
    short = F.when(F.col("total_copies").isNotNull(), F.when(F.col("copies") > F.col("total_copies"), F.col("days")).otherwise(0))
    return levels.join(owned, "book_id").groupBy("book_id", "total_copies").agg(
        F.max("copies").alias("peak_copies"), F.min_by("day", F.struct(-F.col("copies"), "day")).alias("peak_date"),
        F.sum(short).alias("short_days"))


def book_copy_demand(spark: SparkSession, root: str) -> DataFrame:
    """How many copies of each book were out at once, and on how many days that exceeded the copies owned."""
    use_utc(spark)
    return copy_demand(read_table(spark, root, "books"), read_table(spark, root, "loans"))


def retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """For customers won in each month, how many of them buy in that month and in each later one."""
    month = F.trunc("date_value", "month")
    bought = facts.join(customers.select("customer_sk", "customer_id"), "customer_sk").select("customer_id", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # a customer has a row per month at most
    active = (bought.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    won = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    return active.select("cohort_month", "month", won.over(Window.partitionBy("cohort_month")).alias("cohort_size"), "active_customers")


def customer_retention(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Load the star, then report how many customers won in a month buy again in each later month."""
    facts, customers, _ = load_star(spark, root, as_of)
    return retention(facts, customers)


BOOK_COPY_DEMAND_SQL = """
WITH l AS (SELECT book_id, total_copies, loan_date, coalesce(return_date, due_date + 7) AS back
           FROM loans JOIN books ON books.id = book_id WHERE loans.deleted_at IS NULL AND books.deleted_at IS NULL),
d AS (SELECT book_id, total_copies, CAST(unnest(generate_series(CAST(loan_date AS TIMESTAMP), CAST(back - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM l WHERE back > loan_date),
c AS (SELECT book_id, total_copies, day, count(*) AS copies FROM d GROUP BY book_id, total_copies, day),
p AS (SELECT book_id, max(copies) AS peak FROM c GROUP BY book_id)
SELECT c.book_id, c.total_copies, p.peak AS peak_copies, min(CASE WHEN copies = peak THEN day END) AS peak_date,
       CASE WHEN c.total_copies IS NOT NULL THEN sum(CASE WHEN copies > c.total_copies THEN 1 ELSE 0 END) END AS short_days
FROM c JOIN p ON p.book_id = c.book_id GROUP BY c.book_id, c.total_copies, p.peak
"""
