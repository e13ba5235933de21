"""Row-level expression reports: each applies one family of scalar functions to a stored table.

They pin down the exact semantics the loads rely on (UTC calendar buckets,
date arithmetic, text forms of hashes, integer parsing, 1-based array picks,
seeded draws) over whole tables, and all of them are built-in column
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import as_of_ntz, day_start, status_class, utc_date, year_month
from lakeforge.functions.draws import normal, uniform, uniform_int
from lakeforge.functions.text import strict_integer
from lakeforge.plans.star import sale_hash
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table

# Labels picked by position (counted from 1) in the array-pick report.
PICK_LABELS = ["low", "medium", "high"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def fn_date_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per request: UTC date, day start, year-month number and year."""
    logs = _table(spark, root, "web_logs")
    return logs.select("timestamp", utc_date("timestamp").alias("date"), day_start("timestamp").alias("day_start"),
                       year_month("timestamp").alias("month"), F.year("timestamp").alias("year"))


def fn_date_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: due date plus days and an interval, an hour before lending, lending length in days."""
    loans = _table(spark, root, "loans")
    return loans.select(
        "id", F.date_add("due_date", 7).alias("due_plus_days"),
        (F.col("due_date") + F.make_interval(days=F.lit(7))).cast("date").alias("due_plus_interval"),
        (F.col("loan_date").cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(1))).alias("hour_before_loan"),
        F.datediff("due_date", "loan_date").alias("loan_days"),
        F.date_add("loan_date", F.dayofweek("loan_date") * 10).alias("loan_plus_steps"))


def fn_clock(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per loan: the as-of time, its date, and whether the loan is overdue then."""
    loans = _table(spark, root, "loans")
    now = as_of_ntz(as_of)
    return loans.select("id", now.alias("as_of"), F.to_date(now).alias("as_of_date"),
                        ((F.col("due_date") < F.to_date(now)) & F.col("return_date").isNull()).alias("overdue"))


def fn_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per author: concatenations, length, title case, trimming and formatting."""
    authors = _table(spark, root, "authors")
    return authors.select(
        "id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.concat_ws(", ", "last_name", "first_name").alias("sort_name"),
        F.length("last_name").alias("last_name_length"),
        F.initcap(F.lower("last_name")).alias("last_name_title"),
        F.regexp_replace("first_name", r"(?U)^\s+|\s+$", "").alias("first_name_trimmed"),
        F.format_string("%s #%d", F.col("last_name"), F.col("id")).alias("label"))


def fn_dimension_hash(spark: SparkSession, root: str) -> DataFrame:
    """Per customer feed row: MD5 of key and attributes joined by commas, a missing value hashed as nan."""
    feed = _table(spark, root, "customer_updates")
    parts = [F.col("customer_id").cast("string")] + [F.coalesce(F.col(c), F.lit("nan"))
                                                      for c in ("name", "email", "phone")]
    return feed.select("seq", F.md5(F.concat_ws(",", *parts)).alias("customer_hash"))


def fn_sale_hash(spark: SparkSession, root: str) -> DataFrame:
    """Per staged sale: the fact's sale hash (null when any part is null)."""
    sales = _table(spark, root, "sales_pre")
    return sales.select("sale_id", "customer_id", "product_id", "amount", "quantity", "date_value",
                        sale_hash(sales).alias("sale_hash"))


def fn_math(spark: SparkSession, root: str) -> DataFrame:
    """Per request: integer division, modulo, rounding and floor."""
    logs = _table(spark, root, "web_logs")
    return logs.select(
        "user_id", "status_code", "response_time", status_class("status_code").alias("status_class"),
        F.pmod("user_id", F.lit(7)).alias("user_mod_7"),
        F.round(F.col("response_time") / 3, 2).alias("third_rounded"),
        F.floor(F.col("response_time") / 100).alias("hundreds"))


def fn_casts(spark: SparkSession, root: str) -> DataFrame:
    """Per book submission: strict integer parsing of the text fields and integers back to text."""
    subs = _table(spark, root, "book_submissions")
    year = strict_integer("publication_year", "int")
    return subs.select("seq", strict_integer("author_id", "bigint").alias("author_id"), year.alias("year"),
                       strict_integer("total_copies", "int").alias("total_copies"),
                       year.cast("string").alias("year_text"))


def fn_null_and_membership(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: coalesce, null tests, set membership and range tests."""
    loans = _table(spark, root, "loans")
    return loans.select(
        "id", F.coalesce("return_date", "due_date").alias("settled_on"),
        F.col("return_date").isNull().alias("open"),
        F.month("loan_date").isin(6, 7, 8).alias("lent_in_summer"),
        F.col("loan_date").between(F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2020, 12, 31))).alias("lent_2020"))


def fn_array_pick(spark: SparkSession, root: str) -> DataFrame:
    """Per request: a label picked from a literal array by a position counted from 1."""
    logs = _table(spark, root, "web_logs")
    pos = (F.pmod("user_id", F.lit(len(PICK_LABELS))) + 1).cast("int")
    return logs.select("user_id", F.element_at(F.array(*[F.lit(v) for v in PICK_LABELS]), pos).alias("label"))


def fn_random_draws(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per order: a uniform draw, an integer in 1..100 and a log-normal value, all seeded by order id."""
    orders = _table(spark, root, "range_orders")
    return orders.select(
        "order_id", uniform(seed, "u", "order_id").alias("uniform"),
        uniform_int(seed, "n", 1, 100, "order_id").alias("one_to_hundred"),
        F.exp(5 + 1.5 * normal(seed, "ln", "order_id")).alias("log_normal"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

FN_DATE_BUCKETS_SQL = """
SELECT "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       date_trunc('day', timezone('UTC', "timestamp")) AS day_start,
       CAST(year(timezone('UTC', "timestamp")) * 100 + month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year
FROM web_logs
"""

FN_DATE_ARITHMETIC_SQL = """
SELECT id, CAST(due_date + 7 AS DATE) AS due_plus_days, CAST(due_date + INTERVAL 7 DAY AS DATE) AS due_plus_interval,
       CAST(loan_date AS TIMESTAMP) - INTERVAL 1 HOUR AS hour_before_loan,
       CAST(due_date - loan_date AS INTEGER) AS loan_days,
       CAST(loan_date + CAST(dayofweek(loan_date) + 1 AS INTEGER) * 10 AS DATE) AS loan_plus_steps
FROM loans
"""

FN_CLOCK_SQL = """
SELECT id, TIMESTAMP '2026-07-01 00:00:00' AS as_of, DATE '2026-07-01' AS as_of_date,
       due_date < DATE '2026-07-01' AND return_date IS NULL AS overdue
FROM loans
"""

FN_DIMENSION_HASH_SQL = """
SELECT seq, md5(concat_ws(',', CAST(customer_id AS VARCHAR), coalesce(name, 'nan'), coalesce(email, 'nan'),
                          coalesce(phone, 'nan'))) AS customer_hash
FROM customer_updates
"""

FN_MATH_SQL = """
SELECT user_id, status_code, response_time, CAST(status_code // 100 AS INTEGER) AS status_class,
       CAST(((user_id % 7) + 7) % 7 AS BIGINT) AS user_mod_7,
       round(response_time / 3, 2) AS third_rounded, CAST(floor(response_time / 100) AS BIGINT) AS hundreds
FROM web_logs
"""

FN_NULL_AND_MEMBERSHIP_SQL = """
SELECT id, coalesce(return_date, due_date) AS settled_on, return_date IS NULL AS open,
       month(loan_date) IN (6, 7, 8) AS lent_in_summer, loan_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AS lent_2020
FROM loans
"""

FN_ARRAY_PICK_SQL = """
SELECT user_id, ['low', 'medium', 'high'][CAST(((user_id % 3) + 3) % 3 + 1 AS INTEGER)] AS label FROM web_logs
"""

FN_SALE_HASH_SQL = """
SELECT sale_id, customer_id, product_id, amount, quantity, date_value,
       md5(CAST(sale_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|' || CAST(customer_id AS VARCHAR)
           || '|' || strftime(timezone('UTC', date_value), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(date_value) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(microsecond(date_value) % 1000000 AS VARCHAR), 6, '0'), '0') END
           || '+00|' || CAST(amount AS VARCHAR) || '|' || CAST(quantity AS VARCHAR)) AS sale_hash
FROM sales_pre
"""


def _fn_casts_sql() -> str:
    from lakeforge.plans.ingest import strict_int_sql

    year = strict_int_sql("publication_year", "INTEGER")
    return (f"SELECT seq, {strict_int_sql('author_id', 'BIGINT')} AS author_id, {year} AS year, "
            f"{strict_int_sql('total_copies', 'INTEGER')} AS total_copies, CAST({year} AS VARCHAR) AS year_text "
            "FROM book_submissions")


FN_CASTS_SQL = _fn_casts_sql()
