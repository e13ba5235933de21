"""Web request log reports.

Each report reads the ``web_logs`` table (timestamp, user_id, url, response_time,
status_code) and returns a small aggregate. All of them are single-pass
hash aggregations: Spark combines partial counts inside every scan task, so the
only shuffle carries one row per (task, group), and a hot user or URL never
lands whole in one task. Filters on ``timestamp`` and ``status_code`` are pushed
into the Parquet scan, and only the referenced columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import as_of_ts, day_start, hour_start, status_class, utc_date
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table


def _week():
    return F.make_dt_interval(F.lit(7))


def web_logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "web_logs")


# ---------------------------------------------------------------- operators

def daily_counts(logs: DataFrame) -> DataFrame:
    """Requests per UTC calendar day; a row with a null url is not a request."""
    return logs.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("url").alias("request_count"))


def url_response_totals(logs: DataFrame) -> DataFrame:
    """Per-URL sum and count of known response times; the additive form of the average."""
    return (logs.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.coalesce(F.sum("response_time"), F.lit(0)).cast("long").alias("response_sum"),
                 F.count("response_time").alias("response_count")))


def url_average(logs: DataFrame) -> DataFrame:
    """Mean known response time per exact URL string."""
    return (logs.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.avg("response_time").cast("double").alias("avg_response_ms")))


def user_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("user_id").agg(F.count("url").alias("request_count"))


def error_class_counts(logs: DataFrame, lowest: int = 400, highest: int | None = 599) -> DataFrame:
    """Rows per (UTC day, status class) for status codes in ``[lowest, highest]``."""
    cond = F.col("status_code") >= lowest
    if highest is not None:
        cond = cond & (F.col("status_code") <= highest)
    return (logs.where(cond)
            .groupBy(utc_date("timestamp").alias("date"),
                     status_class("status_code").alias("status_code_group"))
            .agg(F.count(F.lit(1)).alias("error_count")))


def top_users(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most requests, ties by user id (a top-k, planned as TakeOrderedAndProject)."""
    return counts.orderBy(F.desc("request_count"), F.asc_nulls_last("user_id")).limit(n)


def slowest(averages: DataFrame, n: int = 20) -> DataFrame:
    return averages.orderBy(F.desc_nulls_last("avg_response_ms"), F.asc("url")).limit(n)


# ---------------------------------------------------------------- reports

def daily_request_count(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC calendar day over the whole log."""
    return daily_counts(web_logs(spark, root))


def avg_response_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Average response time for each distinct URL, compared exactly."""
    return url_average(web_logs(spark, root))


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Client (4xx) and server (5xx) errors per UTC day and class, by day."""
    return error_class_counts(web_logs(spark, root)).orderBy("date", "status_code_group")


def requests_last_week(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Requests per day start after ``as_of - 7 days`` (no upper bound), by day."""
    logs = web_logs(spark, root).where(F.col("timestamp") > as_of_ts(as_of) - _week())
    return (logs.groupBy(day_start("timestamp").alias("day"))
            .agg(F.count("url").alias("request_count"))
            .orderBy("day"))


def top_users_by_requests(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most requests."""
    return top_users(user_counts(web_logs(spark, root)))


def slowest_urls(spark: SparkSession, root: str) -> DataFrame:
    """The twenty URLs with the highest average response time."""
    return slowest(url_average(web_logs(spark, root)))


def _last_week(spark: SparkSession, root: str, as_of) -> DataFrame:
    t = as_of_ts(as_of)
    return web_logs(spark, root).where((F.col("timestamp") > t - _week()) & (F.col("timestamp") <= t))


def hourly_active_users(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Exact distinct users per UTC hour over the week before ``as_of``."""
    return (_last_week(spark, root, as_of)
            .groupBy(hour_start("timestamp").alias("hour"))
            .agg(F.count_distinct("user_id").alias("active_users")))


def hourly_active_users_approx(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                               size: int = 14) -> DataFrame:
    """Distinct users per UTC hour from theta sketches of 2 ** ``size`` entries.

    Tasks merge partial sketches, so no user list is shuffled and the log is read once. Hours with fewer users
    than a sketch has entries are counted exactly.
    """
    return (_last_week(spark, root, as_of)
            .groupBy(hour_start("timestamp").alias("hour"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", size)).cast("long").alias("active_users")))


def sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits per user: a request more than ``gap`` after the user's previous one opens a new session.

    Requests in one slot of ``gap`` length always share a session, so they are first combined per user and
    slot. The window over a user then sees one row per slot, however many requests the user made.
    """
    if gap <= dt.timedelta(0):
        raise ValueError("gap must be positive")
    length = gap // dt.timedelta(microseconds=1)
    at = F.unix_micros("timestamp")
    slots = logs.groupBy("user_id", (at - F.pmod(at, F.lit(length))).alias("_slot")).agg(
        F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"), F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status_code").between(400, 599)).alias("_errors"))
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    opened = slots.withColumn("_new", (pause > length).cast("int"))
    return (opened.withColumn("_session", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
            .groupBy("user_id", "_session")
            .agg(F.min("_from").alias("session_start"), F.max("_to").alias("session_end"),
                 F.sum("_rows").alias("request_count"), F.sum("_errors").alias("error_count"))
            .drop("_session"))


def user_sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """The request log grouped into user sessions."""
    return sessions(web_logs(spark, root), gap)


# ---------------------------------------------------------------- expected results as DuckDB SQL

USER_SESSIONS_SQL = """
WITH steps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause FROM web_logs),
numbered AS (
  SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY "timestamp") AS session
  FROM steps)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS request_count,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS error_count
FROM numbered GROUP BY user_id, session
"""

DAILY_REQUEST_COUNT_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(url) AS request_count
FROM web_logs GROUP BY 1
"""

AVG_RESPONSE_PER_URL_SQL = """
SELECT url, avg(response_time)::DOUBLE AS avg_response_ms
FROM web_logs WHERE url IS NOT NULL GROUP BY url
"""

ERROR_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(status_code // 100 AS INTEGER) AS status_code_group,
       count(*) AS error_count
FROM web_logs WHERE status_code BETWEEN 400 AND 599
GROUP BY 1, 2 ORDER BY 1, 2
"""

REQUESTS_LAST_WEEK_SQL = """
SELECT date_trunc('day', timezone('UTC', "timestamp")) AS day, count(url) AS request_count
FROM web_logs
WHERE "timestamp" > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""

TOP_USERS_BY_REQUESTS_SQL = """
SELECT user_id, count(url) AS request_count
FROM web_logs GROUP BY user_id
ORDER BY request_count DESC, user_id ASC NULLS LAST LIMIT 10
"""

SLOWEST_URLS_SQL = """
SELECT url, avg(response_time)::DOUBLE AS avg_response_ms
FROM web_logs WHERE url IS NOT NULL GROUP BY url
ORDER BY avg_response_ms DESC NULLS LAST, url ASC LIMIT 20
"""

HOURLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
       count(DISTINCT user_id) AS active_users
FROM web_logs
WHERE "timestamp" > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
  AND "timestamp" <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY 1
"""
