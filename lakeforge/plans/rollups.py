"""Stored pre-aggregates of the web log and the reports answered from them.

A rollup is a Parquet table of additive partial rows: counts, and sums with
counts for averages. Builders write a fresh backfill (replacing any earlier
rollup); increments, from batches or from a stream, add more partial rows for
the same keys. Readers therefore always sum per key, which makes the answer
independent of how the log was split into increments, and a rollup never needs
the raw log again.

A kept rollup is a catalog table, named by ``store``. Writing it again points the
table to new files in one step, so a report always finds a whole rollup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.ordinal import materialize
from lakeforge.plans import weblogs as W
from lakeforge.session import use_utc
from lakeforge.sources.files import replace_table

DAILY_KEYS = ["date"]
ERROR_KEYS = ["date", "status_code_group"]


def write_rollup(partials: DataFrame, store: str | None) -> DataFrame:
    """Store ``partials`` as the rollup table ``store``, or in the work area if it has no name; returns the stored rows."""
    return materialize(partials, "rollup") if store is None else replace_table(partials, store)


# ---------------------------------------------------------------- builders

def rollup_daily_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the per-day request count rollup from the whole log."""
    return write_rollup(W.daily_counts(W.web_logs(spark, root)), store)


def rollup_url_response(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the per-URL response sum and count rollup."""
    return write_rollup(W.url_response_totals(W.web_logs(spark, root)), store)


def rollup_user_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the per-user request count rollup."""
    return write_rollup(W.user_counts(W.web_logs(spark, root)), store)


def rollup_error_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Backfill the error rollup: rows with status >= 400 per UTC day and status class."""
    return write_rollup(error_partials(W.web_logs(spark, root)), store)


# ---------------------------------------------------------------- readers (sum partial rows)

def read_daily(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("date").agg(F.sum("request_count").cast("long").alias("request_count"))


def read_url_average(rollup: DataFrame) -> DataFrame:
    totals = rollup.groupBy("url").agg(F.sum("response_sum").alias("s"), F.sum("response_count").alias("n"))
    return totals.select("url", F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double")
                         .alias("avg_response_ms"))


def read_url_totals(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("url").agg(F.sum("response_sum").cast("long").alias("response_sum"),
                                     F.sum("response_count").cast("long").alias("response_count"))


def read_error_totals(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(*ERROR_KEYS).agg(F.sum("error_count").cast("long").alias("error_count"))


def read_user_totals(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("user_id").agg(F.sum("request_count").cast("long").alias("request_count"))


def read_errors(rollup: DataFrame) -> DataFrame:
    return read_error_totals(rollup).orderBy(F.desc("date"), F.asc("status_code_group"))


def error_series(rollup: DataFrame, status_class: int) -> DataFrame:
    return (rollup.where(F.col("status_code_group") == status_class)
            .groupBy("date").agg(F.sum("error_count").cast("long").alias("error_count"))
            .orderBy(F.desc("date")))


def merge_increment(rollup: DataFrame, increment: DataFrame, keys: list[str]) -> DataFrame:
    """Fold new partial rows into a rollup: one row per key with summed measures."""
    measures = [c for c in rollup.columns if c not in keys]
    both = rollup.select(*keys, *measures).unionByName(increment.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def merge_into_store(spark: SparkSession, store: str, increment: DataFrame, keys: list[str]) -> DataFrame:
    """Fold new partial rows into the rollup table ``store`` and return the merged rows."""
    return replace_table(merge_increment(spark.table(store), increment, keys), store)


def merge_daily_increment(spark: SparkSession, store: str, new_rows: DataFrame) -> DataFrame:
    """Merge the daily counts of newly arrived log rows into the daily rollup table ``store``."""
    use_utc(spark)
    return merge_into_store(spark, store, W.daily_counts(new_rows), DAILY_KEYS)


# ---------------------------------------------------------------- dashboard

def error_partials(logs: DataFrame) -> DataFrame:
    return W.error_class_counts(logs, lowest=400, highest=None)


# Rollups behind the dashboard: how log rows become partial rows, and their keys.
DASHBOARD_ROLLUPS = {
    "daily": (W.daily_counts, DAILY_KEYS),
    "url": (W.url_response_totals, ["url"]),
    "user": (W.user_counts, ["user_id"]),
    "errors": (error_partials, ERROR_KEYS),
}


def _lines(report: str, rows: DataFrame, label: str, value: str, order: Column) -> DataFrame:
    """Numbered report lines. Reports hold one row per day or a top list, so numbering them takes one small task."""
    at = F.row_number().over(Window.partitionBy("report").orderBy(order, F.asc_nulls_last(label)))
    return (rows.select(F.lit(report).alias("report"), label, value)
            .select("report", at.alias("position"), F.col(label).cast("string").alias("label"),
                    F.col(value).cast("double").alias("value")))


def dashboard_lines(daily: DataFrame, url: DataFrame, user: DataFrame, errors: DataFrame) -> DataFrame:
    """All dashboard reports from their rollups: newest day first, top lists from the top."""
    newest = F.desc("date")
    return (_lines("daily_request_count", read_daily(daily), "date", "request_count", newest)
            .unionByName(_lines("error_series_4xx", error_series(errors, 4), "date", "error_count", newest))
            .unionByName(_lines("error_series_5xx", error_series(errors, 5), "date", "error_count", newest))
            .unionByName(_lines("slowest_urls", W.slowest(read_url_average(url)), "url", "avg_response_ms",
                                F.desc_nulls_last("avg_response_ms")))
            .unionByName(_lines("top_users_by_requests", W.top_users(read_user_totals(user)), "user_id",
                                "request_count", F.desc("request_count"))))


def refresh_dashboard(spark: SparkSession, new_rows: DataFrame, stores: dict[str, str]) -> DataFrame:
    """Add newly arrived log rows to the rollups in ``stores`` (one table for each of ``DASHBOARD_ROLLUPS``),
    then answer every dashboard report from the rollups alone."""
    use_utc(spark)
    return dashboard_lines(**{name: merge_into_store(spark, stores[name], partials(new_rows), keys)
                              for name, (partials, keys) in DASHBOARD_ROLLUPS.items()})


# ---------------------------------------------------------------- reports from rollups
#
# With ``store``, a report reads the rollup kept there and never the log; without, it builds one first.

def _rollup(spark: SparkSession, root: str, store: str | None,
            build: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    return build(spark, root) if store is None else spark.table(store)


def daily_requests_from_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily request report, answered from the daily rollup."""
    return read_daily(_rollup(spark, root, store, rollup_daily_requests))


def avg_response_from_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-URL average response, answered from the sum and count rollup."""
    return read_url_average(_rollup(spark, root, store, rollup_url_response))


def top_users_from_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The ten busiest users, answered from the per-user rollup."""
    return W.top_users(read_user_totals(_rollup(spark, root, store, rollup_user_requests)))


def error_counts_from_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The error rollup summed per day and class, newest day first."""
    return read_errors(_rollup(spark, root, store, rollup_error_counts))


def error_series_4xx(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily client errors from the error rollup, newest first."""
    return error_series(_rollup(spark, root, store, rollup_error_counts), 4)


def error_series_5xx(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily server errors from the error rollup, newest first."""
    return error_series(_rollup(spark, root, store, rollup_error_counts), 5)


# ---------------------------------------------------------------- expected results as DuckDB SQL

ROLLUP_URL_RESPONSE_SQL = """
SELECT url, CAST(coalesce(sum(response_time), 0) AS BIGINT) AS response_sum,
       count(response_time) AS response_count
FROM web_logs WHERE url IS NOT NULL GROUP BY url
"""

ROLLUP_USER_REQUESTS_SQL = """
SELECT user_id, count(url) AS request_count FROM web_logs GROUP BY user_id
"""

ROLLUP_ERROR_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(status_code // 100 AS INTEGER) AS status_code_group, count(*) AS error_count
FROM web_logs WHERE status_code >= 400 GROUP BY 1, 2
"""

ERROR_COUNTS_FROM_ROLLUP_SQL = ROLLUP_ERROR_COUNTS_SQL + " ORDER BY 1 DESC, 2"

ERROR_SERIES_4XX_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS error_count
FROM web_logs WHERE status_code BETWEEN 400 AND 499 GROUP BY 1 ORDER BY 1 DESC
"""

ERROR_SERIES_5XX_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS error_count
FROM web_logs WHERE status_code BETWEEN 500 AND 599 GROUP BY 1 ORDER BY 1 DESC
"""
