"""Date-partitioned stores of the order and web-log tables, and pruned scans over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import year_month
from lakeforge.plans import weblogs as W
from lakeforge.session import use_utc, work_path
from lakeforge.sources.layout import range_label, scan_windows, write_sorted_partitions, yearly_ranges
from lakeforge.sources.tables import read_table

# Yearly load-date ranges of the order store and its catch-all partition.
ORDER_RANGES = yearly_ranges(2023, 2027)
DEFAULT_PARTITION = "orders_default"
# Declared, so that a store without any order can be read too.
ORDER_STORE = "order_id bigint, price decimal(19,2), load_date timestamp_ntz, partition_name string"
# Years scanned by the month-window report.
WINDOW_YEARS = (2023, 2024, 2025, 2028)


def store_range_orders(orders: DataFrame, path: str) -> DataFrame:
    labelled = orders.select("order_id", "price", "load_date",
                             range_label("load_date", ORDER_RANGES, DEFAULT_PARTITION).alias("partition_name"))
    write_sorted_partitions(labelled, "partition_name", ["load_date"], path)
    return orders.sparkSession.read.schema(ORDER_STORE).parquet(path)


def range_orders_partition_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store orders in yearly load-date range partitions with a default; returns the stored rows."""
    use_utc(spark)
    return store_range_orders(read_table(spark, root, "range_orders"), store or work_path(spark, "range_orders"))


def window_scans(spark: SparkSession, path: str, years=WINDOW_YEARS) -> DataFrame:
    """3 March to 3 April (midnight, both ends inclusive) of each year, in one pruned scan."""
    windows = [(y, dt.datetime(y, 3, 3), dt.datetime(y, 4, 3)) for y in years]
    rows = scan_windows(spark.read.schema(ORDER_STORE).parquet(path), "load_date", windows, "partition_name", ORDER_RANGES, DEFAULT_PARTITION,
                        tag="scan_year")
    return rows.select(F.col("scan_year").cast("int"), "order_id", "price", "load_date")


def range_orders_window_scan(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the range-partitioned order store, then scan one month window in four years."""
    use_utc(spark)
    path = store or work_path(spark, "range_orders")
    store_range_orders(read_table(spark, root, "range_orders"), path)
    return window_scans(spark, path)


def web_logs_month_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the request log by UTC month, sorted by time then user; returns the stored rows."""
    logs = W.web_logs(spark, root).withColumn("month", year_month("timestamp"))
    path = store or work_path(spark, "web_logs_by_month")
    write_sorted_partitions(logs, "month", ["timestamp", "user_id"], path)
    return spark.read.schema(logs.schema).parquet(path)


# ---------------------------------------------------------------- expected results as DuckDB SQL

RANGE_ORDERS_PARTITION_STORE_SQL = """
SELECT order_id, price, load_date,
  CASE WHEN load_date >= TIMESTAMP '2023-01-01' AND load_date < TIMESTAMP '2023-12-31' THEN 'orders_2023'
       WHEN load_date >= TIMESTAMP '2024-01-01' AND load_date < TIMESTAMP '2024-12-31' THEN 'orders_2024'
       WHEN load_date >= TIMESTAMP '2025-01-01' AND load_date < TIMESTAMP '2025-12-31' THEN 'orders_2025'
       WHEN load_date >= TIMESTAMP '2026-01-01' AND load_date < TIMESTAMP '2026-12-31' THEN 'orders_2026'
       WHEN load_date >= TIMESTAMP '2027-01-01' AND load_date < TIMESTAMP '2027-12-31' THEN 'orders_2027'
       ELSE 'orders_default' END AS partition_name
FROM range_orders
"""

RANGE_ORDERS_WINDOW_SCAN_SQL = """
SELECT CAST(y AS INTEGER) AS scan_year, order_id, price, load_date
FROM range_orders, (VALUES (2023), (2024), (2025), (2028)) AS t(y)
WHERE load_date BETWEEN make_timestamp(y, 3, 3, 0, 0, 0) AND make_timestamp(y, 4, 3, 0, 0, 0)
"""

WEB_LOGS_MONTH_STORE_SQL = """
SELECT "timestamp", user_id, url, response_time, status_code,
       CAST(year(timezone('UTC', "timestamp")) * 100 + month(timezone('UTC', "timestamp")) AS INTEGER) AS month
FROM web_logs
"""
