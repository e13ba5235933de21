import datetime as dt
import glob

import pyarrow.parquet as pq

from lakeforge.plans import partitions as P
from lakeforge.sources.layout import labels_for_window
from tests.conftest import assert_same_rows


def test_range_store_matches_sql_and_is_sorted(spark, duck, data_root, tmp_path):
    path = str(tmp_path / "orders")
    stored = P.range_orders_partition_store(spark, data_root, store=path)
    assert stored.columns == ["order_id", "price", "load_date", "partition_name"]
    assert_same_rows(stored, duck, P.RANGE_ORDERS_PARTITION_STORE_SQL)
    for name in ("orders_2024", "orders_default"):
        dates = stored_order(f"{path}/partition_name={name}", ["load_date"])
        assert dates == sorted(dates) and len(dates) > 0


def stored_order(folder, cols):
    """Rows in storage order: files by name, rows in file order."""
    out = []
    for f in sorted(glob.glob(folder + "/*.parquet")):
        t = pq.read_table(f, columns=cols).to_pylist()
        out += [tuple(r[c] for c in cols) for r in t]
    return out


def test_december_31_goes_to_default():
    ranges = P.ORDER_RANGES
    assert labels_for_window(dt.datetime(2024, 12, 31), dt.datetime(2024, 12, 31, 5), ranges,
                             "d") == ["d"]
    assert labels_for_window(dt.datetime(2024, 3, 3), dt.datetime(2024, 4, 3), ranges, "d") == ["orders_2024"]
    assert labels_for_window(dt.datetime(2028, 3, 3), dt.datetime(2028, 4, 3), ranges, "d") == ["d"]


def test_window_scan_matches_sql_and_prunes(spark, duck, data_root, tmp_path):
    path = str(tmp_path / "orders")
    got = P.range_orders_window_scan(spark, data_root, store=path)
    assert_same_rows(got, duck, P.RANGE_ORDERS_WINDOW_SCAN_SQL)
    plan = P.window_scans(spark, path, years=(2024,))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "orders_2024" in plan


def test_empty_store_can_be_read(spark, small_root, tmp_path):
    path = str(tmp_path / "orders")
    none = spark.read.parquet(f"{small_root}/range_orders.parquet").where("false")
    assert P.store_range_orders(none, path).count() == 0 == P.window_scans(spark, path).count()


def test_month_store(spark, duck, data_root, tmp_path):
    path = str(tmp_path / "logs")
    stored = P.web_logs_month_store(spark, data_root, store=path)
    assert stored.columns == ["timestamp", "user_id", "url", "response_time", "status_code", "month"]
    assert_same_rows(stored, duck, P.WEB_LOGS_MONTH_STORE_SQL)
    month = stored.agg({"month": "max"}).first()[0]
    rows = stored_order(f"{path}/month={month}", ["timestamp", "user_id"])
    assert rows == sorted(rows) and len(rows) > 0
