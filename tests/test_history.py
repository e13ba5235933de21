"""Sales matched to dimension versions by day."""

import datetime as dt

from lakeforge.plans import history as H
from tests.conftest import assert_same_rows


def test_versions_equal_interval_lookup(spark, duck, data_root):
    assert_same_rows(H.sales_by_dimension_version(spark, data_root), duck, H.SALES_BY_DIMENSION_VERSION_SQL)


def test_odd_rows_run(spark, odd_root):
    rows = H.sales_by_dimension_version(spark, odd_root).collect()
    assert all(r.current_customer_hash and r.current_product_hash for r in rows)


def test_replays_and_reverts_keep_the_version(spark):
    day = lambda n: dt.datetime(2026, 1, n, 2, 15)
    feed = spark.createDataFrame(
        [(1, 7, "a", day(2)), (2, 7, "b", day(4)), (3, 7, "c", day(4)), (4, 7, "a", day(6)), (5, 7, None, day(8)), (6, 8, "a", day(9))],
        "seq bigint, key bigint, name string, loaded_at timestamp")
    days = spark.createDataFrame([(k, dt.date(2026, 1, n)) for k, n in ((7, 1), (7, 3), (7, 4), (7, 9), (7, 9), (9, 9), (None, 9))],
                                 "key bigint, day date")
    names = {h: n for n, h in feed.where("seq < 4").select("name", H.row_hash("key", ["name"])).collect()}
    got = {(r.key, r.day.day): (names.get(r.hash), names.get(r.current_hash))
           for r in H.versions_on_days(feed, days, "key", ["name"], "hash").collect()}
    assert got[7, 1] == (None, "c") and got[7, 3] == ("a", "c") and got[7, 4] == got[7, 9] == ("c", "c")
    assert got[9, 9] == got[None, 9] == (None, None)
