"""The star filled from dated feeds: all loads at once equal one load after the other."""

import datetime as dt
from lakeforge.plans import backfill as B
from tests.conftest import assert_same_rows

CUSTOMERS = "seq bigint, customer_id bigint, name string, email string, phone string, loaded_at timestamp"
PRODUCTS = "seq bigint, product_id bigint, product_name string, category string, loaded_at timestamp"
SALES = "sale_id bigint, customer_id bigint, product_id bigint, amount decimal(13,2), quantity int, date_value timestamp"


def day(n, hour=2):
    return dt.datetime(2026, 1, n, hour)


def sale(spark, *rows):
    return spark.createDataFrame([(i, c, p, None, q, d) for i, c, p, q, d in rows], SALES).selectExpr(
        "sale_id", "customer_id", "product_id", "cast(10 as decimal(13,2)) as amount", "quantity", "date_value")


def test_equals_search_over_all_loads(spark, duck, data_root):
    assert_same_rows(B.sales_history_load(spark, data_root), duck, B.SALES_HISTORY_LOAD_SQL)


def test_odd_rows(spark, odd_root):
    rows = B.sales_history_load(spark, odd_root).collect()
    assert rows and all((r.loaded_at is None) == (r.customer_hash is None) == (r.product_hash is None) for r in rows)
    assert all(r.loaded_at is None or r.loaded_at >= r.date_value for r in rows)


def test_empty_tables(spark):
    run = B.load_history(spark.createDataFrame([], SALES), spark.createDataFrame([], CUSTOMERS),
                         spark.createDataFrame([], PRODUCTS))
    assert run.facts.count() == run.waiting.count() == run.customers.count() == 0
