"""Shared fixtures: one local Spark session and the folder of test tables.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from lakeforge.session import build_session

TABLES = [
    "web_logs", "authors", "books", "readers", "loans", "book_submissions",
    "reader_submissions", "customer_updates", "product_updates", "sales_pre",
    "range_orders", "shop_products", "customer", "part", "orders", "lineitem", "vault_deliveries",
    "dated_customer_updates", "dated_product_updates",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeforge-test-")
    session = build_session(
        "lakeforge-tests", master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_con, sql: str):
    got = rows_of(spark_df.collect())
    want = rows_of(duck_con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def plan_of(df) -> str:
    """The physical plan before the query runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_above_scans(plan: str, table: str) -> list[list[str]]:
    """For each scan of a file path or table that holds ``table``, the shuffles between it and the join that takes it."""
    lines, out = plan.splitlines(), []
    indents = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    for at, line in enumerate(lines):
        if "FileScan" not in line or table not in line:
            continue
        depth, found = indents[at], []
        for i in range(at - 1, -1, -1):
            if indents[i] < depth:
                depth = indents[i]
                if "Join" in lines[i]:
                    break
                found += [lines[i]] if "Exchange" in lines[i] else []
        out.append(found)
    return out
