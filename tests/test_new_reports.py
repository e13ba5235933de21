"""The purchase funnel and the library purge against SQL and on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.plans import funnel, purge
from lakeforge.sources.tables import WEB_LOGS_SCHEMA
from tests.conftest import assert_same_rows


def test_funnel_equals_sql(spark, duck, data_root):
    assert_same_rows(funnel.purchase_funnel(spark, data_root), duck, funnel.PURCHASE_FUNNEL_SQL)


def test_funnel_chains(spark):
    day = lambda n, second=0: dt.datetime(2026, 1, n, 0, 0, second)
    visits = {
        1: [(day(1), "/Catalog/"), (day(2), "/basket?x=/pay"), (day(8), "/pay")],             # exactly a week
        2: [(day(1), "/catalog/tea"), (day(2), "/basket"), (day(8, 1), "/pay")],              # a second too late
        3: [(day(1), "/basket"), (day(2), "/catalog"), (day(3), "/pay")],                     # wrong order
        4: [(day(1), "/catalogue"), (day(1), "/pay/now"), (day(2), "/")],                     # other pages
        5: [(day(1), "/catalog"), (day(9), "/basket"), (day(10), "/catalog"), (day(10), "/basket"), (day(10), "/pay")],
        6: [(day(1), "/catalog"), (day(5), "/basket"), (day(6), "/catalog"), (day(9), "/pay")],  # the later visit has no basket
    }
    rows = [(at, user, url, 5, 200) for user, seen in visits.items() for at, url in seen]
    logs = spark.createDataFrame(rows + rows[:3], WEB_LOGS_SCHEMA).repartition(3)
    got = {r.user_id: (r.furthest_step, r.reached_at) for r in funnel.funnel_steps(logs).collect()}
    assert got == {1: (3, day(8)), 2: (2, day(2)), 3: (1, day(2)), 4: (0, None), 5: (3, day(10)), 6: (2, day(5))}
    longer = {r.user_id: r.furthest_step for r in funnel.funnel_steps(logs, window_days=30).collect()}
    assert all(longer[user] >= step for user, (step, _) in got.items()) and longer[2] == longer[6] == 3


def test_purge_equals_sql_and_removes_nothing_twice(spark, duck, data_root, tmp_path):
    first = purge.library_purge(spark, data_root, str(tmp_path / "once"))
    assert_same_rows(first, duck, purge.LIBRARY_PURGE_SQL)
    again = purge.library_purge(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    kept = first.where("outcome = 'kept'")
    assert again.exceptAll(kept).isEmpty() and again.count() == kept.count()
    before, after = ({t: spark.read.parquet(f"{root}/{t}.parquet") for t in purge.REFERENCES} for root in (data_root, tmp_path / "once"))
    for name, reference in purge.REFERENCES.items():
        removed = first.where((F.col("table_name") == name) & (F.col("outcome") == "removed")).count()
        assert before[name].count() - after[name].count() == removed
        if reference is not None:
            child, column = reference
            held = after[child].join(before[name], F.col(column) == before[name]["id"], "left_semi")
            assert held.join(after[name], F.col(column) == after[name]["id"], "left_anti").isEmpty()
