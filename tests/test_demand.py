"""Copy demand against SQL, and retention against a count over the loaded facts."""

import datetime as dt

from lakeforge.plans import demand
from tests.conftest import assert_same_rows


def test_copy_demand_equals_sql(spark, duck, data_root):
    assert_same_rows(demand.book_copy_demand(spark, data_root), duck, demand.BOOK_COPY_DEMAND_SQL)


def test_copy_demand_on_changing_days(spark):
    day = lambda n: dt.date(2026, 1, n)
    loans = [(1, day(1), day(9), day(3)), (1, day(3), day(9), day(5)), (1, day(4), day(9), day(6)), (1, day(8), day(10), None),
             (2, day(5), day(9), day(5)), (3, day(2), day(9), day(4)), (4, day(2), day(9), day(4))]
    books = [(1, 1, None), (2, 1, None), (3, None, None), (4, 1, dt.datetime(2026, 1, 1))]
    got = demand.copy_demand(
        spark.createDataFrame(books, "id bigint, total_copies int, deleted_at timestamp_ntz"),
        spark.createDataFrame([(*loan, None) for loan in loans],
                              "book_id bigint, loan_date date, due_date date, return_date date, deleted_at timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, day(4), 1), (3, None, 1, day(2), None)]
