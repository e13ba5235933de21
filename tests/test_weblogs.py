from pyspark.sql import functions as F

from lakeforge.plans import weblogs as W
from tests.conftest import assert_same_rows


def test_daily_request_count(spark, duck, data_root):
    df = W.daily_request_count(spark, data_root)
    assert df.columns == ["date", "request_count"]
    assert_same_rows(df, duck, W.DAILY_REQUEST_COUNT_SQL)
    total = df.agg(F.sum("request_count")).first()[0]
    assert total == duck.execute("select count(url) from web_logs").fetchone()[0]


def test_avg_response_per_url(spark, duck, data_root):
    assert_same_rows(W.avg_response_per_url(spark, data_root), duck, W.AVG_RESPONSE_PER_URL_SQL)


def test_error_counts_sorted(spark, duck, data_root):
    df = W.error_counts(spark, data_root)
    assert_same_rows(df, duck, W.ERROR_COUNTS_SQL)
    dates = [r.date for r in df.collect()]
    assert dates == sorted(dates)
    assert set(r.status_code_group for r in df.collect()) <= {4, 5}


def test_requests_last_week(spark, duck, data_root):
    assert_same_rows(W.requests_last_week(spark, data_root), duck, W.REQUESTS_LAST_WEEK_SQL)


def test_top_users_and_slowest(spark, duck, data_root):
    got = [tuple(r) for r in W.top_users_by_requests(spark, data_root).collect()]
    want = duck.execute(W.TOP_USERS_BY_REQUESTS_SQL).fetchall()
    assert got == [tuple(r) for r in want]
    got = [(r.url, round(r.avg_response_ms, 6)) for r in W.slowest_urls(spark, data_root).collect()]
    want = [(u, round(a, 6)) for u, a in duck.execute(W.SLOWEST_URLS_SQL).fetchall()]
    assert got == want


def test_hourly_active_users_exact_and_approx(spark, duck, data_root):
    exact = W.hourly_active_users(spark, data_root)
    assert_same_rows(exact, duck, W.HOURLY_ACTIVE_USERS_SQL)
    approx = {r.hour: r.active_users for r in W.hourly_active_users_approx(spark, data_root).collect()}
    truth = {r.hour: r.active_users for r in exact.collect()}
    assert approx.keys() == truth.keys()
    for hour, n in truth.items():
        if n < 100:
            assert approx[hour] == n
        else:
            assert abs(approx[hour] - n) <= 0.05 * n


def test_small_sketches_stay_close(spark, data_root):
    approx = {r.hour: r.active_users for r in W.hourly_active_users_approx(spark, data_root, size=12).collect()}
    truth = {r.hour: r.active_users for r in W.hourly_active_users(spark, data_root).collect()}
    for hour, n in truth.items():
        assert abs(approx[hour] - n) <= max(0.05 * n, 1)


def test_user_sessions(spark, duck, data_root):
    assert_same_rows(W.user_sessions(spark, data_root), duck, W.USER_SESSIONS_SQL)


def test_session_gap_is_inclusive(spark):
    # Made-up requests around 1970: pauses of exactly 30 minutes, then of one microsecond more.
    logs = spark.sql("""SELECT user_id, timestamp_micros(at) AS timestamp, 500 AS status_code FROM VALUES
        (1, -1800000000), (1, 0), (1, 1800000000), (1, 3600000001), (null, 5), (null, 5) AS t(user_id, at)""")
    got = {(r.user_id, r.request_count, r.error_count) for r in W.sessions(logs).collect()}
    assert got == {(1, 3, 3), (1, 1, 1), (None, 2, 2)}
