import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import rollups as R
from lakeforge.plans import weblogs as W
from lakeforge.sources.files import replace_table
from lakeforge.sources.tables import WEB_LOGS_SCHEMA
from lakeforge.streaming import rollups as S
from tests.conftest import assert_same_rows


def test_rollup_builders_match_sql(spark, duck, data_root):
    assert_same_rows(R.rollup_daily_requests(spark, data_root), duck, W.DAILY_REQUEST_COUNT_SQL)
    assert_same_rows(R.rollup_url_response(spark, data_root), duck, R.ROLLUP_URL_RESPONSE_SQL)
    assert_same_rows(R.rollup_user_requests(spark, data_root), duck, R.ROLLUP_USER_REQUESTS_SQL)
    assert_same_rows(R.rollup_error_counts(spark, data_root), duck, R.ROLLUP_ERROR_COUNTS_SQL)


def test_reports_from_rollups_equal_raw(spark, duck, data_root):
    assert_same_rows(R.daily_requests_from_rollup(spark, data_root), duck, W.DAILY_REQUEST_COUNT_SQL)
    assert_same_rows(R.avg_response_from_rollup(spark, data_root), duck, W.AVG_RESPONSE_PER_URL_SQL)
    got = [tuple(r) for r in R.top_users_from_rollup(spark, data_root).collect()]
    assert got == [tuple(r) for r in W.top_users_by_requests(spark, data_root).collect()]
    errs = R.error_counts_from_rollup(spark, data_root)
    assert_same_rows(errs, duck, R.ERROR_COUNTS_FROM_ROLLUP_SQL)
    keys = [(r.date, r.status_code_group) for r in errs.collect()]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))
    assert_same_rows(R.error_series_4xx(spark, data_root), duck, R.ERROR_SERIES_4XX_SQL)
    assert_same_rows(R.error_series_5xx(spark, data_root), duck, R.ERROR_SERIES_5XX_SQL)


def test_partial_rows_are_summed_not_averaged(spark):
    rows = spark.createDataFrame([("/a", 10, 1), ("/a", 90, 3), ("/b", 0, 0)],
                                 "url string, response_sum bigint, response_count bigint")
    got = {r.url: r.avg_response_ms for r in R.read_url_average(rows).collect()}
    assert got == {"/a": 25.0, "/b": None}


@pytest.mark.parametrize("pieces", [2, 5])
def test_merge_any_split_equals_whole(spark, duck, data_root, pieces):
    logs = W.web_logs(spark, data_root)
    parts = logs.randomSplit([1.0] * pieces, seed=pieces)
    rollup = W.daily_counts(parts[0])
    for p in parts[1:]:
        rollup = R.merge_increment(rollup, W.daily_counts(p), R.DAILY_KEYS)
    assert_same_rows(rollup, duck, W.DAILY_REQUEST_COUNT_SQL)


def test_merge_replaces_the_stored_rollup(spark, duck, data_root):
    store = "rollup_daily_merged"
    older, newer = W.web_logs(spark, data_root).randomSplit([1.0, 1.0], seed=5)
    R.write_rollup(W.daily_counts(older), store)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        R.merge_daily_increment(spark, store, newer)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The folder of tables does not exist: the report reads the stored rollup alone.
    assert_same_rows(R.daily_requests_from_rollup(spark, "/no/such/folder", store=store), duck, W.DAILY_REQUEST_COUNT_SQL)


def test_stream_restart_neither_skips_nor_recounts(spark, duck, data_root, tmp_path):
    source = tmp_path / "incoming"
    logs = W.web_logs(spark, data_root)
    first, second = logs.randomSplit([1.0, 1.0], seed=3)
    first.repartition(3).write.parquet(str(source / "wave1"))
    store, checkpoint = str(tmp_path / "rollup"), str(tmp_path / "checkpoint")
    def aggregate(df):
        return W.error_class_counts(df, lowest=400, highest=None)

    def run(files_per_batch=None):
        return S.run_rollup_stream(spark, str(source), aggregate, R.read_error_totals, store, checkpoint, pattern="*.parquet",
                                   files_per_batch=files_per_batch, recursive=True)

    run(1)
    second.repartition(4).write.parquet(str(source / "wave2"))
    run(2)
    assert_same_rows(run(), duck, R.ROLLUP_ERROR_COUNTS_SQL)


def test_long_streams_stay_in_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "RING", 3)
    store = tmp_path / "rollup"
    schema = S.create_rollup(spark, W.daily_counts, str(store))
    write = S.partial_writer(W.daily_counts, R.read_daily, str(store), schema)
    days = [dt.datetime(2026, 1, 1 + i % 4) for i in range(14)]
    counted = Counter()
    for i, day in enumerate(days):
        batch = spark.createDataFrame([(day, 1, "/a", 5, 200)] * (i % 3), WEB_LOGS_SCHEMA)  # every third batch is empty
        for _ in range(1 + (i % 2 or i == 6)):  # some batches are replayed, also one that begins a round
            write(batch, i)
        counted[day.date()] += i % 3
        if i > 4:
            got = R.read_daily(S.stored_partials(spark, str(store), schema)).collect()
            assert {r.date: r.request_count for r in got} == +counted, i
    assert len(list(store.glob("part=*"))) <= 5


def test_a_reader_finds_the_old_or_the_new_rollup(spark):
    rows = lambda n: spark.range(n).select(F.col("id").alias("request_count"))
    replace_table(rows(3), "rollup_read_while_replaced")
    reader = spark.table("rollup_read_while_replaced")
    assert replace_table(reader.union(reader), "rollup_read_while_replaced").count() == 6
    assert reader.count() == 3 and spark.table("rollup_read_while_replaced").count() == 6
    assert replace_table(rows(0), "rollup_read_while_replaced").count() == 0


@pytest.mark.parametrize("name,sql", [
    ("stream_daily_requests", W.DAILY_REQUEST_COUNT_SQL),
    ("stream_url_response", R.ROLLUP_URL_RESPONSE_SQL),
    ("stream_user_requests", R.ROLLUP_USER_REQUESTS_SQL),
    ("stream_error_counts", R.ROLLUP_ERROR_COUNTS_SQL),
])
def test_stream_jobs_equal_batch(spark, duck, data_root, name, sql):
    assert_same_rows(getattr(S, name)(spark, data_root), duck, sql)


def test_analytic_run(spark, small_root):
    from lakeforge.plans.studies import web_log_analytic_run

    rows = web_log_analytic_run(spark, small_root).collect()
    raw = {r.report: r for r in rows if r.source == "raw"}
    rolled = {r.report: r for r in rows if r.source == "rollup"}
    assert len(raw) == 5 and len(rolled) == 4
    for name, r in rolled.items():
        assert r.rows_out == raw[name].rows_out
        assert r.table_rows <= raw[name].table_rows


def test_stream_job_reads_a_folder_table(spark, duck, data_root, tmp_path):
    root = tmp_path / "tables"
    W.web_logs(spark, data_root).repartition(4).write.parquet(str(root / "web_logs.parquet"))
    assert_same_rows(S.stream_daily_requests(spark, str(root)), duck, W.DAILY_REQUEST_COUNT_SQL)
