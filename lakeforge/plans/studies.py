"""The web-log study job: reports on the raw log, then the same reports from rollups.

Each report is computed in full, timed and logged with the rows of the table it
reads; a rollup holds one row per key instead of one per request.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans import rollups as R
from lakeforge.plans import weblogs as W
from lakeforge.session import use_utc

log = logging.getLogger(__name__)


def _timed(name: str, source: str, table_rows: int, build: Callable[[], DataFrame]) -> tuple:
    counted = Observation()
    start = time.perf_counter()
    # A count alone would let Spark skip the report's aggregates.
    build().observe(counted, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    seconds, rows_out = time.perf_counter() - start, counted.get["rows"]
    log.info("%s from %s: %.3f s, %d table rows, %d rows out", name, source, seconds, table_rows, rows_out)
    return name, source, round(seconds, 3), table_rows, rows_out


def web_log_analytic_run(spark: SparkSession, root: str) -> DataFrame:
    """Run five log reports raw, build the four rollups, rerun four reports from them."""
    use_utc(spark)
    logs = W.web_logs(spark, root)
    n = logs.count()
    results = [
        _timed("daily_request_count", "raw", n, lambda: W.daily_counts(logs)),
        _timed("avg_response_per_url", "raw", n, lambda: W.url_average(logs)),
        _timed("error_counts", "raw", n, lambda: W.error_class_counts(logs)),
        _timed("top_users_by_requests", "raw", n, lambda: W.top_users(W.user_counts(logs))),
        _timed("requests_last_week", "raw", n, lambda: W.requests_last_week(spark, root)),
    ]
    daily = R.rollup_daily_requests(spark, root)
    url = R.rollup_url_response(spark, root)
    user = R.rollup_user_requests(spark, root)
    errors = R.rollup_error_counts(spark, root)
    results += [
        _timed("daily_request_count", "rollup", daily.count(), lambda: R.read_daily(daily)),
        _timed("avg_response_per_url", "rollup", url.count(), lambda: R.read_url_average(url)),
        _timed("error_counts", "rollup", errors.count(), lambda: R.read_errors(errors)),
        _timed("top_users_by_requests", "rollup", user.count(), lambda: W.top_users(R.read_user_totals(user))),
    ]
    return spark.createDataFrame(
        results, "report string, source string, seconds double, table_rows bigint, rows_out bigint")
