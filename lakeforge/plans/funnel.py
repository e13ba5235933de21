"""How far users get on the way from the catalogue through the basket to payment.

A user reaches a step with a request that ends a chain of requests, one for each step up to it, in order and within
a time window. For every request it is enough to know the latest time at which a chain up to it can have begun: if
that lies outside the window, every other beginning does too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.weblogs import web_logs

PAGES = ("/catalog", "/basket", "/pay")


def page_path(url: str) -> Column:
    """The URL before its first ``?``, in lower case, without one trailing slash."""
    path = F.lower(F.substring_index(url, "?", 1))
    return F.when(F.endswith(path, F.lit("/")), F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)


def funnel_steps(logs: DataFrame, pages: Sequence[str] = PAGES, window_days: float = 7) -> DataFrame:
    """The highest step that each user reached (0 if none) and the earliest time at which it was reached.

    The first page counts with everything below it, the others only themselves. Requests are reduced to one per
    user, step and second before they are sorted, so a user with a tenth of all requests stays bounded by the
    length of the log. Repeated deliveries and the order of arrival change nothing.
    """
    path = page_path("url")
    step = F.when((path == pages[0]) | F.startswith(path, F.lit(pages[0] + "/")), 1)
    for k, page in enumerate(pages[1:], start=2):
        step = step.when(path == page, k)
    step = step.otherwise(0)
    # Requests of no step only tell that the user exists.
    rows = logs.select("user_id", step.alias("step"), F.when(step > 0, F.col("timestamp")).alias("at")).distinct()
    until_now = Window.partitionBy("user_id").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("began", F.when(F.col("step") == 1, F.col("at")))
    for k in range(2, len(pages) + 1):
        latest = F.last(F.when(F.col("step") == k - 1, F.col("began")), ignorenulls=True).over(until_now)
        rows = rows.withColumn("began", F.when(F.col("step") == k, latest).otherwise(F.col("began")))
    in_time = F.unix_micros("at") - F.unix_micros("began") <= int(window_days * 86_400_000_000)
    reached = rows.groupBy("user_id").agg(*[
        F.min(F.when((F.col("step") == k) & in_time, F.col("at"))).alias(f"step_{k}") for k in range(1, len(pages) + 1)])
    highest = range(len(pages), 0, -1)
    furthest = F.coalesce(*[F.when(F.col(f"step_{k}").isNotNull(), k) for k in highest], F.lit(0))
    return reached.select("user_id", furthest.cast("int").alias("furthest_step"),
                          F.coalesce(*[f"step_{k}" for k in highest]).alias("reached_at"))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each user gets from the catalogue through the basket to payment within a week, and when."""
    return funnel_steps(web_logs(spark, root))


PURCHASE_FUNNEL_SQL = """
WITH p AS (SELECT user_id, "timestamp" AS t, regexp_replace(lower(split_part(url, '?', 1)), '/\\z', '') AS path FROM web_logs),
s1 AS (SELECT DISTINCT user_id, t FROM p WHERE path = '/catalog' OR starts_with(path, '/catalog/')),
s2 AS (SELECT p.user_id, p.t, max(s1.t) AS began FROM p JOIN s1 ON s1.user_id = p.user_id AND s1.t <= p.t
       WHERE path = '/basket' GROUP BY p.user_id, p.t),
s3 AS (SELECT p.user_id, p.t, max(s2.began) AS began FROM p JOIN s2 ON s2.user_id = p.user_id AND s2.t <= p.t
       WHERE path = '/pay' GROUP BY p.user_id, p.t),
r AS (SELECT user_id, 0 AS step, NULL AS t FROM p UNION ALL SELECT user_id, 1, t FROM s1
      UNION ALL SELECT user_id, 2, t FROM s2 WHERE t <= began + INTERVAL 7 DAY
      UNION ALL SELECT user_id, 3, t FROM s3 WHERE t <= began + INTERVAL 7 DAY),
f AS (SELECT user_id, max(step) AS step FROM r GROUP BY user_id)
SELECT f.user_id, f.step AS furthest_step, min(r.t) AS reached_at
FROM f JOIN r ON r.user_id = f.user_id AND r.step = f.step GROUP BY f.user_id, f.step
"""
