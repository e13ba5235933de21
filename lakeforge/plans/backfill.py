"""Fill the star schema from years of dated change feeds, as if every load had run on its own day.

A load adds its feed rows to both dimensions, then tries the sales made until then that are no facts yet. A sale whose
customer or product is still unknown waits for a later load. A key that has a version keeps one for good, so the load
that takes a sale is simply the first one that isn't older than the sale, its customer's first version and its
product's. All loads are therefore worked out together, and a history of a thousand loads costs no more jobs than
one of ten.

A later run goes on from where an earlier one stopped: it takes that run's dimensions and waiting sales along.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.ordinal import materialize
from lakeforge.operators.scd2 import OPEN_END, row_hash
from lakeforge.plans.history import _versions_sql
from lakeforge.plans.star import CUSTOMER, PRODUCT, SALE_HASH_SQL, STAGED, fact_reason, rounded_amount, sale_hash, stage
from lakeforge.session import use_utc, work_path
from lakeforge.sources.tables import read_table

FACT = ["sale_hash", "sale_id", "quantity", "amount", "date_value", "loaded_at", "customer_hash", "product_hash"]


@dataclass
class SalesHistory:
    """Stored tables after a run; ``facts`` holds those of earlier runs too."""
    customers: DataFrame
    products: DataFrame
    facts: DataFrame
    waiting: DataFrame
    quarantined: DataFrame
    fact_path: str


def dated_dimension(feed: DataFrame, key: str, attrs: list[str], hash_col: str, sk_col: str) -> DataFrame:
    """All versions that the loads of a dated feed add to a type-2 dimension, with the load and feed row they came from.

    A version ends an hour before its successor's load. Ends are looked up among one row per key and load, so the group
    of a key that changes all the time stays as small as the list of loads. Surrogate keys are the feed's ``seq``.
    """
    complete = feed.dropna(subset=[*attrs, "loaded_at"])
    versions = (complete.groupBy(row_hash(key, attrs).alias(hash_col))
                .agg(F.min(F.struct("loaded_at", "seq", key, *attrs)).alias("v")).select(hash_col, "v.*"))
    by_load = (versions.groupBy(F.col(key).alias("_key"), F.col("loaded_at").alias("_load")).agg(F.max("seq").alias("_last"))
               .withColumn("_next", F.lead("_load").over(Window.partitionBy("_key").orderBy("_load"))))
    last = F.col("seq") == F.col("_last")
    current = last & F.col("_next").isNull()
    ended = F.when(last, F.col("_next")).otherwise(F.col("loaded_at")) - F.expr("INTERVAL 1 HOUR")
    return versions.join(by_load, F.col("_key").eqNullSafe(F.col(key)) & (F.col("_load") == F.col("loaded_at"))).select(
        hash_col, key, F.col("seq").cast("long").alias(sk_col), *attrs, F.to_date("loaded_at").alias("start_date"),
        F.when(current, F.lit(OPEN_END)).otherwise(F.to_date(ended)).alias("end_date"),
        current.alias("is_current"), "loaded_at", "seq")


def next_load(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``loaded_at``: the first of ``loads`` at or after ``ready_at``; null if there is none.

    Sales meet the loads by calendar day: each day knows its own loads and the first one after it.
    """
    days = (loads.select(F.to_date("loaded_at").alias("_day"), "loaded_at")
            .unionByName(sales.select(F.to_date("ready_at").alias("_day"), F.lit(None).cast("timestamp").alias("loaded_at"))
                         .distinct())
            .groupBy("_day").agg(F.collect_set("loaded_at").alias("_today")))
    after = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)  # one row per calendar day
    calendar = days.withColumn("_later", F.min(F.array_min("_today")).over(after))
    today = F.array_min(F.filter("_today", lambda load: load >= F.col("ready_at")))
    return (sales.withColumn("_day", F.to_date("ready_at")).join(calendar, "_day", "left")
            .select(*sales.columns, F.coalesce(today, "_later").alias("loaded_at")))


def versions_at_loads(dimension: DataFrame, asked: DataFrame, key: str, hash_col: str) -> DataFrame:
    """For each (key, load) in ``asked``, the hash of the version that was current right after that load."""
    newest = dimension.groupBy(key, "loaded_at").agg(F.max_by(hash_col, "seq").alias("_hash"))
    moments = (newest.unionByName(asked.select(key, "loaded_at", F.lit(None).cast("string").alias("_hash")).distinct())
               .groupBy(key, "loaded_at").agg(F.max("_hash").alias("_hash")))
    until_then = Window.partitionBy(key).orderBy("loaded_at")
    return moments.select(key, "loaded_at", F.last("_hash", ignorenulls=True).over(until_then).alias(hash_col))


def load_history(sales: DataFrame, customer_feed: DataFrame, product_feed: DataFrame,
                 earlier: SalesHistory | None = None) -> SalesHistory:
    """Run every load of the two dated feeds; with ``earlier``, the feeds hold the loads since that run.

    Facts are stored by load. A run that is repeated after a failure replaces the loads that it had written, so no sale
    becomes a fact twice.
    """
    spark = sales.sparkSession
    loads = materialize(customer_feed.select("loaded_at").union(product_feed.select("loaded_at"))
                        .dropna().distinct(), "history-loads")
    staged = stage(sales)
    dimensions = []
    for feed, spec, before in ((customer_feed, CUSTOMER, earlier and earlier.customers),
                               (product_feed, PRODUCT, earlier and earlier.products)):
        rows = feed.select("seq", spec["key"], *spec["attrs"], "loaded_at")
        rows = rows if before is None else rows.unionByName(before.select(*rows.columns))
        dimensions.append(materialize(dated_dimension(rows, **spec), f"{spec['key']}_history"))

    if earlier is not None:
        staged = staged.unionByName(earlier.waiting)
    staged = staged.distinct().withColumn("reason", fact_reason())
    quarantined = materialize(staged.where("reason IS NOT NULL"), "sales_quarantined")
    tried = staged.where("reason IS NULL").drop("reason").withColumn("sale_hash", sale_hash(staged))
    if earlier is not None:
        start = loads.select(F.min("loaded_at")).scalar()
        tried = tried.join(earlier.facts.where(F.col("loaded_at") < start).select("sale_hash"), "sale_hash", "left_anti")

    known = [F.col("date_value"), loads.select(F.min("loaded_at")).scalar()]
    for dimension, spec in zip(dimensions, (CUSTOMER, PRODUCT)):
        first = dimension.groupBy(spec["key"]).agg(F.min("loaded_at").alias(f"_{spec['key']}_since"))
        tried = tried.join(first, spec["key"], "left")
        known.append(F.col(f"_{spec['key']}_since"))
    complete = known[2].isNotNull() & known[3].isNotNull()
    ready = tried.withColumn("ready_at", F.when(complete, F.greatest(*known))).select("sale_hash", *STAGED, "ready_at")
    placed = materialize(next_load(ready, loads), "sales_placed")

    facts = placed.where("loaded_at IS NOT NULL")
    for dimension, spec in zip(dimensions, (CUSTOMER, PRODUCT)):
        versions = versions_at_loads(dimension, facts, spec["key"], spec["hash_col"])
        facts = facts.join(versions, [spec["key"], "loaded_at"])
    facts = facts.withColumn("amount", rounded_amount().cast("int")).select(*FACT)
    path = earlier.fact_path if earlier else work_path(spark, "sales_history")
    (facts.repartition("loaded_at", F.pmod(F.xxhash64("sale_hash", "sale_id"), F.lit(8)))  # a big load is several files
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("loaded_at").parquet(path))
    stored = spark.read.schema(facts.schema).parquet(path).select(*FACT)
    return SalesHistory(*dimensions, stored, placed.where("loaded_at IS NULL").select(*STAGED), quarantined, path)


def sales_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sale with the load that made it a fact and the versions it got; sales still waiting have nulls there."""
    use_utc(spark)
    run = load_history(*(read_table(spark, root, t) for t in (
        "sales_pre", "dated_customer_updates", "dated_product_updates")))
    waiting = run.waiting.withColumns({"sale_hash": sale_hash(run.waiting), "amount": rounded_amount().cast("int")})
    return run.facts.unionByName(waiting.drop("customer_id", "product_id"), allowMissingColumns=True)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _at_load_sql(versions: str, key: str) -> str:
    return (f"(SELECT max({{'loaded_at': loaded_at, 'seq': seq, 'hash': hash}}).hash FROM {versions} v "
            f"WHERE v.{key} = t.{key} AND v.loaded_at <= t.loaded_at)")


SALES_HISTORY_LOAD_SQL = f"""
WITH c AS ({_versions_sql("dated_customer_updates", "customer_id", CUSTOMER["attrs"])}),
p AS ({_versions_sql("dated_product_updates", "product_id", PRODUCT["attrs"])}),
loads AS (SELECT loaded_at FROM dated_customer_updates UNION SELECT loaded_at FROM dated_product_updates),
s AS (SELECT DISTINCT sale_id, customer_id, product_id, amount, quantity, date_value
      FROM sales_pre WHERE quantity >= 1 AND round(amount) >= 1 AND date_value IS NOT NULL),
t AS (SELECT s.*, (SELECT min(loaded_at) FROM loads l WHERE l.loaded_at >= s.date_value
                   AND l.loaded_at >= fc.since AND l.loaded_at >= fp.since) AS loaded_at
      FROM s LEFT JOIN (SELECT customer_id, min(loaded_at) AS since FROM c GROUP BY 1) fc USING (customer_id)
      LEFT JOIN (SELECT product_id, min(loaded_at) AS since FROM p GROUP BY 1) fp USING (product_id))
SELECT {SALE_HASH_SQL} AS sale_hash, sale_id, quantity, CAST(round(amount) AS INTEGER) AS amount, date_value, loaded_at,
       {_at_load_sql("c", "customer_id")} AS customer_hash, {_at_load_sql("p", "product_id")} AS product_hash
FROM t
"""
