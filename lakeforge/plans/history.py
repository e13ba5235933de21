"""Sales next to the customer and product versions that were valid when they were made.

A dated change feed gives every dimension version the day of the load that added it. Versions of a key follow each
other without a gap, so the version valid on a day is the last one added up to then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.scd2 import row_hash
from lakeforge.plans.star import CUSTOMER, PRODUCT, SALE_HASH_SQL, fact_reason, rounded_amount, sale_hash, stage
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table


def versions_on_days(feed: DataFrame, days: DataFrame, key: str, attrs: list[str], hash_col: str, **_) -> DataFrame:
    """For each (key, day) in ``days``, the hash of the version valid then and of the key's current version.

    The valid version is null before the key's first load; keys without any version have both null. Versions and
    days are reduced to one row per key and day before the window, so the group of a busy key stays as small as
    the calendar.
    """
    complete = feed.dropna(subset=[*attrs, "loaded_at"]).withColumn(hash_col, row_hash(key, attrs))
    added = complete.groupBy(key, hash_col).agg(F.min(F.struct("loaded_at", "seq")).alias("added"))
    started = (added.groupBy(key, F.to_date("added.loaded_at").alias("day"))
               .agg(F.max_by(hash_col, "added").alias("hash")))
    asked = days.select(key, "day", F.lit(None).cast("string").alias("hash"))
    by_day = started.unionByName(asked).groupBy(key, "day").agg(F.max("hash").alias("hash"))
    until_then = Window.partitionBy(key).orderBy("day")
    ever = until_then.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return by_day.select(key, "day", F.last("hash", ignorenulls=True).over(until_then).alias(hash_col),
                         F.last("hash", ignorenulls=True).over(ever).alias(f"current_{hash_col}"))


def sales_with_versions(sales: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Sales that the fact load accepts, with the versions of their day and the current ones."""
    facts = (stage(sales).distinct().where(fact_reason().isNull())
             .withColumns({"day": F.to_date("date_value"), "sale_hash": sale_hash(sales)}))
    for feed, spec in ((customer_feed, CUSTOMER), (product_feed, PRODUCT)):
        versions = versions_on_days(feed, facts, **spec)
        facts = facts.join(versions.where(F.col(f"current_{spec['hash_col']}").isNotNull()), [spec["key"], "day"])
    return facts.select("sale_hash", "sale_id", "quantity", rounded_amount().cast("int").alias("amount"), "date_value",
                        "customer_hash", "product_hash", "current_customer_hash", "current_product_hash")


def sales_by_dimension_version(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sales with the customer and product versions of their day, from the dated change feeds."""
    use_utc(spark)
    return sales_with_versions(*(read_table(spark, root, t) for t in (
        "sales_pre", "dated_customer_updates", "dated_product_updates")))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _versions_sql(table: str, key: str, attrs: list[str]) -> str:
    text = ", ".join(attrs)
    return f"""
SELECT {key}, hash, loaded_at, seq, CAST(timezone('UTC', loaded_at) AS DATE) AS start_date,
       coalesce(CAST(timezone('UTC', lead(loaded_at) OVER k) - INTERVAL 1 HOUR AS DATE), DATE '9999-12-31') AS end_date,
       lead(seq) OVER k IS NULL AS is_current
FROM (SELECT *, md5(concat_ws(',', CAST({key} AS VARCHAR), {text})) AS hash FROM {table}
      WHERE {" AND ".join(f"{a} IS NOT NULL" for a in attrs)}
      QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at, seq) = 1)
WINDOW k AS (PARTITION BY {key} ORDER BY loaded_at, seq)"""


def _valid_sql(versions: str, key: str) -> str:
    return (f"(SELECT max({{'loaded_at': loaded_at, 'seq': seq, 'hash': hash}}).hash FROM {versions} v "
            f"WHERE v.{key} = s.{key} AND s.day BETWEEN v.start_date AND v.end_date)")


SALES_BY_DIMENSION_VERSION_SQL = f"""
WITH c AS ({_versions_sql("dated_customer_updates", "customer_id", CUSTOMER["attrs"])}),
p AS ({_versions_sql("dated_product_updates", "product_id", PRODUCT["attrs"])}),
s AS (SELECT DISTINCT sale_id, customer_id, product_id, amount, quantity, date_value,
             CAST(timezone('UTC', date_value) AS DATE) AS day
      FROM sales_pre WHERE quantity >= 1 AND round(amount) >= 1 AND date_value IS NOT NULL)
SELECT {SALE_HASH_SQL} AS sale_hash, sale_id, quantity, CAST(round(amount) AS INTEGER) AS amount, date_value,
       {_valid_sql("c", "customer_id")} AS customer_hash, {_valid_sql("p", "product_id")} AS product_hash,
       cc.hash AS current_customer_hash, cp.hash AS current_product_hash
FROM s JOIN (SELECT customer_id, hash FROM c WHERE is_current) cc USING (customer_id)
JOIN (SELECT product_id, hash FROM p WHERE is_current) cp USING (product_id)
"""
