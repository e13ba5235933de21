"""Moving the shop's product table between Parquet files, catalog tables and CSV.

Exports convert every decimal column to ``decimal(13,2)``. Spark would round a
price with digits below a cent silently, so an export first checks for such
prices (and for amounts too large for 11 integer digits) and fails before
writing anything; the cast itself also raises on a violation, in case the data
changes between the check and the write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.dates import as_of_ntz
from lakeforge.operators.ordinal import materialize
from lakeforge.session import use_utc, work_path
from lakeforge.sources.files import ensure_catalog_table, read_csv_inferred, replace_parquet, replace_table
from lakeforge.sources.tables import read_table

EXPORT_DECIMAL = T.DecimalType(13, 2)
LARGEST_EXPORT = 10 ** 11


class PrecisionError(ValueError):
    """A decimal value would lose digits in the export type."""


def loses_digits(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & (((c * 100) % 1 != 0) | (F.abs(c) >= LARGEST_EXPORT))


def decimal_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DecimalType)]


def precision_violations(df: DataFrame) -> DataFrame:
    """Rows with a decimal value that ``decimal(13,2)`` cannot hold exactly."""
    cols = decimal_columns(df)
    if not cols:
        return df.limit(0)
    cond = loses_digits(cols[0])
    for c in cols[1:]:
        cond = cond | loses_digits(c)
    return df.where(cond)


def normalize_decimals(df: DataFrame) -> DataFrame:
    """Every decimal column as ``decimal(13,2)``; a value that would lose digits raises."""
    out = {}
    for c in decimal_columns(df):
        out[c] = F.when(loses_digits(c), F.raise_error(F.lit(f"{c} would lose digits in decimal(13,2)"))) \
            .otherwise(F.col(c).cast(EXPORT_DECIMAL))
    return df.withColumns(out)


def checked_extract(df: DataFrame) -> DataFrame:
    if not precision_violations(df).select(F.lit(1)).isEmpty():
        raise PrecisionError("some decimal values would lose digits; nothing was written")
    return normalize_decimals(df)


def export_to_parquet(products: DataFrame, target: str) -> DataFrame:
    """Replace the Parquet export at ``target``; products that would lose digits leave the last export as it was."""
    return replace_parquet(checked_extract(products), target)


def append_to_catalog(products: DataFrame, namespace: str, table: str) -> DataFrame:
    """Append all products to a catalog table, made if absent; nothing is appended if one would lose digits."""
    extract = checked_extract(products)
    qualified = ensure_catalog_table(products.sparkSession, namespace, table, extract.schema)
    extract.write.insertInto(qualified)
    return products.sparkSession.table(qualified)


# ---------------------------------------------------------------- registered jobs

def decimal_precision_violations(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price cannot be exported as a two-decimal amount."""
    use_utc(spark)
    return precision_violations(read_table(spark, root, "shop_products")).select("product_id", "price")


def shop_products_to_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the Parquet export of the product table (decimals as decimal(13,2))."""
    use_utc(spark)
    return export_to_parquet(read_table(spark, root, "shop_products"), target or work_path(spark, "shop_products_export"))


def shop_products_to_catalog(spark: SparkSession, root: str, namespace: str = "shop",
                             table: str | None = None) -> DataFrame:
    """Append a full product extract to a catalog table, creating namespace and table when absent."""
    use_utc(spark)
    return append_to_catalog(read_table(spark, root, "shop_products"), namespace, table or f"products_{uuid.uuid4().hex[:12]}")


def import_product_csv(spark: SparkSession, csv_path: str, parquet_path: str, target: str,
                       as_of: dt.datetime | None = None, multiline: bool = True) -> DataFrame:
    """CSV (Product, Price) to a Parquet file, then appended to the product table at ``target``.

    Columns are renamed to ``name`` and ``price``, ``created_at`` is the load
    time, and ``product_id`` is assigned after the target's current maximum.
    Returns the appended rows. Without line breaks in names, ``multiline=False``
    reads a large file in many tasks.
    """
    read_csv_inferred(spark, csv_path, multiline=multiline).write.mode("overwrite").parquet(parquet_path)
    rows = spark.read.parquet(parquet_path).withColumnsRenamed({"Product": "name", "Price": "price"})
    try:
        start = spark.read.parquet(target).select(F.max("product_id")).scalar()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        start = F.lit(0)
    new = rows.select(
        (F.coalesce(start, F.lit(0)).cast("long") + 1 + F.monotonically_increasing_id()).alias("product_id"),
        F.when(F.col("name").cast("string") == "", None).otherwise(F.col("name").cast("string")).alias("name"),
        F.col("price").cast("double").alias("price"),
        as_of_ntz(as_of).alias("created_at"))
    batch = work_path(spark, "product_import_batch")
    new.write.parquet(batch)
    appended = spark.read.parquet(batch)
    appended.write.mode("append").parquet(target)
    return appended


def sync_products(shop: DataFrame, table: str) -> DataFrame:
    """Make the catalog table ``table`` equal to the shop's products, replacing its contents in one step.

    Returns what happened to each product (inserted, deleted, updated or unchanged) with its values in the table,
    the last ones if it was deleted. Text is compared exactly and nulls are equal. A table that is up to date
    already isn't written.
    """
    stored = shop.sparkSession.table(table)
    fields = [c for c in stored.columns if c != "product_id"]
    both = (shop.select("product_id", F.struct(*fields).alias("new"))
            .join(stored.select("product_id", F.struct(*fields).alias("old")), "product_id", "full"))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(F.col("new").eqNullSafe(F.col("old")), "unchanged").otherwise("updated"))
    changes = materialize(both.select("product_id", change.alias("change"), F.coalesce("new", "old").alias("row"))
                          .select("product_id", "change", "row.*"), "product_changes")
    if not changes.where("change <> 'unchanged'").isEmpty():
        replace_table(shop.select(*stored.columns), table)
    return changes


# ---------------------------------------------------------------- expected results as DuckDB SQL

DECIMAL_PRECISION_VIOLATIONS_SQL = """
SELECT product_id, price FROM shop_products
WHERE price IS NOT NULL AND (price * 100 != floor(price * 100) OR abs(price) >= 100000000000)
"""
