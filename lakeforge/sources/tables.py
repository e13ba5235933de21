"""Named Parquet tables in a folder, and the declared schemas of the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in specs])


WEB_LOGS_SCHEMA = _fields(
    ("timestamp", T.TimestampType()),
    ("user_id", T.LongType()),
    ("url", T.StringType()),
    ("response_time", T.LongType()),
    ("status_code", T.IntegerType()),
)

AUTHORS_SCHEMA = _fields(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("birth_date", T.DateType()),
    ("created_at", T.TimestampNTZType()),
    ("deleted_at", T.TimestampNTZType()),
)

BOOKS_SCHEMA = _fields(
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("author_id", T.LongType()),
    ("isbn", T.StringType()),
    ("publication_year", T.IntegerType()),
    ("genre", T.StringType()),
    ("copies_available", T.IntegerType()),
    ("total_copies", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
    ("deleted_at", T.TimestampNTZType()),
)

READERS_SCHEMA = _fields(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("registration_date", T.DateType()),
    ("deleted_at", T.TimestampNTZType()),
)

LOANS_SCHEMA = _fields(
    ("id", T.LongType()),
    ("book_id", T.LongType()),
    ("reader_id", T.LongType()),
    ("loan_date", T.DateType()),
    ("due_date", T.DateType()),
    ("return_date", T.DateType()),
    ("deleted_at", T.TimestampNTZType()),
)

SALES_STAGE_SCHEMA = _fields(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("amount", T.DecimalType(13, 2)),
    ("quantity", T.IntegerType()),
    ("date_value", T.TimestampType()),
)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
