"""Remove for good what was soft-deleted long ago, without taking a parent from any row that stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import DEFAULT_AS_OF
from lakeforge.operators.ordinal import materialize
from lakeforge.session import use_utc, work_path
from lakeforge.sources.tables import read_table, table_path

#: Tables in the order in which they are purged, each with the table and column that refer to its rows.
REFERENCES = {"loans": None, "books": ("loans", "book_id"), "readers": ("loans", "reader_id"), "authors": ("books", "author_id")}


def purge(tables: dict[str, DataFrame], target: str, as_of: dt.datetime | None = None,
          keep: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Write the library's tables to ``target`` without rows deleted at least ``keep`` before ``as_of``.

    An expired row stays if a row that is not removed refers to it, deleted or not. Returns the outcome (removed or
    kept) of every expired row; purging the written tables again removes nothing. Only expired ids are looked up in
    the referring tables, so those are read but, as long as few rows are expired, not shuffled.
    """
    limit = F.lit(((as_of or DEFAULT_AS_OF) - keep).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    left, report = {}, []
    for name, reference in REFERENCES.items():
        rows = tables[name]
        expired = materialize(rows.where(F.col("deleted_at") <= limit).select("id"), f"expired_{name}")
        outcome = F.lit("removed")
        if reference is not None:
            child, column = reference
            used = left[child].select(F.col(column).alias("id")).join(expired, "id", "left_semi").distinct()
            expired = expired.join(used.withColumn("used", F.lit(True)), "id", "left")
            outcome = F.when(F.col("used"), "kept").otherwise(outcome)
        outcomes = materialize(expired.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                              outcome.alias("outcome")), f"purged_{name}")
        removed = outcomes.where("outcome = 'removed'").select(F.col("row_id").alias("id"))
        rows.join(removed, "id", "left_anti").select(*rows.columns).write.parquet(table_path(target, name))
        left[name] = rows.sparkSession.read.schema(rows.schema).parquet(table_path(target, name))
        report.append(outcomes)
    result = report[0]
    for outcomes in report[1:]:
        result = result.unionByName(outcomes)
    return result


def library_purge(spark: SparkSession, root: str, target: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the library's tables without what was soft-deleted over 30 days ago; the outcome of each expired row."""
    use_utc(spark)
    return purge({name: read_table(spark, root, name) for name in REFERENCES}, target or work_path(spark, "purged"), as_of)


LIBRARY_PURGE_SQL = """
WITH l AS (SELECT id FROM loans WHERE deleted_at <= TIMESTAMP '2026-06-01'),
left_loans AS (SELECT * FROM loans WHERE deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-06-01'),
b AS (SELECT id, id IN (SELECT book_id FROM left_loans) AS used FROM books WHERE deleted_at <= TIMESTAMP '2026-06-01'),
r AS (SELECT id, id IN (SELECT reader_id FROM left_loans) AS used FROM readers WHERE deleted_at <= TIMESTAMP '2026-06-01'),
left_books AS (SELECT * FROM books WHERE id NOT IN (SELECT id FROM b WHERE NOT used)),
a AS (SELECT id, id IN (SELECT author_id FROM left_books) AS used FROM authors WHERE deleted_at <= TIMESTAMP '2026-06-01')
SELECT 'loans' AS table_name, id AS row_id, 'removed' AS outcome FROM l
UNION ALL SELECT 'books', id, CASE WHEN used THEN 'kept' ELSE 'removed' END FROM b
UNION ALL SELECT 'readers', id, CASE WHEN used THEN 'kept' ELSE 'removed' END FROM r
UNION ALL SELECT 'authors', id, CASE WHEN used THEN 'kept' ELSE 'removed' END FROM a
"""
