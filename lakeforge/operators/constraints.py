"""Table rules as set-based checks: keys, row rules and foreign keys.

Parquet tables enforce nothing, so the rules a database would check on insert
are queries here. Each check returns the offending rows' ids tagged with the
rule; an empty result means the table is clean. All checks are aggregations or
semi/anti joins, so they stay distributed however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def live(df: DataFrame, col: str = "deleted_at") -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col(col).isNull())


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key (no part null) is shared with another row; nulls never clash."""
    key = list(key)
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key)))
    clashing = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return present.join(clashing, key, "left_semi")


def unique_violations(df: DataFrame, table: str, key: Sequence[str], id_col: str = "id") -> DataFrame:
    rule = "unique:" + ",".join(key)
    return duplicate_key_rows(df, key).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), F.col(id_col).alias("row_id"))


def row_rule_violations(df: DataFrame, table: str, rules: dict[str, Column], id_col: str = "id") -> DataFrame:
    """``rules`` maps a column to a predicate that must hold; a null predicate passes.

    All rules of a table are evaluated in one scan: each row yields the names
    of the rules it breaks, which are then exploded into one row per breach.
    """
    broken = F.array(*[F.when(~F.coalesce(pred, F.lit(True)), F.lit(f"row:{col}")) for col, pred in rules.items()])
    return (df.select(F.col(id_col).alias("row_id"), F.explode(F.array_compact(broken)).alias("rule_name"))
            .select(F.lit(table).alias("table_name"), "rule_name", "row_id"))


def not_null_and_length(col: str, limit: int | None = None) -> Column:
    pred = F.col(col).isNotNull()
    if limit is not None:
        pred = pred & (F.length(col) <= limit)
    return pred


def missing_parent_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row.

    The parent test runs on the distinct keys first, so only rows of missing
    keys are joined, and a popular key never meets the parent table row by row.
    """
    keys = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    missing = keys.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return child.join(missing, fk, "left_semi")


def foreign_key_violations(child: DataFrame, table: str, fk: str, parent: DataFrame,
                           pk: str = "id", id_col: str = "id") -> DataFrame:
    return missing_parent_rows(child, fk, parent, pk).select(
        F.lit(table).alias("table_name"), F.lit(f"foreign:{fk}").alias("rule_name"),
        F.col(id_col).alias("row_id"))


def orphan_key_values(child: DataFrame, child_name: str, fk: str, parent: DataFrame,
                      pk: str = "id") -> DataFrame:
    """Distinct non-null foreign keys whose parent is missing or soft-deleted."""
    keys = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    live_parent = live(parent).select(F.col(pk).alias(fk))
    return keys.join(live_parent, fk, "left_anti").select(
        F.lit(child_name).alias("child_table"), F.lit(fk).alias("fk_column"),
        F.col(fk).cast("long").alias("key_value"))
