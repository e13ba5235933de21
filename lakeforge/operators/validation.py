"""Ordered validation of submitted batches.

A batch is validated by a sequence of rules, each applied to the rows that
survived the rules before it. Rather than filtering rows away, every rule tags
the rows it removes in an ``_outcome`` column (null while a row is alive), so
one pass yields the accepted rows, the rejected rows with their reason, and the
count per rule, and accepted plus rejected always equals the input.

Rules that pick one row per key ("keep the lowest seq") aggregate the alive rows
to one keeper per key and join it back by the keeper's row number and hash. All
such rules join by the same two columns, so the batch is shuffled once for all of
them, and a key repeated across a third of the batch is spread over many tasks.

Rules that look rows up in stored tables first reduce the stored side to the
batch's keys. A batch is written before them (``checked``): Spark then knows its
size and broadcasts a small one, so the stored table is read but not shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.text import has_text, strict_integer
from lakeforge.operators.ordinal import materialize

log = logging.getLogger(__name__)

OUTCOME = "_outcome"
ROW = "_row"
ACCEPTED = "accepted"


def require_columns(df: DataFrame, required: Sequence[str], name: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing required columns {missing}")


def conform(df: DataFrame, spec: dict[str, str], seq: str, name: str) -> DataFrame:
    """Keep ``seq`` and the columns of ``spec`` (name -> type); integers are parsed strictly.

    Adds the row's hash, by which ``keep_lowest_seq`` finds it again; ``checked`` drops it.
    """
    require_columns(df, list(spec), name)
    cols = [F.col(seq)]
    for col, type_name in spec.items():
        field = df.schema[col].dataType.simpleString()
        if type_name in ("bigint", "int") and field == "string":
            cols.append(strict_integer(col, type_name).alias(col))
        elif field == type_name:
            cols.append(F.col(col))
        else:
            cols.append(F.col(col).try_cast(type_name).alias(col))
    rows = df.select(*cols)
    return rows.select("*", F.xxhash64(*rows.columns).alias(ROW), F.lit(None).cast("string").alias(OUTCOME))


def checked(df: DataFrame, name: str) -> DataFrame:
    """The tagged batch written to the shared work area and read back, before rules that need stored tables."""
    return materialize(df.drop(ROW), f"{name}-checked")


def alive() -> Column:
    return F.col(OUTCOME).isNull()


def reject_where(df: DataFrame, rule: str, failed: Column) -> DataFrame:
    """Tag alive rows for which ``failed`` is true (or null) with ``rule``."""
    return df.withColumn(OUTCOME, F.when(alive() & F.coalesce(failed, F.lit(True)), F.lit(rule))
                         .otherwise(F.col(OUTCOME)))


def require_text(df: DataFrame, rule: str, columns: Sequence[str], text_columns: Sequence[str]) -> DataFrame:
    """Reject rows with a null in ``columns`` or a blank value in ``text_columns``."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & (has_text(c) if c in text_columns else F.col(c).isNotNull())
    return reject_where(df, rule, ~ok)


def keep_lowest_seq(df: DataFrame, rule: str, key: Sequence[str], seq: str) -> DataFrame:
    """Among alive rows equal in ``key`` (nulls equal), keep the lowest ``seq``; tag the rest."""
    firsts = (df.where(alive()).groupBy(*key).agg(F.min(seq).alias(seq), F.min_by(ROW, seq).alias(ROW))
              .select(seq, ROW, F.lit(True).alias("_first")).distinct())
    return reject_where(df.join(firsts, [seq, ROW], "left"), rule, F.col("_first").isNull()).drop("_first")


def stored_keys(existing: DataFrame, key: Sequence[str], keys: DataFrame) -> DataFrame:
    """Those of the batch's ``keys`` that ``existing`` holds. Stored rows without such a key leave before any shuffle
    if ``keys`` is small enough to broadcast."""
    return existing.select(*key).join(keys.select(*key), list(key), "left_semi").distinct()


def mark_clashes(df: DataFrame, flag: str, key: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: the alive row's non-null ``key`` is stored in ``existing`` or repeats among alive rows."""
    key = list(key)
    present = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key))
    keys = df.where(alive() & present).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    clashing = keys.where("_rows > 1").select(*key)
    if existing is not None:
        clashing = clashing.union(stored_keys(existing, key, keys)).distinct()
    joined = df.join(clashing.withColumn("_clash", F.lit(True)), key, "left")
    return joined.select(*df.columns, (alive() & F.col("_clash").isNotNull()).alias(flag))


def reject_flagged(df: DataFrame, rule: str, flags: Sequence[str], extra: Column | None = None) -> DataFrame:
    """Tag alive rows with any of the boolean ``flags`` (or ``extra``) set, then drop the flags."""
    cond = F.lit(False)
    for f in flags:
        cond = cond | F.col(f)
    if extra is not None:
        cond = cond | F.coalesce(extra, F.lit(False))
    return reject_where(df, rule, cond).drop(*flags)


def require_parent(df: DataFrame, rule: str, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Tag alive rows whose ``fk`` matches no live parent row.

    The parent test runs on the batch's distinct keys; only the missing keys
    (usually few, so adaptive execution can broadcast them) are joined back to
    the rows, and a popular parent never meets the parent table row by row.
    """
    live_ids = parent.where(F.col("deleted_at").isNull()).select(F.col(pk).alias(fk))
    keys = df.where(alive() & F.col(fk).isNotNull()).select(fk).distinct()
    missing = keys.join(stored_keys(live_ids, [fk], keys), fk, "left_anti").withColumn("_missing", F.lit(True))
    tagged = reject_where(df.join(missing, fk, "left"), rule, F.col(fk).isNull() | F.col("_missing").isNotNull())
    return tagged.select(*df.columns)


def outcome_counts(tagged: DataFrame) -> DataFrame:
    return (tagged.select(F.coalesce(F.col(OUTCOME), F.lit(ACCEPTED)).alias("outcome"))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")))


def log_outcomes(tagged: DataFrame, name: str) -> None:
    """Log rows removed per rule (a handful of rows reach the driver)."""
    if log.isEnabledFor(logging.INFO):
        for row in outcome_counts(tagged).collect():
            log.info("%s: %s %d rows", name, row.outcome, row.row_count)


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks; columns the batch supplies are kept."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
