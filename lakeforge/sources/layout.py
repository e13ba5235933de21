"""Partitioned Parquet stores: a label column decides the folder, rows are sorted inside.

Writers range-partition on (label, sort keys) before writing, so a large
partition (say the default range holding a third of all rows) is cut into many
evenly sized, sorted files instead of one task's output, and the files of a
folder are ordered by the sort keys. Readers filter on the label column, which
Spark turns into partition pruning: folders that cannot match are never listed
or opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.session import partitions_for


def write_sorted_partitions(df: DataFrame, label: str, sort_keys: Sequence[str], path: str,
                            files: int | None = None) -> None:
    """Replace the store at ``path``: one folder per ``label`` value, rows sorted by ``sort_keys``."""
    n = files or partitions_for(df)
    order = [label, *sort_keys]
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(label).parquet(path))


@dataclass(frozen=True)
class YearRange:
    """A named range ``[start, end)`` of a timestamp column."""
    name: str
    start: dt.datetime
    end: dt.datetime


def yearly_ranges(first: int, last: int, prefix: str = "orders_") -> list[YearRange]:
    """One range per year from 1 January up to, but excluding, 31 December."""
    return [YearRange(f"{prefix}{y}", dt.datetime(y, 1, 1), dt.datetime(y, 12, 31)) for y in range(first, last + 1)]


def wall_clock(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (compares with TIMESTAMP_NTZ columns without casts)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def range_label(col: str, ranges: Sequence[YearRange], default: str) -> Column:
    """The name of the range holding ``col``, else ``default``."""
    expr = None
    for r in ranges:
        cond = (F.col(col) >= wall_clock(r.start)) & (F.col(col) < wall_clock(r.end))
        expr = F.when(cond, r.name) if expr is None else expr.when(cond, r.name)
    return expr.otherwise(default)


def labels_for_window(lo: dt.datetime, hi: dt.datetime, ranges: Sequence[YearRange], default: str) -> list[str]:
    """Partitions that can hold a value in ``[lo, hi]``; the default is read unless one range covers it."""
    names = [r.name for r in ranges if r.start <= hi and lo < r.end]
    covered = any(r.start <= lo and hi < r.end for r in ranges)
    return names if covered else [*names, default]


def scan_windows(store: DataFrame, col: str, windows: Sequence[tuple[int, dt.datetime, dt.datetime]],
                 label: str, ranges: Sequence[YearRange], default: str, tag: str = "window") -> DataFrame:
    """Rows of ``store`` inside any ``(tag, lo, hi)`` window (both ends inclusive), tagged with its window, in one scan.

    The partition filter is the union of the partitions each window can touch,
    and the row filter is the OR of the windows, which Parquet row-group
    statistics also use. Windows must not overlap.
    """
    wanted: list[str] = []
    cond = None
    tagged = None
    for key, lo, hi in windows:
        for name in labels_for_window(lo, hi, ranges, default):
            if name not in wanted:
                wanted.append(name)
        inside = F.col(col).between(wall_clock(lo), wall_clock(hi))
        cond = inside if cond is None else cond | inside
        tagged = F.when(inside, F.lit(key)) if tagged is None else tagged.when(inside, F.lit(key))
    return store.where(F.col(label).isin(wanted) & cond).withColumn(tag, tagged)
