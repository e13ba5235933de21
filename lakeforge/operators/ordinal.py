"""Numbering rows in a deterministic order, without sending a large group to one task.

``row_number()`` over ``Window.partitionBy(key)`` puts every row of a key in one
task, so one popular key can hold up a whole stage. ``number_within_groups``
instead range-partitions on ``(keys, order)``: Spark samples the data and cuts a
hot key into several slices. The rows are written once to the shared work area
with the number of their slice (so recomputation after a lost executor cannot
cut them differently), then numbered within each slice, and a small table of
slice sizes gives every later slice of a key its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import partitions_for, work_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def number_within_groups(df: DataFrame, keys: Sequence[str], order: str, name: str,
                         slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... (bigint) within each group of ``keys`` in ascending ``order``.

    ``order`` must be unique within a group. Null keys form one group; without
    ``keys`` the whole table is numbered. The result is exact for any data;
    ``slices`` sets how many range partitions the rows are cut into (default:
    the shuffle partitions, or the input's file splits when there are more).
    """
    keys = list(keys)
    ranged = df.repartitionByRange(slices or partitions_for(df), *[F.col(k).asc_nulls_first() for k in keys],
                                   F.col(order).asc())
    cut = materialize(ranged.withColumn("_slice", F.spark_partition_id()), "slices")
    sizes = cut.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Slices follow the key order, so each boundary between two slices splits one key at most: there are
    # fewer offsets than slices, and they can be broadcast.
    offsets = sizes.withColumn("_offset", F.sum("_size").over(before)).where("_offset > 0").select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_slice").alias("_at"), "_offset")
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col("_slice") == F.col("_at")]
    local = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(order))
    return (cut.withColumn("_local", local).join(F.broadcast(offsets), same, "left")
            .select(*df.columns, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long").alias(name)))


def offset_keys(df: DataFrame, seq: str, base: DataFrame | None, key: str, name: str) -> DataFrame:
    """Surrogate keys: the stored maximum of ``key`` in ``base`` plus the row's unique ``seq``.

    Keys are unique, increase with ``seq`` and may have gaps, like a database
    sequence. No shuffle and no global numbering are needed.
    """
    if base is None:
        start = F.lit(0).cast("long")
    else:
        start = F.coalesce(base.select(F.max(key)).scalar(), F.lit(0)).cast("long")
    low = F.coalesce(df.select(F.min(seq)).scalar(), F.lit(1)).cast("long")
    return df.withColumn(name, start + F.col(seq) - low + F.lit(1))
