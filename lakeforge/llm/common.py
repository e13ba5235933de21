"""Helpers shared by the training-data operators: stored tables, bounded groups, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lakeforge.session import work_path


#: Rows go to Python workers in batches of about this size, so that long texts don't add up there.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so later steps and lost executors
    reread files instead of computing it again."""
    spark = df.sparkSession
    path, usual = work_path(spark, name), spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def in_sample(place: Column, rows: int, sample: int) -> Column:
    """Whether a row's hash lies in a share of the hash range that holds about 1.5 x ``sample`` of ``rows``,
    so that a bounded sample never takes more than that to the driver."""
    return place <= int(-2**63 + min(1.0, 1.5 * sample / max(rows, 1)) * (2**64 - 2**11))


def text_slices(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose lengths add up to about ``limit`` at most; a longer row stands alone."""
    start = total = 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def block_pairs(members: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Deal the members of every group of two or more out to tasks of bounded size.

    A group is cut into blocks of about ``block_rows`` rows. Each member appears once per pair of blocks
    that holds its own, so any two members meet exactly once: in (b, b) if they share block b, else in
    the pair of their two blocks. The result is partitioned and sorted by (key, left, right), with the
    row's own block in ``own``.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / block_rows)
    return (
        members.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64(F.lit(7), member), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("left", F.least("own", "other"))
        .withColumn("right", F.greatest("own", "other"))
        .drop("other", "group_rows")
        .repartition(key, "left", "right")
        .sortWithinPartitions(key, "left", "right", member)
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables made of complete groups, with the row at which each group starts and the end, from
    batches sorted by ``keys``. Groups must be bounded, as those of ``block_pairs`` are."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        columns = [table[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(cuts):
            yield table.slice(0, cuts[-1]), [0, *cuts.tolist()]
            table = table.slice(cuts[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, [0, rest.num_rows]


def connected_components(edges: DataFrame) -> DataFrame:
    """Each id in ``edges`` (columns a, b) with ``component``, the smallest id that it reaches.

    Alternates two steps until nothing changes: every id links its larger neighbours, then its smaller
    ones, to the smallest id it knows. The rounds grow with the logarithm of the longest chain. Minima
    are combined before each shuffle, so an id with very many neighbours stays cheap.
    """
    def links(df):
        return df.where("u <> v").distinct()

    def state(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(links(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = (both.where("v > u").join(low, "u")
                  .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(links(smaller.union(low)), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
