"""Deal documents out to shards of nearly equal size, equal texts to the same shard.

Texts are hashed to cells, a few thousand per shard, so that equal texts share a cell. In their order, the cells
are cut into one run per shard. A binary search finds the smallest capacity with which filling the shards one
after the other still places all cells; the cuts keep to it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.operators.ordinal import number_within_groups
from lakeforge.session import partitions_for
from lakeforge.sources.tables import read_table

SHARDS = 24
#: Cells per shard. Their sizes are all that the driver sees.
CELLS = 4_096


def smallest_capacity(upto: np.ndarray, runs: int) -> int:
    """The smallest sum that no run needs to exceed if sizes, given as running totals from 0, are cut into ``runs``."""
    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(runs):
            at = np.searchsorted(upto, upto[at] + capacity, "right") - 1
        return at == len(upto) - 1

    low, high = int(np.diff(upto).max(initial=0)), int(upto[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


def balanced_runs(sizes: np.ndarray, runs: int) -> np.ndarray:
    """The run, from 0, of each of the ``sizes`` in order. No run exceeds the smallest capacity; within it, each
    ends as near as it can to an even share of what is left, so the last ones aren't short."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(upto, runs)
    least = [len(sizes)]  # where a run must end at the earliest for 0, 1, 2, ... further runs to hold the rest
    for _ in range(runs - 1):
        least.append(int(np.searchsorted(upto, upto[least[-1]] - capacity)))
    ends = [0]
    for left in range(runs, 0, -1):
        start = upto[ends[-1]]
        even = start + (upto[-1] - start) / left
        end = int(np.searchsorted(upto, even))
        end -= end > 0 and even - upto[end - 1] < upto[min(end, len(sizes))] - even
        most = int(np.searchsorted(upto, start + capacity, "right")) - 1
        ends.append(min(max(end, least[left - 1], ends[-1] + 1), most))
    return np.repeat(np.arange(runs), np.diff(ends))


def sharded(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shards: int = SHARDS,
            keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text in UTF-8 and 8 more), ``shard`` from 0 and ``slot``, the place in
    the shard without gaps from 0; of the columns of ``docs`` only those in ``keep``, if given.

    Shards are of nearly equal size; equal texts share one, however many they are. A text or cell of more than an
    even share gets a shard of its own. A null text counts as empty. Slots follow a hash of id and text, so a
    shard is shuffled, and reruns agree; rows that repeat both follow each other. Numbering splits a shard over
    many tasks. Columns of ``docs`` named as the new ones are replaced.
    """
    spark, cells = docs.sparkSession, shards * CELLS
    text = F.coalesce(text_col, F.lit(""))
    cell, size = F.pmod(F.xxhash64(text), F.lit(cells)).cast("int"), F.octet_length(text).cast("bigint") + 8
    totals = docs.select(cell.alias("cell"), size.alias("size")).groupBy("cell").agg(F.sum("size").alias("size")).toPandas()
    totals["small"] = totals["size"] * shards < totals["size"].sum()
    totals = totals.sort_values(["small", "cell"])
    totals["shard"] = balanced_runs(totals["size"].to_numpy(np.int64), shards)
    places = spark.createDataFrame(totals[["cell", "shard"]], "cell int, shard int")

    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("size", "shard", "slot")]
    placed = docs.select(F.struct(*kept).alias("row"), size.alias("size"), cell.alias("cell"),
                         F.xxhash64(F.col(id_col), text).alias("place")).join(F.broadcast(places), "cell")
    numbered = number_within_groups(placed, ["shard"], "place", "slot", slices=partitions_for(docs))
    return numbered.select("row.*", "size", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(docs: DataFrame, target: str, **options) -> None:
    """Write ``docs`` to a new folder ``target`` with one folder ``shard=<n>`` for each shard, in files sorted by slot."""
    placed = sharded(docs, **options)
    (placed.repartitionByRange(partitions_for(docs), "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(target))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    docs = read_table(spark, root, "documents")
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharded(docs, keep=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
