"""Nearest neighbours by cosine with vantage-point trees.

Vectors are dealt out to shards of bounded size, queries to blocks, and each task searches one shard for one
block. A tree node keeps a vantage point and the distances at which its near and far halves begin and end; by
the triangle inequality, a half is skipped if it can't hold anything nearer than the worst neighbour so far.
``relax`` multiplies that bound: 1 gives exact search, more skips more halves and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.llm.common import stored, whole_groups
from lakeforge.llm.vectors import matrix, unit, valid_vectors
from lakeforge.sources.tables import read_table

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 16_384, 256
#: Cosines closer than this count as equal when neighbours are ranked inside a task.
DIGITS = 13


class VantageTree:
    """A tree over unit vectors. Distances are lengths of chords, which order vectors as angles do."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int = LEAF_ROWS, seed: int = 0):
        self.points, self.ids, self.leaf = points, ids, leaf
        self.random = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rows[self.random.integers(len(rows))]]
        far = chord(self.points[rows] @ vantage)
        order = np.argsort(far, kind="stable")  # halves by rank, so equal vectors can't make a tree deep
        rows, far, middle = rows[order], far[order], len(rows) // 2
        return (vantage, (far[0], far[middle - 1]), (far[middle], far[-1]),
                self._build(rows[:middle]), self._build(rows[middle:]))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(cosines, rows) of the ``k`` nearest points of each query, -inf and -1 where there are fewer. A
        point with the query's own id is passed over; ties go to the smaller id."""
        best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)), queries, query_ids, best, relax)
        return best

    def _visit(self, node, active, queries, query_ids, best, relax) -> None:
        if not len(active):
            return
        if not isinstance(node, tuple):
            return self._scan(node, active, queries, query_ids, best)
        vantage, *bounds, near, far = node
        distance = chord(queries[active] @ vantage)
        first = distance <= (bounds[0][1] + bounds[1][0]) / 2
        self._visit(near, active[first], queries, query_ids, best, relax)
        self._visit(far, active[~first], queries, query_ids, best, relax)
        for child, (low, high), rest in ((far, bounds[1], first), (near, bounds[0], ~first)):
            gap = np.maximum(0, np.maximum(low - distance[rest], distance[rest] - high))
            reach = chord(np.maximum(best[0][active[rest], -1], -1)) + 1e-9
            self._visit(child, active[rest][gap * relax <= reach], queries, query_ids, best, relax)

    def _scan(self, rows, active, queries, query_ids, best) -> None:
        scores = np.round(queries[active] @ self.points[rows].T, DIGITS)
        scores[query_ids[active][:, None] == self.ids[rows][None, :]] = -np.inf
        better = scores.max(axis=1) >= best[0][active, -1]
        active, scores = active[better], scores[better]
        scores = np.hstack([best[0][active], scores])
        found = np.hstack([best[1][active], np.broadcast_to(rows, (len(active), len(rows)))])
        found[np.isneginf(scores)] = -1
        order = np.lexsort((self.ids[found], -scores), axis=1)[:, :best[0].shape[1]]
        best[0][active] = np.take_along_axis(scores, order, axis=1)
        best[1][active] = np.take_along_axis(found, order, axis=1)


def chord(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, relax: float = 2.0) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` (a condition on ``id``) holds:
    query_id, rank from 1, the neighbour's id and the cosine as ``score``; ties go to the smaller id.

    Rows without a direction (see ``valid_vectors``) take no part; vectors find others of their length. With fewer
    than ``k`` others, all are returned. Repeated rows count once. An id with several vectors can be found with
    each of them, but never by itself. Every query meets every shard, so the work is the number of queries times
    the number of vectors, less what the trees skip.
    """
    rows = stored(valid_vectors(vectors, id_col, vector_col).distinct().withColumn("length", F.size("vector")), "vectors")
    n, q = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-q // QUERY_ROWS))
    part = lambda count: F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    dealt = (rows.select("id", "vector", "length", F.lit(False).alias("asks"), part(shards).alias("shard"), every(blocks).alias("block"))
             .union(rows.where(is_query).select("id", "vector", "length", F.lit(True), every(shards), part(blocks))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["length", "shard", "block"]):
            for start, end in zip(bounds, bounds[1:]):
                group = table.slice(start, end - start)
                x, ids, asks = matrix(group["vector"]), group["id"].to_numpy(), group["asks"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                points, queries = x[~asks], x[asks]
                _, found = VantageTree(unit(points), ids[~asks]).search(unit(queries), ids[asks], k, relax)
                i, j = np.nonzero(found >= 0)
                a, b = queries[i], points[found[i, j]]
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[asks][i]), pa.array(ids[~asks][found[i, j]]), pa.array(score)], ["query_id", "id", "score"])

    found = (dealt.repartition(max(1, min(shards * blocks, 100_000)), "length", "shard", "block")
             .sortWithinPartitions("length", "shard", "block")
             .mapInArrow(search, "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("id") % 50 == 0)
