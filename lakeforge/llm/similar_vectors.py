"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around that direction. Similar vectors
share caps, so only vectors that pass a common filter are compared. The directions form a random product code:
the rotated space is cut into blocks, each with a few code words, and every combination of code words is a
direction. That gives very many filters whose passed ones are found block by block, without trying each.

Caps are as wide as each vector needs to pass the same number of filters, so none is hard to find. Several
independent codes are used, as many as it takes for the chance that a pair shares no filter to be negligible. As
codes are rotated at random, that chance depends on the angle between two vectors only, not on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.common import block_pairs, connected_components, stored, whole_groups
from lakeforge.llm.near_duplicates import spanning_trees
from lakeforge.llm.vectors import matrix, unit, valid_vectors
from lakeforge.sources.tables import read_table

CODE_BLOCKS = 3
#: Filters of each code that a vector passes, and vectors of the whole table that pass a filter.
PASSED, FILTER_ROWS = 8, 400
#: Highest chance that a pair at the threshold shares no filter, and pairs drawn to find out.
MISSED, TRIALS = 1e-6, 4_000
BLOCK_ROWS = 1_000


class CapFilters:
    """Product-code directions in ``dimension`` dimensions with ``words`` code words per block."""

    def __init__(self, dimension: int, words: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
        blocks = min(CODE_BLOCKS, dimension)
        self.cuts = np.linspace(0, dimension, blocks + 1).astype(int)
        self.codes = [random.standard_normal((words, b - a)) for a, b in zip(self.cuts, self.cuts[1:])]
        self.codes = [c / np.linalg.norm(c, axis=1, keepdims=True) * np.sqrt(c.shape[1] / dimension) for c in self.codes]

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """The ``PASSED`` filters nearest to each vector, or all if there are fewer, one line per vector."""
        x = vectors @ self.rotation
        name, total = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
        for a, b, code in zip(self.cuts, self.cuts[1:], self.codes):
            # The nearest combinations are made of the nearest partial ones and the nearest words.
            scores = x[:, a:b] @ code.T
            word = np.argsort(-scores, axis=1, kind="stable")[:, :PASSED]
            total = (total[:, :, None] + np.take_along_axis(scores, word, axis=1)[:, None, :]).reshape(len(x), -1)
            name = (name[:, :, None] * len(code) + word[:, None, :]).reshape(len(x), -1)
            best = np.argsort(-total, axis=1, kind="stable")[:, :PASSED]
            name, total = np.take_along_axis(name, best, axis=1), np.take_along_axis(total, best, axis=1)
        return name


def filter_plan(rows: int, dimension: int, threshold: float) -> tuple[int, int]:
    """Code words per block and number of codes for a table of ``rows`` vectors.

    One code's chance to miss a pair is measured on random pairs whose cosine is the threshold.
    """
    blocks = min(CODE_BLOCKS, dimension)
    words = max(2, int(np.ceil((rows * PASSED / FILTER_ROWS) ** (1 / blocks))))
    random = np.random.default_rng(1)
    x, y = random.standard_normal((2, TRIALS, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y *= np.sqrt(max(0.0, 1 - threshold**2)) / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    y += threshold * x
    caps = CapFilters(dimension, words, seed=1)
    missed = TRIALS - (caps.passed(x)[:, :, None] == caps.passed(y)[:, None, :]).any(axis=(1, 2)).sum()
    chance = (missed + 2 * missed**0.5 + 1) / TRIALS  # no less than it may be, given so many trials
    return words, int(np.ceil(np.log(MISSED) / np.log(min(chance, 0.99))))


def passed_filters(codes: list[CapFilters], vectors: np.ndarray) -> np.ndarray:
    """The filters of all codes that each vector passes, one line per vector; names differ between codes."""
    return np.hstack([c.passed(vectors) * len(codes) + i for i, c in enumerate(codes)])


def _links(plan: tuple[int, int], dimension: int, threshold: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [CapFilters(dimension, plan[0], seed) for seed in range(plan[1])]
        for table, bounds in whole_groups(batches, ["bucket", "left", "right"]):
            ids, own, copies, label, name = (table[c].to_numpy() for c in ("id", "own", "copies", "label_key", "filter"))
            x, groups = unit(matrix(table["vector"])), []
            for start, end in zip(bounds, bounds[1:]):
                s = slice(start, end)
                alike = (x[s] @ x[s].T >= threshold) & (label[s][:, None] == label[s][None, :])
                np.fill_diagonal(alike, False)
                if own[s].min() != own[s].max():
                    alike &= own[s][:, None] != own[s][None, :]
                at = np.flatnonzero(alike.any(axis=1))
                if len(at):
                    groups.append((start + at, alike[np.ix_(at, at)]))
            if not groups:
                continue
            rows, place = np.unique(np.concatenate([at for at, _ in groups]), return_inverse=True)
            filters, out, seen = passed_filters(codes, x[rows]), [], 0
            for at, alike in groups:
                # A pair that shares an earlier filter has been counted there.
                mine = filters[place[seen:seen + len(at)]]
                seen += len(at)
                names, column = np.unique(mine, return_inverse=True)
                passed = np.zeros((len(at), len(names)), np.float32)
                np.put_along_axis(passed, column.reshape(mine.shape), 1, axis=1)
                passed = passed[:, names < name[at[0]]]
                alike &= passed @ passed.T == 0
                linked = alike @ copies[at]
                parent = np.arange(len(at))
                for i, j in spanning_trees(alike):
                    parent[j] = i
                out += [(a, b, n) for a, b, n in zip(ids[at], ids[at[parent]], linked) if n]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b", "links"])
    return find


def vector_links(unique: DataFrame, rows: int, dimension: int, threshold: float) -> DataFrame:
    """(a, b, links) for distinct vectors of one length: each with links, its number of them, and a link that spans
    its group."""
    words, codes = plan = filter_plan(rows, dimension, threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps = [CapFilters(dimension, words, seed) for seed in range(codes)]
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                name = passed_filters(caps, unit(matrix(part["vector"])))
                ends = np.arange(0, name.size + 1, name.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, name.reshape(-1))],
                                                 names=[*part.schema.names, "filters"])

    keyed = unique.select("id", "vector", "copies", F.xxhash64("label").alias("label_key"))
    members = keyed.mapInArrow(place, keyed.withColumn("filters", F.array(F.lit(0).cast("bigint"))).schema)
    members = (members.withColumn("filter", F.explode("filters")).drop("filters")
               .withColumn("bucket", F.xxhash64("label_key", "filter")))
    return block_pairs(members, "bucket", "id", BLOCK_ROWS).mapInArrow(
        _links(plan, dimension, threshold), "a bigint, b bigint, links bigint")


def similar_vector_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other vectors of the same label with a cosine of at least
    ``threshold``), ``component_id`` (smallest id that links lead to) and ``kept`` (true for that one).

    Rows without a direction (see ``valid_vectors``) or label link with nothing; vectors link with others of their
    length. Equal vectors are compared as one and counted one by one. Every reported link is exact. A link is
    missed if its vectors share no filter, for which the chance is one in a million at most, however large the
    table. The number of filters grows with the table, so that the vectors which meet at one stay about as many.
    """
    spark = vectors.sparkSession
    rows = valid_vectors(vectors, id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
    unique = stored(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    length = F.size("vector")
    lengths = unique.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()
    found = spark.createDataFrame([], "a bigint, b bigint, links bigint")
    for one in lengths:  # one as a rule
        found = found.union(vector_links(unique.where(length == one["length"]), one["n"], one["length"], threshold))
    found = stored(found, "vector_links")
    classes = connected_components(found.select("a", "b"))
    totals = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    of_vector = (unique.join(totals, "id", "left").join(classes, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    own = F.col(id_col).cast("bigint")
    asked = vectors.select(own.alias("own"), F.col(vector_col).alias("vector"), F.when(own.isNotNull(), F.col(label_col)).alias("label"))
    return asked.join(of_vector, ["label", "vector"], "left").select(
        F.col("own").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "own").alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate embeddings of every embedding, within its label."""
    return similar_vector_classes(read_table(spark, root, "embeddings"))
