"""Ranked lexical search: the best documents for each of many query texts.

Documents are read once and reduced to how often they hold the queries' terms. Tasks then score their documents
term by term, rarest first, in one accumulator per document. Once the terms still to come can't lift a new
document to the k-th best partial score, no accumulator is added; those at hand are updated to their exact
scores. Each task returns its best documents per query, and these are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from lakeforge.llm.common import stored
from lakeforge.sources.tables import read_table

#: Bytes of UTF-8 as terms hold them: digits, letters in lower case and all of other characters. The rest separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of the queries that are searched for at once, and bytes of a text that are split at once.
BLOCK_TERMS, PIECE_BYTES = 200_000, 4_000_000
NO_ID = -2**63


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's id, its number of terms ``n``, and the vocabulary's ``terms`` in it with their ``counts``."""
    width = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = np.zeros(len(batch), np.int64), [np.empty(0, np.int64)]
            for i, text in enumerate(batch["text"]):
                for terms in terms_of(text.as_py() or b""):
                    known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
                    found.append(known[known >= 0] + i * width)
                    n[i] += len(terms)
            places, counts = np.unique(np.concatenate(found), return_counts=True)
            starts = pa.array(np.searchsorted(places, np.arange(len(batch) + 1) * width), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n), pa.ListArray.from_arrays(starts, pa.array(places % width, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<bigint>")


class Postings:
    """The documents of one batch by term, with what each occurrence adds to a score per unit of term weight."""

    def __init__(self, batch: pa.RecordBatch, width: int, documents: int, length: int):
        self.ids = batch["id"].fill_null(NO_ID).to_numpy()
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        rows = np.repeat(np.arange(len(batch)), np.diff(batch["terms"].offsets.to_numpy()))
        long = 75 + 25 * batch["n"].to_numpy() * documents // max(1, length)
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.gains = (10**9 * counts // (1000 * counts + 12 * long[rows]))[order]
        self.starts = np.searchsorted(terms[order], np.arange(width + 1))

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of documents that include the ``k`` best for a query of (term, weight), rarest term
        first. ``least`` is a score that ``k`` documents elsewhere reach already."""
        lists = [(self.rows[a:b], weight * self.gains[a:b]) for term, weight in query
                 for a, b in [self.starts[term:term + 2]] if a < b]
        rest = np.cumsum([0, *(gain.max() for _, gain in reversed(lists))])[::-1]  # the most that terms to come can add
        scores, adding = np.zeros(len(self.ids), np.int64), True
        if rest[0] < max(1, least):
            return self.ids[:0], scores[:0]
        for (rows, gain), more in zip(lists, rest[1:]):
            if not adding:
                old = scores[rows] > 0
                rows, gain = rows[old], gain[old]
            scores[rows] += gain
            if adding and len(scores) >= k:
                adding = more >= max(least, np.partition(scores, -k)[-k])
        return top(self.ids, scores, k, max(1, least))


def top(ids: np.ndarray, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores from ``least`` up with their ids, ties to smaller ids."""
    rows = np.flatnonzero(scores >= least)
    rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return ids[rows], scores[rows]


def search_block(docs: DataFrame, queries: list[Counter], k: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, score) with the ``k`` best documents of each query, given as the counts of its terms."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}))}
    counted = stored(term_counts(docs, id_col, text_col, vocabulary), "term_counts")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for i, n in holding.items()}
    rarest_first = [sorted(((vocabulary[t], n * weight[vocabulary[t]]) for t, n in q.items() if vocabulary[t] in weight),
                           key=lambda term: holding[term[0]]) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(rarest_first)
        for batch in batches:
            postings = Postings(batch, len(vocabulary), documents, length)
            for i, query in enumerate(rarest_first):
                least = int(best[i][1][-1]) if len(best[i][1]) == k else 0
                both = zip(best[i], postings.best(query, k, least))
                best[i] = top(*(np.concatenate(pair) for pair in both), k, 1)
        ids, scores = (np.concatenate([np.empty(0, np.int64), *(b[j] for b in best)]) for j in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best]), pa.int32()), pa.array(ids), pa.array(scores)],
            ["query", "id", "score"])

    found = counted.mapInArrow(search, "query int, id bigint, score bigint").withColumn("part", F.pmod(F.hash("id"), F.lit(64)))
    for keys in (["query", "part"], ["query"]):  # many tasks' results meet in parts first
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, item_col: str = "item_id", item_text_col: str = "text",
                     id_col: str = "doc_id", text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that score highest for each item's text: item, ``rank`` from 1, document and ``score``.

    Terms are runs of characters that are neither ASCII marks nor white space; A-Z count as a-z. Scores are
    integers: an item's terms, repeats included, each weigh the more the fewer documents hold them, and add the
    more the oftener a document holds them for its length. Only scores above 0 count; ties go to the smaller id.

    A null or empty text matches nothing. Every row of ``docs`` is a document of its own, also if it repeats
    another; one without an id ranks first among equals. Repeated items are answered once; items that share an id
    but not their text are answered separately. Items are searched for in blocks of ``block_terms`` terms, each
    in a pass over the documents, so neither the driver nor a task holds more than a block of them.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", items.schema[item_col].dataType)])

    def answers(block: list[tuple[object, Counter]]) -> DataFrame:
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], schema)
        found = search_block(docs, [terms for _, terms in block], k, id_col, text_col)
        return found.join(F.broadcast(names), "query").select(
            F.col("item").alias(item_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")

    results, block, size = [], [], 0
    for item, text in items.select(item_col, F.col(item_text_col).cast("binary")).distinct().toLocalIterator():
        terms = Counter(t for some in terms_of(bytes(text or b"")) for t in some)
        if block and size + len(terms) > block_terms:
            results.append(answers(block))
            block, size = [], 0
        block.append((item, terms))
        size += len(terms)
    result = answers(block)
    for other in results:
        result = result.union(other)
    return result


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents nearest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
