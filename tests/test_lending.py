"""Books lent together against SQL over the tables and against a count of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from lakeforge.plans import lending
from tests.conftest import assert_same_rows


def test_suggestions_equal_sql(spark, data_root, duck):
    assert_same_rows(lending.books_lent_together(spark, data_root), duck, lending.BOOKS_LENT_TOGETHER_SQL)


def brute_force(pairs, k=5):
    """The best partners of every book from the matrix of common readers."""
    books, at = np.unique([b for _, b in pairs], return_inverse=True)
    has = np.zeros((len({r for r, _ in pairs}), len(books)), np.float32)
    has[np.unique([r for r, _ in pairs], return_inverse=True)[1], at] = 1
    out = {}
    for i, book in enumerate(books):
        common = has[:, i] @ has
        common[i] = 0
        found = np.flatnonzero(common >= max(1, np.partition(common, -k)[-k] if len(books) > k else 1))
        found = found[np.lexsort((found, -common[found]))][:k]
        if len(found):
            out[int(book)] = [(int(books[j]), int(common[j])) for j in found]
    return out


def suggestions(spark, pairs, **options):
    rows = lending.lent_together(spark.createDataFrame(pairs, "reader_id bigint, book_id bigint"), **options).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.book_id, r["rank"])):
        out.setdefault(r.book_id, []).append((r.other_book_id, r.common_readers))
        assert len(out[r.book_id]) == r["rank"]
    return out


def test_busy_and_ordinary_readers_add_up(spark, monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(lending, "BLOCK", 7)
    pairs = sorted({(int(r), int(b)) for r in range(60) for b in rng.zipf(1.3, size=rng.integers(1, 40)) if b < 90})
    for busy_reader in (0, 5, 12, 1000):
        assert suggestions(spark, pairs, busy_reader=busy_reader) == brute_force(pairs)


def test_a_reader_of_ten_thousand_books(spark):
    rng = np.random.default_rng(3)
    pairs = [(0, b) for b in range(10_000)] + [(1, b) for b in range(9_000, 12_000)]
    pairs += sorted({(r, int(b)) for r in range(2, 400) for b in rng.integers(0, 13_000, 12)})
    assert suggestions(spark, pairs) == brute_force(pairs)


def test_no_loans_and_single_loans(spark):
    assert suggestions(spark, []) == {} == suggestions(spark, [(1, 1), (2, 2)])


def test_tasks_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(lending, "TASK_PAIRS", 1_000)
    lent = spark.createDataFrame([(r, 40 * r + b) for r in range(50) for b in range(40)], "reader_id bigint, book_id bigint")
    pairs = lending.pair_counts(lending.with_group_size(lent, "reader_id"), "reader_id", "book_id")
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50 * 40 * 40 and max(sizes) < 4_000
