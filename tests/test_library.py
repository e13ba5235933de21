import pytest
from pyspark.sql import functions as F

from lakeforge.operators.ordinal import number_within_groups
from lakeforge.plans import library as L
from tests.conftest import assert_same_rows, plan_of


@pytest.mark.parametrize("name", [
    "books_with_authors", "books_keyset_page", "loan_number_per_book", "book_loan_counts",
    "top_books_per_year", "top_books_with_authors", "year_spine", "reader_author_union",
    "loans_effective_return", "orphan_keys", "library_constraint_violations",
])
def test_report_matches_sql(spark, duck, data_root, name):
    df = getattr(L, name)(spark, data_root)
    assert_same_rows(df, duck, getattr(L, name.upper() + "_SQL"))


def test_keyset_pages_cover_everything(spark, data_root):
    seen, last = [], 0
    while True:
        page = [r.id for r in L.books_keyset_page(spark, data_root, from_id=last, page_size=400).collect()]
        if not page:
            break
        seen += page
        last = page[-1]
    every = [r.id for r in L.books_with_authors(spark, data_root).collect()]
    assert sorted(seen) == sorted(every) and len(seen) == len(set(seen))


def test_numbering_splits_a_hot_group(spark):
    # One key holds most rows, another has a null key; numbering must stay gapless.
    rows = [(1, i) for i in range(1, 3001)] + [(2, i) for i in range(5000, 5010)] + [(None, 7), (None, 3)]
    df = spark.createDataFrame(rows, "g bigint, id bigint")
    out = number_within_groups(df, ["g"], "id", "n", slices=7)
    got = {(r.g, r.id): r.n for r in out.collect()}
    assert got[(1, 1)] == 1 and got[(1, 3000)] == 3000
    assert got[(2, 5009)] == 10
    assert got[(None, 3)] == 1 and got[(None, 7)] == 2
    assert len(got) == len(rows)


def test_reader_author_union_rejects_bad_limits(spark, data_root):
    for bad in (-1, 2.5, "3", True):
        with pytest.raises(ValueError):
            L.reader_author_union(spark, data_root, limit_authors=bad)


def test_sample_ids_are_partition_independent(spark, data_root):
    a = L.sample_ids(spark, data_root, percent=10.0, limit=1000, seed=7)
    books = spark.read.parquet(data_root + "/books.parquet").repartition(13)
    b = L.sample_table_ids(books, 10.0, 1000, 7)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    n = books.count()
    k = a.count()
    mean, sd = n * 0.1, (n * 0.1 * 0.9) ** 0.5
    assert abs(k - mean) <= 4 * sd


def test_random_n_rows(spark, data_root):
    got = L.random_n_rows(spark, data_root, n=20, seed=3)
    ids = [r.product_id for r in got.collect()]
    assert len(ids) == 20 == len(set(ids))
    again = [r.product_id for r in L.random_n_rows(spark, data_root, n=20, seed=3).collect()]
    assert sorted(ids) == sorted(again)
    assert got.columns == ["product_id", "name", "price", "created_at"]


def test_numbering_without_groups(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(500)], "id bigint")
    out = number_within_groups(df, [], "id", "n", slices=6)
    got = sorted((r.id, r.n) for r in out.collect())
    assert [n for _, n in got] == list(range(1, 501))


def test_numbering_keeps_neighbouring_large_keys_apart(spark):
    # Keys next to each other above 2 ** 53 are one number as doubles; the far date is in a column not numbered by.
    big = 2 ** 60
    rows = [(big + g if g < 3 else None, 10 * g + i) for g in range(4) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, id bigint").selectExpr("*", "timestamp_ntz '9999-12-31' AS until")
    out = number_within_groups(df, ["g"], "id", "n", slices=5).collect()
    assert {(r.g, r.id): r.n for r in out} == {(g, i): i % 10 + 1 for g, i in rows}
    assert {r.until.year for r in out} == {9999}


def test_stored_catalogue_pages(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_IDS", 300)
    store = str(tmp_path / "catalogue")
    books, authors = (spark.read.parquet(f"{data_root}/{t}.parquet") for t in ("books", "authors"))
    far = books.limit(1).withColumns({"id": F.lit(9_000_000).cast("long"), "deleted_at": F.lit(None).cast("timestamp_ntz")})
    books = books.union(far)
    L.write_catalogue(books, authors, store)
    want, got, at = sorted(r.id for r in L.join_books_authors(books, authors).collect()), [], 0
    while True:
        page = L.books_keyset_page(spark, data_root, at, 250, store)
        ids = [r.id for r in page.collect()]
        if not ids:
            break
        got, at = got + ids, ids[-1]
    assert got == want
    page = L.books_keyset_page(spark, data_root, 400, 50, store)
    assert page.columns == L.books_with_authors(spark, data_root).columns
    # Partition filters with both bounds: no folder outside the page is opened.
    assert "block" in (scan := plan_of(page).split("PartitionFilters: [")[1].split("]")[0]) and ">= 1" in scan and "<= 1" in scan
