"""Lending-library reports over the stored authors, books, readers and loans tables.

Soft-deleted rows carry a ``deleted_at`` timestamp; "live" means it is null.
Reports that rank or number rows use plans that keep a popular book or a busy
year from landing whole in one task: top-k per year is a window group limit
(each task keeps its own best three before the shuffle), and loan numbering
range-partitions hot books across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.draws import uniform
from lakeforge.operators.constraints import (
    foreign_key_violations, live, not_null_and_length, orphan_key_values,
    row_rule_violations, unique_violations)
from lakeforge.operators.ordinal import materialize, number_within_groups
from lakeforge.session import partitions_for, use_utc, work_path
from lakeforge.sources.tables import read_table

MAX_REPORT_YEAR = 2025
#: Book ids per folder of a stored catalogue.
BLOCK_IDS = 100_000


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- operators

def join_books_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Live books with their author's name and dates; the author may be soft-deleted."""
    a = authors.select(
        F.col("id").alias("_author_key"), "first_name", "last_name", "birth_date",
        F.col("created_at").alias("author_created_at"), F.col("deleted_at").alias("author_deleted_at"))
    return (live(books).join(a, F.col("author_id") == F.col("_author_key"), "inner")
            .select("id", "title", "author_id", "isbn", "publication_year", "genre",
                    "copies_available", "total_copies", "created_at", "deleted_at",
                    "first_name", "last_name", "birth_date", "author_created_at", "author_deleted_at"))


def loan_counts(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Live loans per live book, counted before the join (one row per book crosses the shuffle)."""
    per_book = live(loans).groupBy("book_id").agg(F.count(F.lit(1)).alias("loan_count"))
    b = live(books).select(F.col("id").alias("book_id"), "publication_year")
    return b.join(per_book, "book_id", "inner").select("book_id", "publication_year", "loan_count")


def least_year(books: DataFrame) -> F.Column:
    return books.select(F.min("publication_year")).scalar()


def top_per_year(counts: DataFrame, books: DataFrame, k: int = 3,
                 max_year: int = MAX_REPORT_YEAR) -> DataFrame:
    """Top ``k`` books by loan count per publication year, from the least year up to ``max_year``."""
    upper = F.greatest(least_year(books), F.lit(max_year))
    w = Window.partitionBy("publication_year").orderBy(F.desc("loan_count"), F.asc("book_id"))
    return (counts.where(F.col("publication_year").isNotNull() & (F.col("publication_year") <= upper))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("publication_year", F.col("rank").cast("int"), "book_id", "loan_count"))


def first_by_id(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy("id").limit(n)


def _check_limit(value, name: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    return value


def sample_table_ids(df: DataFrame, percent: float, limit: int, seed: int) -> DataFrame:
    """Bernoulli sample of ids at ``percent``%, keeping at most ``limit`` (the lowest draws)."""
    draw = uniform(seed, "sample", "id")
    picked = df.select("id", draw.alias("_u")).where(F.col("_u") < percent / 100.0)
    return picked.orderBy("_u", "id").limit(limit).select("id")


def write_catalogue(books: DataFrame, authors: DataFrame, store: str) -> None:
    """Write live books with their authors to ``store`` for paging: sorted by id, a folder for every ``BLOCK_IDS`` ids."""
    rows = join_books_authors(books, authors).withColumn("block", F.floor(F.col("id") / BLOCK_IDS))
    (rows.repartitionByRange(partitions_for(books), "id").sortWithinPartitions("id")
     .write.partitionBy("block").parquet(store))


def catalogue_page(spark: SparkSession, store: str, from_id: int = 0, page_size: int = 1000) -> DataFrame:
    """The ``page_size`` books after ``from_id`` in id order, from a catalogue written by ``write_catalogue``.

    Only the folders that hold the page are read: first the one where it begins, then four times as many until the
    page is full or no book is left.
    """
    rows, first, blocks = spark.read.parquet(store), from_id // BLOCK_IDS, 1
    while True:
        near = F.col("block").between(first, first + blocks - 1) & (F.col("id") > from_id)
        page = rows.where(near).drop("block").orderBy("id").limit(page_size)
        if page.count() == page_size or rows.where(F.col("block") >= first + blocks).isEmpty():
            return page
        blocks *= 4


# ---------------------------------------------------------------- reports

def books_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """Live books joined to their authors, soft-deleted authors included."""
    books, authors = _tables(spark, root, "books", "authors")
    return join_books_authors(books, authors)


def books_keyset_page(spark: SparkSession, root: str, from_id: int = 0, page_size: int = 1000,
                      store: str | None = None) -> DataFrame:
    """One page of ``books_with_authors`` after ``from_id``, in id order (keyset paging).

    With ``store``, the page comes from a catalogue written once with ``write_catalogue``; that is the way to read
    many pages. Without, it is found in the tables.
    """
    if store is not None:
        return catalogue_page(spark, store, from_id, page_size)
    books, authors = _tables(spark, root, "books", "authors")
    # Two narrow columns decide which books are on the page; only those meet the wide rows.
    known = authors.select(F.col("id").alias("author_id"))
    ids = (live(books).where(F.col("id") > from_id).select("id", "author_id").join(known, "author_id", "left_semi")
           .orderBy("id").limit(page_size).select("id"))
    return join_books_authors(books.join(ids, "id", "left_semi"), authors).orderBy("id").limit(page_size)


def loan_number_per_book(spark: SparkSession, root: str) -> DataFrame:
    """Each live loan numbered 1..n within its book in loan id order."""
    (loans,) = _tables(spark, root, "loans")
    numbered = number_within_groups(live(loans), ["book_id"], "id", "loan_number")
    return numbered.withColumn("loan_number", F.col("loan_number").cast("int"))


def book_loan_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Live loan count per live book, rebuilt and stored; returns the stored table."""
    books, loans = _tables(spark, root, "books", "loans")
    target = store or work_path(spark, "book_loan_counts")
    loan_counts(books, loans).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def top_books_per_year(spark: SparkSession, root: str, max_year: int = MAX_REPORT_YEAR) -> DataFrame:
    """The three most-lent live books per publication year up to ``max_year``."""
    books, loans = _tables(spark, root, "books", "loans")
    return top_per_year(loan_counts(books, loans), books, 3, max_year)


def top_books_with_authors(spark: SparkSession, root: str, max_year: int = MAX_REPORT_YEAR) -> DataFrame:
    """Top three books per year with title and live author's name; deleted authors drop after the cut."""
    books, loans, authors = _tables(spark, root, "books", "loans", "authors")
    # Three rows per publication year, written once: their size is known, so adaptive execution can
    # broadcast them and only scan the books and authors tables.
    top = materialize(top_per_year(loan_counts(books, loans), books, 3, max_year), "top_books")
    b = live(books).select(F.col("id").alias("book_id"), "title", "author_id")
    a = live(authors).select(F.col("id").alias("author_id"), "first_name", "last_name")
    chosen = b.join(top, "book_id")
    return (a.join(chosen, "author_id")
            .select("book_id", "publication_year", "author_id", "title",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("author_name")))


def year_spine(spark: SparkSession, root: str, max_year: int = MAX_REPORT_YEAR) -> DataFrame:
    """Every year from the least book publication year up to ``max_year``."""
    (books,) = _tables(spark, root, "books")
    lo = books.agg(F.min("publication_year").alias("lo"))
    years = lo.select(F.explode_outer(F.sequence("lo", F.greatest("lo", F.lit(max_year)))).alias("y"))
    return years.select(F.col("y").cast("int").alias("publication_year")).orderBy("publication_year")


def reader_author_union(spark: SparkSession, root: str, limit_authors: int = 5,
                        limit_readers: int = 5) -> DataFrame:
    """Names of the first authors and readers by id, tagged by role, without repeats."""
    _check_limit(limit_authors, "limit_authors")
    _check_limit(limit_readers, "limit_readers")
    authors, readers = _tables(spark, root, "authors", "readers")
    a = first_by_id(authors, limit_authors).select("first_name", "last_name", F.lit("author").alias("role"))
    r = first_by_id(readers, limit_readers).select("first_name", "last_name", F.lit("reader").alias("role"))
    return a.unionByName(r).distinct()


def loans_effective_return(spark: SparkSession, root: str) -> DataFrame:
    """Live loans; an unreturned loan is assumed back a week after it is due."""
    (loans,) = _tables(spark, root, "loans")
    return live(loans).select(
        "id", "book_id", "reader_id", "loan_date", "due_date",
        F.coalesce(F.col("return_date"), F.date_add("due_date", 7)).alias("return_date"))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct foreign keys whose parent row is missing or soft-deleted."""
    authors, books, readers, loans = _tables(spark, root, "authors", "books", "readers", "loans")
    return (orphan_key_values(books, "books", "author_id", authors)
            .unionByName(orphan_key_values(loans, "loans", "book_id", books))
            .unionByName(orphan_key_values(loans, "loans", "reader_id", readers)))


def constraint_violations(authors: DataFrame, books: DataFrame, readers: DataFrame,
                          loans: DataFrame) -> DataFrame:
    """Rows breaking a key, row rule or foreign key of the library schema (deleted rows included)."""
    parts = [
        unique_violations(authors, "authors", ["first_name", "last_name", "birth_date"]),
        unique_violations(books, "books", ["isbn"]),
        unique_violations(books, "books", ["author_id", "title", "publication_year"]),
        unique_violations(readers, "readers", ["email"]),
        unique_violations(loans, "loans", ["reader_id", "book_id"]),
        row_rule_violations(authors, "authors", {
            "first_name": not_null_and_length("first_name", 100),
            "last_name": not_null_and_length("last_name", 100)}),
        row_rule_violations(readers, "readers", {
            "first_name": not_null_and_length("first_name", 100),
            "last_name": not_null_and_length("last_name", 100),
            "email": not_null_and_length("email", 255)}),
        row_rule_violations(books, "books", {
            "title": not_null_and_length("title", 255),
            "isbn": not_null_and_length("isbn", 20),
            "author_id": F.col("author_id").isNotNull(),
            "genre": F.length("genre") <= 100,
            "total_copies": F.col("total_copies") >= 1,
            "copies_available": F.col("copies_available") >= 0}),
        row_rule_violations(loans, "loans", {
            "book_id": F.col("book_id").isNotNull(),
            "reader_id": F.col("reader_id").isNotNull(),
            "due_date": F.col("due_date").isNotNull(),
            "loan_date": F.col("loan_date").isNotNull()}),
        foreign_key_violations(books, "books", "author_id", authors),
        foreign_key_violations(loans, "loans", "book_id", books),
        foreign_key_violations(loans, "loans", "reader_id", readers),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def library_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored library row that breaks a key, row rule or foreign key."""
    return constraint_violations(*_tables(spark, root, "authors", "books", "readers", "loans"))


def sample_ids(spark: SparkSession, root: str, table: str = "books", percent: float = 0.1,
               limit: int = 1000, seed: int = 42) -> DataFrame:
    """Ids drawn independently at ``percent``% from books or readers, at most ``limit`` kept."""
    if table not in ("books", "readers"):
        raise ValueError("table must be books or readers")
    (df,) = _tables(spark, root, table)
    return sample_table_ids(df, percent, limit, seed)


def random_n_rows(spark: SparkSession, root: str, n: int = 20, seed: int = 42,
                  table: str = "shop_products", key: str = "product_id") -> DataFrame:
    """``n`` distinct rows drawn uniformly without replacement (the lowest seeded hash draws)."""
    (df,) = _tables(spark, root, table)
    return (df.withColumn("_u", uniform(seed, "pick", key))
            .orderBy("_u", key).limit(n).drop("_u"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

BOOKS_WITH_AUTHORS_SQL = """
SELECT b.id, b.title, b.author_id, b.isbn, b.publication_year, b.genre, b.copies_available,
       b.total_copies, b.created_at, b.deleted_at, a.first_name, a.last_name, a.birth_date,
       a.created_at AS author_created_at, a.deleted_at AS author_deleted_at
FROM books b JOIN authors a ON b.author_id = a.id
WHERE b.deleted_at IS NULL
"""

BOOKS_KEYSET_PAGE_SQL = BOOKS_WITH_AUTHORS_SQL + " AND b.id > 0 ORDER BY b.id LIMIT 1000"

LOAN_NUMBER_PER_BOOK_SQL = """
SELECT id, book_id, reader_id, loan_date, due_date, return_date, deleted_at,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY id) AS INTEGER) AS loan_number
FROM loans WHERE deleted_at IS NULL
"""

BOOK_LOAN_COUNTS_SQL = """
SELECT b.id AS book_id, b.publication_year, count(*) AS loan_count
FROM books b JOIN loans l ON l.book_id = b.id
WHERE b.deleted_at IS NULL AND l.deleted_at IS NULL
GROUP BY b.id, b.publication_year
"""

TOP_BOOKS_PER_YEAR_SQL = """
WITH c AS (""" + BOOK_LOAN_COUNTS_SQL + """),
lo AS (SELECT min(publication_year) AS lo FROM books),
r AS (SELECT publication_year, book_id, loan_count,
             row_number() OVER (PARTITION BY publication_year ORDER BY loan_count DESC, book_id) AS rank
      FROM c, lo WHERE publication_year <= greatest(lo.lo, 2025))
SELECT publication_year, CAST(rank AS INTEGER) AS rank, book_id, loan_count FROM r WHERE rank <= 3
"""

TOP_BOOKS_WITH_AUTHORS_SQL = """
WITH t AS (""" + TOP_BOOKS_PER_YEAR_SQL + """)
SELECT t.book_id, t.publication_year, b.author_id, b.title,
       a.first_name || ' ' || a.last_name AS author_name
FROM t JOIN books b ON b.id = t.book_id AND b.deleted_at IS NULL
JOIN authors a ON a.id = b.author_id AND a.deleted_at IS NULL
"""

YEAR_SPINE_SQL = """
WITH lo AS (SELECT min(publication_year) AS lo FROM books)
SELECT CAST(y AS INTEGER) AS publication_year
FROM lo, LATERAL (SELECT unnest(CASE WHEN lo.lo IS NULL THEN [NULL]
                                    ELSE range(lo.lo, greatest(lo.lo, 2025) + 1) END) AS y)
ORDER BY 1
"""

READER_AUTHOR_UNION_SQL = """
SELECT DISTINCT * FROM (
  (SELECT first_name, last_name, 'author' AS role FROM authors ORDER BY id LIMIT 5)
  UNION ALL
  (SELECT first_name, last_name, 'reader' AS role FROM readers ORDER BY id LIMIT 5))
"""

LOANS_EFFECTIVE_RETURN_SQL = """
SELECT id, book_id, reader_id, loan_date, due_date,
       CAST(coalesce(return_date, due_date + INTERVAL 7 DAY) AS DATE) AS return_date
FROM loans WHERE deleted_at IS NULL
"""

ORPHAN_KEYS_SQL = """
SELECT DISTINCT 'books' AS child_table, 'author_id' AS fk_column, author_id AS key_value FROM books
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors WHERE deleted_at IS NULL)
UNION
SELECT DISTINCT 'loans', 'book_id', book_id FROM loans
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books WHERE deleted_at IS NULL)
UNION
SELECT DISTINCT 'loans', 'reader_id', reader_id FROM loans
WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT id FROM readers WHERE deleted_at IS NULL)
"""

LIBRARY_CONSTRAINT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'authors' AS table_name, 'unique:first_name,last_name,birth_date' AS rule_name, id AS row_id
  FROM authors a WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
    AND (SELECT count(*) FROM authors b WHERE b.first_name = a.first_name AND b.last_name = a.last_name
         AND b.birth_date = a.birth_date) > 1
  UNION ALL SELECT 'books', 'unique:isbn', id FROM books a WHERE isbn IS NOT NULL
    AND (SELECT count(*) FROM books b WHERE b.isbn = a.isbn) > 1
  UNION ALL SELECT 'books', 'unique:author_id,title,publication_year', id FROM books a
    WHERE author_id IS NOT NULL AND title IS NOT NULL AND publication_year IS NOT NULL
    AND (SELECT count(*) FROM books b WHERE b.author_id = a.author_id AND b.title = a.title
         AND b.publication_year = a.publication_year) > 1
  UNION ALL SELECT 'readers', 'unique:email', id FROM readers a WHERE email IS NOT NULL
    AND (SELECT count(*) FROM readers b WHERE b.email = a.email) > 1
  UNION ALL SELECT 'loans', 'unique:reader_id,book_id', id FROM loans a
    WHERE reader_id IS NOT NULL AND book_id IS NOT NULL
    AND (SELECT count(*) FROM loans b WHERE b.reader_id = a.reader_id AND b.book_id = a.book_id) > 1
  UNION ALL SELECT 'authors', 'row:first_name', id FROM authors WHERE first_name IS NULL OR length(first_name) > 100
  UNION ALL SELECT 'authors', 'row:last_name', id FROM authors WHERE last_name IS NULL OR length(last_name) > 100
  UNION ALL SELECT 'readers', 'row:first_name', id FROM readers WHERE first_name IS NULL OR length(first_name) > 100
  UNION ALL SELECT 'readers', 'row:last_name', id FROM readers WHERE last_name IS NULL OR length(last_name) > 100
  UNION ALL SELECT 'readers', 'row:email', id FROM readers WHERE email IS NULL OR length(email) > 255
  UNION ALL SELECT 'books', 'row:title', id FROM books WHERE title IS NULL OR length(title) > 255
  UNION ALL SELECT 'books', 'row:isbn', id FROM books WHERE isbn IS NULL OR length(isbn) > 20
  UNION ALL SELECT 'books', 'row:author_id', id FROM books WHERE author_id IS NULL
  UNION ALL SELECT 'books', 'row:genre', id FROM books WHERE length(genre) > 100
  UNION ALL SELECT 'books', 'row:total_copies', id FROM books WHERE total_copies < 1
  UNION ALL SELECT 'books', 'row:copies_available', id FROM books WHERE copies_available < 0
  UNION ALL SELECT 'loans', 'row:book_id', id FROM loans WHERE book_id IS NULL
  UNION ALL SELECT 'loans', 'row:reader_id', id FROM loans WHERE reader_id IS NULL
  UNION ALL SELECT 'loans', 'row:due_date', id FROM loans WHERE due_date IS NULL
  UNION ALL SELECT 'loans', 'row:loan_date', id FROM loans WHERE loan_date IS NULL
  UNION ALL SELECT 'books', 'foreign:author_id', id FROM books
    WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors)
  UNION ALL SELECT 'loans', 'foreign:book_id', id FROM loans
    WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books)
  UNION ALL SELECT 'loans', 'foreign:reader_id', id FROM loans
    WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT id FROM readers))
SELECT DISTINCT table_name, rule_name, row_id FROM v
"""
