"""Validated ingestion into the library tables, and the library's mutations.

Each ``*_rules`` function tags a submitted batch under the entity's ordered
rules (see ``lakeforge.operators.validation``). ``ingest`` then writes the
tagged batch once to the shared work area, assigns new ids to the accepted
rows, appends them to the target table, and keeps the quarantined rows apart.

Mutations (rename readers, soft-delete books, delete authors with their books)
take a DataFrame of requests, join it to the table, and write the new table
contents; Parquet has no in-place UPDATE, so a changed table is a new version.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import DEFAULT_AS_OF, as_of_ntz
from lakeforge.functions.text import EMAIL_PATTERN, whole_match
from lakeforge.operators.ordinal import materialize, offset_keys
from lakeforge.operators.validation import (
    OUTCOME, apply_defaults, checked, conform, keep_lowest_seq, log_outcomes, mark_clashes, outcome_counts,
    reject_flagged, reject_where, require_columns, require_parent, require_text)
from lakeforge.session import use_utc, work_path
from lakeforge.sources.tables import read_table

log = logging.getLogger(__name__)

BOOK_FIELDS = {"title": "string", "author_id": "bigint", "isbn": "string", "publication_year": "int",
               "genre": "string", "copies_available": "int", "total_copies": "int"}
READER_FIELDS = {"first_name": "string", "last_name": "string", "email": "string"}
AUTHOR_FIELDS = {"first_name": "string", "last_name": "string", "birth_date": "string"}
LOAN_FIELDS = {"book_id": "bigint", "reader_id": "bigint", "due_date": "string"}

QUARANTINED = "quarantined"


def _as_of(as_of):
    return as_of or DEFAULT_AS_OF


# ---------------------------------------------------------------- rules per entity

def book_rules(batch: DataFrame, books: DataFrame, authors: DataFrame,
               as_of: dt.datetime | None = None, seq: str = "seq") -> DataFrame:
    df = conform(batch, BOOK_FIELDS, seq, "book batch")
    df = keep_lowest_seq(df, "duplicate_row", list(BOOK_FIELDS), seq)
    df = require_text(df, "missing_or_blank", list(BOOK_FIELDS), ["title", "isbn", "genre"])
    df = reject_where(df, "future_year", F.col("publication_year") > _as_of(as_of).year)
    df = reject_where(df, "bad_copies", ~((F.col("copies_available") >= 0)
                                          & (F.col("copies_available") <= F.col("total_copies"))))
    df = checked(keep_lowest_seq(df, "duplicate_isbn", ["isbn"], seq), "books")
    df = require_parent(df, "missing_parent", "author_id", authors)
    df = mark_clashes(df, "_isbn_clash", ["isbn"], books)
    df = mark_clashes(df, "_title_clash", ["author_id", "title", "publication_year"], books)
    return reject_flagged(df, QUARANTINED, ["_isbn_clash", "_title_clash"],
                          (F.col("total_copies") < 1) | (F.length("title") > 255)
                          | (F.length("isbn") > 20) | (F.length("genre") > 100))


def reader_rules(batch: DataFrame, readers: DataFrame, seq: str = "seq") -> DataFrame:
    df = conform(batch, READER_FIELDS, seq, "reader batch")
    df = keep_lowest_seq(df, "duplicate_row", list(READER_FIELDS), seq)
    df = reject_where(df, "bad_email", ~whole_match("email", EMAIL_PATTERN))
    df = checked(require_text(df, "missing_or_blank", ["first_name", "last_name"], ["first_name", "last_name"]), "readers")
    df = mark_clashes(df, "_email_clash", ["email"], readers)
    return reject_flagged(df, QUARANTINED, ["_email_clash"],
                          (F.length("first_name") > 100) | (F.length("last_name") > 100)
                          | (F.length("email") > 255))


def author_rules(batch: DataFrame, authors: DataFrame | None = None, seq: str = "seq") -> DataFrame:
    df = conform(batch, AUTHOR_FIELDS, seq, "author batch")
    df = keep_lowest_seq(df, "duplicate_row", list(AUTHOR_FIELDS), seq)
    df = df.withColumn("birth_date", F.try_to_date("birth_date", "yyyy-M-d"))
    df = checked(require_text(df, "missing_or_blank", list(AUTHOR_FIELDS), ["first_name", "last_name"]), "authors")
    df = mark_clashes(df, "_name_clash", ["first_name", "last_name", "birth_date"], authors)
    return reject_flagged(df, QUARANTINED, ["_name_clash"])


def loan_rules(batch: DataFrame, books: DataFrame, readers: DataFrame, loans: DataFrame | None = None,
               as_of: dt.datetime | None = None, seq: str = "seq", keep_dates: bool = False) -> DataFrame:
    """Loan rules; with ``keep_dates`` submitted ``loan_date`` and ``return_date`` ride along (parsed, not checked)."""
    df = conform(batch, LOAN_FIELDS, seq, "loan batch")
    extra = [c for c in ("loan_date", "return_date") if keep_dates and c in batch.columns]
    if extra:
        df = df.join(batch.select(seq, *[F.try_to_date(F.col(c).cast("string"), "yyyy-M-d").alias(c)
                                         for c in extra]), seq, "left")
    df = keep_lowest_seq(df, "duplicate_row", list(LOAN_FIELDS), seq)
    df = require_text(df, "missing_or_blank", list(LOAN_FIELDS), ["due_date"])
    df = df.withColumn("due_date", F.try_to_date("due_date", "yyyy-M-d"))
    cutoff = F.lit(_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    df = checked(reject_where(df, "not_past_due", ~(F.col("due_date").cast("timestamp") < cutoff)), "loans")
    df = require_parent(df, "missing_book", "book_id", books)
    df = require_parent(df, "missing_reader", "reader_id", readers)
    df = mark_clashes(df, "_pair_clash", ["reader_id", "book_id"], loans)
    return reject_flagged(df, QUARANTINED, ["_pair_clash"])


# ---------------------------------------------------------------- writing a batch

@dataclass
class Ingested:
    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame
    target: str
    orphans: DataFrame | None = None


def ingest(tagged: DataFrame, existing: DataFrame | None, stamp: dict, table_columns: list[str],
           output_columns: list[str], target: str, name: str, seq: str = "seq") -> Ingested:
    """Persist the tagged batch, number accepted rows after the stored ids, append them to ``target``."""
    batch = materialize(tagged, f"{name}-batch")
    log_outcomes(batch, name)
    accepted = offset_keys(batch.where(F.col(OUTCOME).isNull()), seq, existing, "id", "id")
    accepted = apply_defaults(accepted, stamp)
    accepted.select(*table_columns).write.mode("append").parquet(target)
    rejected = batch.where(F.col(OUTCOME).isNotNull()).withColumnRenamed(OUTCOME, "rule")
    return Ingested(accepted.select(*output_columns), rejected, outcome_counts(batch), target)


def known_rows(spark: SparkSession, existing: DataFrame | None, target: str | None) -> DataFrame | None:
    """The stored rows together with those that earlier batches appended to ``target``."""
    if target is None:
        return existing
    try:
        reader = spark.read if existing is None else spark.read.schema(existing.schema)
        appended = reader.parquet(target)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return existing
    return appended if existing is None else existing.unionByName(appended)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or work_path(spark, name)


def ingest_book_batch(spark: SparkSession, batch: DataFrame, books: DataFrame, authors: DataFrame,
                      target: str | None = None, as_of: dt.datetime | None = None) -> Ingested:
    """Validate a book batch under the ordered book rules and append accepted books to ``target``."""
    require_columns(batch, list(BOOK_FIELDS), "book batch")
    books = known_rows(spark, books, target)
    stamp = {"created_at": as_of_ntz(as_of), "deleted_at": F.lit(None).cast("timestamp_ntz")}
    cols = ["id", *BOOK_FIELDS, "created_at", "deleted_at"]
    return ingest(book_rules(batch, books, authors, as_of), books, stamp, cols, ["seq", *cols],
                  _target(spark, target, "books"), "books")


def ingest_reader_batch(spark: SparkSession, batch: DataFrame, readers: DataFrame,
                        target: str | None = None, as_of: dt.datetime | None = None) -> Ingested:
    """Validate a reader batch (email shape, names, clashes) and append accepted readers to ``target``."""
    require_columns(batch, list(READER_FIELDS), "reader batch")
    readers = known_rows(spark, readers, target)
    stamp = {"registration_date": F.to_date(as_of_ntz(as_of)),
             "deleted_at": F.lit(None).cast("timestamp_ntz")}
    cols = ["id", *READER_FIELDS, "registration_date", "deleted_at"]
    return ingest(reader_rules(batch, readers), readers, stamp, cols, ["seq", *cols],
                  _target(spark, target, "readers"), "readers")


def ingest_author_batch(spark: SparkSession, batch: DataFrame, authors: DataFrame | None = None,
                        target: str | None = None, as_of: dt.datetime | None = None) -> Ingested:
    """Validate an author batch, parse birth dates, and append accepted authors to ``target``."""
    require_columns(batch, list(AUTHOR_FIELDS), "author batch")
    authors = known_rows(spark, authors, target)
    stamp = {"created_at": as_of_ntz(as_of), "deleted_at": F.lit(None).cast("timestamp_ntz")}
    cols = ["id", "first_name", "last_name", "birth_date", "created_at", "deleted_at"]
    return ingest(author_rules(batch, authors), authors, stamp, cols, ["seq", *cols],
                  _target(spark, target, "authors"), "authors")


def ingest_loan_batch(spark: SparkSession, batch: DataFrame, books: DataFrame, readers: DataFrame,
                      loans: DataFrame | None = None, target: str | None = None,
                      as_of: dt.datetime | None = None, keep_dates: bool = False) -> Ingested:
    """Validate a loan batch against live books and readers and append accepted loans to ``target``.

    Loan date defaults to the as-of date and return date to null; with
    ``keep_dates`` the batch's own ``loan_date`` and ``return_date`` are kept.
    """
    require_columns(batch, list(LOAN_FIELDS), "loan batch")
    loans = known_rows(spark, loans, target)
    tagged = loan_rules(batch, books, readers, loans, as_of, keep_dates=keep_dates)
    stamp = {"loan_date": F.to_date(as_of_ntz(as_of)), "return_date": F.lit(None).cast("date"),
             "deleted_at": F.lit(None).cast("timestamp_ntz")}
    cols = ["id", "book_id", "reader_id", "loan_date", "due_date", "return_date", "deleted_at"]
    result = ingest(tagged, loans, stamp, cols, ["seq", *cols], _target(spark, target, "loans"), "loans")
    result.orphans = _store_orphans(result.rejected)
    return result


def _store_orphans(rejected: DataFrame) -> DataFrame:
    """Write the distinct ids of missing or deleted books and readers that loans name, and log where they are."""
    books, readers = (rejected.where(F.col("rule") == rule).select(F.lit(col).alias("fk_column"), F.col(col).alias("key_value"))
                      for rule, col in (("missing_book", "book_id"), ("missing_reader", "reader_id")))
    path = work_path(rejected.sparkSession, "loan-orphans")
    orphans = write_table(books.unionByName(readers).distinct(), path)
    log.info("loans: %d distinct orphan ids in %s", orphans.count(), path)
    return orphans


# ---------------------------------------------------------------- registered jobs

def ingest_books(spark: SparkSession, root: str, target: str | None = None,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Validate ``book_submissions`` and append accepted books; returns the appended rows."""
    use_utc(spark)
    batch, books, authors = (read_table(spark, root, n) for n in ("book_submissions", "books", "authors"))
    return ingest_book_batch(spark, batch, books, authors, target, as_of).accepted


def ingest_readers(spark: SparkSession, root: str, target: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Validate ``reader_submissions`` and append accepted readers; returns the appended rows."""
    use_utc(spark)
    batch, readers = (read_table(spark, root, n) for n in ("reader_submissions", "readers"))
    return ingest_reader_batch(spark, batch, readers, target, as_of).accepted


def validation_rejection_counts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows charged to each book and reader validation rule (or accepted)."""
    use_utc(spark)
    t = {n: read_table(spark, root, n) for n in
         ("book_submissions", "reader_submissions", "books", "readers", "authors")}
    books = outcome_counts(book_rules(t["book_submissions"], t["books"], t["authors"], as_of))
    readers = outcome_counts(reader_rules(t["reader_submissions"], t["readers"]))
    return (books.select(F.lit("book").alias("entity"), "outcome", "row_count")
            .unionByName(readers.select(F.lit("reader").alias("entity"), "outcome", "row_count")))


# ---------------------------------------------------------------- mutations

def rename_readers(readers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (id, first_name, last_name) changes to live readers.

    Returns the new readers table and a report of each change id with ``applied``. Of several changes of one
    reader, that with the highest ``seq`` counts; without a ``seq`` column, none of them is applied.
    """
    require_columns(changes, ["id", "first_name", "last_name"], "reader changes")
    columns = changes.columns
    extra = [c for c in columns if c not in ("id", "first_name", "last_name", "seq")]
    if extra:
        raise ValueError(f"reader changes may only set first_name and last_name, got {extra}")
    ordered = "seq" in columns
    last = F.max_by(F.struct("first_name", "last_name"), F.col("seq") if ordered else F.lit(0))
    changes = (changes.groupBy("id").agg(last.alias("_last"), F.count(F.lit(1)).alias("_n"))
               .select("id", "_last.*", (F.lit(ordered) | (F.col("_n") == 1)).alias("_valid")))
    ch = changes.where("_valid").select(F.col("id").alias("_cid"), F.col("first_name").alias("_fn"),
                        F.col("last_name").alias("_ln"))
    joined = readers.join(ch, F.col("id") == F.col("_cid"), "left")
    hit = F.col("_cid").isNotNull() & F.col("deleted_at").isNull()
    table = joined.select(
        "id", F.when(hit, F.col("_fn")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(hit, F.col("_ln")).otherwise(F.col("last_name")).alias("last_name"),
        "email", "registration_date", "deleted_at")
    live_ids = readers.where(F.col("deleted_at").isNull()).select(F.col("id").alias("_lid")).distinct()
    report = (changes.select("id", "_valid").join(live_ids, F.col("id") == F.col("_lid"), "left")
              .select("id", (F.col("_valid") & F.col("_lid").isNotNull()).alias("applied")))
    return table, report


def soft_delete(books: DataFrame, ids: DataFrame, as_of: dt.datetime | None = None,
                key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Stamp ``deleted_at`` on requested live rows once; returns (new table, per-id report)."""
    req = ids.select(F.col(key).alias("_rid")).distinct()
    joined = books.join(req, F.col(key) == F.col("_rid"), "left")
    hit = F.col("_rid").isNotNull() & F.col("deleted_at").isNull()
    table = joined.withColumn("deleted_at", F.when(hit, as_of_ntz(as_of)).otherwise(F.col("deleted_at"))) \
        .drop("_rid")
    live_ids = books.where(F.col("deleted_at").isNull()).select(F.col(key).alias("_lid")).distinct()
    report = (req.join(live_ids, F.col("_rid") == F.col("_lid"), "left")
              .select(F.col("_rid").alias(key), F.col("_lid").isNotNull().alias("deleted")))
    return table, report


def delete_authors_cascade(authors: DataFrame, books: DataFrame, loans: DataFrame,
                           request: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hard-delete requested authors with all their books unless a book of theirs has a loan.

    Returns (outcome per requested id, new authors table, new books table).
    """
    req = request.select(F.col("author_id")).distinct()
    lent_books = books.join(loans.select(F.col("book_id").alias("id")).distinct(), "id", "left_semi")
    blocked = lent_books.select("author_id").distinct().withColumn("_blocked", F.lit(True))
    per_author = books.groupBy("author_id").agg(F.count(F.lit(1)).alias("_books"))
    known = authors.select(F.col("id").alias("author_id")).distinct().withColumn("_known", F.lit(True))
    decided = (req.join(known, "author_id", "left").join(blocked, "author_id", "left")
               .join(per_author, "author_id", "left")
               .select("author_id",
                       F.when(F.col("_known").isNull(), "missing")
                       .when(F.col("_blocked").isNotNull(), "blocked").otherwise("deleted").alias("outcome"),
                       F.when(F.col("_known").isNotNull() & F.col("_blocked").isNull(),
                              F.coalesce("_books", F.lit(0))).otherwise(0).cast("long").alias("books_removed")))
    gone = decided.where(F.col("outcome") == "deleted").select("author_id")
    new_authors = authors.join(gone.select(F.col("author_id").alias("id")), "id", "left_anti")
    new_books = books.join(gone, "author_id", "left_anti")
    return decided, new_authors, new_books


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Write a new version of a table to ``target`` and read it back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def write_change(change: tuple[DataFrame, DataFrame], target: str) -> tuple[DataFrame, DataFrame]:
    """Write a changed table to ``target`` and the outcome of each request beside it, to ``target``-outcomes."""
    table, report = change
    outcomes = write_table(report, f"{target}-outcomes")
    log.info("outcomes of the requested changes: %s-outcomes", target)
    return write_table(table, target), outcomes


# ---------------------------------------------------------------- expected results as DuckDB SQL

# A character other than Unicode white space and the separators 0x1C-0x1F (RE2 syntax).
_VISIBLE_SQL = ("[^\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
_TRIM_SQL = ("^[\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
             "\\x{3000}]+|[\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}"
             "\\x{205f}\\x{3000}]+$")


def strict_int_sql(col: str, type_name: str) -> str:
    t = f"regexp_replace({col}, '{_TRIM_SQL}', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def _text_sql(col: str) -> str:
    return f"regexp_matches({col}, '{_VISIBLE_SQL}')"


_READER_STAGES_SQL = f"""
r1 AS (SELECT seq, first_name, last_name, email FROM reader_submissions),
r2 AS (SELECT * FROM r1 QUALIFY row_number() OVER (PARTITION BY first_name, last_name, email ORDER BY seq) = 1),
r3 AS (SELECT * FROM r2 WHERE email IS NOT NULL
         AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')),
r4 AS (SELECT * FROM r3 WHERE first_name IS NOT NULL AND last_name IS NOT NULL
         AND {_text_sql('first_name')} AND {_text_sql('last_name')}),
r5 AS (SELECT * FROM r4 WHERE email NOT IN (SELECT email FROM readers WHERE email IS NOT NULL)
         AND (SELECT count(*) FROM r4 x WHERE x.email = r4.email) = 1
         AND length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 255)
"""

INGEST_READERS_SQL = f"""
WITH {_READER_STAGES_SQL}
SELECT seq, CAST(coalesce((SELECT max(id) FROM readers), 0) + seq - (SELECT min(seq) FROM r5) + 1
                 AS BIGINT) AS id,
       first_name, last_name, email, DATE '2026-07-01' AS registration_date, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM r5
"""

_BOOK_STAGES_SQL = f"""
b1 AS (SELECT seq, title, {strict_int_sql('author_id', 'BIGINT')} AS author_id, isbn,
              {strict_int_sql('publication_year', 'INTEGER')} AS publication_year, genre,
              {strict_int_sql('copies_available', 'INTEGER')} AS copies_available,
              {strict_int_sql('total_copies', 'INTEGER')} AS total_copies
       FROM book_submissions),
b2 AS (SELECT * FROM b1 QUALIFY row_number() OVER (PARTITION BY title, author_id, isbn, publication_year, genre,
                                                   copies_available, total_copies ORDER BY seq) = 1),
b3 AS (SELECT * FROM b2 WHERE title IS NOT NULL AND author_id IS NOT NULL AND isbn IS NOT NULL
         AND publication_year IS NOT NULL AND genre IS NOT NULL AND copies_available IS NOT NULL
         AND total_copies IS NOT NULL AND {_text_sql('title')} AND {_text_sql('isbn')} AND {_text_sql('genre')}),
b4 AS (SELECT * FROM b3 WHERE publication_year <= 2026),
b5 AS (SELECT * FROM b4 WHERE copies_available >= 0 AND copies_available <= total_copies),
b6 AS (SELECT * FROM b5 QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY seq) = 1),
b7 AS (SELECT * FROM b6 WHERE author_id IN (SELECT id FROM authors WHERE deleted_at IS NULL)),
b8 AS (SELECT * FROM b7 WHERE isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
         AND NOT EXISTS (SELECT 1 FROM books k WHERE k.author_id = b7.author_id AND k.title = b7.title
                         AND k.publication_year = b7.publication_year)
         AND (SELECT count(*) FROM b7 x WHERE x.isbn = b7.isbn) = 1
         AND (SELECT count(*) FROM b7 x WHERE x.author_id = b7.author_id AND x.title = b7.title
              AND x.publication_year = b7.publication_year) = 1
         AND total_copies >= 1 AND length(title) <= 255 AND length(isbn) <= 20 AND length(genre) <= 100)
"""

INGEST_BOOKS_SQL = f"""
WITH {_BOOK_STAGES_SQL}
SELECT seq, CAST(coalesce((SELECT max(id) FROM books), 0) + seq - (SELECT min(seq) FROM b8) + 1
                 AS BIGINT) AS id,
       title, author_id, isbn, publication_year, genre, copies_available, total_copies,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM b8
"""

VALIDATION_REJECTION_COUNTS_SQL = f"""
WITH {_BOOK_STAGES_SQL}, {_READER_STAGES_SQL},
n AS (
  SELECT 'book' AS entity, 'duplicate_row' AS outcome, (SELECT count(*) FROM b1) - (SELECT count(*) FROM b2) AS c
  UNION ALL SELECT 'book', 'missing_or_blank', (SELECT count(*) FROM b2) - (SELECT count(*) FROM b3)
  UNION ALL SELECT 'book', 'future_year', (SELECT count(*) FROM b3) - (SELECT count(*) FROM b4)
  UNION ALL SELECT 'book', 'bad_copies', (SELECT count(*) FROM b4) - (SELECT count(*) FROM b5)
  UNION ALL SELECT 'book', 'duplicate_isbn', (SELECT count(*) FROM b5) - (SELECT count(*) FROM b6)
  UNION ALL SELECT 'book', 'missing_parent', (SELECT count(*) FROM b6) - (SELECT count(*) FROM b7)
  UNION ALL SELECT 'book', 'quarantined', (SELECT count(*) FROM b7) - (SELECT count(*) FROM b8)
  UNION ALL SELECT 'book', 'accepted', (SELECT count(*) FROM b8)
  UNION ALL SELECT 'reader', 'duplicate_row', (SELECT count(*) FROM r1) - (SELECT count(*) FROM r2)
  UNION ALL SELECT 'reader', 'bad_email', (SELECT count(*) FROM r2) - (SELECT count(*) FROM r3)
  UNION ALL SELECT 'reader', 'missing_or_blank', (SELECT count(*) FROM r3) - (SELECT count(*) FROM r4)
  UNION ALL SELECT 'reader', 'quarantined', (SELECT count(*) FROM r4) - (SELECT count(*) FROM r5)
  UNION ALL SELECT 'reader', 'accepted', (SELECT count(*) FROM r5))
SELECT entity, outcome, CAST(c AS BIGINT) AS row_count FROM n WHERE c > 0
"""
