"""Ingestion checked against a row-by-row model of the ordered rules."""

import re

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import ingest as I
from tests.conftest import exchanges_above_scans, plan_of

EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
BLANK = re.compile(r"[\s\x1c-\x1f]*")


def strict_int(v, bits):
    if v is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", str(v))
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(1 << (bits - 1)) <= n < (1 << (bits - 1)) else None


def blank(v):
    return v is None or BLANK.fullmatch(v) is not None


def keep_first(rows, key, outcome, rule):
    seen = set()
    for r in sorted(rows, key=lambda r: r["seq"]):
        if outcome[r["seq"]] is None:
            k = key(r)
            if k in seen:
                outcome[r["seq"]] = rule
            seen.add(k)


def repeated(rows, key, outcome):
    """Seqs of alive rows whose non-null key occurs on more than one alive row."""
    from collections import Counter
    alive = [r for r in rows if outcome[r["seq"]] is None and None not in key(r)]
    c = Counter(key(r) for r in alive)
    return {r["seq"] for r in alive if c[key(r)] > 1}


def model_books(batch, books, authors):
    rows = []
    for b in batch:
        rows.append(dict(seq=b.seq, title=b.title, author_id=strict_int(b.author_id, 64), isbn=b.isbn,
                         publication_year=strict_int(b.publication_year, 32), genre=b.genre,
                         copies_available=strict_int(b.copies_available, 32),
                         total_copies=strict_int(b.total_copies, 32)))
    cols = ["title", "author_id", "isbn", "publication_year", "genre", "copies_available", "total_copies"]
    out = {r["seq"]: None for r in rows}
    keep_first(rows, lambda r: tuple(r[c] for c in cols), out, "duplicate_row")
    for r in rows:
        if out[r["seq"]] is None and (any(r[c] is None for c in cols)
                                      or any(blank(r[c]) for c in ("title", "isbn", "genre"))):
            out[r["seq"]] = "missing_or_blank"
    for r in rows:
        if out[r["seq"]] is None and r["publication_year"] > 2026:
            out[r["seq"]] = "future_year"
    for r in rows:
        if out[r["seq"]] is None and not (0 <= r["copies_available"] <= r["total_copies"]):
            out[r["seq"]] = "bad_copies"
    keep_first(rows, lambda r: r["isbn"], out, "duplicate_isbn")
    live_authors = {a.id for a in authors if a.deleted_at is None}
    for r in rows:
        if out[r["seq"]] is None and r["author_id"] not in live_authors:
            out[r["seq"]] = "missing_parent"
    isbns = {b.isbn for b in books}
    triples = {(b.author_id, b.title, b.publication_year) for b in books}
    rep = repeated(rows, lambda r: (r["isbn"],), out) | repeated(
        rows, lambda r: (r["author_id"], r["title"], r["publication_year"]), out)
    for r in rows:
        if out[r["seq"]] is None and (r["isbn"] in isbns or r["seq"] in rep
                                      or (r["author_id"], r["title"], r["publication_year"]) in triples
                                      or r["total_copies"] < 1 or len(r["title"]) > 255
                                      or len(r["isbn"]) > 20 or len(r["genre"]) > 100):
            out[r["seq"]] = "quarantined"
    return out


def model_readers(batch, readers):
    rows = [dict(seq=b.seq, first_name=b.first_name, last_name=b.last_name, email=b.email) for b in batch]
    cols = ["first_name", "last_name", "email"]
    out = {r["seq"]: None for r in rows}
    keep_first(rows, lambda r: tuple(r[c] for c in cols), out, "duplicate_row")
    for r in rows:
        if out[r["seq"]] is None and (r["email"] is None or not EMAIL.fullmatch(r["email"])):
            out[r["seq"]] = "bad_email"
    for r in rows:
        if out[r["seq"]] is None and (blank(r["first_name"]) or blank(r["last_name"])):
            out[r["seq"]] = "missing_or_blank"
    emails = {x.email for x in readers}
    rep = repeated(rows, lambda r: (r["email"],), out)
    for r in rows:
        if out[r["seq"]] is None and (r["email"] in emails or r["seq"] in rep or len(r["first_name"]) > 100
                                      or len(r["last_name"]) > 100 or len(r["email"]) > 255):
            out[r["seq"]] = "quarantined"
    return out


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_book_rules_match_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("book_submissions", "books", "authors")}
    tagged = I.book_rules(t["book_submissions"], t["books"], t["authors"])
    got = {r.seq: r._outcome for r in tagged.select("seq", "_outcome").collect()}
    want = model_books(t["book_submissions"].collect(), t["books"].collect(), t["authors"].collect())
    assert got == want


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_reader_rules_match_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    batch = spark.read.parquet(f"{root}/reader_submissions.parquet")
    readers = spark.read.parquet(f"{root}/readers.parquet")
    got = {r.seq: r._outcome for r in I.reader_rules(batch, readers).select("seq", "_outcome").collect()}
    assert got == model_readers(batch.collect(), readers.collect())


def test_ingest_books_appends_with_new_ids(spark, data_root, tmp_path):
    target = str(tmp_path / "books")
    out = I.ingest_books(spark, data_root, target=target)
    rows = out.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    stored_max = spark.read.parquet(data_root + "/books.parquet").agg(F.max("id")).first()[0]
    assert min(ids) > stored_max
    assert spark.read.parquet(target).count() == len(rows)
    assert out.columns[:2] == ["seq", "id"]


def test_rejection_counts_sum_to_input(spark, data_root):
    counts = I.validation_rejection_counts(spark, data_root).collect()
    books = sum(r.row_count for r in counts if r.entity == "book")
    readers = sum(r.row_count for r in counts if r.entity == "reader")
    assert books == spark.read.parquet(data_root + "/book_submissions.parquet").count()
    assert readers == spark.read.parquet(data_root + "/reader_submissions.parquet").count()


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "seq bigint, first_name string")
    with pytest.raises(ValueError):
        I.reader_rules(df, df)


def test_quarantine_judges_one_survivor_set(spark):
    # Made-up batch: row 1 reuses a stored ISBN; row 2 shares row 1's title key but not its ISBN.
    batch = spark.createDataFrame([
        (1, "T", "5", "ISBN-1", "2000", "g", "1", "1"),
        (2, "T", "5", "ISBN-2", "2000", "g", "1", "1"),
        (3, "U", "5", "ISBN-3", "2000", "g", "1", "1"),
    ], "seq bigint, title string, author_id string, isbn string, publication_year string, genre string, "
       "copies_available string, total_copies string")
    books = spark.createDataFrame([(9, "ISBN-1", 7, "Z", 1990)],
                                  "id bigint, isbn string, author_id bigint, title string, publication_year int")
    authors = spark.createDataFrame([(5, None)], "id bigint, deleted_at timestamp_ntz")
    got = {r.seq: r._outcome for r in I.book_rules(batch, books, authors).collect()}
    assert got == {1: "quarantined", 2: "quarantined", 3: None}


def test_blank_names_and_emails(spark):
    # Made-up submissions exercising blanks, a no-break space and a trailing CR.
    batch = spark.createDataFrame([
        (1, "Ann", "Lee", "ann@x.org"), (2, " ", "Lee", "b@x.org"), (3, "Bo", "Ray", "bo@x.org\r"),
        (4, "Cy", "\t", "cy@x.org"), (5, "Ann", "Lee", "ann@x.org"), (6, "Di", "Ng", "DI@X.ORG"),
    ], "seq bigint, first_name string, last_name string, email string")
    readers = spark.createDataFrame([], "id bigint, email string")
    got = {r.seq: r._outcome for r in I.reader_rules(batch, readers).collect()}
    assert got == {1: None, 2: "missing_or_blank", 3: "bad_email", 4: "missing_or_blank",
                   5: "duplicate_row", 6: None}


def test_loan_dates_pass_through_on_request(spark, tmp_path):
    import datetime as dt

    # Made-up loan batch for two live parents.
    batch = spark.createDataFrame([(1, "7", "8", "2024-1-5", "2023-12-20", "2024-01-02"),
                                   (2, "7", "9", "2024-01-06", "2023-12-21", None)],
                                  "seq bigint, book_id string, reader_id string, due_date string, "
                                  "loan_date string, return_date string")
    books = spark.createDataFrame([(7, None)], "id bigint, deleted_at timestamp_ntz")
    readers = spark.createDataFrame([(8, None), (9, None)], "id bigint, deleted_at timestamp_ntz")
    kept = I.ingest_loan_batch(spark, batch, books, readers, target=str(tmp_path / "a"), keep_dates=True)
    rows = {r.seq: r for r in kept.accepted.collect()}
    assert rows[1].loan_date == dt.date(2023, 12, 20) and rows[1].return_date == dt.date(2024, 1, 2)
    assert rows[2].return_date is None and rows[1].due_date == dt.date(2024, 1, 5)
    plain = {r.seq: r for r in I.ingest_loan_batch(spark, batch, books, readers,
                                                   target=str(tmp_path / "b")).accepted.collect()}
    assert plain[1].loan_date == dt.date(2026, 7, 1) and plain[1].return_date is None


@pytest.mark.parametrize("name", ["ingest_books", "ingest_readers", "validation_rejection_counts"])
def test_ingestion_matches_sql(spark, duck, data_root, tmp_path, name):
    from tests.conftest import assert_same_rows

    kwargs = {"target": str(tmp_path / "t")} if name.startswith("ingest") else {}
    assert_same_rows(getattr(I, name)(spark, data_root, **kwargs), duck, getattr(I, name.upper() + "_SQL"))


def test_second_run_of_a_batch_adds_no_rows(spark, small_root, tmp_path):
    for job, name in ((I.ingest_readers, "readers"), (I.ingest_books, "books")):
        target = str(tmp_path / name)
        first = job(spark, small_root, target).count()
        assert first > 0 and job(spark, small_root, target).count() == 0
        assert spark.read.parquet(target).count() == first


def test_orphan_ids_of_loans_are_kept(spark, tmp_path):
    # Made-up loans: book 5 and reader 6 are unknown, book 5 twice.
    batch = spark.createDataFrame([(1, 5, 8, "2024-01-05"), (2, 5, 9, "2024-01-05"), (3, 7, 6, "2024-01-05"), (4, 7, 8, "2024-01-05")],
                                  "seq bigint, book_id bigint, reader_id bigint, due_date string")
    books = spark.createDataFrame([(7, None)], "id bigint, deleted_at timestamp_ntz")
    readers = spark.createDataFrame([(8, None), (9, None)], "id bigint, deleted_at timestamp_ntz")
    result = I.ingest_loan_batch(spark, batch, books, readers, target=str(tmp_path / "loans"))
    assert {tuple(r) for r in result.orphans.collect()} == {("book_id", 5), ("reader_id", 6)}


def test_outcomes_are_written_beside_the_table(spark, small_root, tmp_path):
    books = spark.read.parquet(f"{small_root}/books.parquet")
    live = books.where("deleted_at is null").first().id
    target = str(tmp_path / "books")
    I.write_change(I.soft_delete(books, spark.createDataFrame([(live,), (live,), (-5,)], "id bigint")), target)
    assert spark.read.parquet(target).count() == books.count()
    assert {tuple(r) for r in spark.read.parquet(f"{target}-outcomes").collect()} == {(live, True), (-5, False)}


def test_repeated_change_never_doubles_a_reader(spark, small_root):
    readers = spark.read.parquet(f"{small_root}/readers.parquet")
    live = readers.where("deleted_at is null").first().id
    twice = spark.createDataFrame([(live, "Ada", "One", 1), (live, "Ada", "Two", 2)], "id bigint, first_name string, last_name string, seq int")
    table, report = I.rename_readers(readers, twice)
    assert table.count() == readers.count() and table.where(f"id = {live}").first().last_name == "Two"
    assert [r.applied for r in report.collect()] == [True]
    table, report = I.rename_readers(readers, twice.drop("seq"))
    assert table.count() == readers.count() and [r.applied for r in report.collect()] == [False]


def test_small_batches_do_not_shuffle_stored_tables(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/{name}.parquet")
    books = I.book_rules(table("book_submissions").limit(1000), table("books"), table("authors"))
    loans = I.loan_rules(table("loans").limit(10).withColumn("seq", F.col("id")), table("books"), table("readers"), table("loans"))
    for plan, names in ((plan_of(books), ("books", "authors")), (plan_of(loans), ("books", "readers", "loans"))):
        for name in names:
            above = exchanges_above_scans(plan, f"/{name}.parquet")
            assert above and not any(above), name
