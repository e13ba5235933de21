"""Reading suggestions: books that the same readers borrow.

Two books are lent together by every reader who borrowed both. Counting pairs reader by reader grows with the
square of a reader's loans, so readers are split at ``BUSY_READER`` books:

* pairs of ordinary readers are counted as they are;
* for busy readers (schools, reading circles), books borrowed by the same set of busy readers form a class. All
  books of a class have the same number of busy readers in common with any other book, so classes are paired
  instead of books. Of each class only its first few books can be anyone's best, since ties go to the lower id.

A book's best partners are then among its pairs from ordinary readers and the best of its class.

There are many more pairs than loans, so pairs are spread over tasks by their own number, not by the size of the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.constraints import live
from lakeforge.operators.ordinal import materialize
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table

#: Books above which a reader's pairs are counted by class, and members of a group whose pairs one task makes.
BUSY_READER, BLOCK = 300, 300
#: Pairs that a task makes or counts, and tasks that share the readers of one book.
TASK_PAIRS, SHARES = 1_000_000, 32


def with_group_size(members: DataFrame, group: str) -> DataFrame:
    """``members`` with the number of rows of their ``group`` as ``size``."""
    return members.join(members.groupBy(group).agg(F.count(F.lit(1)).alias("size")), group)


def pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """(item, other, n): in how many groups both are members, seen from either; an item is also paired with itself.

    ``members`` holds each (group, item) once, with the group's ``size``. A large group is cut into blocks: a task
    pairs one block with the whole group, so its pairs are made by many tasks. Pairs are counted for shares of the
    groups first, so an item of very many groups isn't left to one task. All pairs of an item end in one partition.
    """
    tasks = max(8, (members.agg(F.sum("size")).first()[0] or 0) // TASK_PAIRS)
    blocks = F.ceil(F.col("size") / BLOCK)
    left = members.select(group, F.col(item).alias("item"), F.pmod(F.xxhash64(item), blocks).alias("block"))
    right = members.select(group, F.col(item).alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"))
    shares = (left.repartition(tasks, group, "block").join(right.repartition(tasks, group, "block"), [group, "block"])
              .where("item <= other").select("item", "other", F.pmod(F.xxhash64(group), F.lit(SHARES)).cast("int").alias("share"))
              .repartition(tasks, "item", "share").groupBy("item", "other", "share").agg(F.count(F.lit(1)).alias("n")))
    there, back = F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return (shares.select(F.explode(F.when(F.col("item") == F.col("other"), F.array(there)).otherwise(F.array(there, back))).alias("pair"), "n")
            .select("pair.*", "n").repartition(tasks, "item").groupBy("item", "other").agg(F.sum("n").alias("n")))


def best(rows: DataFrame, key: str, n: int, *order) -> DataFrame:
    """The first ``n`` rows per ``key``, numbered in ``rank``. Tasks drop the rest before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def lent_together(lent: DataFrame, k: int = 5, busy_reader: int = BUSY_READER) -> DataFrame:
    """The ``k`` books with the most readers in common with each book, ties to the lower id.

    ``lent`` holds each (reader_id, book_id) once. Books without a partner are absent.
    """
    lent = materialize(with_group_size(lent, "reader_id"), "lent")
    usual = pair_counts(lent.where(F.col("size") <= busy_reader), "reader_id", "book_id").where("item <> other")

    busy = lent.where(F.col("size") > busy_reader).select("reader_id", "book_id")
    readers = ["readers", "mark", "second_mark"]  # tell sets of readers apart
    sets = busy.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("readers"), F.bit_xor(F.xxhash64("reader_id")).alias("mark"),
        F.bit_xor(F.xxhash64(F.lit(1), "reader_id")).alias("second_mark"))
    classes = sets.groupBy(*readers).agg(F.min("book_id").alias("class"))
    books = materialize(sets.join(classes, readers).select("book_id", "class"), "book_classes")
    borrowed = busy.join(books.where("book_id = class"), "book_id").select("reader_id", "class")
    borrowed = materialize(with_group_size(borrowed, "reader_id"), "borrowed_classes")
    shared = materialize(pair_counts(borrowed, "reader_id", "class"), "class_pairs")

    # One more than k, since a book is itself among the best of its class.
    first = best(books, "class", k + 1, "book_id").select(F.col("class").alias("other"), F.col("book_id").alias("other_book_id"))
    of_class = best(shared.join(first, "other"), "item", k + 1, F.desc("n"), "other_book_id")
    from_busy = (books.join(of_class, F.col("class") == F.col("item"))
                 .select("book_id", "other_book_id", "n").where("book_id <> other_book_id"))

    mine = books.select(F.col("book_id").alias("item"), F.col("class").alias("item_class"))
    theirs = books.select(F.col("book_id").alias("other"), F.col("class").alias("other_class"))
    more = shared.select(F.col("item").alias("item_class"), F.col("other").alias("other_class"), F.col("n").alias("more"))
    from_usual = (usual.join(mine, "item", "left").join(theirs, "other", "left").join(more, ["item_class", "other_class"], "left")
                  .select(F.col("item").alias("book_id"), F.col("other").alias("other_book_id"),
                          (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))
    # A pair found both ways counts in full only among the usual ones. One that isn't among the best of those can't
    # be with its lower count from busy readers either.
    order = F.desc("n"), "other_book_id"
    pairs = best(from_usual, "book_id", k, *order).drop("rank").union(from_busy).groupBy("book_id", "other_book_id").agg(F.max("n").alias("common_readers"))
    return best(pairs, "book_id", k, F.desc("common_readers"), "other_book_id").select(
        "book_id", "rank", "other_book_id", "common_readers")


def books_lent_together(spark: SparkSession, root: str) -> DataFrame:
    """For each live book, the five live books most often borrowed by the same readers."""
    use_utc(spark)
    books, loans = (read_table(spark, root, t) for t in ("books", "loans"))
    lent = live(loans).where("reader_id is not null").select("reader_id", "book_id").distinct()
    return lent_together(lent.join(live(books).select(F.col("id").alias("book_id")), "book_id", "left_semi"))


BOOKS_LENT_TOGETHER_SQL = """
WITH lent AS (
  SELECT DISTINCT reader_id, book_id FROM loans WHERE deleted_at IS NULL AND reader_id IS NOT NULL
    AND book_id IN (SELECT id FROM books WHERE deleted_at IS NULL)),
pairs AS (
  SELECT a.book_id, b.book_id AS other_book_id, count(*) AS common_readers
  FROM lent a JOIN lent b ON a.reader_id = b.reader_id AND a.book_id <> b.book_id GROUP BY a.book_id, b.book_id),
ranked AS (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY common_readers DESC, other_book_id) AS INTEGER) AS rank,
         other_book_id, common_readers FROM pairs)
SELECT * FROM ranked WHERE rank <= 5
"""
