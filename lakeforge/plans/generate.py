"""Synthetic data generators built from column expressions.

Every value is a seeded hash draw of (seed, column, row key) (see
``lakeforge.functions.draws``), so a generator returns the same rows on any
cluster size and after retries, and no row passes through the driver. Row
counts follow the stored tables (one generated row per stored row), so the
work grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import DEFAULT_AS_OF, as_of_ts
from lakeforge.functions.draws import normal, uniform, uniform_int
from lakeforge.plans import ingest as I
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table

# Made-up name parts, title words and mail domains for generated library rows.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dara", "Emil", "Faye", "Gus", "Hana", "Ivo", "Jun",
               "Kira", "Lev", "Mila", "Nico", "Opal", "Pia", "Quin", "Rosa", "Sami", "Tove"]
LAST_NAMES = ["Alder", "Birch", "Cedar", "Dunn", "Elm", "Frost", "Glen", "Hale", "Ivey", "Jarvis",
              "Knoll", "Lowe", "Marsh", "North", "Oakes", "Pike", "Reed", "Stone", "Thorne", "Vale"]
TITLE_WORDS = ["river", "night", "glass", "stone", "silent", "winter", "garden", "lost",
               "golden", "shadow", "paper", "north", "salt", "ember", "quiet", "iron"]
MAIL_DOMAINS = ["example.com", "mail.test", "inbox.example", "post.invalid"]
PAGES = 9


def pick(values: list[str], seed: int, tag: str, key: str) -> Column:
    """One of ``values``, drawn evenly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(seed, tag, 1, len(values), key).cast("int"))


def date_between(first: dt.date, last: dt.date, seed: int, tag: str, key: str) -> Column:
    return F.date_add(F.lit(first), uniform_int(seed, tag, 0, (last - first).days, key).cast("int"))


# ---------------------------------------------------------------- web logs and orders

def web_log_rows(spine: DataFrame, seed: int = 42, as_of: dt.datetime | None = None,
                 days: int = 180, users: int = 10_000) -> DataFrame:
    """One request per spine ``id``: last ``days`` days, ``users`` users, log-normal latency.

    Status: half 200, an eighth each of 404, 500, 302 and 301.
    """
    u = uniform(seed, "status", "id")
    status = (F.when(u < 0.5, 200).when(u < 0.625, 404).when(u < 0.75, 500)
              .when(u < 0.875, 302).otherwise(301))
    return spine.select(
        (as_of_ts(as_of) - F.make_dt_interval(secs=uniform_int(seed, "ago", 0, days * 86400 - 1, "id")))
        .alias("timestamp"),
        uniform_int(seed, "user", 1, users, "id").alias("user_id"),
        F.concat(F.lit("/page-"), uniform_int(seed, "url", 1, PAGES, "id").cast("string")).alias("url"),
        F.exp(5 + 1.5 * normal(seed, "latency", "id")).cast("long").alias("response_time"),
        status.cast("int").alias("status_code"))


def generate_web_logs(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many generated requests as the stored log holds."""
    use_utc(spark)
    n = read_table(spark, root, "web_logs").count()
    return web_log_rows(spark.range(n), seed)


def order_rows(spine: DataFrame, total: int, begin: dt.date, years: int, seed: int = 42) -> DataFrame:
    """Orders 1..total spread evenly over ``years`` from ``begin``; price 10.00..10,000.00."""
    n = F.col("id")
    day = ((n - 1) * (years * 365)).cast("long") / F.lit(total)
    return spine.select(
        n.alias("order_id"),
        F.round(10 + uniform(seed, "price", "id") * 9990, 2).cast("decimal(19,2)").alias("price"),
        F.date_add(F.lit(begin), F.floor(day).cast("int")).cast("timestamp_ntz").alias("load_date"))


def generate_range_orders(spark: SparkSession, root: str, begin: dt.date = dt.date(2023, 1, 1),
                          years: int = 5, seed: int = 42) -> DataFrame:
    """As many generated orders as the stored order table holds."""
    use_utc(spark)
    total = read_table(spark, root, "range_orders").count()
    return order_rows(spark.range(1, total + 1), total, begin, years, seed)


# ---------------------------------------------------------------- library

def author_batch(spine: DataFrame, seed: int) -> DataFrame:
    return spine.select(
        F.col("id").alias("seq"), pick(FIRST_NAMES, seed, "a_first", "id").alias("first_name"),
        pick(LAST_NAMES, seed, "a_last", "id").alias("last_name"),
        F.date_format(date_between(dt.date(1678, 1, 1), dt.date(2000, 12, 31), seed, "a_birth", "id"),
                      "yyyy-MM-dd").alias("birth_date"))


def book_batch(spine: DataFrame, seed: int, isbn_base: int = 9_000_000_000) -> DataFrame:
    """Books: 1..5 title words and a number, the spine's author and genre, a fresh ISBN, year, copies."""
    vocab = F.array(*[F.lit(w) for w in TITLE_WORDS])
    count = uniform_int(seed, "b_words", 1, 5, "id").cast("int")
    words = F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(
        vocab, (F.pmod(F.xxhash64(F.lit(seed), F.lit("b_word"), F.col("id"), i), F.lit(len(TITLE_WORDS))) + 1)
        .cast("int")))
    title = F.concat_ws(" ", F.initcap(F.array_join(words, " ")),
                        uniform_int(seed, "b_num", 1, 99_999, "id").cast("string"))
    total = uniform_int(seed, "b_total", 1, 10, "id")
    return spine.select(
        F.col("id").alias("seq"), title.alias("title"), F.col("author_id").cast("string").alias("author_id"),
        F.format_string("ISBN-%010d", F.lit(isbn_base) + F.col("id")).alias("isbn"),
        uniform_int(seed, "b_year", 1950, 2023, "id").cast("string").alias("publication_year"),
        "genre",
        F.floor(uniform(seed, "b_avail", "id") * (total + 1)).cast("long").cast("string").alias("copies_available"),
        total.cast("string").alias("total_copies"))


def reader_batch(spine: DataFrame, seed: int) -> DataFrame:
    first = pick(FIRST_NAMES, seed, "r_first", "id")
    last = pick(LAST_NAMES, seed, "r_last", "id")
    email = F.format_string("%s.%d.%s@%s", F.lower(first), F.col("id"), F.lower(last),
                            pick(MAIL_DOMAINS, seed, "r_domain", "id"))
    return spine.select(F.col("id").alias("seq"), first.alias("first_name"), last.alias("last_name"),
                        email.alias("email"))


def loan_batch(spine: DataFrame, seed: int, as_of: dt.datetime | None = None) -> DataFrame:
    """Loans of the spine's book and reader, lent in the last 25 years and due 14..60 days later."""
    today = (as_of or DEFAULT_AS_OF).date()
    lent = F.date_sub(F.lit(today), uniform_int(seed, "l_ago", 0, 25 * 365, "id").cast("int"))
    due = F.date_add(lent, uniform_int(seed, "l_due", 14, 60, "id").cast("int"))
    return spine.select(F.col("id").alias("seq"), "book_id", "reader_id",
                        F.date_format(due, "yyyy-MM-dd").alias("due_date"))


def generate_library(spark: SparkSession, root: str, seed: int = 42, as_of: dt.datetime | None = None) -> DataFrame:
    """Generate authors, books, readers and loans and feed each batch through its validated ingestion.

    Parents are ingested first. Returns the row count per (entity, outcome).
    """
    use_utc(spark)
    t = {n: read_table(spark, root, n) for n in ("authors", "books", "readers", "loans")}
    authors = I.ingest_author_batch(spark, author_batch(t["authors"].select("id"), seed), t["authors"], as_of=as_of)
    all_authors = t["authors"].unionByName(spark.read.parquet(authors.target))
    books = I.ingest_book_batch(spark, book_batch(t["books"].select("id", "author_id", "genre"), seed),
                                t["books"], all_authors, as_of=as_of)
    readers = I.ingest_reader_batch(spark, reader_batch(t["readers"].select("id"), seed), t["readers"], as_of=as_of)
    loans = I.ingest_loan_batch(spark, loan_batch(t["loans"].select("id", "book_id", "reader_id"), seed, as_of),
                                t["books"], t["readers"], None, as_of=as_of)
    parts = [r.counts.select(F.lit(name).alias("entity"), "outcome", "row_count")
             for name, r in (("author", authors), ("book", books), ("reader", readers), ("loan", loans))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_loans(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """``n`` loans (ten per stored reader by default) of evenly drawn stored books and readers.

    Lent on any day of the last 25 years, due 14..60 days later; 95 % came back after 1..90 days.
    """
    from lakeforge.operators.ordinal import number_within_groups

    use_utc(spark)
    books, readers = (number_within_groups(read_table(spark, root, t).select(F.col("id").alias(f"{name}_id")), [], f"{name}_id", f"_{name}")
                      for t, name in (("books", "book"), ("readers", "reader")))
    n_books, n_readers = books.count(), readers.count()
    today = (as_of or DEFAULT_AS_OF).date()
    first = today.replace(year=today.year - 25, day=28 if (today.month, today.day) == (2, 29) else today.day)
    day = lambda start, tag, low, high: F.date_add(start, uniform_int(seed, tag, low, high, "id").cast("int"))
    loans = spark.range(1, (10 * n_readers if n is None else n) + 1).select(
        "id", uniform_int(seed, "loan_book", 1, n_books, "id").alias("_book"),
        uniform_int(seed, "loan_reader", 1, n_readers, "id").alias("_reader"),
        date_between(first, today, seed, "loan_day", "id").alias("loan_date"))
    return (loans.join(books, "_book").join(readers, "_reader").select(
        "id", "book_id", "reader_id", "loan_date", day(F.col("loan_date"), "loan_due", 14, 60).alias("due_date"),
        F.when(uniform(seed, "loan_open", "id") >= 0.05, day(F.col("loan_date"), "loan_back", 1, 90)).alias("return_date")))


# ---------------------------------------------------------------- shop

def shop_product_rows(spine: DataFrame, seed: int = 42, as_of: dt.datetime | None = None) -> DataFrame:
    """Products named ``Product n`` priced 5.00..105.00."""
    return spine.select(
        F.col("id").alias("product_id"), F.concat(F.lit("Product "), F.col("id").cast("string")).alias("name"),
        F.round(5 + uniform(seed, "p_price", "id") * 100, 2).cast("decimal(13,2)").alias("price"),
        as_of_ts(as_of).cast("timestamp_ntz").alias("created_at"))


def shop_order_rows(spine: DataFrame, seed: int = 42, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders created in the 30 days before ``as_of``."""
    ago = F.make_dt_interval(secs=uniform_int(seed, "o_ago", 0, 30 * 86400 - 1, "id"))
    return spine.select(F.col("id").alias("order_id"), (as_of_ts(as_of) - ago).cast("timestamp_ntz").alias("created_at"))


def order_entry_rows(orders: DataFrame, products: DataFrame, entries: int, seed: int = 42) -> DataFrame:
    """``entries`` distinct random (order, product) pairs with quantity 1..5, or all pairs if there are fewer.

    Orders and products are numbered, and so are their pairs. A seeded one-to-one shuffle of the pair numbers
    turns the first ``entries`` of them into that many different random pairs, at any density.
    """
    from lakeforge.operators.ordinal import number_within_groups

    spark = orders.sparkSession
    o = number_within_groups(orders.select("order_id"), [], "order_id", "_o")
    p = number_within_groups(products.select("product_id"), [], "product_id", "_p")
    n_o, n_p = o.count(), p.count()
    if not n_o or not n_p or entries <= 0:
        return spark.createDataFrame([], "order_id bigint, product_id bigint, quantity int")
    pairs = spark.range(min(entries, n_o * n_p)).select(
        F.pmod("id", F.lit(n_o)).alias("_o"), F.expr(f"id div {n_o}").alias("_p"))
    # Each round moves one number by a hash of the other, which can be undone, so pairs never meet.
    for i in range(3):
        pairs = pairs.select("_o", F.pmod(F.col("_p") + uniform_int(seed, f"pair{i}p", 0, n_p - 1, "_o"), F.lit(n_p)).alias("_p"))
        pairs = pairs.select(F.pmod(F.col("_o") + uniform_int(seed, f"pair{i}o", 0, n_o - 1, "_p"), F.lit(n_o)).alias("_o"), "_p")
    picked = pairs.select((F.col("_o") + 1).alias("_o"), (F.col("_p") + 1).alias("_p")).join(o, "_o").join(p, "_p")
    return picked.select("order_id", "product_id",
                         uniform_int(seed, "qty", 1, 5, "order_id", "product_id").cast("int").alias("quantity"))


def generate_shop_products(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many generated shop products as the stored product table holds."""
    use_utc(spark)
    return shop_product_rows(read_table(spark, root, "shop_products").select(F.col("product_id").alias("id")), seed)


def generate_shop_orders(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Two generated orders per stored shop product."""
    use_utc(spark)
    n = read_table(spark, root, "shop_products").count()
    return shop_order_rows(spark.range(1, 2 * n + 1), seed)


def generate_order_entries(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Four distinct random order-product pairs per stored product, over generated orders and the products."""
    use_utc(spark)
    products = read_table(spark, root, "shop_products")
    orders = generate_shop_orders(spark, root, seed)
    return order_entry_rows(orders, products, 4 * products.count(), seed)
