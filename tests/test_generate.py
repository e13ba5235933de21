import datetime as dt

from pyspark.sql import functions as F

from lakeforge.plans import generate as G


def test_generators_ignore_partitioning(spark):
    a = G.web_log_rows(spark.range(0, 2000, numPartitions=1), seed=5).collect()
    b = G.web_log_rows(spark.range(0, 2000, numPartitions=7), seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_web_log_shape(spark):
    rows = G.web_log_rows(spark.range(20000), seed=1)
    stats = rows.agg(F.min("user_id"), F.max("user_id"), F.avg((F.col("status_code") == 200).cast("int")),
                     F.min("timestamp"), F.max("timestamp")).first()
    assert stats[0] >= 1 and stats[1] <= 10000
    assert 0.47 < stats[2] < 0.53
    assert stats[4] <= dt.datetime(2026, 7, 1) and stats[3] >= dt.datetime(2026, 1, 2)
    assert {r.url for r in rows.select("url").distinct().collect()} == {f"/page-{i}" for i in range(1, 10)}


def test_orders_spread_evenly(spark):
    rows = G.order_rows(spark.range(1, 1001), 1000, dt.date(2023, 1, 1), 5).collect()
    assert rows[0].load_date == dt.datetime(2023, 1, 1)
    assert max(r.load_date for r in rows) < dt.datetime(2028, 1, 1)
    assert all(10 <= r.price <= 10000 for r in rows)


def test_generate_library_feeds_ingestion(spark, small_root):
    counts = {(r.entity, r.outcome): r.row_count for r in G.generate_library(spark, small_root).collect()}
    for entity, table in (("author", "authors"), ("book", "books"), ("reader", "readers"), ("loan", "loans")):
        n = spark.read.parquet(f"{small_root}/{table}.parquet").count()
        assert sum(v for (e, _), v in counts.items() if e == entity) == n
        assert counts.get((entity, "accepted"), 0) > 0


def test_order_entries_are_distinct_pairs(spark):
    orders = G.shop_order_rows(spark.range(1, 11))
    products = G.shop_product_rows(spark.range(1, 6))
    rows = G.order_entry_rows(orders, products, 20).collect()
    pairs = [(r.order_id, r.product_id) for r in rows]
    assert len(pairs) == 20 == len(set(pairs))
    assert all(1 <= r.order_id <= 10 and 1 <= r.product_id <= 5 and 1 <= r.quantity <= 5 for r in rows)
    dense = G.order_entry_rows(G.shop_order_rows(spark.range(1, 101)), G.shop_product_rows(spark.range(1, 101)), 9500)
    assert dense.distinct().count() == 9500 == dense.count()
    every = G.order_entry_rows(orders, products, 50).collect()
    assert len({(r.order_id, r.product_id) for r in every}) == 50


def test_order_entries_cover_pairs_evenly(spark):
    orders = G.shop_order_rows(spark.range(1, 5))
    products = G.shop_product_rows(spark.range(1, 4))
    counts = {}
    for seed in range(12):
        for r in G.order_entry_rows(orders, products, 3, seed).collect():
            counts[(r.order_id, r.product_id)] = counts.get((r.order_id, r.product_id), 0) + 1
    assert len(counts) >= 10
    assert max(counts.values()) <= 3 * 12 * 3 / 12


def test_shop_generators(spark, data_root):
    prods = G.generate_shop_products(spark, data_root).collect()
    assert all(5 <= float(r.price) <= 105 for r in prods)
    entries = G.generate_order_entries(spark, data_root).collect()
    assert len(entries) == 4 * len(prods)
    assert len({(r.order_id, r.product_id) for r in entries}) == len(entries)


def test_generated_loans_draw_every_parent(spark, small_root):
    loans = G.generate_loans(spark, small_root, n=20_000)
    s = loans.agg(F.count("*"), F.count_distinct("id"), F.avg(F.col("return_date").isNull().cast("int")), F.count_distinct("reader_id"),
                  F.min(F.date_diff("due_date", "loan_date")), F.max(F.date_diff("due_date", "loan_date"))).first()
    assert s[0] == s[1] == 20_000 and 0.04 < s[2] < 0.06 and (s[4], s[5]) == (14, 60)
    assert s[3] == spark.read.parquet(f"{small_root}/readers.parquet").count()


def test_loans_generated_on_a_leap_day(spark, small_root):
    assert G.generate_loans(spark, small_root, n=5, as_of=dt.datetime(2028, 2, 29)).where("loan_date >= '2003-02-28'").count() == 5
