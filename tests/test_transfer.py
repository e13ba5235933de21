import decimal
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import transfer as X
from lakeforge.sources.files import read_csv_inferred, replace_table, write_csv


def test_precision_violations(spark, duck, data_root):
    got = sorted(r.product_id for r in X.decimal_precision_violations(spark, data_root).collect())
    want = sorted(r[0] for r in duck.execute(
        "select product_id from shop_products where price is not null and "
        "(price * 100 != floor(price * 100) or abs(price) >= 100000000000)").fetchall())
    assert got == want and len(got) > 0


def test_export_fails_without_writing(spark, data_root, tmp_path):
    target = tmp_path / "export"
    with pytest.raises(X.PrecisionError):
        X.shop_products_to_parquet(spark, data_root, str(target))
    assert not target.exists()


def test_export_round_trip_when_clean(spark, small_root, tmp_path):
    target = str(tmp_path / "export")
    out = X.shop_products_to_parquet(spark, small_root, target)
    assert dict(out.dtypes)["price"] == "decimal(13,2)"
    src = {r.product_id: r for r in spark.read.parquet(small_root + "/shop_products.parquet").collect()}
    for r in out.collect():
        s = src[r.product_id]
        assert (r.name, r.created_at) == (s.name, s.created_at)
        assert (r.price is None and s.price is None) or r.price == s.price
    assert X.shop_products_to_parquet(spark, small_root, target).count() == len(src)


def test_catalog_append_twice(spark, small_root):
    first = X.shop_products_to_catalog(spark, small_root, table="products_twice").count()
    second = X.shop_products_to_catalog(spark, small_root, table="products_twice").count()
    assert second == 2 * first


def test_cast_guard_raises(spark):
    df = spark.createDataFrame([(1, decimal.Decimal("1.2345"))], "id bigint, price decimal(18,4)")
    with pytest.raises(Exception):
        X.normalize_decimals(df).collect()


def test_csv_import_round_trip(spark, tmp_path):
    # Made-up product names with a comma, quotes, a line break, padding and an empty name.
    names = ["Plain", "Comma, inside", 'Say "hi"', "Two\nlines", "  padded  ", None, ""]
    src = spark.createDataFrame([(n, f"{i}.50") for i, n in enumerate(names)], "Product string, Price string")
    csv = str(tmp_path / "p.csv")
    write_csv(src, csv)
    assert dict(read_csv_inferred(spark, csv).dtypes)["Price"] == "double"
    out = X.import_product_csv(spark, csv, str(tmp_path / "p.parquet"), str(tmp_path / "table"))
    got = sorted(((r.name or "<null>"), r.price) for r in out.collect())
    want = sorted(((n or "<null>"), i + 0.5) for i, n in enumerate(names))
    assert got == want
    again = X.import_product_csv(spark, csv, str(tmp_path / "p2.parquet"), str(tmp_path / "table"))
    ids = [r.product_id for r in spark.read.parquet(str(tmp_path / "table")).collect()]
    assert len(ids) == len(set(ids)) == 2 * len(names)
    assert again.agg(F.min("product_id")).first()[0] > out.agg(F.max("product_id")).first()[0]


def test_sync_replaces_outdated_products(spark):
    columns = "product_id bigint, name string, price decimal(18,4)"
    rows = lambda *r: spark.createDataFrame([(i, n, None if p is None else Decimal(p)) for i, n, p in r], columns)
    replace_table(rows((1, "a", "1"), (2, "b", None), (3, "c", "3"), (4, None, None)), "products_to_sync")
    shop = rows((1, "a", "1"), (2, "b", "2"), (4, None, None), (5, "e", "5"), (6, "A ", None))
    changes = {r.product_id: (r.change, r.name) for r in X.sync_products(shop, "products_to_sync").collect()}
    assert changes == {1: ("unchanged", "a"), 2: ("updated", "b"), 3: ("deleted", "c"), 4: ("unchanged", None),
                       5: ("inserted", "e"), 6: ("inserted", "A ")}
    assert sorted(spark.table("products_to_sync").collect()) == sorted(shop.collect())
    before = spark.table("products_to_sync").inputFiles()
    assert {r.change for r in X.sync_products(shop, "products_to_sync").collect()} == {"unchanged"}
    assert spark.table("products_to_sync").inputFiles() == before
