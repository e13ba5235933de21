import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import vault as V
from tests.conftest import assert_same_rows, exchanges_above_scans, plan_of


def test_hubs_links_satellites_match_sql(spark, duck, data_root, tmp_path):
    root = str(tmp_path / "vault")
    assert_same_rows(V.vault_hubs(spark, data_root, root), duck, V.VAULT_HUBS_SQL)
    assert_same_rows(V.vault_links(spark, data_root, root), duck, V.VAULT_LINKS_SQL)
    assert_same_rows(V.vault_satellites(spark, data_root, root), duck, V.VAULT_SATELLITES_SQL)
    assert V.integrity_violations(V.Vault(spark, root)).count() == 0
    assert duck.execute(V.VAULT_INTEGRITY_CHECK_SQL).fetchall() == []


def test_reload_adds_nothing(spark, data_root, tmp_path):
    root = str(tmp_path / "vault")
    first = V.vault_integrity_check(spark, data_root, root)
    assert first.count() == 0
    vault = V.Vault(spark, root)
    sizes = {h: vault.read("hub", h, ["hash_key"]).count() for h in V.HUB_SOURCES}
    V.vault_integrity_check(spark, data_root, root, as_of=dt.datetime(2026, 8, 1))
    assert sizes == {h: vault.read("hub", h, ["hash_key"]).count() for h in V.HUB_SOURCES}


def test_satellite_history_a_a_b_a(spark, tmp_path):
    vault = V.Vault(spark, str(tmp_path / "vault"))
    for day, name in enumerate(["A", "A", "B", "A"], start=1):
        tables = {"customer": spark.createDataFrame([(1, name)], "c_custkey bigint, c_name string"),
                  "part": spark.createDataFrame([], "p_partkey bigint, p_name string"),
                  "orders": spark.createDataFrame([], "o_orderkey bigint, o_orderpriority string, "
                                                  "o_orderstatus string, o_custkey bigint"),
                  "lineitem": spark.createDataFrame([], "l_orderkey bigint, l_partkey bigint")}
        V.load_satellites(vault, tables, as_of=dt.datetime(2026, 1, day))
    stored = vault.read("sat", "customers", ["satellite", "hash_key", "value", "load_date"])
    rows = sorted((r.value, r.load_date, r.load_end_date) for r in V.satellite_history(stored).collect())
    assert rows == [("A", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)),
                    ("A", dt.datetime(2026, 1, 4), None),
                    ("B", dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 4))]


def test_a_change_must_be_later_than_the_open_row(spark, tmp_path):
    vault = V.Vault(spark, str(tmp_path / "vault"))

    def load(name):
        tables = {"customer": spark.createDataFrame([(1, name)], "c_custkey bigint, c_name string"),
                  "part": spark.createDataFrame([], "p_partkey bigint, p_name string"),
                  "orders": spark.createDataFrame([], "o_orderkey bigint, o_orderpriority string, o_orderstatus string")}
        return V.load_satellites(vault, tables, as_of=dt.datetime(2026, 1, 1))

    load("A")
    assert load("A").count() == 1
    with pytest.raises(Exception, match="not later"):
        load("B")
    assert [r.value for r in vault.read("sat", "customers", ["value"]).collect()] == ["A"]


def test_order_view(spark, duck, data_root):
    assert_same_rows(V.vault_order_view(spark, data_root), duck, V.VAULT_ORDER_VIEW_SQL)


def test_reload_with_uri_paths(spark, data_root, tmp_path):
    root = "file:" + str(tmp_path / "vault")
    V.vault_hubs(spark, data_root, root)
    first = V.Vault(spark, root).read("hub", "customers", ["hash_key"]).count()
    V.vault_hubs(spark, data_root, root)
    assert V.Vault(spark, root).read("hub", "customers", ["hash_key"]).count() == first


def test_values_at_a_load_time(spark, duck, data_root):
    assert_same_rows(V.vault_point_in_time(spark, data_root), duck, V.VAULT_POINT_IN_TIME_SQL)


def test_later_loads_do_not_shuffle_stored_rows(spark, data_root, tmp_path):
    vault, tables = V.load_vault(spark, data_root, str(tmp_path / "vault"), None), V._sources(spark, data_root)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kind, rows in (("link", V.new_link_rows(vault, tables, "order_product")), ("hub", V.new_hub_rows(vault, tables, "orders"))):
            assert exchanges_above_scans(plan_of(rows), f"vault_{kind}") == [[]] and rows.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_a_forgotten_catalog_finds_the_vault_again(spark, tmp_path):
    root = str(tmp_path / "vault")
    first = V.Vault(spark, root, buckets=3)
    rows = spark.createDataFrame([("orders", str(i), f"h{i}", "orders") for i in range(20)],
                                 "hub string, business_key string, hash_key string, record_source string")
    first.append("hub", "orders", first.at_buckets("hub", rows.withColumn("load_date", V.load_time(None))))
    spark.sql(f"DROP TABLE {first.table('hub', 'orders')}")
    again = V.Vault(spark, root, buckets=5)
    assert again.buckets == 3 and again.read("hub", "orders", ["hash_key"]).distinct().count() == 20
    assert again.read("hub", "orders", ["hash_key"]).where("hash_key = 'h7'").count() == 1


def test_every_broken_rule_is_reported(spark, tmp_path):
    # Hash keys made up for the test: real ones, other text, and one that is missing.
    vault, day = V.Vault(spark, str(tmp_path / "vault")), V.load_time(None)
    h = [hashlib.md5(str(i).encode()).hexdigest() for i in range(9)]

    def add(kind, name, columns, rows):
        made = spark.createDataFrame(rows, columns).withColumn("load_date", day)
        vault.append(kind, name, vault.at_buckets(kind, made))

    hub = "hub string, business_key string, hash_key string, record_source string"
    add("hub", "orders", hub, [("orders", "1", h[1], "o"), ("orders", "2", h[2], "o"), ("orders", "2", "odd", "o"), ("orders", "3", h[1], "o")])
    add("hub", "products", hub, [("products", "5", h[5], "p"), ("products", None, "sixteen letters.", "p"), ("products", None, h[6], "p")])
    add("sat", "orders", "satellite string, hash_key string, value string", [("orders", h[2], "a"), ("orders", h[2], "b"), ("orders", h[7], "a")])
    add("link", "order_product", "link string, link_hash string, order_hashkey string, other_hashkey string", [
        ("l", "x" * 16, h[1], h[5]), ("l", "x" * 16, h[2], "sixteen letters."), ("l", h[3], h[2], h[8]), ("l", h[4], h[2], h[8]),
        ("l", h[5], "é", "no such key"), ("l", None, h[1], None), ("l", None, h[1], None)])
    assert {tuple(r) for r in V.integrity_violations(vault).collect()} == {
        ("hub_orders", "duplicate_hash_key", h[1]), ("hub_orders", "duplicate_business_key", h[2]),
        ("hub_orders", "duplicate_business_key", "odd"), ("sat_orders", "duplicate_key", h[2]), ("sat_orders", "missing_in_hub", h[7]),
        ("link_order_product", "duplicate_link_hash", "x" * 16), ("link_order_product", "duplicate_pair", h[3]),
        ("link_order_product", "duplicate_pair", h[4]), ("link_order_product", "missing_in_hub", h[8]),
        ("link_order_product", "missing_in_hub", "é"), ("link_order_product", "missing_in_hub", "no such key"),
        ("link_order_product", "missing_in_hub", None)}


def test_links_are_read_and_checked_per_order_without_a_shuffle(spark, data_root, tmp_path):
    vault = V.load_vault(spark, data_root, str(tmp_path / "vault"), None)
    links = vault.read("link", "order_product", V.LINK_COLUMNS)
    orders = links.select(F.col("order_hashkey").alias("hash_key")).distinct()
    for rows in (V._dupes(links, "l", "r", ["order_hashkey", "other_hashkey"], "link_hash"),
                 V._missing(orders, vault.read("hub", "orders", ["hash_key"]).hint("merge"), "l")):
        assert "Exchange" not in plan_of(rows) and rows.count() == 0


def test_hash_keys_are_made_after_the_shuffle(spark, data_root, tmp_path):
    vault, tables = V.Vault(spark, str(tmp_path / "vault")), V._sources(spark, data_root)
    for rows in (V.new_link_rows(vault, tables, "order_product"), V.new_hub_rows(vault, tables, "orders")):
        first = plan_of(rows).split("REPARTITION_BY_NUM")
        assert len(first) == 2 and " AS order_hashkey" not in first[1] and " AS hash_key" not in first[1]


def test_buckets_grow_with_the_sources(spark, data_root, monkeypatch):
    tables = V._sources(spark, data_root)
    monkeypatch.setattr(V, "BUCKET_ROWS", tables["lineitem"].count() // 20)
    assert V.open_vault(spark, None, tables).buckets >= 20


def test_a_vault_with_links_bucketed_by_their_own_hash(spark, data_root, tmp_path):
    root = str(tmp_path / "vault")
    spark.range(1).select(F.lit(8).alias("buckets")).write.parquet(root + "/layout")
    first = V.vault_links(spark, data_root, root).count()
    assert V.Vault(spark, root).keys["link"] == "link_hash"
    assert V.vault_links(spark, data_root, root).count() == first > 0
    V.vault_hubs(spark, data_root, root)
    assert not [r for r in V.integrity_violations(V.Vault(spark, root)).collect() if r.table_name.startswith("link")]
