"""Data Vault loads from the order tables: hubs, satellites, links and an integrity check.

Hubs hold one row per business key with its MD5 hash key, the first source
table (in a fixed priority) that holds it, and the load time. Links hold one
row per distinct key pair. Satellites keep the history of one attribute per
hub key: a load adds a row only when the value differs from the open row, and
closes that row. Loads are idempotent: keys, pairs and unchanged values already
in the vault add nothing.

Every step is a partial aggregation or an anti join on hash keys, so a customer
with a third of all orders costs no more than any other key. Hash keys are long
and don't compress well, so they are made after rows are shuffled by them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeforge.functions.dates import DEFAULT_AS_OF
from lakeforge.session import use_utc, work_path
from lakeforge.sources.tables import read_table


@dataclass(frozen=True)
class Source:
    table: str
    column: str


# Business key sources per hub, in priority order: the first that holds a key is its record source.
HUB_SOURCES = {
    "customers": [Source("customer", "c_custkey"), Source("orders", "o_custkey")],
    "products": [Source("part", "p_partkey"), Source("lineitem", "l_partkey")],
    "orders": [Source("orders", "o_orderkey"), Source("lineitem", "l_orderkey")],
    "order_statuses": [Source("orders", "o_orderstatus")],
}
# Satellite: (table, key column, attribute column) describing one hub.
SATELLITE_SOURCES = {
    "customers": ("customer", "c_custkey", "c_name"),
    "products": ("part", "p_partkey", "p_name"),
    "orders": ("orders", "o_orderkey", "o_orderpriority"),
    "order_statuses": ("orders", "o_orderstatus", "o_orderstatus"),
}
# Link: (table, order key column, other key column, hub of the other key).
LINK_SOURCES = {
    "customer_order": ("orders", "o_orderkey", "o_custkey", "customers"),
    "order_product": ("lineitem", "l_orderkey", "l_partkey", "products"),
    "order_order_status": ("orders", "o_orderkey", "o_orderstatus", "order_statuses"),
}

HUB_COLUMNS = ["hub", "business_key", "hash_key", "record_source", "load_date"]
SAT_COLUMNS = ["satellite", "hash_key", "value", "load_date", "load_end_date"]
LINK_COLUMNS = ["link", "link_hash", "order_hashkey", "other_hashkey", "load_date"]


def key_text(col: str) -> Column:
    return F.col(col).cast("string")


def load_time(as_of: dt.datetime | None) -> Column:
    return F.lit((as_of or DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Columns of the stored tables and the key that their rows are bucketed by. Links are beside their order in its hub
# and satellite, so they are checked and read back per order without a shuffle.
TABLES = {
    "hub": ("hub string, business_key string, hash_key string, record_source string, load_date timestamp_ntz", "hash_key"),
    "sat": ("satellite string, hash_key string, value string, load_date timestamp_ntz", "hash_key"),
    "link": ("link string, link_hash string, order_hashkey string, other_hashkey string, load_date timestamp_ntz", "order_hashkey"),
}
#: Rows of the largest source for which a new vault has a bucket. One task loads, checks or reads a bucket.
BUCKET_ROWS = 1_000_000


class Vault:
    """A vault stored as one bucketed Parquet table per hub, satellite and link under ``root``.

    The number of buckets and the key of the links' buckets are fixed when the vault is created and kept beside its
    tables; a later ``buckets`` has no effect. Spark plans by buckets only for tables in its catalog, so each table is entered there when first
    used; a catalog that forgets them between sessions is filled again from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root = spark, root.rstrip("/")
        layout = f"{self.root}/layout"
        self.keys = {kind: key for kind, (_, key) in TABLES.items()}
        try:
            stored = spark.read.parquet(layout).first().asDict()
            self.buckets = stored["buckets"]
            self.keys["link"] = stored.get("link_key", "link_hash")  # older vaults don't name it
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets
            spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(self.keys["link"]).alias("link_key")).write.parquet(layout)

    def table(self, kind: str, name: str) -> str:
        """The catalog name of a vault table; an empty one is created if need be."""
        found = f"vault_{kind}_{name}_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"
        if not self.spark.catalog.tableExists(found):
            self.spark.sql(f"CREATE TABLE {found} ({TABLES[kind][0]}) USING parquet OPTIONS (compression 'zstd') "
                           f"CLUSTERED BY ({self.keys[kind]}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.root}/{kind}_{name}'")
        return found

    def read(self, kind: str, name: str, columns: list[str]) -> DataFrame:
        return self.spark.table(self.table(kind, name)).select(*columns)

    def at_buckets(self, kind: str, rows: DataFrame, hashes: dict[str, Column] | None = None) -> DataFrame:
        """``rows`` in one partition per bucket: joins with stored rows and appends need no other shuffle.

        The columns ``hashes`` are added after the shuffle, even if one of them is the key of the buckets.
        """
        hashes, key = hashes or {}, self.keys[kind]
        return rows.repartition(self.buckets, hashes.get(key, F.col(key))).withColumns(hashes)

    def append(self, kind: str, name: str, rows: DataFrame) -> None:
        rows.write.insertInto(self.table(kind, name))


# ---------------------------------------------------------------- hubs

def hub_candidates(tables: dict[str, DataFrame], hub: str) -> DataFrame:
    """Distinct business keys of a hub (``_key``) with the rank of the first source table that holds each.

    Keys are grouped in their stored type with an integer source rank, so the
    aggregation is a hash aggregation; text and hashes are made per distinct key.
    """
    sources = HUB_SOURCES[hub]
    parts = [tables[s.table].where(F.col(s.column).isNotNull())
             .select(F.col(s.column).alias("_key"), F.lit(i).alias("_rank"))
             for i, s in enumerate(sources)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("_key").agg(F.min("_rank").alias("_rank"))


def new_hub_rows(vault: Vault, tables: dict[str, DataFrame], hub: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Business keys that the hub doesn't hold yet."""
    keys = vault.at_buckets("hub", hub_candidates(tables, hub), {"hash_key": F.md5(key_text("_key"))})
    source = F.element_at(F.array(*[F.lit(s.table) for s in HUB_SOURCES[hub]]), F.col("_rank") + 1)
    return (keys.join(vault.read("hub", hub, ["hash_key"]), "hash_key", "left_anti")
            .select(F.lit(hub).alias("hub"), key_text("_key").alias("business_key"), "hash_key",
                    source.alias("record_source"), load_time(as_of).alias("load_date")))


def load_hubs(vault: Vault, tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> None:
    """Append keys not yet in each hub."""
    for hub in HUB_SOURCES:
        vault.append("hub", hub, new_hub_rows(vault, tables, hub, as_of))


# ---------------------------------------------------------------- satellites

def satellite_snapshot(tables: dict[str, DataFrame], satellite: str) -> DataFrame:
    table, key, attr = SATELLITE_SOURCES[satellite]
    rows = tables[table].where(F.col(key).isNotNull() & F.col(attr).isNotNull())
    return rows.groupBy(F.col(key).alias("_key")).agg(F.min(F.col(attr).cast("string")).alias("value"))


def satellite_history(stored: DataFrame) -> DataFrame:
    """Satellite rows with ``load_end_date``: the next version's load time, null while a row is open.

    Rows are stored insert-only; a key gains at most one row per load, so the
    window per hash key stays small however large the satellite grows.
    """
    nxt = Window.partitionBy("hash_key").orderBy("load_date")
    return stored.withColumn("load_end_date", F.lead("load_date").over(nxt)).select(*SAT_COLUMNS)


def open_values(stored: DataFrame) -> DataFrame:
    """The latest (open) value per hash key and its load time."""
    return stored.groupBy("hash_key").agg(F.max_by("value", "load_date").alias("_open_value"),
                                          F.max("load_date").alias("_open_since"))


def load_satellites(vault: Vault, tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """Append a row per key whose value is new or differs from its open row; returns the histories.

    Satellites are insert-only: closing a row needs no rewrite, because its end
    is the next row's load time (see ``satellite_history``). A load may be
    repeated, but one that would change a value at or before the time of its
    open row fails and adds nothing to that satellite.
    """
    out = []
    for sat in SATELLITE_SOURCES:
        when = load_time(as_of)
        stored = vault.read("sat", sat, ["satellite", "hash_key", "value", "load_date"])
        snap = (vault.at_buckets("sat", satellite_snapshot(tables, sat), {"hash_key": F.md5(key_text("_key"))})
                .join(open_values(stored), "hash_key", "left")
                .where(F.col("_open_value").isNull() | (F.col("_open_value") != F.col("value"))))
        when = F.when(F.col("_open_since") >= when, F.raise_error(F.lit(
            f"satellite {sat}: this load is not later than the last change of a key"))).otherwise(when)
        vault.append("sat", sat, snap.select(
            F.lit(sat).alias("satellite"), "hash_key", "value", when.cast("timestamp_ntz").alias("load_date")))
        out.append(satellite_history(vault.read("sat", sat, ["satellite", "hash_key", "value", "load_date"])))
    return _union(out)


def delivered_versions(deliveries: DataFrame) -> DataFrame:
    """Satellite rows that successive loads add: each key's value where it differs from its latest one.

    Rows without a key or value are skipped; of several for a key in one load, the highest ``seq`` counts.
    """
    key = ["satellite", "business_key"]
    per_load = (deliveries.where(F.col("business_key").isNotNull() & F.col("value").isNotNull())
                .groupBy(*key, "load_date").agg(F.max_by("value", "seq").alias("value")))
    before = F.lag("value").over(Window.partitionBy(*key).orderBy("load_date"))
    return (per_load.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("value")))
            .select(*key, F.md5("business_key").alias("hash_key"), "value", "load_date"))


def values_at(satellites: DataFrame, when: dt.datetime) -> DataFrame:
    """Each key's value in insert-only satellites as of ``when``, in one aggregation."""
    known = satellites.where(F.col("load_date") <= load_time(when))
    return (known.groupBy("satellite", "business_key", "hash_key")
            .agg(F.max_by("value", "load_date").alias("value"), F.max("load_date").alias("load_date")))


def vault_point_in_time(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Append all delivered loads to satellites, then read each key's value as of a load time."""
    use_utc(spark)
    path = work_path(spark, "satellites")
    rows = delivered_versions(read_table(spark, root, "vault_deliveries"))
    rows.write.mode("append").parquet(path)
    return values_at(spark.read.schema(rows.schema).parquet(path), as_of)


VAULT_POINT_IN_TIME_SQL = """
WITH per_load AS (
  SELECT satellite, business_key, load_date, arg_max(value, seq) AS value
  FROM vault_deliveries WHERE business_key IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
versions AS (
  SELECT *, lag(value) OVER (PARTITION BY satellite, business_key ORDER BY load_date) AS before FROM per_load)
SELECT satellite, business_key, md5(business_key) AS hash_key, arg_max(value, load_date) AS value,
       max(load_date) AS load_date
FROM versions WHERE before IS DISTINCT FROM value AND load_date <= TIMESTAMP '2026-01-01'
GROUP BY satellite, business_key
"""


# ---------------------------------------------------------------- links

def link_candidates(tables: dict[str, DataFrame], link: str) -> DataFrame:
    """Distinct pairs of an order's key (``_o``) and the other key (``_x``)."""
    table, order_key, other_key, _ = LINK_SOURCES[link]
    return (tables[table].where(F.col(order_key).isNotNull() & F.col(other_key).isNotNull())
            .select(F.col(order_key).alias("_o"), F.col(other_key).alias("_x")).distinct())


def new_link_rows(vault: Vault, tables: dict[str, DataFrame], link: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Key pairs that the link doesn't hold yet.

    Pairs meet the stored links of their order, since a join by more than the key of the buckets would shuffle both.
    """
    pairs = vault.at_buckets("link", link_candidates(tables, link), {
        "link_hash": F.md5(F.concat(key_text("_o"), F.lit("|"), key_text("_x"))),
        "order_hashkey": F.md5(key_text("_o")), "other_hashkey": F.md5(key_text("_x"))})
    known = (vault.read("link", link, ["order_hashkey", "link_hash"])
             .groupBy("order_hashkey").agg(F.collect_set("link_hash").alias("_known")))
    return (pairs.join(known, "order_hashkey", "left").where("_known is null or not array_contains(_known, link_hash)")
            .select(F.lit(link).alias("link"), "link_hash", "order_hashkey", "other_hashkey", load_time(as_of).alias("load_date")))


def load_links(vault: Vault, tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> None:
    """Append pairs not yet in each link."""
    for link in LINK_SOURCES:
        vault.append("link", link, new_link_rows(vault, tables, link, as_of))


# ---------------------------------------------------------------- business view

def order_view(vault: Vault) -> DataFrame:
    """Every order with its customer, type, status and number of products.

    An order without a link or satellite row stays, with nulls. Should one be linked to several customers or
    statuses, the least business key counts.
    """
    def hub(name: str) -> DataFrame:
        return vault.read("hub", name, ["hash_key", "business_key"])

    def values(name: str) -> DataFrame:
        return open_values(vault.read("sat", name, ["hash_key", "value", "load_date"])).drop("_open_since")

    def linked(link: str, other: DataFrame, fields: list[str]) -> DataFrame:
        pairs = vault.read("link", link, ["order_hashkey", "other_hashkey"])
        return (pairs.join(other, F.col("other_hashkey") == other["hash_key"])
                .groupBy(F.col("order_hashkey").alias("hash_key")).agg(F.min(F.struct(*fields)).alias("_least"))
                .select("hash_key", "_least.*"))

    customers = hub("customers").join(values("customers"), "hash_key", "left").select(
        "hash_key", F.col("business_key").alias("customer_id"), F.col("_open_value").alias("customer_name"))
    statuses = hub("order_statuses").withColumnRenamed("business_key", "order_status")
    products = (vault.read("link", "order_product", ["order_hashkey"])
                .groupBy(F.col("order_hashkey").alias("hash_key")).agg(F.count(F.lit(1)).alias("_products")))
    return (hub("orders").join(values("orders"), "hash_key", "left")
            .join(linked("customer_order", customers, ["customer_id", "customer_name"]), "hash_key", "left")
            .join(linked("order_order_status", statuses, ["order_status"]), "hash_key", "left")
            .join(products, "hash_key", "left")
            .select(F.col("business_key").alias("order_id"), "customer_id", "customer_name",
                    F.col("_open_value").alias("order_type"), "order_status",
                    F.coalesce("_products", F.lit(0)).cast("long").alias("product_count")))


# ---------------------------------------------------------------- integrity

def packed(col: str) -> Column:
    """A hash key in half its bytes, for shuffles. Other text stays different from any hash key and from other text."""
    return F.when(F.col(col).rlike("^[0-9a-f]{32}\\z"), F.unhex(col)).otherwise(
        F.encode(F.concat(F.col(col), F.lit("-" * 17)), "UTF-8"))


def unpacked(col: str) -> Column:
    """The text that ``packed`` was given."""
    c = F.col(col)
    text = F.decode(c, "UTF-8")
    return F.when(F.octet_length(c) == 16, F.lower(F.hex(c))).otherwise(F.left(text, F.length(text) - 17))


def _report(rows: DataFrame, table: str, rule: str, key: str | Column) -> DataFrame:
    key = F.col(key) if isinstance(key, str) else key
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), key.alias("hash_key"))


def _dupes(df: DataFrame, table: str, rule: str, key: list[str], report: str = "hash_key") -> DataFrame:
    """The ``report`` of all rows that share their ``key``; keys with a null don't clash."""
    alike = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return _report(df.select(*{*key, report}).dropna(subset=key).withColumn("_n", alike).where("_n > 1"), table, rule, report)


def _repeated(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    """Hash keys ``key`` on more than one row, for tables that aren't bucketed by it."""
    counts = df.where(F.col(key).isNotNull()).groupBy(packed(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return _report(counts.where("_n > 1"), table, rule, unpacked("_key"))


def _missing(keys: DataFrame, hub: DataFrame, table: str) -> DataFrame:
    """Of the distinct ``hash_key`` in ``keys``, those that the hub doesn't hold."""
    return _report(keys.join(hub.select("hash_key"), "hash_key", "left_anti"), table, "missing_in_hub", "hash_key")


def integrity_violations(vault: Vault) -> DataFrame:
    parts = []
    hubs = {h: vault.read("hub", h, HUB_COLUMNS) for h in HUB_SOURCES}
    for h, df in hubs.items():
        parts += [_dupes(df, f"hub_{h}", "duplicate_hash_key", ["hash_key"]),
                  _dupes(df, f"hub_{h}", "duplicate_business_key", ["business_key"])]
    for s in SATELLITE_SOURCES:
        df = satellite_history(vault.read("sat", s, ["satellite", "hash_key", "value", "load_date"]))
        parts += [_dupes(df, f"sat_{s}", "duplicate_key", ["hash_key", "load_date"]),
                  _missing(df.select("hash_key").distinct(), hubs[s], f"sat_{s}")]
    for link, (_, _, _, other_hub) in LINK_SOURCES.items():
        df = vault.read("link", link, LINK_COLUMNS)
        orders = df.select(F.col("order_hashkey").alias("hash_key")).distinct()
        others = df.select(packed("other_hashkey").alias("_key")).distinct().select(unpacked("_key").alias("hash_key"))
        parts += [_repeated(df, f"link_{link}", "duplicate_link_hash", "link_hash"),
                  _dupes(df, f"link_{link}", "duplicate_pair", ["order_hashkey", "other_hashkey"], "link_hash"),
                  _missing(orders, hubs["orders"], f"link_{link}"), _missing(others, hubs[other_hub], f"link_{link}")]
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- registered jobs

def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {t: read_table(spark, root, t) for t in ("customer", "part", "orders", "lineitem")}


def open_vault(spark: SparkSession, vault_root: str | None, tables: dict[str, DataFrame]) -> Vault:
    """The vault at ``vault_root``, or a new one with a bucket for every ``BUCKET_ROWS`` rows of the largest source."""
    rows = tables["lineitem"].count()
    return Vault(spark, vault_root or work_path(spark, "vault"), min(100_000, max(8, rows // BUCKET_ROWS)))


def vault_hubs(spark: SparkSession, root: str, vault_root: str | None = None,
               as_of: dt.datetime | None = None) -> DataFrame:
    """Load the four hubs into a vault (new unless given); returns the hub rows added."""
    tables = _sources(spark, root)
    vault = open_vault(spark, vault_root, tables)
    load_hubs(vault, tables, as_of)
    return _union([vault.read("hub", h, HUB_COLUMNS) for h in HUB_SOURCES])


def vault_satellites(spark: SparkSession, root: str, vault_root: str | None = None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Load the four satellites; returns their rows."""
    tables = _sources(spark, root)
    return load_satellites(open_vault(spark, vault_root, tables), tables, as_of)


def vault_links(spark: SparkSession, root: str, vault_root: str | None = None,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Load the three links; returns their rows."""
    tables = _sources(spark, root)
    vault = open_vault(spark, vault_root, tables)
    load_links(vault, tables, as_of)
    return _union([vault.read("link", lk, LINK_COLUMNS) for lk in LINK_SOURCES])


def vault_integrity_check(spark: SparkSession, root: str, vault_root: str | None = None,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Load hubs, satellites and links, then list keys breaking a vault rule (none when correct)."""
    return integrity_violations(load_vault(spark, root, vault_root, as_of))


def load_vault(spark: SparkSession, root: str, vault_root: str | None, as_of: dt.datetime | None) -> Vault:
    """Load hubs, satellites and links into the vault at ``vault_root``, or into a new one."""
    tables = _sources(spark, root)
    vault = open_vault(spark, vault_root, tables)
    load_hubs(vault, tables, as_of)
    load_satellites(vault, tables, as_of)
    load_links(vault, tables, as_of)
    return vault


def vault_order_view(spark: SparkSession, root: str, vault_root: str | None = None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Load the vault, then read it back as one row per order."""
    return order_view(load_vault(spark, root, vault_root, as_of))


# ---------------------------------------------------------------- expected results as DuckDB SQL

VAULT_ORDER_VIEW_SQL = """
WITH k AS (SELECT o_orderkey AS k FROM orders WHERE o_orderkey IS NOT NULL
           UNION SELECT l_orderkey FROM lineitem WHERE l_orderkey IS NOT NULL),
c AS (SELECT c_custkey, min(c_name) AS name FROM customer GROUP BY c_custkey),
o AS (SELECT o_orderkey, min(o_orderpriority) AS type, min(o_orderstatus) AS status,
             min(CAST(o_custkey AS VARCHAR)) AS customer FROM orders GROUP BY o_orderkey),
p AS (SELECT l_orderkey, count(DISTINCT l_partkey) AS n FROM lineitem GROUP BY l_orderkey)
SELECT CAST(k.k AS VARCHAR) AS order_id, o.customer AS customer_id, c.name AS customer_name, o.type AS order_type,
       o.status AS order_status, coalesce(p.n, 0) AS product_count
FROM k LEFT JOIN o ON o.o_orderkey = k.k LEFT JOIN c ON CAST(c.c_custkey AS VARCHAR) = o.customer
LEFT JOIN p ON p.l_orderkey = k.k
"""

VAULT_HUBS_SQL = """
WITH k AS (
  SELECT 'customers' AS hub, CAST(c_custkey AS VARCHAR) AS business_key, 0 AS r, 'customer' AS src FROM customer WHERE c_custkey IS NOT NULL
  UNION ALL SELECT 'customers', CAST(o_custkey AS VARCHAR), 1, 'orders' FROM orders WHERE o_custkey IS NOT NULL
  UNION ALL SELECT 'products', CAST(p_partkey AS VARCHAR), 0, 'part' FROM part WHERE p_partkey IS NOT NULL
  UNION ALL SELECT 'products', CAST(l_partkey AS VARCHAR), 1, 'lineitem' FROM lineitem WHERE l_partkey IS NOT NULL
  UNION ALL SELECT 'orders', CAST(o_orderkey AS VARCHAR), 0, 'orders' FROM orders WHERE o_orderkey IS NOT NULL
  UNION ALL SELECT 'orders', CAST(l_orderkey AS VARCHAR), 1, 'lineitem' FROM lineitem WHERE l_orderkey IS NOT NULL
  UNION ALL SELECT 'order_statuses', o_orderstatus, 0, 'orders' FROM orders WHERE o_orderstatus IS NOT NULL)
SELECT hub, business_key, md5(business_key) AS hash_key, arg_min(src, r) AS record_source,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date
FROM k GROUP BY hub, business_key
"""

VAULT_LINKS_SQL = """
WITH p AS (
  SELECT DISTINCT 'customer_order' AS link, CAST(o_orderkey AS VARCHAR) AS o, CAST(o_custkey AS VARCHAR) AS x
  FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL
  UNION SELECT DISTINCT 'order_product', CAST(l_orderkey AS VARCHAR), CAST(l_partkey AS VARCHAR)
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
  UNION SELECT DISTINCT 'order_order_status', CAST(o_orderkey AS VARCHAR), o_orderstatus
  FROM orders WHERE o_orderkey IS NOT NULL AND o_orderstatus IS NOT NULL)
SELECT link, md5(o || '|' || x) AS link_hash, md5(o) AS order_hashkey, md5(x) AS other_hashkey,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date
FROM p
"""

VAULT_SATELLITES_SQL = """
WITH s AS (
  SELECT 'customers' AS satellite, CAST(c_custkey AS VARCHAR) AS k, c_name AS v FROM customer
  WHERE c_custkey IS NOT NULL AND c_name IS NOT NULL
  UNION ALL SELECT 'products', CAST(p_partkey AS VARCHAR), p_name FROM part
  WHERE p_partkey IS NOT NULL AND p_name IS NOT NULL
  UNION ALL SELECT 'orders', CAST(o_orderkey AS VARCHAR), o_orderpriority FROM orders
  WHERE o_orderkey IS NOT NULL AND o_orderpriority IS NOT NULL
  UNION ALL SELECT 'order_statuses', o_orderstatus, o_orderstatus FROM orders WHERE o_orderstatus IS NOT NULL)
SELECT satellite, md5(k) AS hash_key, min(v) AS value, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       CAST(NULL AS TIMESTAMP) AS load_end_date
FROM s GROUP BY satellite, k
"""

VAULT_INTEGRITY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule_name, CAST(NULL AS VARCHAR) AS hash_key
WHERE FALSE
"""
