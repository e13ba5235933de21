"""Session settings and the shared work area.

Every job in this library reasons about UTC calendar days, so the session time
zone is pinned to UTC. Jobs that persist intermediate results (rollups,
partitioned stores, validated batches) write them under a shared work folder:
the cluster's ``spark.checkpoint.dir`` when it is set, else the session's
warehouse folder. Both are locations every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "lakeforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; calendar days in every report are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a table ``name`` inside the shared folder.

    All tables of one application are in one folder, so they can be expired together.
    """
    return f"{shared_root(spark)}/lakeforge-work/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(df) -> int:
    """Partitions for a sorted rewrite of ``df``: at least the session's shuffle partitions, and at
    least as many as the input has file splits, so output partitions stay near the split size
    however large the table grows."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        return max(base, df.rdd.getNumPartitions())
    except Exception:
        return base
