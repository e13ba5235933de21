"""Web-log rollups kept current by Structured Streaming.

The log arrives as Parquet files in a folder and is read with a declared
schema. Each micro-batch is aggregated on its own and adds its partial rows to
the stored rollup; readers sum per key. There is no watermark, so a row however
late still counts once, on its own day, and no state store grows with the number
of keys. Progress lives in the checkpoint: after a stop, a restart resumes at the
first unprocessed file.

A rollup stays in a fixed number of folders, however long the stream runs.
Batches write to ``RING`` folders in turn. Before a round begins anew, all rows so
far are summed into a base; two base folders take turns, so the last one stays
until its successor is complete. Readers take the newest base and the batches
since. A batch replayed after a failure overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.plans import rollups as R
from lakeforge.plans import weblogs as W
from lakeforge.session import use_utc, work_path
from lakeforge.sources.tables import WEB_LOGS_SCHEMA, table_path

Aggregate = Callable[[DataFrame], DataFrame]
#: Micro-batches kept apart before they are summed.
RING = 16


def log_stream(spark: SparkSession, source_dir: str, pattern: str = "web_logs*.parquet",
               files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Stream of web-log rows from Parquet files in ``source_dir`` matching ``pattern``.

    With ``recursive`` the files may arrive in sub-folders (one per delivery).
    """
    reader = (spark.readStream.schema(WEB_LOGS_SCHEMA).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", recursive))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stored_partials(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The partial rows that make up the rollup now: the newest base and the batches since."""
    rows, base = spark.read.schema(schema).parquet(store), F.col("part").startswith("base")
    since = F.coalesce(rows.where(base).select(F.max("batch")).scalar(), F.lit(0))
    return rows.where(F.when(base, F.col("batch") == since).otherwise(F.col("batch") >= since))


def partial_writer(aggregate: Aggregate, total: Aggregate, store: str, schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: aggregate one micro-batch and (re)write its folder of the rollup; ``total`` sums partial rows."""
    def replace(rows: DataFrame, part: str, batch_id: int) -> None:
        (rows.withColumns({"batch": F.lit(batch_id).cast("long"), "part": F.lit(part)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(store))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % RING == 0:
            rows = stored_partials(batch.sparkSession, store, schema)
            # A replayed batch finds its base, and its folder no longer holds the batch of a round ago.
            if rows.where((F.col("batch") == batch_id) & F.col("part").startswith("base")).isEmpty():
                replace(total(rows.where(F.col("batch") < batch_id)), f"base-{batch_id // RING % 2}", batch_id)
        replace(aggregate(batch), f"batch-{batch_id % RING}", batch_id)
    return write


def run_rollup_stream(spark: SparkSession, source_dir: str, aggregate: Aggregate, total: Aggregate, store: str,
                      checkpoint: str, pattern: str = "web_logs*.parquet", files_per_batch: int | None = None,
                      recursive: bool = False) -> DataFrame:
    """Process every file available now, then stop; call again later to pick up new files. Returns the rollup."""
    use_utc(spark)
    schema = create_rollup(spark, aggregate, store)
    query = (log_stream(spark, source_dir, pattern, files_per_batch, recursive).writeStream
             .foreachBatch(partial_writer(aggregate, total, store, schema))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return total(stored_partials(spark, store, schema))


def log_source(spark: SparkSession, root: str, table: str = "web_logs") -> tuple[str, str, bool]:
    """Folder, file pattern and recursion for streaming the table ``<root>/<table>.parquet``.

    The table may be a single Parquet file in ``root`` or a folder of part files.
    """
    path = table_path(root, table)
    row = spark.read.parquet(path).select("_metadata.file_path").first()
    if row is None or row["file_path"].endswith(f"/{table}.parquet"):
        return root, f"{table}.parquet", False
    return path, "*.parquet", True


def _stream_and_read(spark: SparkSession, root: str, name: str, aggregate: Aggregate, total: Aggregate) -> DataFrame:
    source, pattern, recursive = log_source(spark, root)
    return run_rollup_stream(spark, source, aggregate, total, work_path(spark, f"{name}-rollup"),
                             work_path(spark, f"{name}-checkpoint"), pattern=pattern, recursive=recursive)


def create_rollup(spark: SparkSession, aggregate: Aggregate, store: str) -> T.StructType:
    """Create an empty rollup at ``store`` unless there is one; returns its schema (measures, ``batch`` and ``part``)."""
    empty = aggregate(spark.createDataFrame([], WEB_LOGS_SCHEMA)).withColumns(
        {"batch": F.lit(0).cast("long"), "part": F.lit("")})
    empty.write.mode("ignore").partitionBy("part").parquet(store)
    return empty.schema


def stream_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error rollup (status >= 400 per UTC day and class) maintained from the log stream."""
    return _stream_and_read(
        spark, root, "stream_errors",
        lambda df: W.error_class_counts(df, lowest=400, highest=None), R.read_error_totals)


def stream_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per-day request rollup maintained from the log stream."""
    return _stream_and_read(spark, root, "stream_daily", W.daily_counts, R.read_daily)


def stream_url_response(spark: SparkSession, root: str) -> DataFrame:
    """Per-URL response sum and count maintained from the log stream."""
    return _stream_and_read(spark, root, "stream_url", W.url_response_totals, R.read_url_totals)


def stream_user_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per-user request counts maintained from the log stream."""
    return _stream_and_read(spark, root, "stream_user", W.user_counts, R.read_user_totals)
