"""File, database and catalog sources and sinks.

Thin, explicit wrappers would add nothing over ``spark.read`` and ``df.write``;
these functions exist where a transfer needs a fixed set of options (CSV
dialects, JDBC partitioning, catalog creation) in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeforge.session import shared_root


def read_csv_inferred(spark: SparkSession, path: str, quote: str = '"', escape: str = '"',
                      multiline: bool = False) -> DataFrame:
    """CSV with a header row and inferred column types (RFC 4180 quoting by default).

    ``multiline`` allows line breaks in quoted fields; each file is then read by a single task.
    """
    return (spark.read.option("header", True).option("inferSchema", True).option("quote", quote)
            .option("escape", escape).option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields holding a comma, quote or line break are quoted, quotes doubled."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet export at ``path`` and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A whole database table; with a numeric partition column it is read by parallel range queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000, partitions: int | None = None) -> None:
    """Append rows to a database table in batches; the database assigns identity columns."""
    writer = df if partitions is None else df.coalesce(partitions)
    writer.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def ensure_catalog_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType,
                         provider: str = "parquet") -> str:
    """Create the namespace and the table (with ``schema``) when absent; returns the qualified name."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    name = f"`{namespace}`.`{table}`"
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        spark.catalog.createTable(f"{namespace}.{table}", source=provider, schema=schema)
    return name


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Replace what the catalog table ``name`` holds in one step, creating it when absent; returns the table.

    Rows are written to a new folder, then the table is pointed there. Readers find the old or the new rows, never
    none or a part of them. Earlier folders of the table stay for readers that have begun; expire them by age.
    """
    spark = rows.sparkSession
    path = f"{shared_root(spark)}/lakeforge-tables/{name}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path, source="parquet", schema=rows.schema)
    return spark.table(name)
