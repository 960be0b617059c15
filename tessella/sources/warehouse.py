"""Catalog tables: databases, declared schemas, staged loads and laid-out tables.

Tables are Parquet data-source tables in the session catalog.  Partitioned
tables let filters on the partition column skip whole folders; bucketed tables
hash rows into a fixed number of files per key so equality filters read one
bucket and joins on the key need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None,
                    use: bool = False) -> None:
    """Create a namespace (if missing); with ``use``, also make it the current one."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def all_string_schema(schema: T.StructType) -> T.StructType:
    """The same field names, every field typed as text (a staging layout)."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
                 buckets: int | None = None) -> None:
    """Declare a Parquet table with an explicit schema and optional layout."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {_quote(name)} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if bucket_by:
        ddl += (" CLUSTERED BY (" + ", ".join(f"`{c}`" for c in bucket_by) + f") INTO {buckets} BUCKETS")
    spark.sql(ddl)


# Partition folders cannot tell an empty text from null, so empty texts are stored under this name.
EMPTY_TEXT = "\x01empty text\x01"


def as_partition_text(column: str) -> Column:
    """A text as partition key: every text, empty ones included, keeps apart from null."""
    return F.when(F.col(column) == "", EMPTY_TEXT).otherwise(F.col(column)).alias(column)


def from_partition_text(column: str) -> Column:
    """The text behind a partition key; filters on it still choose partitions."""
    return F.when(F.col(column) == EMPTY_TEXT, "").otherwise(F.col(column)).alias(column)


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append rows matching columns by name, never by position."""
    spark = df.sparkSession
    view = f"_insert_{abs(hash((table, id(df))))}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {_quote(table)} BY NAME SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table this job created."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def partitions(spark: SparkSession, table: str) -> DataFrame:
    """The partitions the catalog tracks for a partitioned table."""
    return spark.sql(f"SHOW PARTITIONS {_quote(table)}")
