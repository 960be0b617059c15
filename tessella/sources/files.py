"""Readers for the raw formats the jobs start from.

Each reader returns a DataFrame and leaves typing to the caller unless a
schema is given; all of them split files across tasks (except where a format
forbids it, noted below).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.columns import path_part


def read_snapshots(spark: SparkSession, path: str, element_schema: T.StructType,
                   local_colon_names: bool = True) -> DataFrame:
    """One row per element of JSON-array files, with the file name and its stem.

    The snapshot time is the file stem (``yyyy-MM-dd HH:mm``); the name comes
    from the file metadata, decoded from its URL form.  On a local file system,
    names with a colon need the raw (unchecksummed) local file system, which
    ``local_colon_names`` selects for this read only.
    """
    reader = spark.read.schema(element_schema).option("multiLine", True)
    if local_colon_names:
        reader = (reader.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
                  .option("fs.file.impl.disable.cache", "true"))
    df = (reader.json(path)
          .withColumn("file_name", F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))))
    return df.withColumn("snapshot", F.regexp_replace("file_name", r"\.json$", ""))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines documents whose fields and types vary from one to the next.

    Each line is kept whole as a ``VARIANT`` (``doc``) so fields can be read
    with ``variant_get``/``try_variant_get`` at the type each query needs.
    """
    return spark.read.text(path).select(F.parse_json("value").alias("doc"))


def as_array(doc: str, field: str, type_: str = "string") -> F.Column:
    """A field that holds either one value or an array of values, as an array."""
    arr = F.try_variant_get(F.col(doc), f"$.{field}", f"array<{type_}>")
    one = F.try_variant_get(F.col(doc), f"$.{field}", type_)
    return F.coalesce(arr, F.when(one.isNotNull(), F.array(one)))


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` matching ``glob``, labelled with its parent folder.

    Only paths and sizes are read; contents stay on storage until needed.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(root).select("path", "length"))
    return files.withColumn("label", path_part("path", "/", -2))


def read_sales_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw stock log files as (file_name, line_no, line), the layout the log parser reads.

    Many tasks read a large file, each a block of it.  A line's number is its place in its block
    plus the lines of the blocks before, which one small table holds.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("place").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["path", "block"]).select(
        "file_name", (F.col("place") + F.col("shift") + 1).cast("int").alias("line_no"), "line")
