"""Helpers shared by the text operators: Arrow column functions, words as bytes, stored tables."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from tessella.session import new_workspace

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: set[str] = set()  # names of the folders that ``stored`` wrote; each is unique


def column_function(start: Callable[[], Callable[..., pa.Array]], returns: str):
    """A column function evaluated on Arrow batches.

    ``start`` runs once per task and returns the function that maps input arrays
    to one output array of the same length.  Spark evaluates the result once per
    row, however many later expressions refer to it.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        step = start()
        for arrays in batches:
            yield step(*arrays) if isinstance(arrays, tuple) else step(arrays)

    return arrow_udf(run, returns).asNondeterministic()


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null texts are empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def words(data: bytes) -> list[bytes]:
    """White-space separated words with ASCII letters in lower case."""
    return data.lower().split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then see one fixed result, whatever executors are lost, and the
    work behind it runs once.  Its shuffle files go as soon as it is written.  The table
    stays until ``discard`` or until the shared folder is cleaned.
    """
    spark, path = df.sparkSession, new_workspace(df.sparkSession, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    _made.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this process, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if folder.rsplit("/", 1)[1] in _made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def schema_with(df: DataFrame, *longs: str) -> StructType:
    """The schema of ``df`` followed by columns of long integers."""
    return StructType([*df.schema.fields, *(StructField(name, LongType()) for name in longs)])
