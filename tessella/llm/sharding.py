"""Cut a table into contiguous shards of equal size by global prefix sums.

Each partition adds up its own rows; the totals of the partitions, in order, give
every row its place in the whole table.  Cuts at equal steps of the grand total
then fix the shards, so shard sizes differ by less than two rows' sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessella.llm.batches import schema_with, stored, utf8
from tessella.session import read_table


def contiguous_shards(rows: DataFrame, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard) in the order of the rows' partitions.

    ``size`` names a column of whole numbers, at least 0; null counts as 0.  ``shard`` and
    ``slot`` replace columns of these names.  With sizes of zero throughout, all rows go to shard 0.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    inner = rows.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)),
                        F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0)).alias("size"), F.spark_partition_id().alias("part"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = total = 0
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            before = total + np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before), pa.array(np.arange(n, n + len(sizes)))],
                                             [*batch.schema.names, "before", "row"])
            n, total = n + len(sizes), total + int(sizes.sum())

    placed = stored(inner.mapInArrow(place, schema_with(inner, "before", "row")), "shards")
    # One row per partition of the input.
    parts = sorted(placed.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    total, count, offsets = 0, 0, []
    for part, size_sum, n in parts:
        offsets.append((part, total, count))
        total, count = total + size_sum, count + n
    starts = placed.sparkSession.createDataFrame(offsets, "part int, size_offset bigint, row_offset bigint")
    middle = (F.col("before") + F.col("size_offset")) * 2 + F.col("size")
    step = max(1, 2 * total)
    located = placed.join(F.broadcast(starts), "part").withColumn("row", F.col("row") + F.col("row_offset")).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle.cast("decimal(38,0)") * F.lit(shards) / F.lit(step).cast("decimal(20,0)")).cast("int")))
    first = located.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return located.join(F.broadcast(first), "shard").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen contiguous shards of nearly equal bytes of text."""
    text = utf8("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return contiguous_shards(rows, "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
