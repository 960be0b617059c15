"""Seeded draws that do not depend on how the data is partitioned.

Spark's ``sample`` and ``randomSplit`` draw per partition, so the same seed can
select different rows after a repartition.  Here every draw is a seeded hash of
the row's key, which is the same wherever the row lives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.columns import unit_hash


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a key for rows read from files that have none: file name and row number in the file."""
    return df.select("*", F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias(name))


def bernoulli(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (rows need a unique key)."""
    return df.where(unit_hash(seed, *keys) < F.lit(fraction))


def hash_split(df: DataFrame, train_fraction: float, seed: int, keys: Sequence[str],
               name: str = "split") -> DataFrame:
    """Label each row 'train' with probability ``train_fraction``, else 'test'."""
    return df.withColumn(name, F.when(unit_hash(seed, *keys) < F.lit(train_fraction), F.lit("train"))
                         .otherwise(F.lit("test")))


# Rows per hash bucket aimed for when the bucket count follows the data size.
ROWS_PER_BUCKET = 1_000_000


def shuffled_ordinal(df: DataFrame, seed: int, keys: Sequence[str], name: str = "place",
                     buckets: int | None = None) -> DataFrame:
    """Give every row a distinct place 0..N-1 in a seeded random order.

    The order is by a seeded hash of the keys.  Hash values are cut into
    ``buckets`` equal ranges; bucket sizes are counted and summed into offsets on
    a table of at most ``buckets`` rows, and each row's place is its bucket's
    offset plus its rank inside the bucket.  Hashes are uniform, so buckets are
    even and no task holds more than about N / buckets rows.  By default the
    bucket count follows the row count (about ``ROWS_PER_BUCKET`` rows each, at
    least 1,024 buckets).
    """
    if buckets is None:
        buckets = max(1024, -(-df.count() // ROWS_PER_BUCKET))
    u = unit_hash(seed, *keys)
    with_u = df.withColumn("_u", u).withColumn("_b", (F.col("_u") * F.lit(buckets)).cast("int"))
    sizes = with_u.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    order: list[Column] = [F.col("_u")] + [F.col(k) for k in keys]
    rank = F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1
    return (with_u.withColumn("_rank", rank)
            .join(F.broadcast(offsets), "_b", "inner")
            .withColumn(name, (F.col("_off") + F.col("_rank")).cast("bigint"))
            .drop("_u", "_b", "_rank", "_off"))


def fixed_batches(df: DataFrame, size: int, seed: int, keys: Sequence[str],
                  drop_remainder: bool = True, name: str = "batch_id") -> DataFrame:
    """Assign shuffled rows to batches of ``size``; optionally drop the last partial batch."""
    placed = shuffled_ordinal(df, seed, keys)
    out = placed.withColumn(name, (F.col("place") / F.lit(size)).cast("bigint"))
    if drop_remainder:
        n = df.agg(F.count(F.lit(1))).scalar()
        out = out.where(F.col("place") < (n / F.lit(size)).cast("bigint") * F.lit(size))
    return out.drop("place")
