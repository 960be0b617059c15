"""Faceted aggregation: top-N buckets, nested drill-downs, histograms and statistics.

A bucket is a distinct non-null key.  Buckets rank by row count descending, then
key ascending (binary order, which is code-point order for text).  Rows whose key
is null make no bucket but still count in their parent.

Plan shape: the row-level data is shuffled once, as partially aggregated counts of
the full key path (map-side combine makes hot keys cheap).  Every later step runs
on those counts, whose size is the number of distinct key paths.  Kept buckets are
bounded by the product of the level sizes, which is what makes broadcasting them
safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import materialize

_N = "_rows"


def _rank_order(count_col: str, key_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def terms(df: DataFrame, key: str, size: int = 10, count_name: str = "count",
          other_name: str | None = "other_count", total_name: str | None = None) -> DataFrame:
    """The ``size`` most frequent non-null values of ``key`` with their counts.

    ``other_name`` (when given) repeats, on every kept row, the number of rows
    whose key is non-null but outside the kept buckets; ``total_name`` repeats
    the number of all rows, null keys included.  Everything is derived from one
    materialised table of counts per key, so the input is read once.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)))
    present = counts.where(F.col(key).isNotNull())
    kept = present.orderBy(*_rank_order(count_name, key)).limit(size)
    if other_name:
        total = present.agg(F.sum(count_name)).scalar()
        kept_sum = F.sum(count_name).over(Window.partitionBy())
        kept = kept.withColumn(other_name, F.coalesce(total, F.lit(0)) - kept_sum)
    if total_name:
        kept = kept.withColumn(total_name, counts.agg(F.sum(count_name)).scalar())
    return kept.orderBy(*_rank_order(count_name, key))


def top_counts(df: DataFrame, keys: Sequence[str], k: int, count_name: str = "count",
               nulls_first: bool = True) -> DataFrame:
    """The ``k`` most frequent key combinations; unlike ``terms`` null is a group.

    Ties break by the keys ascending (nulls first by default).
    """
    order = [F.col(count_name).desc()] + [
        F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*order).limit(k)


def drilldown(df: DataFrame, levels: Sequence[tuple[str, int]],
              count_names: Sequence[str] | None = None,
              other_names: Sequence[str | None] | None = None) -> DataFrame:
    """Nested top-N buckets to any depth, flattened to one row per kept leaf path.

    ``levels`` lists ``(key column, size)`` from the outermost level.  Level 0
    keeps the ``size`` first buckets over all rows; each deeper level keeps, inside
    every kept parent path, the ``size`` first buckets among the parent's rows.  A
    count at a level includes rows whose deeper keys are null.  A kept bucket
    without children yields one row whose deeper columns are null.

    ``other_names[i]`` (for i >= 1) names a column with the parent's rows whose
    level-i key is non-null but outside the kept children.
    """
    keys = [c for c, _ in levels]
    sizes = [n for _, n in levels]
    counts = list(count_names or [f"{c}_count" for c in keys])
    others = list(other_names or [None] * len(keys))

    # One shuffle over row-level data: counts per full key path, materialised
    # once because every level below reads it.
    leaf = materialize(df.where(F.col(keys[0]).isNotNull())
                       .groupBy(*keys).agg(F.count(F.lit(1)).alias(_N)))

    top = leaf.groupBy(keys[0]).agg(F.sum(_N).alias(counts[0]))
    kept = top.orderBy(*_rank_order(counts[0], keys[0])).limit(sizes[0])

    for i in range(1, len(keys)):
        prefix, key, cnt = keys[:i], keys[i], counts[i]
        # Kept prefixes number at most the product of the sizes above: broadcast.
        parents = F.broadcast(kept.where(F.col(keys[i - 1]).isNotNull()).select(*prefix))
        child = (leaf.where(F.col(key).isNotNull())
                 .join(parents, prefix, "left_semi")
                 .groupBy(*prefix, key).agg(F.sum(_N).alias(cnt)))
        w = Window.partitionBy(*prefix).orderBy(*_rank_order(cnt, key))
        # The rank and the parent's total come from the same window over its children.
        ranked = (child
                  .withColumn("_rank", F.row_number().over(w))
                  .withColumn("_all", F.sum(cnt).over(Window.partitionBy(*prefix)))
                  .where(F.col("_rank") <= sizes[i]))
        if others[i]:
            ranked = ranked.withColumn(
                others[i], F.col("_all") - F.sum(cnt).over(Window.partitionBy(*prefix)))
        kept = kept.join(F.broadcast(ranked.drop("_rank", "_all")), prefix, "left")
        if others[i]:
            kept = kept.withColumn(others[i], F.when(F.col(keys[i - 1]).isNotNull(),
                                                     F.coalesce(F.col(others[i]), F.lit(0))))

    order: list[Column] = []
    for key, cnt in zip(keys, counts):
        order += [F.col(cnt).desc_nulls_last(), F.col(key).asc_nulls_last()]
    cols = []
    for i, (key, cnt) in enumerate(zip(keys, counts)):
        cols += [key, cnt]
        if others[i]:
            cols.append(others[i])
    return kept.select(*cols).orderBy(*order)


def histogram_counts(df: DataFrame, value: str, interval: int, key_name: str = "key",
                     count_name: str = "count", key_type: str = "int") -> DataFrame:
    """Fixed-width buckets keyed by their lower bound, empty inner buckets included.

    Buckets run from the lowest to the highest non-empty key; null values are
    ignored.  No rows when every value is null.
    """
    bucket = (F.floor(F.col(value) / F.lit(interval)) * F.lit(interval)).cast(key_type)
    counts = materialize(df.where(F.col(value).isNotNull())
                         .groupBy(bucket.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name)))
    return _fill_buckets(counts, interval, key_name, count_name, key_type)


def _fill_buckets(counts: DataFrame, interval: int, key_name: str, count_name: str,
                  key_type: str) -> DataFrame:
    span = counts.agg(F.min(key_name).alias("_lo"), F.max(key_name).alias("_hi"))
    grid = (span.where(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence("_lo", "_hi", F.lit(interval).cast(key_type))).alias(key_name)))
    return (grid.join(counts, key_name, "left")
            .select(key_name, F.coalesce(F.col(count_name), F.lit(0)).alias(count_name))
            .orderBy(key_name))


def histogram_terms(df: DataFrame, value: str, interval: int, term: str, size: int,
                    key_name: str = "key", bucket_count: str = "bucket_count",
                    term_count: str = "term_count", key_type: str = "int") -> DataFrame:
    """Top ``size`` values of ``term`` inside each histogram bucket.

    Every bucket of :func:`histogram_counts` appears; one without any term value
    gives one row whose term columns are null.  Bucket and term counts both come
    from one materialised table of counts per (bucket, term).
    """
    bucket = (F.floor(F.col(value) / F.lit(interval)) * F.lit(interval)).cast(key_type)
    leaf = materialize(df.where(F.col(value).isNotNull())
                       .groupBy(bucket.alias(key_name), F.col(term)).agg(F.count(F.lit(1)).alias(_N)))
    per_bucket = leaf.groupBy(key_name).agg(F.sum(_N).alias(bucket_count))
    buckets = _fill_buckets(per_bucket, interval, key_name, bucket_count, key_type)
    child = leaf.where(F.col(term).isNotNull()).withColumnRenamed(_N, term_count)
    w = Window.partitionBy(key_name).orderBy(*_rank_order(term_count, term))
    ranked = child.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= size).drop("_rank")
    return (buckets.join(ranked, key_name, "left")
            .select(key_name, bucket_count, term, term_count)
            .orderBy(F.col(key_name), F.col(term_count).desc_nulls_last(), F.col(term).asc_nulls_last()))


def extended_stats(df: DataFrame, value: str, sigma: float = 2.0, median: bool = True) -> DataFrame:
    """Count, min, max, mean, sum, sum of squares, both variances and deviations,
    the mean +/- ``sigma`` deviation bounds and (optionally) the exact median.

    Unsuffixed names use the population divisor; ``_sample`` names use n - 1.
    One aggregation pass; the exact median keeps one counter per distinct value.
    """
    v = F.col(value).cast("double")
    aggs = [F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.avg(v).alias("avg"), F.sum(v).alias("sum"), F.sum(v * v).alias("sum_of_squares"),
            F.var_pop(v).alias("variance_population"), F.var_samp(v).alias("variance_sample"),
            F.stddev_pop(v).alias("std_deviation"), F.stddev_samp(v).alias("std_deviation_sample")]
    if median:
        aggs.append(F.percentile(v, 0.5).alias("median"))
    s = df.agg(*aggs)
    k = F.lit(sigma)
    out = s.select(
        "n", "min", "max", "avg", "sum", "sum_of_squares", "variance_population",
        F.when(F.col("n") >= 2, F.col("variance_sample")).alias("variance_sample"),
        "std_deviation",
        F.when(F.col("n") >= 2, F.col("std_deviation_sample")).alias("std_deviation_sample"),
        (F.col("avg") + k * F.col("std_deviation")).alias("upper_bound"),
        (F.col("avg") - k * F.col("std_deviation")).alias("lower_bound"),
        F.when(F.col("n") >= 2, F.col("avg") + k * F.col("std_deviation_sample")).alias("upper_bound_sample"),
        F.when(F.col("n") >= 2, F.col("avg") - k * F.col("std_deviation_sample")).alias("lower_bound_sample"),
        *(["median"] if median else []))
    return out


def values_at(df: DataFrame, value: str, places: Sequence[int], bins: int = 1024) -> dict[int, float]:
    """The values at some places (from 0) of a sorted column, however many distinct ones it holds.

    Every pass cuts the ranges in which the values are known to lie into ``bins`` and counts the rows of each,
    which tells the bins to look into next; a few passes end at single values.  Nothing is sorted
    or shuffled but the counts.  Nulls, NaN and infinite values have no place.
    """
    finite = F.col(value).cast("double")
    rows = df.select(finite.alias("x")).where(F.abs("x") < float("inf"))
    n, low, high = rows.agg(F.count("x"), F.min("x"), F.max("x")).first()
    found: dict[int, float] = {}
    ranges = {(low, high): (0, {p for p in places if 0 <= p < n})}  # rows below, and places within
    while ranges := {r: held for r, held in ranges.items() if held[1]}:
        bounds = list(ranges)
        for low, high in [r for r in bounds if r[0] == r[1]]:
            found |= dict.fromkeys(ranges.pop((low, high))[1], low)
        bounds = list(ranges)
        if not bounds:
            break

        def part(low: float, high: float) -> Column:
            scale = 1.0 if high - low < float("inf") else 0.5  # half the width of any range is finite
            return F.least(F.floor((F.col("x") * scale - low * scale) / (high * scale - low * scale) * bins), F.lit(bins - 1))

        bin_of = [F.when(F.col("x").between(low, high), F.struct(F.lit(i).alias("range"), part(low, high).alias("bin"))) for i, (low, high) in enumerate(bounds)]
        counts = (rows.select("x", F.coalesce(*bin_of).alias("at")).where("at is not null").groupBy("at")
                  .agg(F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("at").collect())
        narrower = {}
        for i, r in enumerate(bounds):
            below, wanted = ranges[r]
            for c in (c for c in counts if c["at"]["range"] == i):
                narrower[c.low, c.high] = below, {p for p in wanted if below <= p < below + c.n}
                below += c.n
        ranges = narrower
    return found


def exact_quantiles(df: DataFrame, value: str, fractions: Sequence[float]) -> DataFrame:
    """``fraction`` and ``value`` for exact quantiles, interpolated between neighbouring rows; no rows for an empty column."""
    n = df.where(F.abs(F.col(value).cast("double")) < float("inf")).count()
    spots = [(f, int(f * (n - 1)), f * (n - 1) % 1) for f in fractions if n]
    found = values_at(df, value, [p + step for _, p, _ in spots for step in (0, 1)])
    rows = [(f, found[p] + (found[p + 1] - found[p]) * rest if rest else found[p]) for f, p, rest in spots]
    return df.sparkSession.createDataFrame(rows, "fraction double, value double")


def sum_counts(lines: DataFrame, text: str = "value", sep: str = "\t") -> DataFrame:
    """Merge ``key<sep>count`` lines into one total per key.

    Lines whose count is not wholly an integer (or that have no separator) are
    skipped; partial sums are combined inside each task before the shuffle.
    """
    parts = F.split(F.col(text), sep, 2)
    pairs = lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).try_cast("bigint").alias("count"))
    return (pairs.where(F.col("key").isNotNull() & F.col("count").isNotNull())
            .groupBy("key").agg(F.sum("count").alias("count")))
