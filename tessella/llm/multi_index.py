"""Approximate nearest neighbours with an inverted multi-index.

The two halves of each vector are quantised separately, which gives a fine grid of
cells from two small codebooks.  A query walks the grid's cells by growing summed
distance to the pair of centroids, with a heap, until the cells it has seen hold a
given share of all vectors; the entries of these cells are ranked by exact cosine.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessella.llm.batches import column_function, stored
from tessella.session import read_table

_MEMBERS = 20_000  # vectors, and queries, compared in one group at most, about


def centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from a seeded choice of points."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells by summed centroid distance until they hold ``wanted`` vectors; ``sizes`` has the cells' counts."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        held += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _best(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The k best members of each query among the cells that it visits."""
    asked, vectors, codes = _matrix(queries["vector"]), _matrix(members["vector"]), members["second"].to_numpy()
    ids, query_ids, visits = members["id"].to_numpy(), queries["query_id"].to_numpy(), queries["seconds"].to_pylist()
    unit_asked, unit = _unit(asked), _unit(vectors)
    found = []
    for at in range(0, len(asked), 256):
        rough = unit_asked[at:at + 256] @ unit.T
        for row, query in enumerate(range(at, min(at + 256, len(asked)))):
            open_to = np.flatnonzero(np.isin(codes, visits[query]) & (ids != query_ids[query]))
            close = rough[row, open_to]
            if len(close) > k:  # rounding of the matrix product must not decide
                keep = close >= np.partition(close, -k)[-k] - 1e-9
                open_to = open_to[keep]
            exact = (unit[open_to] * unit_asked[query]).sum(axis=1)
            order = np.lexsort((ids[open_to], -exact))[:k]
            found += [(query_ids[query], ids[open_to][i], exact[i]) for i in order]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                       centres: int = 32, share: float = 0.7, sample: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (cosine) of up to k nearest vectors of each query.

    Codebooks are fitted on up to ``sample`` vectors, chosen by a hash of their ids; every vector
    is indexed.  Each query looks at the nearest cells that hold ``share`` of the vectors, and more than k in any case: 0.7 finds over
    0.95 of the true neighbours even where vectors form no clusters, less is enough where they do, and 1 is an exact search.
    Rows without an id, and vectors that are null, zero, of another length than most, or hold null or non-finite
    components, take no part; of rows with the same id, the lowest vector counts.  Ties go to the smaller id.
    """
    vector = F.col("vector")

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))

    entries = usable(vectors)
    drawn = [r.vector for r in entries.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    spark = vectors.sparkSession
    result = "query_id bigint, id bigint, score double"
    if not drawn:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    lengths = [len(v) for v in drawn]
    width = max(sorted(set(lengths)), key=lengths.count)
    points = _unit(np.array([v for v in drawn if len(v) == width]))
    half = width // 2
    books = centroids(points[:, :half], centres), centroids(points[:, half:], centres)

    def encode(batch: pa.Array) -> pa.Array:
        unit = _unit(_matrix(batch))
        codes = [_distances(part, book).argmin(axis=1) for part, book in zip((unit[:, :half], unit[:, half:]), books)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in codes], ["first", "second"])

    code = column_function(lambda: encode, "struct<first:int,second:int>")
    index = stored(entries.where(F.size("vector") == width).withColumn("code", code("vector")).select("id", "vector", "code.*"), "multi-index")
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for first, second, n in index.groupBy("first", "second").count().collect():  # at most centres * centres rows
        sizes[first, second] = n
    groups = [int(n) // _MEMBERS + 1 for n in sizes.sum(axis=1)]  # a crowded centroid's vectors are split

    def visits(batch: pa.Array) -> pa.Array:
        unit = _unit(_matrix(batch))
        near = [_distances(part, book) for part, book in zip((unit[:, :half], unit[:, half:]), books)]
        rows = []
        for first, second in zip(*near):
            by_first: dict[int, list[int]] = {}
            for i, j in visited_cells(first, second, sizes, max(k + 1, share * sizes.sum())):
                by_first.setdefault(i, []).append(j)
            rows.append([{"first": i, "part": p, "seconds": js} for i, js in by_first.items() for p in range(groups[i])])
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int32()), ("part", pa.int32()), ("seconds", pa.list_(pa.int32()))])))

    walk = column_function(lambda: visits, "array<struct<first:int,part:int,seconds:array<int>>>")
    usable_queries = usable(queries).where(F.size("vector") == width)
    blocks = usable_queries.count() // _MEMBERS + 1  # each block of queries meets its own copy of the members
    asked = usable_queries.select(F.col("id").alias("query_id"), "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.inline(walk("vector")))
    parts = F.element_at(F.array(*map(F.lit, groups)), F.col("first") + 1)
    members = index.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = asked.groupBy("first", "part", "block").cogroup(members.groupBy("first", "part", "block")).applyInArrow(lambda q, m: _best(q, m, k), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")
