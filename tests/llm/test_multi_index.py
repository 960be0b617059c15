"""Neighbours against brute force: recall, exact scores, ties and odd vectors."""

import heapq

import numpy as np

from tessella.llm.multi_index import nearest_neighbours, visited_cells


def test_cells_come_by_distance():
    random = np.random.default_rng(1)
    first, second, sizes = random.random(6), random.random(5), random.integers(0, 4, (6, 5))
    want = heapq.nsmallest(30, ((first[i] + second[j], i, j) for i in range(6) for j in range(5)))
    assert visited_cells(first, second, sizes, 10**9) == [(i, j) for _, i, j in want]
    some = visited_cells(first, second, sizes, 12)
    assert some == [(i, j) for _, i, j in want][:len(some)] and sum(sizes[c] for c in some) >= 12 > sum(sizes[c] for c in some[:-1])


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in random.normal(size=(1500, 16))]
    vectors[100:160] = [vectors[50]] * 60  # copies, for ties
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [1.0]), (None, vectors[3])]
    table = spark.createDataFrame([*enumerate(vectors), *odd, (7, vectors[7])], "vec_id long, embedding array<double>").repartition(5)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), centres=8).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    assert set(found) == set(range(0, 1500, 50))
    for q, rows in found.items():
        scores = unit @ unit[q]
        scores[q] = -2
        best = sorted(range(1500), key=lambda i: (-round(scores[i], 12), i))[:5]
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5] and all(abs(scores[i] - s) < 1e-12 for _, i, s in rows)
        right += len({i for _, i, _ in rows} & set(best))
    assert [i for _, i, _ in found[50]] == [100, 101, 102, 103, 104]
    assert right >= 0.9 * 150
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_small_tables_and_exact_searches(spark):
    random = np.random.default_rng(3)
    for n in (2, 4, 6, 7, 40):
        vectors = random.normal(size=(n, 8))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        found = {}
        for r in nearest_neighbours(table, table, share=1.0 if n == 40 else 0.7).orderBy("rank").collect():
            found.setdefault(r.query_id, []).append(r.id)
        for q in range(n):
            assert len(found[q]) == min(5, n - 1)
            if n in (6, 40):
                assert found[q] == sorted((i for i in range(n) if i != q), key=lambda i: -(unit @ unit[q])[i])[:5]
