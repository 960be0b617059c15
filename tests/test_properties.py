"""Properties on generated rows: facets against brute force, splits, encodings."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.operators import facets
from tessella.operators.sampling import hash_split, shuffled_ordinal
from tessella.plans import chars

KEYS = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "c ", "é", "z"]))
FEW = settings(max_examples=8, deadline=None)


def ranked(counter, size):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:size]


@FEW
@given(st.lists(KEYS, max_size=60), st.integers(1, 4))
def test_terms_against_brute_force(spark, keys, size):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [tuple(r) for r in facets.terms(df, "k", size, "n", "other", "total").collect()]
    present = Counter(k for k in keys if k is not None)
    kept = ranked(present, size)
    other = sum(present.values()) - sum(n for _, n in kept)
    assert got == [(k, n, other, len(keys)) for k, n in kept]


@FEW
@given(st.lists(st.tuples(KEYS, KEYS), max_size=60), st.integers(1, 3), st.integers(1, 3))
def test_two_level_drilldown_against_brute_force(spark, rows, size1, size2):
    df = spark.createDataFrame(rows, "p string, c string")
    got = [tuple(r) for r in facets.drilldown(df, [("p", size1), ("c", size2)], other_names=[None, "o"]).collect()]
    parents = Counter(p for p, _ in rows if p is not None)
    want = []
    for p, pn in ranked(parents, size1):
        children = Counter(c for q, c in rows if q == p and c is not None)
        kept = ranked(children, size2)
        other = sum(children.values()) - sum(n for _, n in kept)
        want += [(p, pn, c, n, other) for c, n in kept] or [(p, pn, None, None, 0)]
    assert got == want


@FEW
@given(st.lists(st.integers(0, 10**6), unique=True, max_size=80), st.integers(0, 99))
def test_split_and_ordinal_are_partitions(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    split = {r.id: r.split for r in hash_split(df, 0.8, seed, ["id"]).collect()}
    assert set(split) == set(ids) and set(split.values()) <= {"train", "test"}
    again = {r.id: r.split for r in hash_split(df.repartition(3), 0.8, seed, ["id"]).collect()}
    assert split == again
    places = sorted(r.place for r in shuffled_ordinal(df, seed, ["id"], buckets=4).collect())
    assert places == list(range(len(ids)))


@FEW
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40),
                min_size=1, max_size=8))
def test_char_encoding_round_trip(spark, texts):
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "paper_id string, text string")
    vocab = chars.char_vocabulary_of(docs)
    table = {r.id: r.char for r in vocab.collect()}
    for r in chars.encode(docs, vocab).collect():
        assert "".join(table[i] for i in r.ids) == texts[int(r.paper_id[1:])]
    assert vocab.agg(F.max("id")).first()[0] in (None, len(table) - 1)


@FEW
@given(st.lists(st.tuples(KEYS, KEYS, KEYS), max_size=50), st.integers(1, 2))
def test_three_level_drilldown_against_brute_force(spark, rows, size):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [tuple(r) for r in facets.drilldown(df, [("a", size), ("b", size), ("c", size)]).collect()]
    want = []
    for a, an in ranked(Counter(r[0] for r in rows if r[0] is not None), size):
        bs = ranked(Counter(r[1] for r in rows if r[0] == a and r[1] is not None), size)
        if not bs:
            want.append((a, an, None, None, None, None))
        for b, bn in bs:
            cs = ranked(Counter(r[2] for r in rows if r[0] == a and r[1] == b and r[2] is not None), size)
            want += [(a, an, b, bn, c, cn) for c, cn in cs] or [(a, an, b, bn, None, None)]
    assert got == want


@FEW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-30, 130)), KEYS), max_size=60), st.integers(1, 3))
def test_histogram_terms_against_brute_force(spark, rows, size):
    df = spark.createDataFrame(rows, "v int, t string")
    got = [tuple(r) for r in facets.histogram_terms(df, "v", 20, "t", size).collect()]
    valued = [(v, t) for v, t in rows if v is not None]
    want = []
    if valued:
        keys = [(v // 20) * 20 for v, _ in valued]
        for b in range(min(keys), max(keys) + 1, 20):
            in_b = [t for (v, t), k in zip(valued, keys) if k == b]
            terms = ranked(Counter(t for t in in_b if t is not None), size)
            want += [(b, len(in_b), t, n) for t, n in terms] or [(b, len(in_b), None, None)]
    assert got == want


LOG_LINE = st.one_of(
    st.builds(lambda d, h, m: f"Mon Jun {d:>2} {h:02d}:{m:02d}:00 UTC 2025",
              st.integers(1, 30), st.integers(0, 23), st.integers(0, 59)),
    st.builds(lambda item, q: f"{item}:{q}", st.sampled_from(["widget", "gizmo-x", "bolt"]),
              st.one_of(st.integers(0, 99).map(str), st.just(""), st.just("x"))),
    st.just(""))


@FEW
@given(st.lists(st.lists(LOG_LINE, max_size=12), min_size=1, max_size=3), st.sampled_from([1, 2, 5, 1000]))
def test_stock_carry_against_line_by_line(spark, files, chunk):
    import datetime as dt
    import re

    from tessella.plans import stock

    rows = [(f"f{i}.log", n + 1, line) for i, lines in enumerate(files) for n, line in enumerate(lines)]
    if not rows:
        return
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.ts.replace(tzinfo=None) if r.ts else None, r.item, r.quantity)
           for r in stock.parse_stock_log(lines, chunk_lines=chunk).collect()}
    want, current = {}, {}
    for f, n, line in rows:
        m = re.fullmatch(r"Mon Jun +(\d+) (\d\d):(\d\d):00 UTC 2025", line)
        if m:
            current[f] = dt.datetime(2025, 6, int(m[1]), int(m[2]), int(m[3]))
        elif ":" in line:
            item, _, q = line.partition(":")
            want[(f, n)] = (current.get(f), item, int(q) if q.isdigit() else None)
    assert {k: (v[0].timestamp() if v[0] else None, v[1], v[2]) for k, v in got.items()} == \
        {k: (v[0].replace(tzinfo=dt.timezone.utc).timestamp() if v[0] else None, v[1], v[2])
         for k, v in want.items()}


def test_exact_quantiles_of_any_column(spark):
    from tessella.operators.facets import exact_quantiles

    fractions = [0.0, 0.1, 0.5, 0.99, 1.0]
    draw = random.Random(6)
    columns = [[draw.lognormvariate(0, 9) for _ in range(3000)], [5.0] * 900 + [draw.random() for _ in range(100)],
               [1e308, -1e308, 5e-324, 0.0], [7.0], [3.0, 3.0], [1.0, 2.0]]
    for values in columns:
        rows = spark.createDataFrame([(v,) for v in [*values, None, float("nan"), float("inf")]], "v double")
        want = [tuple(r) for r in rows.where("abs(v) < double('inf')").selectExpr("posexplode(percentile(v, array(0.0, 0.1, 0.5, 0.99, 1.0)))").collect()]
        found = {r.fraction: r.value for r in exact_quantiles(rows, "v", fractions).collect()}
        assert found == pytest.approx({fractions[i]: v for i, v in want}, rel=1e-12)
    assert exact_quantiles(rows.limit(0), "v", fractions).count() == 0
