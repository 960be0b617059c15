"""Column functions on small rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessella.functions import columns as C
from tessella.functions.text import remove_stopwords


def test_text_helpers(spark):
    # Made-up strings: tabs, no-break spaces, double spaces, empty and null.
    df = spark.createDataFrame([("  Hello\tWorld \n",), ("a\u00a0b  c",), ("",), (None,)], "s string")
    rows = df.select(C.lower_strip("s").alias("l"), C.split_ws("s").alias("w"),
                     C.split_spaces("s").alias("p"), C.keyword("s", 5).alias("k")).collect()
    assert [r.l for r in rows] == ["hello\tworld", "a\u00a0b  c", "", None]
    assert [r.w for r in rows] == [["Hello", "World"], ["a", "b", "c"], [], None]
    assert [r.p for r in rows][1] == ["a\u00a0b", "", "c"]
    assert [r.k for r in rows] == [None, None, "", None]


def test_number_readers(spark):
    df = spark.createDataFrame([(" 39.1",), ("7",), ("x",), (None,), ("1e3",), ("NaN",), ("7.5f",), ("5\x01",)], "s string")
    rows = df.select(C.lenient_number("s", "int").alias("i"), C.lenient_number("s", "double").alias("d"),
                     C.parse_int("s").alias("p")).collect()
    assert [r.i for r in rows] == [39, 7, None, None, None, None, None, None]
    assert [r.d for r in rows] == [39.1, 7.0, None, None, None, None, None, None]
    assert [r.p for r in rows] == [None, 7, None, None, None, None, None, None]


def test_markers_paths_argmax_threshold(spark):
    df = spark.createDataFrame([("\\N", "/a/b/c.jpg", [0.1, 0.7, 0.7], 0.5),
                                ("x", "c.jpg", [], 0.49)], "m string, p string, v array<double>, q double")
    rows = df.select(C.null_if_marker("m").alias("m"), C.path_part("p", "/", -2).alias("d"),
                     C.argmax("v").alias("a"), C.threshold("q").alias("t")).collect()
    assert [tuple(r) for r in rows] == [(None, "b", 1, 1), ("x", "", None, 0)]


def test_unit_hash_is_uniform_and_stable(spark):
    df = spark.range(20000)
    u = df.select(C.unit_hash(7, "id").alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02
    assert u.collect() == df.repartition(7).orderBy("id").select(C.unit_hash(7, "id").alias("u")).collect()


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("the cat and the cat sat",), ("",), ("the",)], "t string")
    assert [r[0] for r in df.select(remove_stopwords(F.col("t"))).collect()] == ["cat cat sat", "", ""]
