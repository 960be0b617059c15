"""File readers: round trips through files the tests write themselves."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from tessella.plans import stock
from tessella.sources import files, warehouse


def test_snapshots_timed_by_file_name(spark, tmp_path):
    d = tmp_path / "snaps"
    d.mkdir()
    for minute, temps in (("2025-06-02 08:00", [290.1, 291.2]), ("2025-06-02 08:01", [289.5])):
        (d / f"{minute}.json").write_text(json.dumps(
            [{"id": i, "name": "Ré", "main": {"temp": t}} for i, t in enumerate(temps)]))
    schema = "id bigint, name string, main struct<temp:double>"
    rows = files.read_snapshots(spark, str(d), T._parse_datatype_string(schema)).orderBy("snapshot", "id").collect()
    assert [(r.snapshot, r.id, r.main.temp, r.name) for r in rows] == [
        ("2025-06-02 08:00", 0, 290.1, "Ré"), ("2025-06-02 08:00", 1, 291.2, "Ré"), ("2025-06-02 08:01", 0, 289.5, "Ré")]


def test_documents_with_varying_types(spark, tmp_path):
    p = tmp_path / "docs.jsonl"
    p.write_text('{"a": "x", "n": 1}\n{"a": ["y", "z"], "extra": true}\n{"n": "2"}\n')
    docs = files.read_documents(spark, str(p))
    got = [r.a for r in docs.select(files.as_array("doc", "a").alias("a")).collect()]
    assert got == [["x"], ["y", "z"], None]


def test_manifest_labels_by_folder(spark, tmp_path):
    for label in ("cats", "dogs"):
        (tmp_path / "imgs" / label).mkdir(parents=True)
        for i in range(2):
            (tmp_path / "imgs" / label / f"{i}.jpg").write_bytes(b"\x00" * (i + 1))
    (tmp_path / "imgs" / "cats" / "notes.txt").write_text("skip")
    m = files.file_manifest(spark, str(tmp_path / "imgs"), "*.jpg")
    assert sorted((r.label, r.length) for r in m.collect()) == [("cats", 1), ("cats", 2), ("dogs", 1), ("dogs", 2)]


def test_sales_log_files_parse(spark, tmp_path):
    d = tmp_path / "logs"
    d.mkdir()
    (d / "shop_a.log").write_text("Mon Jun  2 05:10:25 UTC 2025\nwidget:3\ngizmo:\n\nTue Jun  3 00:00:01 UTC 2025\nwidget:4\n")
    lines = files.read_sales_log(spark, str(d))
    assert lines.count() == 6
    parsed = {(r.line_no, r.item, r.quantity) for r in stock.parse_stock_log(lines).collect()}
    assert parsed == {(2, "widget", 3), (3, "gizmo", None), (6, "widget", 4)}


def test_line_numbers_of_a_file_read_in_many_blocks(spark, tmp_path):
    texts = {"a.log": "".join(f"item {i}:{'x' * (i % 50)}\n" for i in range(4000)) + "last", "b.log": "\n\none\n", "c.log": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = files.read_sales_log(spark, str(tmp_path))
        rows = {(r.file_name, r.line_no): r.line for r in lines.collect()}
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {(name, i): line for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1)}


def test_catalog_helpers(spark):
    warehouse.create_database(spark, "catalog_helpers")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    warehouse.create_table(spark, "catalog_helpers.t", schema, partition_by=["k"])
    warehouse.insert_by_name(spark.createDataFrame([(1, "a"), (2, None)], "v int, k string"), "catalog_helpers.t")
    assert sorted(((r.k or ""), r.v) for r in spark.table("catalog_helpers.t").collect()) == [("", 2), ("a", 1)]
    assert [t.name for t in spark.catalog.listTables("catalog_helpers")] == ["t"]
    assert [c.name for c in spark.catalog.listColumns("catalog_helpers.t")] == ["v", "k"]
    assert warehouse.partitions(spark, "catalog_helpers.t").count() == 2
    warehouse.drop_table(spark, "catalog_helpers.t")
    assert not spark.catalog.tableExists("catalog_helpers.t")


def test_sum_counts(spark):
    from tessella.operators.facets import sum_counts

    lines = spark.createDataFrame([("a\t2",), ("b\t1",), ("a\t3",), ("a\tx",), ("c",), ("b\t4.5",)], "value string")
    assert sorted(tuple(r) for r in sum_counts(lines).collect()) == [("a", 5), ("b", 1)]
