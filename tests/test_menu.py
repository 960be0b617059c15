"""Menu documents of every shape, with results written by hand."""

import json

from tessella.plans.menu import menu_documents_load


def test_documents_of_any_shape(spark, tmp_path):
    # Made-up documents.
    documents = ['{"name": "Ham", "bread": "rye", "sauce": "mustard", "extras": ["egg", 3, "egg", null], "price": 4.5, "Name": "x"}',
                 ' {"sauce": [], "extras": {"a": 1}, "pastry": 7, "size": null} ', "{}", "[1]", '"text"', '{"name": "cut', None, "", "null",
                 '{"sauce": [["a"], "b"], "flavour": "12", "author": "Zo\\u00eb"}']
    rows = list(enumerate(documents))
    spark.createDataFrame(rows, "item_id long, document string").write.parquet(str(tmp_path / "menu_items.parquet"))
    got = {r.item_id: r.asDict() for r in menu_documents_load(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    empty = dict.fromkeys(["name", "bread", "sauce", "extras", "author", "pastry", "flavour", "size"]) | {"other_fields": []}
    assert got == {
        0: {"item_id": 0} | empty | {"name": "Ham", "bread": "rye", "sauce": ["mustard"], "extras": ["egg", "egg"], "other_fields": ["Name", "price"]},
        1: {"item_id": 1} | empty | {"sauce": []},
        2: {"item_id": 2} | empty,
        9: {"item_id": 9} | empty | {"sauce": ["b"], "flavour": "12", "author": "Zoë"}}
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert {r.item_id for r in rejected.collect()} == {3, 4, 5, 6, 7, 8}


def test_every_item_is_loaded_or_rejected(spark, sf001, tmp_path):
    loaded = {r.item_id: r.other_fields for r in menu_documents_load(spark, sf001, str(tmp_path / "out")).collect()}
    for item in spark.read.parquet(f"{sf001}/menu_items.parquet").collect():
        try:
            document = json.loads(item.document or "")
        except ValueError:
            document = None
        assert (item.item_id in loaded) == isinstance(document, dict)
