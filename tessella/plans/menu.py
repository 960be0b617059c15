"""Menu documents: JSON objects whose fields and types vary, loaded into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import new_workspace, read_table

TEXT_FIELDS = ["name", "bread", "author", "pastry", "flavour", "size"]
LIST_FIELDS = ["sauce", "extras"]


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _text(value: Column) -> Column:
    """The text of a JSON value; null if it is missing or not text."""
    return F.when(_is_text(value), F.try_variant_get(value, "$", "string"))


def _texts(value: Column) -> Column:
    """The texts of a JSON list, or a single text as a list of one; null for any other value."""
    items = F.filter(F.try_variant_get(value, "$", "array<variant>"), lambda x: F.coalesce(_is_text(x), F.lit(False)))
    return (F.when(_is_text(value), F.array(_text(value)))
            .when(F.schema_of_variant(value).startswith("ARRAY<"), F.transform(items, lambda x: F.try_variant_get(x, "$", "string"))))


def typed_documents(items: DataFrame) -> DataFrame:
    """Items with their documents' known fields and the sorted names of all others.

    ``fields`` is null where the document is null, broken or no JSON object.
    """
    fields = F.try_variant_get(F.try_parse_json("document"), "$", "map<string,variant>")
    parsed = items.withColumn("fields", F.when(F.schema_of_variant(F.try_parse_json("document")).startswith("OBJECT<"), fields))
    known = F.array(*map(F.lit, TEXT_FIELDS + LIST_FIELDS))
    columns = {f: _text(F.try_element_at("fields", F.lit(f))) for f in TEXT_FIELDS}
    columns |= {f: _texts(F.try_element_at("fields", F.lit(f))) for f in LIST_FIELDS}
    return parsed.withColumns(columns | {"other_fields": F.array_sort(F.array_except(F.map_keys("fields"), known))})


def menu_documents_load(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Append the menu's documents to a collection and read the collection back.

    Items without a JSON object go to the folder ``rejected`` beside it, with their text.
    """
    root = collection or new_workspace(spark, "menu_documents")
    typed = typed_documents(read_table(spark, data_dir, "menu_items"))
    columns = ["item_id", "name", "bread", "sauce", "extras", "author", "pastry", "flavour", "size", "other_fields"]
    typed.where("fields is not null").select(*columns).write.mode("append").parquet(f"{root}/documents")
    typed.where("fields is null").select("item_id", "document").write.mode("append").parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/documents")
