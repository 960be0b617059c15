"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

Two 64-bit fingerprints that differ in at most ``k`` bits agree in at least
``8 - k`` of their 8 bytes, each at its own position.  An inverted index has lists of fingerprints with the
same bytes at the same positions.  For each pair that meets in a list, the shared bytes of all positions are
tallied; pairs below the guaranteed minimum go, and the others are verified by their number of differing bits.

A list stands for several positions at once, as single bytes have 256 values only and their lists would grow with the corpus:
``k`` bits touch at most ``k`` of ``k + 2`` groups of positions, so two whole groups are always shared.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from tessella.llm.batches import column_function, stored, utf8, words
from tessella.llm.components import components
from tessella.session import read_table

_HASH_SEED = 42


def simhash(data: bytes, shingle: int = 3) -> int:
    """Fingerprint of all shingles, repeats included; a bit is set if more than half of the hashes have it."""
    tokens = words(data)
    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle + 1)
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(shingle)))) if n > 1 or len(tokens) == shingle else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(_HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: str, shingle: int = 3):
    """Column of SimHash fingerprints as signed longs; null and empty texts have 0."""
    return column_function(lambda: lambda texts: pa.array((simhash(t, shingle) for t in texts.to_pylist()), pa.int64()), "bigint")(utf8(text))


def _index_masks(max_bits: int) -> list[int]:
    """For each kind of list, the bits of its byte positions, as signed longs."""
    groups = np.array_split(np.arange(8), min(8, max_bits + 2))
    kinds = combinations(groups, len(groups) - max_bits)
    return [int(np.where(np.isin(np.arange(8), np.concatenate(kept)), 0xFF, 0).astype(np.uint8).view("<i8")[0]) for kept in kinds]


def fingerprint_links(prints: DataFrame, fingerprint: str, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints with at most ``max_bits`` differing bits (0 to 7), each once."""
    lists = F.array(*(F.struct(F.lit(i).alias("list"), F.col("a").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(_index_masks(max_bits))))
    entries = prints.select(F.col(fingerprint).alias("a")).distinct().select("a", F.inline(lists))
    met = entries.join(entries.withColumnRenamed("a", "b"), ["list", "bytes"]).where("a < b").withColumn("differing", F.col("a").bitwiseXOR(F.col("b")))
    shared = sum((F.col("differing").bitwiseAND(F.lit(0xFF << 8 * at if at < 7 else -(1 << 56))) == 0).cast("int") for at in range(8))
    return met.where(shared >= 8 - max_bits).where(F.bit_count("differing") <= max_bits).select("a", "b").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row."""
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(utf8(text)).alias("text_hash"),
                                fingerprints(text, shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(fingerprint_links(prints, "fingerprint", max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    linked = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group of linked documents) per row.

    Equal fingerprints are linked, those of empty documents too.  Repeated ids give
    repeated rows; ids may be null, and a group with none but null ids has a null ``component_id``.
    """
    return _grouped(docs, doc_id, text, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of each group, with its own columns.

    Rows that repeat its id and text go too.  In a group with none but null ids, one row of each different text stays.
    """
    groups = _grouped(docs, doc_id, text, shingle, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*own, F.col(doc_id).alias("own_id"), F.xxhash64(utf8(text)).alias("own_hash")).join(
        kept, (F.col("own_hash") == F.col("kept_hash")) & F.col("own_id").eqNullSafe(F.col("kept_id")), "left_semi")
    copy = F.row_number().over(Window.partitionBy("own_hash", "own_id").orderBy("own_id"))
    return rows.withColumn("copy", copy).where("copy = 1").select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
