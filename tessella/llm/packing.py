"""Pack token sequences into as few fixed-size training sequences as possible.

Best-fit decreasing: longest first, each item goes into the open sequence with
the least room that still holds it.  Items of equal length are interchangeable, so
the order of packing depends only on how many items have each length.  The plan is
made from that histogram, with a segment tree over remaining capacities that finds the
tightest open sequence in logarithmic time, and then applied to all items in parallel.
"""

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tessella.llm.batches import column_function, schema_with, stored, utf8
from tessella.session import read_table

# How byte-level BPE splits text before merging: contractions, letters, digits, other characters, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}


class TextEncoder:
    """Token ids (little-endian, 32 bits) of texts.

    Ordinary texts take a faster encoder with the tokenizer's own vocabulary; those that hold a special token, the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        letters = _byte_alphabet()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if token not in added}
        self._ordinary = Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self._special.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self._ordinary.encode_to_numpy(text, disallowed_special=()).tobytes()


def token_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary, 32-bit little-endian) of every document.

    A document's ids end with ``end_id``.  Longer documents are cut into pieces of
    ``capacity`` ids, of which the first may be shorter.  Null and empty texts give the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                row, piece, start, ids = [], [], [], []
                for i, data in enumerate(batch.column(1)[at:at + 256].to_pylist(), at):
                    encoded = encoder.encode(data.decode("utf-8", "replace")) + end
                    n = len(encoded) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i), piece.append(k), start.append(a), ids.append(encoded[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


class OpenCapacities:
    """A segment tree over 0..capacity that finds the smallest marked value from a given one on."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.marked = [False] * (2 * self.leaves)

    def mark(self, value: int, on: bool) -> None:
        at = value + self.leaves
        self.marked[at] = on
        while at > 1:
            at //= 2
            self.marked[at] = self.marked[2 * at] or self.marked[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        at = least + self.leaves
        while not self.marked[at]:
            while at & 1:  # a right child: go up
                at //= 2
            if at == 0:
                return None
            at += 1
            if at & (at - 1) == 0:  # past the last value
                return None
        while at < self.leaves:
            at = 2 * at if self.marked[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where items go, by length and by rank among the items of that length.

    Rows: length, first rank, items per sequence, first sequence, offset there.  Items from
    the first rank on fill consecutive sequences with so many items each.
    """
    plan, bins = [], 0
    open_bins: dict[int, list[tuple[int, int]]] = {room: [] for room in range(capacity + 1)}
    tree = OpenCapacities(capacity)

    def put(room: int, first: int, count: int) -> None:
        if count and room:
            open_bins[room].append((first, count))
            tree.mark(room, True)

    for length in sorted(histogram, reverse=True):
        rank, items = 0, histogram[length]
        while rank < items:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, bins
                count = -(-(items - rank) // (capacity // length))
                bins += count
            else:
                first, count = open_bins[room].pop()
                if not open_bins[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(count, (items - rank) // each)
            if full:
                plan.append((length, rank, each, first, capacity - room))
                rank += full * each
                put(room - each * length, first, full)
            if full < count and (rest := min(items - rank, each)):
                plan.append((length, rank, rest, first + full, capacity - room))
                rank += rest
                put(room - rest * length, first + full, 1)
                full += 1
            put(room, first + full, count - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(items: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (replacing columns of these names) to items of 1 to ``capacity`` tokens.

    Sequences are filled without gaps from offset 0.
    """
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    inner = items.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)),
                         F.col(f"`{length}`").cast("bigint").alias("size"), F.spark_partition_id().alias("part"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            order = np.argsort(sizes, kind="stable")
            counts = np.bincount(sizes, minlength=capacity + 1)
            rank = np.empty(len(sizes), np.int64)
            rank[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank + seen[sizes])], [*batch.schema.names, "rank"])
            seen += counts

    numbered = stored(inner.mapInArrow(number, schema_with(inner, "rank")), "packing")
    counts = numbered.groupBy("size", "part").agg(F.count("*").alias("n"))
    # At most one row per length reaches the driver.
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(histogram, capacity)
    # A stored table: Spark sees its size, and as long as it is small joins it without moving the items.
    before = stored(counts.select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("before")), "packing-ranks")
    shared = items.sparkSession.sparkContext.broadcast(plan)

    def start():
        rows = shared.value
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        keys = rows[:, 0] << 48 | rows[:, 1]

        def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
            size, rank = sizes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
            _, first_rank, each, first, offset = rows[np.searchsorted(keys, size << 48 | rank, side="right") - 1].T
            return pa.StructArray.from_arrays([pa.array(first + (rank - first_rank) // each), pa.array(offset + (rank - first_rank) % each * size)],
                                              ["sequence_id", "offset"])

        return place

    place = column_function(start, "struct<sequence_id:bigint,offset:bigint>")
    placed = numbered.join(before, ["size", "part"]).withColumn("place", place("size", F.col("rank") + F.col("before")))
    return placed.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their token ids and places in the packed sequences."""
    return pack(token_pieces(docs, doc_id, text, tokenizer_file, capacity), "length", capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the vocabulary in ``TOKENIZER_DIR``; checksums stand for the ids."""
    packed = packed_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
