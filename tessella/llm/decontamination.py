"""Find passages of benchmark items in documents by a prefix-filtered containment join.

Every item is cut into windows of consecutive words.  A document can contain a
window only if it contains all of the window's words, so one necessary word is
enough to find candidates: the window's rarest one, by its count over all
documents.  A candidate must fit into the document at the position the word
implies, and is then compared word by word.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessella.llm.batches import column_function, utf8
from tessella.session import read_table

# Bytes that belong to words, after lower-casing: digits, a-z and everything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

RESULT = "struct<n_words:bigint,hits:array<struct<start:bigint,length:bigint>>,items:array<string>>"


def alphanumeric_words(data: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return data.translate(_WORD_BYTES).split()


def item_windows(text: bytes, size: int) -> list[tuple[bytes, ...]]:
    """All windows of ``size`` consecutive words; a shorter item is one window."""
    tokens = alphanumeric_words(text)
    return list(dict.fromkeys(tuple(tokens[i:i + size]) for i in range(max(1, len(tokens) - size + 1)))) if tokens else []


def corpus_counts(docs: DataFrame, text: str, wanted: frozenset[bytes]) -> Counter:
    """How often each wanted word occurs in all documents (at most one row per wanted word is collected)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for data in batch.column(0).to_pylist():
                seen.update(filter(wanted.__contains__, alphanumeric_words(data)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = docs.select(utf8(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return Counter({bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()})


def _finder(index: dict[bytes, list[tuple[int, tuple[bytes, ...], list[str]]]]):
    def find(data: bytes, known: dict | None) -> dict:
        tokens = alphanumeric_words(data)
        covered = [(h["start"], h["start"] + h["length"]) for h in known["hits"]] if known else []
        items = set(known["items"]) if known else set()
        for at, token in enumerate(tokens):
            for offset, window, owners in index.get(token, ()):
                start, end = at - offset, at - offset + len(window)
                if start >= 0 and end <= len(tokens) and tuple(tokens[start:end]) == window:
                    covered.append((start, end))
                    items.update(owners)
        merged: list[list[int]] = []
        for start, end in sorted(covered):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return {"n_words": len(tokens), "hits": [{"start": a, "length": b - a} for a, b in merged], "items": sorted(items)}

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 10, into: str = "passages", slice_bytes: int = 4 << 20) -> DataFrame:
    """Add a column with the benchmark passages that each document contains.

    ``into`` (replacing a column of that name) holds the number of words, the
    disjoint word ranges covered by any item window, and the ids of the items
    with such windows as sorted strings.  Null or empty texts have no words.  Items without
    words are never found; passages of items without an id are, but name no item.  Repeated items count once.  Items are
    looked up in slices of about ``slice_bytes`` of text, so a benchmark of any
    size is handled in as many passes over the documents as it needs.  A task holds one
    slice's windows at a time, which take about 60 times its bytes.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), utf8(item_text).alias("text")).groupBy("text").agg(F.collect_set("item").alias("items"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = size // slice_bytes + 1
    result = docs.withColumn(into, F.lit(None).cast(RESULT))
    for k in range(slices):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for row in items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect():
            for w in item_windows(bytes(row.text), window):
                owners[w].update(row["items"])
        counts = corpus_counts(docs, text, frozenset(token for w in owners for token in w))
        index: dict[bytes, list] = defaultdict(list)
        for w, ids in owners.items():
            if all(counts[token] for token in w):
                rarest = min(range(len(w)), key=lambda i: (counts[w[i]], w[i], i))
                index[w[rarest]].append((rarest, w, sorted(ids)))
        shared = docs.sparkSession.sparkContext.broadcast(dict(index))

        def start(shared=shared):
            find = _finder(shared.value)
            kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                              ("items", pa.list_(pa.string()))])
            return lambda data, known: pa.array(map(find, data.to_pylist(), known.to_pylist()), kind)

        result = result.withColumn(into, column_function(start, RESULT)(utf8(text), F.col(into)))
    return result


def without_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark passage, with their own columns."""
    name = "passages_" + "_".join(docs.columns)
    return find_passages(docs, benchmark, into=name, **options).where(F.size(F.col(name)["hits"]) == 0).drop(name)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, by windows of ten words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    hit = F.aggregate("passages.hits", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return found.select("doc_id", F.col("passages.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("passages.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
