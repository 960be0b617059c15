"""Find phrases whose words keep company more often than chance, by dynamic itemset counting.

The documents are dealt into shards that are scanned in turn, again and again.  Words are counted
from the start.  A longer phrase joins in as soon as both phrases that are one word shorter have been
seen often enough, while those may still be being counted, and leaves after one full cycle: it has then
met every document once.  So all lengths are counted side by side.

The scans count phrases by number, in NumPy arrays.  Different phrases may share a number, so a last scan
spells out the phrases found and counts them by their words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessella.llm.batches import stored, utf8
from tessella.session import new_workspace, read_table

# A-Z become a-z; the characters that end a piece of text become full stops.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
# Texts are read about this many bytes at a time.
_CHUNK = 1 << 20
# Frequent phrases are marked in a bitmap of this many bits (8 MB), whatever the size of the corpus.
_MARK_BITS = 26
_MARK_BYTES = 1 << _MARK_BITS - 3
# Phrases a task gathers before it hands their counts on, and phrases it spells out before it does.
_HELD, _SPELT = 1 << 22, 1 << 19
# Text behind one range of phrase numbers, whose counts are added up in one task.
_RANGE_BYTES = 32 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordNumbers(dict):
    """32-bit numbers of words, remembered up to a size; full stops have number 0."""

    held = 0

    def __missing__(self, word: bytes) -> int:
        if word == b".":
            return 0
        if self.held > 32 << 20:
            self.clear()
            self.held = 0
        self.held += len(word) + 100
        self[word] = found = xxhash.xxh32_intdigest(word, 42) or 1
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Groups and words of some texts, with full stops between pieces; no piece is spread over two lists."""
    for batch in batches:
        texts = defaultdict(list)
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[group].append(text)
        for group, some in texts.items():
            data = b".".join(some).translate(_PLAIN)
            start = 0
            while start < len(data):
                end = data.find(b".", start + _CHUNK)
                end = len(data) if end < 0 else end
                yield group, data[start:end].replace(b".", b" . ").split()
                start = end + 1


def _squeezed(bitmap: np.ndarray) -> bytes:
    return pa.Codec("zstd").compress(bitmap.tobytes(), asbytes=True)


def _expanded(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data, size), np.uint8)


class _Marks:
    """Bitmaps of the phrases seen often enough (``frequent``), and of those that got there within the last cycle (``fresh``).

    A mark may stand for several phrases.  It then counts from the first of them on, so that every phrase
    built on it still gets one full cycle.
    """

    def __init__(self, frequent: np.ndarray, fresh: np.ndarray):
        self.bitmaps = [_squeezed(frequent), _squeezed(fresh)]

    def opened(self) -> list[np.ndarray]:
        return [_expanded(b, _MARK_BYTES) for b in self.bitmaps]


def _marked(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    at = phrases >> np.uint64(64 - _MARK_BITS)
    return (bitmap[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & np.uint8(128)).astype(bool)


def _phrases(group: str, words: np.ndarray, longest: int, frequent: np.ndarray, fresh: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the phrases from each word on, whether all shorter ones within are frequent, and whether one of these is fresh."""
    numbers = words.astype(np.uint64)
    mixed = lambda seen, word: ((seen ^ seen >> np.uint64(32)) + word) * _ODD
    seen, possible, recent = mixed(np.full(1, xxhash.xxh64_intdigest(group.encode(), 42), np.uint64), numbers), words != 0, np.zeros(len(words), bool)
    for length in range(1, longest + 1):
        yield length, seen, possible, recent
        possible, recent = possible & _marked(frequent, seen), recent | _marked(fresh, seen)
        possible, recent = possible[:-1] & possible[1:], recent[:-1] | recent[1:]
        if not possible.any():
            return
        seen = mixed(seen[:-1], numbers[length:])


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte: first all lowest bytes, and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    pairs = np.sort(keys.astype(np.uint64) << np.uint64(32) | counts)
    keys = (pairs >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(pairs & np.uint64(0xFFFFFFFF), first)


_COUNTS = "range int, step int, keys binary, counts binary, marks binary"


def _count_rows(at: int, step: int, keys: np.ndarray, counts: np.ndarray, marks: bytes | None) -> pa.RecordBatch:
    columns = [pa.array([at], pa.int32()), pa.array([step], pa.int32()), *(pa.array([b], pa.binary()) for b in (_packed(np.diff(keys, prepend=np.uint32(0))), _packed(counts), marks))]
    return pa.RecordBatch.from_arrays(columns, ["range", "step", "keys", "counts", "marks"])


def _scan(marks, step: int, shards: int, longest: int, least: int, range_bits: int):
    """Counts the phrases that are due in one step, by ranges of their numbers."""

    def handed_on(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(found) >> np.uint64(32 - range_bits), return_counts=True)
        ranges = (keys >> np.uint64(32)).astype(np.int64)
        ends = np.flatnonzero(np.diff(ranges, append=-1)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            # Counts matter up to the threshold only.
            yield _count_rows(int(ranges[start]), step, keys[start:end].astype(np.uint32), np.minimum(counts[start:end], least), None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps, found, held = marks.value.opened(), [], 0
        for batch in batches:
            for group, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for length, phrases, possible, recent in _phrases(group, np.frombuffer(data.as_buffer(), "<u4"), longest, *bitmaps):
                    due = phrases[possible & recent if length > 1 else possible] if length > 1 or step < shards else phrases[:0]
                    found.append(due)
                    held += len(due)
                if held > _HELD:
                    yield from handed_on(found)
                    found, held = [], 0
        if held:
            yield from handed_on(found)

    return count


def _add_up(step: int, least: int, range_bits: int):
    """Adds up one range: the counts of this step, and marks for phrases with ``least`` occurrences within the last cycle."""

    def add(rows: pa.Table) -> pa.Table:
        at = rows["range"][0].as_py()
        parts = [(s, np.cumsum(_unpacked(k), dtype=np.uint32), _unpacked(c)) for s, k, c in zip(*(rows[c].to_pylist() for c in ("step", "keys", "counts")))]
        joined = lambda some: _added(*(np.concatenate([p[i] for p in some]) for i in (1, 2)))
        now = [p for p in parts if p[0] == step]
        keys, counts = joined(now) if now else (np.zeros(0, np.uint32),) * 2
        cycle, totals = joined([(step, keys, np.minimum(counts, least)), *(p for p in parts if p[0] < step)])
        bits = np.zeros(1 << _MARK_BITS - range_bits, bool)
        bits[cycle[totals >= least] >> np.uint32(32 - _MARK_BITS + range_bits)] = True
        marks = _squeezed(np.packbits(bits)) if bits.any() else None
        return pa.Table.from_batches([_count_rows(at, step, keys, np.minimum(counts, least), marks)])

    return add


_SPELT_COUNTS = "range int, group string, length int, phrases array<binary>, counts array<bigint>"


def _spell(marks, longest: int, ranges: int):
    """Counts the marked phrases by their words, one row for all phrases of a range; length 0 stands for all words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, _), numbers, found = marks.value.opened(), _WordNumbers(), defaultdict(Counter)

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (group, length), some in found.items():
                at = np.fromiter(map(xxhash.xxh32_intdigest, some), np.int64, len(some)) % ranges
                order = np.argsort(at, kind="stable")
                held, starts = np.unique(at[order], return_index=True)
                ends = pa.array([*starts, len(some)], pa.int32())
                lists = (pa.ListArray.from_arrays(ends, pa.array(list(values), kind).take(pa.array(order))) for values, kind in ((some, pa.binary()), (some.values(), pa.int64())))
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array([group] * len(held), pa.string()), pa.array([length] * len(held), pa.int32()), *lists],
                                                 ["range", "group", "length", "phrases", "counts"])
            found.clear()

        for group, words in _chunks(batches):
            for length, phrases, possible, _ in _phrases(group, numbers.of(words), longest, frequent, frequent):
                if length == 1:
                    found[group, 0][b""] += int(possible.sum())
                chosen = compress(zip(*(islice(words, i, None) for i in range(length))), (possible & _marked(frequent, phrases)).tolist())
                found[group, length].update(map(b" ".join, chosen))
            if sum(map(len, found.values())) > _SPELT:
                yield from handed_on()
        yield from handed_on()

    return spell


def _sum_spelt(least: int):
    """Adds up the counts of one range's phrases, and keeps those with ``least`` occurrences."""

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        of = pc.list_parent_indices(rows["phrases"])
        flat = pa.table({"group": rows["group"].take(of), "length": rows["length"].take(of), "phrase": pc.list_flatten(rows["phrases"]), "n": pc.list_flatten(rows["counts"])})
        summed = flat.group_by(["group", "length", "phrase"]).aggregate([("n", "sum")]).rename_columns(["group", "length", "phrase", "n"])
        return summed.filter((pc.field("length") == 0) | (pc.field("n") >= least))

    return add


def _number_words(shards: int):
    """The words of the texts as numbers, dealt into shards."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, first = _WordNumbers(), TaskContext.get().partitionId()
        for i, (group, words) in enumerate(_chunks(batches), first):
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.string()), pa.array([numbers.of(words).astype("<u4").tobytes()], pa.binary()),
                                              pa.array([i % shards], pa.int32())], ["group", "words", "shard"])

    return number


def frequent_phrases(docs: DataFrame, group: str, text: str, least: int = 100, longest: int = 5, shards: int = 3) -> DataFrame:
    """``group``, ``length``, ``phrase`` and ``n`` for phrases of up to ``longest`` words with ``least`` occurrences in their group.

    ASCII letters are lowered.  Texts are cut at ``. , ; : ! ?`` and line ends, and these pieces at blanks and tabs; phrases
    stay within a piece, and overlapping ones count.  Length 0 (an empty phrase) has the number of all words.  Null
    texts are empty, null groups are ``und``.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "phrase-shards")
    texts = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("group"), utf8(F.col(f"`{text}`")).alias("text"))
    texts.mapInArrow(_number_words(shards), "group string, words binary, shard int").write.partitionBy("shard").parquet(folder)
    rows = spark.read.schema("group string, words binary, shard int").parquet(folder)
    size = rows.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    range_bits = min(20, max(6, (size // shards // _RANGE_BYTES).bit_length()))
    frequent, newly, counts = np.zeros(_MARK_BYTES, np.uint8), [], []
    for step in range(shards * longest):
        fresh = np.bitwise_or.reduce([np.zeros_like(frequent), *newly[-shards:]])
        if step >= shards and not fresh.any():
            break
        marks = spark.sparkContext.broadcast(_Marks(frequent, fresh))
        found = rows.where(F.col("shard") == step % shards).select("group", "words").mapInArrow(_scan(marks, step, shards, longest, least, range_bits), _COUNTS)
        for earlier in counts[1 - shards:] if shards > 1 else []:
            found = found.unionByName(earlier)
        counts.append(stored(found.groupBy("range").applyInArrow(_add_up(step, least, range_bits), _COUNTS), "phrase-counts"))
        marks.destroy()  # the step's result is stored
        newly.append(np.zeros_like(frequent))
        # At most the 8 MB of a bitmap come back, compressed.
        width = _MARK_BYTES >> range_bits
        for at, data in counts[-1].where("marks is not null").select("range", "marks").collect():
            newly[-1][at * width:(at + 1) * width] = _expanded(bytes(data), width)
        newly[-1] &= ~frequent
        frequent |= newly[-1]
    marks = spark.sparkContext.broadcast(_Marks(frequent, frequent))
    spelt = texts.mapInArrow(_spell(marks, longest, 1 << range_bits), _SPELT_COUNTS).groupBy("range").applyInArrow(_sum_spelt(least), "group string, length int, phrase binary, n bigint")
    return stored(spelt.withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def collocations(phrases: DataFrame, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each group by how much more often they occur than their two parts would meet by chance.

    ``phrases`` is a table from ``frequent_phrases``.  A phrase ``a`` times in ``n`` words, cut into parts with ``l`` and ``r``
    occurrences, scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts, the earliest of equal ones.  Phrases that
    only occur inside one longer phrase are left out.  Ties in score go by occurrences, then by phrase.
    """
    longer = phrases.where("length > 1")
    inside = (longer.where("length > 2").select("group", "n", F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("n").alias("most")))
    counts = lambda side, n: phrases.where("length > 0").select("group", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = (longer.select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)")})
            .join(counts("first", "l"), ["group", "first"]).join(counts("rest", "r"), ["group", "rest"])
            .join(phrases.where("length = 0").select("group", F.col("n").alias("total")), "group"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * F.col("n").cast("decimal(15,0)") * exact("total")).withColumn("below", exact("l") * exact("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", "total"))
    scored = cuts.groupBy("group", "phrase").agg(F.first("n").alias("a"), lowest.alias("lowest"))
    kept = scored.join(inside, ["group", "phrase"], "left").where("most is null or most < a").select(
        "group", "phrase", "a", "lowest.l", "lowest.r", F.col("lowest.total").alias("n"), "lowest.score")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words per language, among those with 100 occurrences."""
    found = collocations(frequent_phrases(read_table(spark, data_dir, "documents"), "lang", "text"))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
