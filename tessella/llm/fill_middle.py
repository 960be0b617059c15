"""Rearrange documents for fill-in-the-middle training: the model sees both ends before the middle.

A text is a row of units: a word with the white space before it, or white space at the end.
Its UTF-8 bytes are read eight at a time as 64-bit words.  Arithmetic on a
whole word marks the bytes that end a unit; counting marks per word and adding
up the counts leads to the word that holds the n-th unit's end, and one
multiplication finds the byte inside it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessella.llm.batches import column_function, utf8
from tessella.session import read_table

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW7 = ~_HIGH
_SEVEN, _EIGHT, _TOP = np.uint64(7), np.uint64(8), np.uint64(56)
_PARTS = "<[PSM]>"


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a blank or one of the characters 9 to 13.

    Additions to the lower seven bits never carry into the next byte.
    """
    low, blank = words & _LOW7, words ^ _ONES * np.uint64(32)
    control = (low + _ONES * np.uint64(128 - 9)) & ~(low + _ONES * np.uint64(128 - 14))
    return (control & ~words | ~((blank & _LOW7) + _LOW7 | blank)) & _HIGH


def _nth_mark(marks: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The byte (0 to 7) that holds the nth mark (from 1) of each word."""
    up_to = (marks >> _SEVEN) * _ONES  # each byte counts the marks up to itself
    return np.bitwise_count(((nth - np.uint64(1)) * _ONES | _HIGH) - up_to & _HIGH)


class UnitIndex:
    """Where the units of some texts end."""

    def __init__(self, texts: list[bytes]):
        # A blank after each text ends its last word; every text starts at a 64-bit word.
        data = b"".join(t + b" " * (8 - len(t) % 8) for t in texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = np.concatenate([[0], np.cumsum(sizes // 8 + 1)])
        words = np.frombuffer(data, "<u8")
        spaces = _spaces(words)
        following = spaces >> _EIGHT
        following[:-1] |= spaces[1:] << _TOP
        self._marks = ~spaces & following & _HIGH
        # White space at the very end of a text is a unit of its own.
        last = self._starts[:-1] * 8 + sizes - 1
        last = last[(sizes > 0) & (spaces[last // 8] >> (last % 8 * 8 + 7).astype(np.uint64) & np.uint64(1) == 1)]
        self._marks[last // 8] |= np.uint64(128) << (last % 8 * 8).astype(np.uint64)
        self._ends = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])
        # Characters start at every byte that does not continue one (10xxxxxx).
        self._first_bytes = ~(words & ~(words << np.uint64(1))) & _HIGH
        self._characters = np.concatenate([[0], np.cumsum(np.bitwise_count(self._first_bytes), dtype=np.int64)])
        self.counts = self._ends[self._starts[1:]] - self._ends[self._starts[:-1]]

    def after(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes and how many characters the first ``units`` units of each text take."""
        first = self._starts[:-1]
        target = self._ends[first] + units
        some = units > 0
        at = np.where(some, np.searchsorted(self._ends, target) - 1, first)
        byte = _nth_mark(self._marks[at], np.where(some, target - self._ends[at], 1).astype(np.uint64))
        # The bytes up to and with that one; a shift by all 64 bits is not defined, so it goes in two steps.
        up_to = ~(~np.uint64(0) << (byte * np.uint64(8) + _SEVEN) << np.uint64(1))
        characters = self._characters[at] - self._characters[first] + np.bitwise_count(self._first_bytes[at] & up_to)
        return np.where(some, (at - first) * 8 + byte + 1, 0), np.where(some, characters, 0)


def _cuts():
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        draws = np.stack([one.to_numpy(), other.to_numpy()])
        for at in range(0, len(texts), 256):
            index = UnitIndex(texts[at:at + 256].to_pylist())
            chosen = np.sort(draws[:, at:at + 256] % (index.counts + 1), axis=0)
            (a, a_chars), (b, b_chars) = index.after(chosen[0]), index.after(chosen[1])
            found.append(np.stack([index.counts, a, b, a_chars, b_chars - a_chars]))
        columns = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["n", "first", "second", "prefix_chars", "middle_chars"])

    return cut


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Add ``n`` (units), ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` (replacing columns of these names).

    Of all texts, ``percent`` in a hundred are cut at two places between units.  Of these,
    ``suffix_first_percent`` in a hundred read ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the others
    ``<P>prefix<S>suffix<M>middle`` (``psm``).  The rest stay as they are (``plain``), as do empty texts and texts that
    hold one of the marks; null texts are empty.  All choices follow from the seed and the id alone, so rows that repeat
    an id and a text get the same output; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    data = utf8(F.col(f"`{text}`"))
    holds_mark = F.coalesce(F.col(f"`{text}`").rlike(_PARTS), F.lit(False))
    plain = (F.octet_length(data) == 0) | holds_mark | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = column_function(_cuts, "struct<n:bigint,first:bigint,second:bigint,prefix_chars:bigint,middle_chars:bigint>")
    kept = [c for c in docs.columns if c not in ("n", "form", "output", "prefix_chars", "middle_chars")]
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), data.alias("data"), form.alias("form"), cuts(data, draw(0), draw(1)).alias("cut"))
    part = lambda start, length: F.substring("data", start.cast("int") + 1, length.cast("int"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle = part(F.lit(0), first), part(first, second - first)
    suffix = part(second, F.octet_length("data") - second)
    mark = lambda name: F.lit(f"<{name}>".encode())
    output = (F.when(F.col("form") == "plain", F.col("data"))
              .when(F.col("form") == "psm", F.concat(mark("P"), prefix, mark("S"), suffix, mark("M"), middle))
              .otherwise(F.concat(mark("S"), suffix, mark("P"), prefix, mark("M"), middle)))
    characters = (F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars"))
    return found.select("row.*", "cut.n", "form", output.cast("string").alias("output"), *characters)


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The text as it was before ``fill_in_middle``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, _PARTS)
    in_order = lambda *places: F.concat(*(parts[i] for i in places))
    return F.when(form == "plain", output).when(form == "psm", in_order(1, 3, 2)).otherwise(in_order(2, 3, 1))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, with checksums for the outputs and the restored texts."""
    arranged = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    checksum = lambda c: F.sha2(c.cast("binary"), 256)
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
                           checksum(restored_text("output", "form")).alias("restored_sha256"))
