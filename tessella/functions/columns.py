"""Column expressions shared by the jobs.

All of these build JVM-side expressions, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: ASCII blanks, tabs, line breaks, vertical tab and form feed.
_WS_CHARS = " \t\n\r\f\x0b"
# Whole texts that are numbers: digits with an optional sign, and those with a fraction.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space (plain ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or all-white-space text; otherwise the stripped text."""
    s = strip_ws(c)
    return F.when(s != "", s)


def parse_int(c: str | Column, type_: str = "int") -> Column:
    """Strictly parse stripped text as a base-10 integer of ``type_``.

    Null for null or blank text and for anything that is not wholly an integer
    (``'4.0'``, ``'n/a'``) or that overflows the target type.  The digits are
    matched first, as a cast alone ignores control characters around them.
    """
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(type_))


def parse_decimal(c: str | Column, type_: str = "double") -> Column:
    """Strictly parse stripped text as a number of ``type_``.

    Only digits with an optional sign and fraction count; forms that a cast
    would also take, such as ``'NaN'``, ``'Infinity'``, ``'7.5f'`` or ``'1e3'``, give null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(type_))


def lenient_number(c: str | Column, type_: str) -> Column:
    """Read a number from text; text that is not a number becomes null.

    Integer targets accept a fractional form and truncate it (``'39.1'`` gives
    39), the way non-ANSI casts did; other targets use ``try_cast``.
    """
    if type_ in ("int", "bigint", "long", "smallint", "tinyint"):
        return F.coalesce(parse_int(c, type_), parse_decimal(c).try_cast(type_))
    return parse_decimal(c, type_)


def null_if_marker(c: str | Column, markers: tuple[str, ...] = ("\\N",)) -> Column:
    """Null when the text equals one of the null markers (``\\N``, ``NA``, ...)."""
    col = _col(c)
    return F.when(~col.isin(*markers) | col.isNull(), col)


def keyword(c: str | Column, ignore_above: int = 256) -> Column:
    """The exact text when at most ``ignore_above`` code points long, else null.

    This is how an untokenised keyword field indexes text: empty strings are
    values, longer texts have no keyword, and nothing is trimmed or folded.
    """
    col = _col(c)
    return F.when(F.length(col) <= ignore_above, col)


def lower_strip(c: str | Column) -> Column:
    """Lower-case and strip outer white space."""
    return strip_ws(F.lower(_col(c)))


def split_ws(c: str | Column) -> Column:
    """Split on runs of Unicode white space and drop empty pieces."""
    return F.array_remove(F.split(_col(c), r"(?U)\s+"), "")


def split_spaces(c: str | Column) -> Column:
    """Split on every single space; empty pieces between double spaces are kept."""
    return F.split(_col(c), " ")


def code_points(c: str | Column) -> Column:
    """The characters of a text as an array of one-code-point strings."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)(.)"), 1)


def path_part(c: str | Column, sep: str, index: int) -> Column:
    """One piece of a path; negative indexes count from the end (1-based)."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index))


def argmax(c: str | Column) -> Column:
    """Zero-based position of the largest array element (first on ties)."""
    col = _col(c)
    return (F.array_position(col, F.array_max(col)) - 1).cast("int")


def threshold(c: str | Column, t: float = 0.5) -> Column:
    """Class 1 when a probability is at least ``t``."""
    return (_col(c) >= F.lit(t)).cast("int")


def unit_hash(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the keys.

    It depends only on the keys and the seed, never on partitioning, so samples
    and splits built on it are the same however the data is laid out.
    """
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    return h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
