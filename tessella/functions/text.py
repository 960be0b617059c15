"""Text normalisation as JVM-side column expressions.

Accent stripping (canonical decomposition, then dropping non-spacing marks) has
no SQL function.  Instead of sending every document through Python, the effect
is compiled into one ``translate`` call: a table built once, by rule, from the
Unicode database maps every code point whose stripped decomposition differs
from itself.  Only two outcomes matter for the cleaning below, which blanks
every character that is not an ASCII letter or ``?.!`` right after: code points
that decompose to a single kept character, and code points that vanish (the
marks themselves).  No code point decomposes to several characters one of which
is kept, so ``translate``, which maps one code point to at most one, is exact.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


_KEPT = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ?.!,")

# A standard English stop-word list (179 lower-case words).
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be "
    "been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below "
    "to from up down in out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don don't should should've now d ll m o re ve y ain aren aren't "
    "couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't "
    "ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't "
    "weren weren't won won't wouldn wouldn't"
).split()


def _stripped(c: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", c) if unicodedata.category(ch) != "Mn")


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(matching, replacement) for ``translate``: mapped code points first, then deleted ones."""
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        c = chr(cp)
        s = _stripped(c)
        if s == c:
            continue
        if s == "":
            deleted.append(c)
        elif any(ch in _KEPT for ch in s):
            if len(s) != 1:
                raise ValueError(f"U+{cp:04X} decomposes to several kept characters")
            mapped_from.append(c)
            mapped_to.append(s)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def strip_accents(c: Column) -> Column:
    """Decompose and drop non-spacing marks, as far as ASCII letters and ``?.!,`` are concerned.

    Marks vanish and accented Latin letters become their base letters; other
    decomposable characters may keep their accents (they are not ASCII either way).
    """
    matching, replacement = accent_table()
    return F.translate(c, matching, replacement)


def clean_tokens(c: Column) -> Column:
    """The tokens of :func:`clean_text`, as an array.

    In order: lower-case; strip accents; blank every character other than ASCII
    letters and ``? . !`` (outer white space and ``,``/``¿`` included); put
    spaces around ``? . !``.  Every space-separated piece is now either one
    punctuation mark or a maximal run of letters, so deleting one- and
    two-letter words is dropping such pieces, and empty pieces vanish too.
    """
    s = strip_accents(F.lower(c))
    s = F.regexp_replace(s, r"[^a-zA-Z?.!]", " ")
    s = F.regexp_replace(s, r"([?.!])", " $1 ")
    return F.filter(F.split(s, " "), lambda t: (F.length(t) > 2) | t.isin("?", ".", "!"))


def clean_text(c: Column) -> Column:
    """Normalise review text for modelling.

    In order: lower-case; strip outer white space; strip accents; put spaces
    around ``? . ! , ¿``; blank every character other than ASCII letters and
    ``? . !``; delete words (maximal letter runs) of one or two letters; join
    the remaining pieces with single spaces.
    """
    return F.array_join(clean_tokens(c), " ")


def remove_stopwords(c: Column, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from single-space-separated text, keeping order and repeats."""
    return F.array_join(drop_stopwords(F.split(c, " "), words), " ")


def drop_stopwords(tokens: Column, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens that are not stop words (nor empty), in order with repeats.

    The membership test is an ``IN`` list, which the optimiser turns into a
    hash-set lookup.
    """
    stop = list(dict.fromkeys(words))
    return F.filter(tokens, lambda t: (t != "") & ~t.isin(*stop))
