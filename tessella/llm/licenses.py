"""Find license notices in texts by conditional compression.

Blocks of words that may hold a notice are compressed with each known notice as a raw zstandard
dictionary, which ranks the notices by the bytes they save.  From the top of that ranking down, exact
differences in wording confirm or reject each notice.
"""

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessella.llm.batches import column_function, utf8
from tessella.session import read_table

_GNU = {"GPL": ("GNU General Public License", ("2.0", "3.0")), "AGPL": ("GNU Affero General Public License", ("3.0",)),
        "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0"))}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_wordings(short: str, title: str, version: str) -> tuple[str, ...]:
    number = version.removesuffix(".0")
    return (f"This work is licensed under the {title}, version {number}.", f"{title} as published by the Free Software Foundation, either version {number} of the License",
            *(f"{name} {v}" for name in (title, short) for v in dict.fromkeys((f"version {number}", f"version {version}", f"v{number}", f"v{version}", f"v. {number}", number, version))),
            *dict.fromkeys((f"{short}v{number}", f"{short}v{version}", f"{short}-{number}", f"{short}-{version}")),
            *(f"SPDX-License-Identifier: {short}-{version}{end}" for end in ("-only", "-or-later", "+")))


# Wordings of common license notices and of passages that only one license's text has, by SPDX identifier.
# "BSD" is the first line that all licenses of that family share.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "BSD-2-Clause": ("other materials provided with the distribution. This software is provided by the copyright holders and contributors as is",),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.",
                     "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "MIT": ("Released under the MIT License.", "MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"),
    **{f"{short}-{version}": _gnu_wordings(short, title, version) for short, (title, versions) in _GNU.items() for version in versions},
    **{f"CC-{short}-4.0": (f"This work is licensed under a Creative Commons {title} 4.0 International License.", f"Creative Commons {title} 4.0", f"Licensed under CC {short} 4.0.",
                           f"CC {short} 4.0", f"creativecommons.org/licenses/{short.lower()}/4.0") for short, title in _CREATIVE_COMMONS.items()},
}
NOTICES = {name: (*wordings, f"SPDX-License-Identifier: {name}", f"License: {name}") for name, wordings in NOTICES.items()}
# Every notice has one of these words, so other places need no compression.
_NOTICE_WORD = re.compile(r"licen[cs]e|permission|distribution|creative|\bcc\b|gpl", re.IGNORECASE)
_WORD = re.compile(r"\w+(?:-\w+|(?<=\d)\.\d+)*")
_FOUND = "array<struct<line:int,license:string,saved_bytes:int,missing:array<string>,added:array<string>>>"


def _plain(word: str) -> str:
    return word.lower().replace("licence", "license")


def fixed_words(notice: str) -> set[str]:
    """Words that tell licenses apart, which no change may concern: names, numbers and those that mark a notice."""
    return {_plain(w) for i, w in enumerate(_WORD.findall(notice)) if i and w[0].isupper() or re.search(r"\d", w) or _NOTICE_WORD.search(w)}


def wording_differences(notice: list[str], words: list[str], at: int, most: int, fixed: set[str]) -> tuple[int, int, list[str], list[str]] | None:
    """The closest run of words that holds word ``at``: start, end, the notice's words it lacks and words it has besides.

    None if there is no run with at most ``most`` such words, none of them fixed.
    """
    # By end of the run so far: changes, minus its start, words missing and added.
    runs = {j: (0, -j, (), ()) for j in range(at + 1)}
    for i, known in enumerate(notice):
        longer = {}
        for j, (n, start, missing, added) in runs.items():
            if j < len(words) and words[j] == known:
                longer[j + 1] = min(longer.get(j + 1, (most + 1,)), (n, start, missing, added))
            if n < most and known not in fixed:
                longer[j] = min(longer.get(j, (most + 1,)), (n + 1, start, (*missing, known), added))
        if i + 1 < len(notice):
            for j in range(min(longer, default=0), len(words)):
                if j in longer and longer[j][0] < most and words[j] not in fixed:
                    n, start, missing, added = longer[j]
                    longer[j + 1] = min(longer.get(j + 1, (most + 1,)), (n + 1, start, missing, (*added, words[j])))
        runs = longer
    ends = [(n, end, -start, missing, added) for end, (n, start, missing, added) in runs.items() if -start <= at < end]
    if not ends:
        return None
    _, end, start, missing, added = min(ends)
    return start, end, list(missing), list(added)


class NoticeFinder:
    """Compressors for each notice, made once per task."""

    def __init__(self, notices: dict[str, tuple[str, ...]], most_changes: float):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, text in ((name, text) for name, wordings in notices.items() for text in wordings):
            known = [_plain(w) for w in _WORD.findall(text)]
            dictionary = zstandard.ZstdCompressionDict(" ".join(known).encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            self.notices.append((name, known, fixed_words(text), int(most_changes * len(known)), zstandard.ZstdCompressor(dict_data=dictionary)))
        self.fixed = set().union(*(fixed for _, _, fixed, _, _ in self.notices))
        self.reach = max((len(known) + most for _, known, _, most, _ in self.notices), default=1)

    def ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Bytes that each notice saves on a block of words, most first, with the notice's number."""
        block = " ".join(words).encode("utf-8", "replace")
        size = len(self.plain.compress(block))
        return sorted(((size - len(given.compress(block)), i) for i, (*_, given) in enumerate(self.notices)), key=lambda r: (-r[0], r[1]))

    def winner(self, words: list[str], at: int, ranking: list[tuple[int, int]], taken: set[int]) -> tuple | None:
        """The first notice of a ranking whose wording is confirmed around word ``at``, on words not taken yet."""
        first = max(0, at - self.reach)
        near = words[first:at + self.reach]
        present = set(near)
        for saved, i in ranking:
            name, known, fixed, most, _ = self.notices[i]
            if fixed <= present and (run := wording_differences(known, near, at - first, most, self.fixed)):
                start, end, missing, added = run
                if taken.isdisjoint(range(first + start, first + end)):
                    return -saved, first + start, name, first + end, missing, added, at
        return None

    def find(self, data: bytes) -> list[dict]:
        text = data.decode("utf-8", "replace")
        if not _NOTICE_WORD.search(text):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        words = [_plain(text[a:b]) for a, b in places]
        # A block has the words from one multiple of the reach to the next, and as many on both sides.
        candidates = [at for at, word in enumerate(words) if _NOTICE_WORD.search(word)]
        rankings = {n: self.ranking(words[max(0, n - 1) * self.reach:(n + 2) * self.reach]) for n in {at // self.reach for at in candidates}}
        taken, kept = set(), []
        while candidates:
            # Where winners overlap, the one that saves more stays; the others' words may still belong to a notice further down.
            winners = sorted(filter(None, (self.winner(words, at, rankings[at // self.reach], taken) for at in candidates)))
            for saved, start, name, end, missing, added, _ in winners:
                if taken.isdisjoint(range(start, end)):
                    taken.update(range(start, end))
                    kept.append((start, name, -saved, missing, added))
            candidates = [at for *_, at in winners if at not in taken]
        found, line, at = [], 0, 0
        for start, name, saved, missing, added in sorted(kept):
            line, at = line + text.count("\n", at, places[start][0]), places[start][0]
            found.append({"line": line, "license": name, "saved_bytes": saved, "missing": missing, "added": added})
        return found


def license_notices(text: str, notices: dict[str, tuple[str, ...]] | None = None, most_changes: float = 0.1) -> Column:
    """Column with the notices in a text: line of the first word (from 0), license, bytes saved, and words missing and added.

    A notice counts if at most ``most_changes`` times its number of words are missing or added, by default a tenth, and none of these
    is a name or number of a license.  ``notices`` has the wordings of each license.
    Letter case, punctuation, line breaks and words around the notice don't matter.  Null and empty texts have no notices.
    """
    known = NOTICES if notices is None else notices
    kind = pa.list_(pa.struct([("line", pa.int32()), ("license", pa.string()), ("saved_bytes", pa.int32()),
                               ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))

    def start():
        finder = NoticeFinder(known, most_changes)
        return lambda texts: pa.array(map(finder.find, texts.to_pylist()), kind)

    return column_function(start, _FOUND)(utf8(text))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document, with their lines."""
    found = read_table(spark, data_dir, "documents").select("doc_id", license_notices("text").alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                        F.size("notices").alias("n_notices"), "notices")
