"""Phrase counts and scores against a plain version that counts every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessella.llm import phrases
from tessella.llm.phrases import collocations, document_collocations, frequent_phrases


def plain_counts(rows):
    found = defaultdict(Counter)
    for group, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[group or "und"][""] += len(words)
            for length in range(1, 6):
                found[group or "und"].update(" ".join(words[i:i + length]) for i in range(len(words) - length + 1))
    return found


def plain_collocations(counts, least, best):
    rows = []
    for group, f in counts.items():
        scored = []
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        for p, a in candidates.items():
            if any(f" {p} " in f" {q} " and p != q and b >= a for q, b in candidates.items()):
                continue
            words = p.split(" ")
            cuts = [(1000 * a * f[""] // (f[" ".join(words[:k])] * f[" ".join(words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, p.encode(), f[" ".join(words[:k])], f[" ".join(words[k:])]))
        rows += [(group, i, p.decode(), -a, l, r, f[""], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(30)] + ["Ärger", "x\x1cy", "a\x00b", "-"]
    odds = 1 / np.arange(1, len(words) + 1)
    line = lambda n: "".join(w + random.choice([" ", "  ", "\t", ". ", ",", "\r\n"], p=[.7, .1, .05, .05, .05, .05]) for w in random.choice(words, n, p=odds / odds.sum()))
    rows = [(["en", "de", None][i % 3], line(random.integers(1, 60))) for i in range(150)]
    copied = "A very particular phrase, copied from Page to page to page to page"
    return rows + [("en", copied)] * 40 + [("de", None), ("en", ""), (None, " .. \n"), ("und", "W1 w2 w3"), ("fr", "alone")]


@pytest.mark.parametrize("shards, chunk", [(1, 4 << 20), (3, 40), (4, 4 << 20)])
def test_phrases_equal_plain_counts(spark, texts, shards, chunk, monkeypatch):
    monkeypatch.setattr(phrases, "_CHUNK", chunk)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in texts], "lang string, text string, n int, phrase string").repartition(5)
    counts = plain_counts(texts)
    found = frequent_phrases(docs, "lang", "text", least=12, shards=shards)
    want = {(g, p): n for g, f in counts.items() for p, n in f.items() if n >= 12 or p == ""}
    assert {(r.group, r.phrase): r.n for r in found.collect()} == want
    rows = collocations(found, best=25).select("group", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, rows)) == plain_collocations(counts, 12, 25)


def test_scores_beyond_64_bits(spark):
    rows = [("en", 0, "", 9 * 10**12), ("en", 1, "new", 3 * 10**11), ("en", 1, "york", 2 * 10**11), ("en", 2, "new york", 10**11)]
    (row,) = collocations(spark.createDataFrame(rows, "group string, length int, phrase string, n bigint")).collect()
    assert row.score == 1000 * 10**11 * 9 * 10**12 // (6 * 10**22)


def test_a_table_and_an_empty_one(spark, texts, tmp_path):
    docs = spark.createDataFrame(texts * 9, "lang string, text string")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    found = document_collocations(spark, f"{tmp_path}/full")
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(plain_counts(texts * 9), 100, 2000)
    assert document_collocations(spark, f"{tmp_path}/empty").count() == 0
