"""Operators on documents against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessella.llm import licenses, pitman_yor, quality, token_counts
from tessella.llm.components import components
from tessella.llm.decontamination import find_passages, without_passages
from tessella.llm.sharding import contiguous_shards
from tessella.llm.simhash import fingerprint_links, near_duplicates, simhash, without_near_duplicates
from tessella.llm.url_rules import judge_urls

WORDS = [f"w{i}" for i in range(60)]


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = sentence(1, 400)
    texts = [None, "", "  \n", "One", "one two", long, long, long + " Extra", long.upper(), sentence(2, 30), sentence(3, 30), sentence(2, 30) + "!"]
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(5, long, "kept", 1), (None, sentence(9, 12), "kept", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, passages int").repartition(4)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_simhash(r.text) for r in rows]
    assert [simhash((r.text or "").encode()) % 2**64 for r in rows] == prints
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    lowest = {g: min((rows[i].doc_id for i in range(len(rows)) if group[i] == g and rows[i].doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, p, lowest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({d: 1 for d in lowest.values()})


def test_links_and_components(spark):
    random = np.random.default_rng(5)
    values = {int(v) for v in random.integers(-2**62, 2**62, 40)}
    values |= {v ^ (1 << int(random.integers(63))) for v in values} | {-1, 0, 3}
    frame = spark.createDataFrame([(v,) for v in values], "f long")
    for most in (0, 2, 3, 7):
        links = [(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) % 2**64).bit_count() <= most]
        assert sorted((r.a, r.b) for r in fingerprint_links(frame, "f", most).collect()) == links
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 50), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(chain, "a", "b").collect()} == {i: 0 for i in range(21)} | {i: 30 for i in (30, 40, 50)}


def test_passages_equal_brute_force(spark, docs):
    long = sentence(1, 400).split()
    items = [(1, " ".join(long[50:75])), (10, "One"), (2, None), (3, "?!"), (4, sentence(77, 20)), (None, "two"), (10, "One"), (5, " ".join(long[60:70]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for size in (16 << 20, 60):  # one slice of the benchmark, and several
        for r in find_passages(docs, benchmark, slice_bytes=size).collect():
            words, hit, found = split(r.text), set(), set()
            for item, text in items:
                tokens = split(text)
                for k in range(max(1, len(tokens) - 9) if tokens else 0):
                    window = tokens[k:k + 10]
                    for at in range(len(words) - len(window) + 1):
                        if words[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            found |= {str(item)} - {"None"}
            assert (r.passages.n_words, sum(h.length for h in r.passages.hits), r.passages.items) == (len(words), len(hit), sorted(found))
    clean = without_passages(docs, benchmark)
    assert clean.columns == docs.columns and 5 not in {r.doc_id for r in clean.collect()}
    assert without_passages(docs, benchmark.limit(0)).count() == docs.count()


def test_shards_are_contiguous_and_even(spark):
    sizes = [int(n) for n in np.random.default_rng(4).integers(0, 50, 500)]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)] + [(500, None, None)], "id long, size int, slot string").repartition(7)
    found = contiguous_shards(rows, "size", 8).collect()
    assert len(found) == 501
    totals = [sum(r["size"] or 0 for r in found if r.shard == s) for s in range(8)]
    assert max(totals) - min(totals) <= 100
    for s in range(8):
        assert sorted(r["slot"] for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    assert contiguous_shards(rows.limit(0), "size", 8).count() == 0


def test_url_verdicts(spark):
    urls = {None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/english": ("example.net", "/english", "net/", "block"), "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
            "https://x.org/FR/": ("x.org", "/FR/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"), "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
            "http://m.example.com/de/#://b.net/": ("m.example.com", "/de/", "example.com/de/", "block"), "http://a.net#/": ("a.net", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()} == urls
    assert judge_urls(pages.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=7), max_size=12))
def test_trie_counts_equal_every_segmentation(words):
    vocabulary = {"a": -1.0, "b": -2.0, "ab": -2.5, "abc": -3.0, "ca": -1.5, "bca": -6.0}

    def best(word):
        options = [(0.0, 0)] if not word else [(-9.0 * len(word[0].encode()) + s, t - len(word[0].encode())) for s, t in [best(word[1:])]]
        for n in range(1, len(word) + 1):
            if word[:n] in vocabulary:
                score, tokens = best(word[n:])
                options.append((score + vocabulary[word[:n]], tokens - 1))
        return max(options)

    assert token_counts.trie_counts(set(words), vocabulary, 3, -9.0) == {w: -best(w)[1] for w in words}


def test_token_counts_of_odd_texts(docs):
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count("text", vocabulary, remembered=20).alias("n")).collect()}
    assert counts[0] == counts[1] == counts[2] == 0 and counts[3] == 1 and counts[7] > counts[5]


def test_license_notices(spark):
    texts = ["x\nReleased under the MIT License.\ny", "As said: licensed under the apache license, version 2.0!", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-SA 4.0.",
             "This work is licensed under the GNU General Public License, version 2.", "A driving licence and a license to sing.", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", licenses.license_notices("text").alias("n"))
    found = {r.id: [(n.line, n.license) for n in r.n] for r in rows.collect()}
    assert found == {0: [(1, "MIT")], 1: [(0, "Apache-2.0")], 2: [(0, "CC-BY-NC-4.0"), (1, "CC-BY-SA-4.0")], 3: [(0, "GPL-2.0")], 4: [], 5: [], 6: []}


def test_license_notices_in_long_lines_and_capitals():
    finder = licenses.NoticeFinder(licenses.NOTICES, 0.0)
    for name, notice in ((name, notice) for name, wordings in licenses.NOTICES.items() for notice in wordings):
        for text in (f"{sentence(1, 3000)} {notice} {sentence(2, 3000)}", notice.upper(), notice.replace(" ", "\n# ")):
            assert [(n["line"], n["license"]) for n in finder.find(text.encode())] == [(0, name)]
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [n["license"] for n in finder.find(both.encode())] == ["MIT", "Apache-2.0"]


@pytest.mark.parametrize("text, names", [
    ("This program is under the GNU General Public License v3", ["GPL-3.0"]),
    ("under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License", ["LGPL-2.1"]),
    ("This work is now licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 7.", []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and its associated documentation files", ["MIT"]),
    ("Apache License\n   Version 2.0, January 2004", ["Apache-2.0"]),
    ("Free software (GPLv3)", ["GPL-3.0"]), ("License: MIT", ["MIT"]), ("It is licensed under the Apache 2.0 license.", ["Apache-2.0"]),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:", ["BSD"]),
    ("license " * 3000 + "MIT " + "license " * 3000, ["MIT"]),
    ("MIT License or CC BY-NC-SA 4.0 or SPDX-License-Identifier: GPL-3.0-or-later", ["MIT", "CC-BY-NC-SA-4.0", "GPL-3.0"])])
def test_license_wordings(text, names):
    assert [n["license"] for n in licenses.NoticeFinder(licenses.NOTICES, 0.1).find(text.encode())] == names


def test_quality_separates_unseen_texts(spark):
    rows = [(i, sentence(i, 40).upper().replace(" ", "!! ") if i % 3 == 0 else sentence(i, 40), int(i % 3 != 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None, 1), (1000, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r.doc_id: r.s for r in table.select("doc_id", model.column("text").alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in rows[300:]) and 0 <= scores[None] == scores[1000] <= 1
    assert quality.fit_quality(table, table.limit(0)).score(b"any") == 0.5


def test_quality_knows_words_and_repeated_phrases(spark):
    # Made-up texts with the same letters throughout: bad ones have one telltale word, or say one phrase twice in a row.
    def text(i):
        tokens = sentence(i, 40).split()
        if i % 4 == 0:
            tokens[i % 40] = "w789"
        if i % 4 == 1:
            tokens[10:10] = [f"w{i}", f"w{i + 7}", f"w{i + 3}"] * 2
        return " ".join(tokens) + " w7 w8 w9 w78 w89 " + " ".join(f"w{k}{k}" for k in range(10))

    table = spark.createDataFrame([(i, text(i), int(i % 4 > 1)) for i in range(1200)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table.where("doc_id < 1000").select("doc_id", "quality"))
    right = sum((model.score(text(i).encode()) >= 0.3) == (i % 4 > 1) for i in range(1000, 1200))
    assert right >= 190
    hashes = np.array([5, 1, 2, 1, 2, 1, 2, 9, 9], np.uint64)
    base = quality.FEATURES - 20
    assert quality.repeated_phrases(hashes) == [base, base + 4, base + 5] and quality.repeated_phrases(hashes[:0]) == []


def test_language_model_scores(spark, docs):
    # Made-up language: each word is followed by one of two others, so contexts carry most of the information.
    def text(seed):
        random, at, out = np.random.default_rng(seed), 0, []
        for _ in range(200):
            at = (2 * at + int(random.integers(2))) % 50
            out.append(WORDS[at])
        return " ".join(out)

    table = spark.createDataFrame([(i, text(i)) for i in range(60)] + [(60, None), (61, "never seen"), (None, "w1 w2")], "doc_id long, text string").repartition(3)
    rows = pitman_yor.score_texts(table, F.col("doc_id") % 6 != 0).collect()
    assert len(rows) == 63
    trained = [w for i in range(60) if i % 6 for w in [*text(i).split(), "\n"]] + ["never", "seen", "\n"]
    counts, total = Counter(trained), len(trained)
    for r in rows:
        tokens = [*{60: [], 61: ["never", "seen"], None: ["w1", "w2"]}.get(r.doc_id, text(r.doc_id or 0).split()), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    held_out = [r for r in rows if not r.training and r.doc_id is not None and r.doc_id < 60]
    assert sum(-r.score for r in held_out) < 0.4 * sum(-r.base_score for r in held_out)
    assert pitman_yor.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.score == 0 for r in pitman_yor.score_texts(docs, F.lit(False)).collect())


def test_rare_words_predict_the_next_one(spark):
    # Made-up pairs: each first word occurs a few times and always has the same successor.
    texts = [" ".join(f"a{i} b{i}" for i in np.random.default_rng(seed).permutation(2000)) for seed in range(6)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = next(r for r in pitman_yor.score_texts(table, F.col("doc_id") > 0).collect() if not r.training)
    assert held_out.score > 0.7 * held_out.base_score
