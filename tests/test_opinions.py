"""Opinion text preparation and the sentiment model, against plain-Python implementations."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessella.functions.text import ENGLISH_STOP_WORDS, clean_text
from tessella.plans import opinions as O


def python_rows(data_dir):
    t = pq.read_table(f"{data_dir}/opinions.parquet").to_pydict()
    return list(zip(t["review_id"], t["review"], t["sentiment"]))


def test_stop_word_list_size():
    assert len(ENGLISH_STOP_WORDS) == 179 == len(set(ENGLISH_STOP_WORDS))


# Made-up texts with accents, marks, punctuation, markup and short words, and their cleaned forms.
CLEANED = {"  Café DÉJÀ vu!! <br /><br />It's   a ¿qué? x": "cafe deja ! ! que ?",
           "Ångström \U0001D167oḱay.": "angstrom okay .", "": "", "ab cd": "",
           "Straße ﬁne ǅemal İstanbul": "stra emal istanbul",
           "Well, I.T. was 100% GREAT...": "well . . was great . . .", "good-looking\tshoes\n": "good looking shoes"}


def test_clean_text(spark, sf001, odd):
    df = spark.createDataFrame([(s, s) for s in CLEANED], "review_id string, review string")
    assert {r.review_id: r.clean for r in O.cleaned(df).collect()} == CLEANED
    for d in (sf001, odd):
        got = [r.clean for r in O.opinion_text_clean(spark, d).collect()]
        assert len(got) == len(python_rows(d)) and all(re.fullmatch(r"[a-z?.!]*( [a-z?.!]+)*", c) for c in got)


def _python_texts(spark, d):
    stop = set(ENGLISH_STOP_WORDS)
    return {r.review_id: " ".join(w for w in r.clean.split(" ") if w and w not in stop)
            for r in O.opinion_text_clean(spark, d).collect()}


def test_stopwords_vocabulary_and_sequences(spark, sf001, odd):
    for d in (sf001, odd):
        texts = _python_texts(spark, d)
        got = {r.review_id: r.text for r in O.opinion_stopword_removal(spark, d).collect()}
        assert got == texts
        counts, first = Counter(), {}
        for rid in sorted(texts):
            for pos, w in enumerate(texts[rid].split(" ")):
                if w:
                    counts[w] += 1
                    first.setdefault(w, (rid, pos))
        ranked = sorted(counts, key=lambda w: (-counts[w], first[w]))[:9999]
        vocab = {w: i + 1 for i, w in enumerate(ranked)}
        got_vocab = {r.word: (r.id, r.occurrences) for r in O.opinion_vocabulary(spark, d).collect()}
        assert got_vocab == {w: (i, counts[w]) for w, i in vocab.items()}
        seqs = {r.review_id: r.ids for r in O.opinion_sequences(spark, d).collect()}
        for rid, text in texts.items():
            ids = [vocab[w] for w in text.split(" ") if w in vocab][-500:]
            assert seqs[rid] == ids + [0] * (500 - len(ids))


def test_split_is_stable(spark, sf001):
    a = {r.review_id: r.split for r in O.opinion_train_test_split(spark, sf001).collect()}
    b = {r.review_id: r.split for r in O.opinion_train_test_split(spark, sf001).repartition(5).collect()}
    assert a == b
    n = len(a)
    test = sum(1 for s in a.values() if s == "test")
    assert abs(test - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1
