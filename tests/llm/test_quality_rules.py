"""Quality rules: counts against plain Python, bounds against exact sums, and rejection rates on made-up labels."""

import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm.quality_rules import binomial_tail, certified_cutoffs, judge_quality, text_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    random = np.random.default_rng(3)
    texts = [None, "", " \n\t", "one", "eins zwei\n\neins zwei\n eins zwei", "a\x0bb\x0cc\rd\x85e 𝄞# ", "same " * 9, "x " * 8, "|" * 50, "a b c d e f g h " * 2]
    texts += [" ".join(random.choice(list("ab\n"), n)) for n in (12, 30, 200)] + [" ".join(map(str, range(40))) + " " + " ".join(map(str, range(10, 30))), "long words " * 50_000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)] + [(0, "one", -1)], "doc_id long, text string, n_words int")
    rows = text_measures(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text)


@pytest.mark.parametrize("p", [0.02, 0.3])
def test_tails_equal_exact_sums(spark, p):
    cases = [(0, 0), (0, 1), (0, 300), (3, 400), (7, 400), (90, 400), (399, 400), (120, 100_000)]
    frame = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), p).alias("tail"))
    for k, n, tail in frame.collect():
        exact = 1 if k >= n * p else sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if n < 1000 else 0
        assert tail == pytest.approx(exact, rel=1e-9, abs=1e-200)


def test_false_rejections_stay_below_the_risk(spark):
    """Over 40 strata of made-up measures, none may lose more than the allowed share of good rows."""
    random, rows = np.random.default_rng(8), []
    for stratum in range(40):
        good = random.exponential(1 + stratum % 3, 8000)
        rows += [(stratum, float(x), 0.5, True, i % 4 > 0) for i, x in enumerate(good)]
        rows += [(stratum, float(x), 0.5, False, i % 4 > 0) for i, x in enumerate(good[:800] + 20)]
    rows += [(99, 1.0, 0.5, i > 3, True) for i in range(20)]  # too few labels for any promise
    labelled = spark.createDataFrame(rows, "stratum int, noise double, flat double, good boolean, tested boolean")
    found = {r.stratum: r.cutoffs for r in certified_cutoffs(labelled, "stratum", ["noise", "flat"]).collect()}
    assert len(found) >= 35 and 99 not in found
    for stratum, cutoffs in found.items():
        assert cutoffs.flat is None  # says nothing about quality
        scale = 1 + stratum % 3
        assert np.exp(-cutoffs.noise / scale) <= 0.02  # the true rate of false rejections
        assert np.exp(-max(0, cutoffs.noise - 20) / scale) > 0.5  # the true share of bad rows caught


def test_verdicts(spark):
    random = np.random.default_rng(1)
    clean = lambda: " ".join("abcdefgh"[i] * 3 + str(i * j % 97) for i, j in random.integers(1, 8, (60, 2)))
    docs = [(i, clean() if i % 8 else re.sub(" ", "$$$ ", clean()), "en") for i in range(4000)]
    odd = [(5000, None, None), (5001, "", "en"), (5002, "too short", "xx"), (5003, "word " * 40, "en"), (5004, re.sub(" ", "$$$ ", clean()), None), (None, clean(), "en")]
    docs = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string").withColumn("quality", F.lit("clash")).withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(0, 4000)] + [(None, 1), (5001, None), (5002, 7)], "doc_id long, quality int")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 4006
    kept = {r.doc_id: r.kept for r in rows}
    assert [kept[i] for i in (5000, 5001, 5002, 5003, 5004, None)] == [False, False, False, False, True, True]
    assert not any(kept[i] for i in range(0, 4000, 8))
    assert np.mean([kept[i] for i in range(4000) if i % 8]) > 0.98
    unlabelled = judge_quality(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert judge_quality(docs.limit(0), labels).count() == 0
