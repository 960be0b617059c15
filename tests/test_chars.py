"""Character corpus jobs against plain-Python brute force over the same abstracts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessella.plans import chars as C

from .oracle import assert_matches


def abstracts(d):
    t = pq.read_table(f"{d}/papers.parquet").to_pydict()
    return {pid: a for pid, a in zip(t["paper_id"], t["abstract"]) if a is not None}, t["title"]


def test_vocabulary_and_model_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches(C.char_vocabulary(spark, d), d, C.CHAR_VOCABULARY_SQL)
        assert_matches(C.char_next_model(spark, d), d, C.CHAR_NEXT_MODEL_SQL)


def test_pairs_and_batches(spark, sf001, odd):
    for d in (sf001, odd):
        docs, _ = abstracts(d)
        vocab = {c: i for i, c in enumerate(sorted({c for a in docs.values() for c in a}))}
        want = {}
        for pid, a in docs.items():
            ids = [vocab[c] for c in a]
            for j in range(len(ids) // 101):
                piece = ids[j * 101:(j + 1) * 101]
                want[(pid, j)] = (piece[:100], piece[1:])
        got = {(r.paper_id, r.chunk): (r.input, r.target) for r in C.char_training_pairs(spark, d).collect()}
        assert got == want
        batches = C.char_training_batches(spark, d, seed=9).collect()
        n = len(want)
        sizes = Counter(r.batch_id for r in batches)
        assert len(sizes) == n // 64 and all(v == 64 for v in sizes.values())
        assert sorted(sizes) == list(range(n // 64))
        again = {(r.paper_id, r.chunk): r.batch_id for r in C.char_training_batches(spark, d, seed=9).collect()}
        assert again == {(r.paper_id, r.chunk): r.batch_id for r in batches}


def test_general_encoding_path(spark, monkeypatch):
    # Invented documents, encoded once through the dense alphabet and once through the join path.
    rng = random.Random(1)
    alphabet = "abcé😀\n "
    docs = [(f"p{i}", "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 300)))) for i in range(20)]
    texts = spark.createDataFrame(docs, "paper_id string, text string")
    vocab = C.char_vocabulary_of(texts)
    dense = {r.paper_id: r.ids for r in C.encode(texts, vocab).collect()}
    monkeypatch.setattr(C, "DENSE_ALPHABET", 0)
    general = {r.paper_id: r.ids for r in C.encode(texts, vocab).collect()}
    order = sorted({c for _, t in docs for c in t})
    assert dense == general == {p: [order.index(c) for c in t] for p, t in docs}


def brute_generate(docs, prompts, k, steps):
    counts = Counter()
    for a in docs:
        for i in range(k, len(a)):
            counts[(a[i - k:i], a[i])] += 1
    best = {}
    for (ctx, nxt), n in counts.items():
        cur = best.get(ctx)
        if cur is None or (n, -ord(nxt)) > (cur[1], -ord(cur[0])):
            best[ctx] = (nxt, n)
    out = {}
    for p in prompts:
        text = p
        for _ in range(steps):
            if len(text) < k or text[-k:] not in best:
                break
            text += best[text[-k:]][0]
        out[p] = (text, len(text) - len(p))
    return out


def test_generation_matches_brute_force(spark, sf001):
    docs, titles = abstracts(sf001)
    prompts = sorted({t for t in titles if t is not None})[:40] + ["ab", "zzzzqqqq", "the "]
    texts = spark.createDataFrame(list(docs.items()), "paper_id string, text string")
    model = C.next_char_counts(texts, 4)
    for steps in (1, 7, 500):
        got = {r.prompt: (r.text, r.generated) for r in
               C.generate(spark.createDataFrame([(p,) for p in prompts], "prompt string"), model, 4, steps).collect()}
        assert got == brute_generate(list(docs.values()), prompts, 4, steps)
