"""Token pieces against the tokenizer itself, and packing against a plain best-fit-decreasing."""

import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tessella.llm.packing import TextEncoder, best_fit_plan, document_packing, pack, packed_documents, token_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(VOCABULARY)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab'sT9 \n\t  .é|<>", max_size=40),
                 st.lists(st.sampled_from([" ", "  ", "\n", "don't", "<|endoftext|>", "x1", "été", "　", "!!", "的"]), max_size=12).map("".join)))
def test_ids_are_the_tokenizers_own(tokenizer, encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["語の" * 40_000, " " * 60_000 + "x", "\n \t" * 20_000, "x" * 60_000, "ab1! " * 40_000, "a" + " " * 60_000])
def test_long_texts_take_no_longer_than_others(tokenizer, encoder, text):
    start = time.perf_counter()
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert time.perf_counter() - start < 5
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def plain_best_fit(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in range(len(room)) if room[r] >= length]
        if not fitting:
            room.append(capacity)
            fitting = [len(room) - 1]
        room[min(fitting, key=lambda r: room[r])] -= length
    return sorted(room)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_equals_plain_best_fit(lengths):
    histogram = {n: lengths.count(n) for n in lengths}
    plan, used = best_fit_plan(histogram, 20), defaultdict(list)
    for length, count in histogram.items():
        rows = sorted(r for r in plan.tolist() if r[0] == length)
        for rank in range(count):
            _, first_rank, each, first, offset = [r for r in rows if r[1] <= rank][-1]
            used[first + (rank - first_rank) // each].append((offset + (rank - first_rank) % each * length, length))
    room = []
    for placed in used.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        room.append(20 - at)
    assert sorted(room) == plain_best_fit(lengths, 20)


def test_documents_are_packed_without_gaps(spark, tokenizer):
    texts = [None, "", "one two three", "one two three", "word " * 50, "x", "y " * 7]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    rows = packed_documents(docs, VOCABULARY, capacity=16).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 16
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.length for p in parts[1:]] == [16] * (len(parts) - 1) and sum(p.length for p in parts) == len(ids)
        assert all(ids[p.start:p.start + p.length].tobytes() == p.ids for p in parts)


def test_checksums_of_packed_ids(spark, tokenizer, tmp_path):
    spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.ids_crc32 for r in document_packing(spark, str(tmp_path)).collect()}
    assert found == {i: zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4").tobytes()) for i, text in ((1, "one two three"), (2, ""))}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(docs, VOCABULARY).count() == 0 == token_pieces(docs, "doc_id", "text", VOCABULARY).count()
    assert pack(spark.createDataFrame([], "length int, sequence_id string")).columns == ["length", "sequence_id", "offset"]
