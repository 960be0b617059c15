"""Fill-in-the-middle rows against a plain version with a regular expression."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings, strategies as st

from tessella.llm.fill_middle import UnitIndex, document_fill_in_middle, fill_in_middle, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(alphabet="ab \t\n\r\x0b\x1f\x85éß語𝄞\x00<", max_size=40), min_size=1, max_size=5), st.integers(0, 2**32))
def test_units_of_any_text(texts, draw):
    index = UnitIndex([t.encode() for t in texts])
    units = [UNITS.findall(t) for t in texts]
    assert index.counts.tolist() == [len(u) for u in units]
    chosen = draw % (index.counts + 1)
    starts = ["".join(u[:n]) for u, n in zip(units, chosen)]
    found, characters = index.after(np.asarray(chosen))
    assert found.tolist() == [len(s.encode()) for s in starts]
    assert characters.tolist() == [len(s) for s in starts]


def odd_rows(spark):
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "Größe  zwei drei", "<P> in the text", "a<S", "<M", "x" * 9, "a b " * 30_000]
    rows = [(i, texts[i % len(texts)], "clash", 1) for i in range(300)] + [(None, "no id here", "clash", 1), (7, "Größe  zwei drei", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def test_rows_equal_the_plain_version(spark):
    docs = odd_rows(spark)
    found = fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "n", "form", "output", "prefix_chars", "middle_chars"]
    rows = found.select("*", restored_text("output", "form").alias("restored")).collect()
    assert len(rows) == 302 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == plain_version(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_checksums_of_a_table(spark, tmp_path):
    odd_rows(spark).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text for r in odd_rows(spark).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in document_fill_in_middle(spark, str(tmp_path)).collect():
        n, form, output, prefix, middle = plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(texts[r.doc_id] or ""))
