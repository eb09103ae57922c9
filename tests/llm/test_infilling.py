"""Rearranged texts are what the cuts say, and come back exactly."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from retailhouse.llm import infilling

TEXTS = st.text(st.sampled_from("aé<>PSM中 \n😀"), max_size=14).filter(lambda t: not any(m in t for m in ("<P>", "<S>", "<M>")))


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(0, 14), st.integers(0, 14))
def test_any_text_comes_back(text, a, b):
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    psm, spm = (infilling.rearrange(text, form, a, b) for form in ("psm", "spm"))
    assert psm == f"<P>{prefix}<S>{suffix}<M>{middle}" and spm == f"<S>{suffix}<P>{prefix}<M>{middle}"
    assert infilling.restore(psm, "psm") == infilling.restore(spm, "spm") == text


def test_documents_are_cut_by_their_id(odd_docs, odd_rows):
    texts = {row[0]: row[1] or "" for row in odd_rows}
    made = {r.doc_id: r for r in infilling.rearrange_documents(odd_docs).collect()}
    for r in infilling.infilling_report(odd_docs).collect():
        text, digest = texts[r.doc_id], hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        assert r.n == len(text) and r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(made[r.doc_id].output.encode()).hexdigest()
        if not text or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars) == ("plain", None, None)
        else:
            a, b = sorted((h[0] % (r.n + 1), h[1] % (r.n + 1)))
            assert (r.form, r.prefix_chars, r.middle_chars) == ("spm" if h[3] % 100 < 20 else "psm", a, b - a)


def test_texts_with_a_sentinel_stay(spark):
    docs = spark.createDataFrame([(i, "see <S> there") for i in range(20)] + [(None, "ab")], "doc_id long, text string")
    rows = infilling.infilling_report(docs).collect()
    assert {r.form for r in rows if r.doc_id is not None} == {"plain"} and len(rows) == 21
