"""Repeated passages against a brute-force search."""

import hashlib
import re

from giftlens.llm.reference_factors import repeated_passages
from tests.llm.conftest import made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    out = {}
    for doc, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out[doc] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force_and_factors_are_copies(make_documents):
    rows = [(i, t) for i, t in enumerate(made_up_texts(5, 160, length=1500))] + [(900, None), (901, "a b " * 200), (902, "a b " * 90)]
    got = repeated_passages(make_documents(rows, 7)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_force(rows, 50)
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    factors = [(r.doc_id, f) for r in got for f in r.factors]
    assert factors
    for doc, f in factors:
        assert f.length >= 50 and f.ref_doc < doc
        copy, own = words[f.ref_doc][f.ref_start : f.ref_start + 50], words[doc][f.start : f.start + 50]
        assert copy == own


def test_shared_ids_null_ids_and_no_rows(make_documents):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(None, passage), (3, passage + " a"), (3, passage), (3, passage), (4, "x " + passage)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeated_passages(make_documents(rows)).collect())
    assert got == [(0, 60, 0), (3, 60, 60), (3, 60, 60), (3, 61, 60), (4, 61, 60)]
    assert repeated_passages(make_documents(rows).limit(0)).count() == 0
