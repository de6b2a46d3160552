"""Repeated byte strings against a brute-force search."""

import hashlib

import pytest

from giftlens.llm.byte_repeats import repeated_bytes
from tests.llm.conftest import made_up_texts


def brute_force(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            part = raw[i : i + window]
            if part in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(part)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(make_documents, seed):
    rows = list(enumerate(made_up_texts(seed, 150)))
    rows.append((500, None))
    assert result(repeated_bytes(make_documents(rows, 7))) == brute_force(rows, 100)


def test_long_repeat_inside_one_text(make_documents):
    part = made_up_texts(3, 12)[-1] * 3
    rows = [(1, part + "§" + part + "q" * 1000), (0, "q" * 150)]
    assert result(repeated_bytes(make_documents(rows))) == brute_force(rows, 100)


def test_repeated_rows_null_ids_and_no_rows(make_documents):
    text = "All of this text is repeated word for word in a later document, and that is what has to be found here."
    rows = [(None, text), (7, text), (7, text), (9, "short")]
    found = sorted((r.doc_id is not None, r.doc_id, r.n_removed) for r in repeated_bytes(make_documents(rows)).collect())
    assert found == [(False, None, 0), (True, 7, len(text)), (True, 7, len(text)), (True, 9, 0)]
    assert repeated_bytes(make_documents(rows).limit(0)).count() == 0


def test_window_too_small(make_documents):
    with pytest.raises(ValueError):
        repeated_bytes(make_documents([(1, "a")]), window=10)
