"""Merkle fingerprints of texts and edits made up for the tests."""

import re

from pyspark.sql import functions as F

from giftlens.llm.merkle import edited_paragraphs, fingerprint, fingerprinted, likeness
from tests.llm.conftest import made_up_texts


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    one, other = fingerprint(F.col("a")), fingerprint(F.col("b"))
    found = rows.select("i", (one == other).alias("same"), likeness(one, other).alias("near"), edited_paragraphs(one, other).alias("edits"))
    return [r[1:] for r in sorted(found.collect())]


def test_roots_tell_texts_apart(make_documents):
    texts = made_up_texts(51, 120) + ["a\nb", "a\n\nb", "a b", "a\nb\n", "", None]
    prints = {r.doc_id: r.fingerprint[:16] for r in fingerprinted(make_documents(list(enumerate(texts)))).collect()}
    own = [t or "" for t in texts]
    assert len(set(prints.values())) == len(set(own))
    assert all(prints[i] == prints[own.index(t)] for i, t in enumerate(own))


def test_branches_locate_edits(spark):
    lines = [f"This is line {i}, with a clause; and one more." for i in range(8)]
    text = "\n".join(lines[:4]) + "\n\n" + "\n".join(lines[4:])
    half = text[: len(text) // 2] + "x" * 200
    pairs = [(text, text), (text, text.replace("line 2", "row 2")), (text, half), (text, "nothing in common"), ("", ""), ("", "a")]
    same, edit, cut, other, empty, from_empty = compared(spark, pairs)
    assert same == (True, 1.0, []) and empty == (True, 1.0, [])
    assert edit[0] is False and edit[1] > 0.8 and edit[2] == [(0, 2)]
    assert 0.3 < cut[1] < 0.8 and other[1] == 0 and from_empty[:2] == (False, 0.0)


def test_an_edit_changes_only_its_path(make_documents, spark):
    sections = ["\n".join(f"Paragraph {s}.{p}, first part; second part." for p in range(3)) for s in range(4)]
    text = "\n\n".join(sections)
    edited = text.replace("2.1, first", "2.1, other")
    one, other = (r.fingerprint for r in sorted(fingerprinted(make_documents([(1, text), (2, edited)])).collect()))
    a, b = re.split("(?=[#/-])", one), re.split("(?=[#/-])", other)
    # The root, one section, one paragraph and one clause.
    assert len(a) == len(b) and [x[0] for x, y in zip(a[1:], b[1:], strict=True) if x != y] == ["#", "/", "-"] and a[0] != b[0]
    # Later sections begin with the second line end of the empty line before them, which makes an empty paragraph.
    assert compared(spark, [(text, edited)])[0][2] == [(2, 2)]


def test_no_rows(make_documents):
    assert fingerprinted(make_documents([(1, "a")]).limit(0)).count() == 0
