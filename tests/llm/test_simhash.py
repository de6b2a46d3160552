"""SimHash groups against a brute-force comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from giftlens.llm.components import components
from giftlens.llm.simhash import grouped, near_duplicates, without_near_duplicates
from tests.llm.conftest import made_up_texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id for (id, fingerprint) pairs."""
    root = dict.fromkeys((d for d, _ in prints), None)
    for start, _ in sorted(prints):
        todo = [start] if root[start] is None else []
        while todo:
            d = todo.pop()
            root[d] = start
            own = dict(prints)[d]
            todo += [e for e, p in prints if root[e] is None and (own ^ p).bit_count() <= 4 and root.setdefault(e) is None]
    return root


def test_equals_brute_force(make_documents):
    texts = made_up_texts(11, 140, copies=0.7, length=1500) + ["ÀB c", "àB C", "one two THREE", None, "", "word " * 50]
    rows = list(enumerate(texts))
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    roots = plain_groups(prints)
    assert len(set(roots.values())) < len(rows) - 10
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(make_documents(rows, 5)).collect()}
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in prints}


def test_every_close_pair_is_linked(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63, 400)
    far = base.copy()
    for i in range(base.size):
        for bit in rng.choice(64, i % 5, replace=False):
            far[i] ^= np.int64(np.uint64(1) << np.uint64(bit))
    rows = [(2 * i, int(p)) for i, p in enumerate(base)] + [(2 * i + 1, int(p)) for i, p in enumerate(far)]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    ids = {r.fingerprint: r.component_id for r in grouped(prints, 4).collect()}
    assert all(ids[int(a)] == 2 * i == ids[int(b)] for i, (a, b) in enumerate(zip(base, far, strict=True)))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(70)] + [(201, 200)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 71)}, 201: 200}


def test_one_row_of_each_group_stays(make_documents):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (5, text), (3, text), (3, text), (8, "else"), (None, "no id"), (9, None), (4, " ")]
    kept = without_near_duplicates(make_documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(kept.collect(), key=str) == sorted(make_documents([(3, text), (8, "else"), (None, "no id"), (4, " ")]).collect(), key=str)
    assert near_duplicates(make_documents(rows).limit(0)).count() == 0


def test_distance_out_of_range(make_documents):
    with pytest.raises(ValueError):
        near_duplicates(make_documents([(1, "a")]), most=5)
