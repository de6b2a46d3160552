"""Shared lines against a brute-force search. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from giftlens.llm.line_dedup import without_common_lines

SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_chars=40, min_documents=5):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(SPACES).translate(LOWER), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(SPACES).translate(LOWER)
            if len(key) < min_chars or len(holders[key]) < min_documents or max(holders[key]) == doc:
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_equals_brute_force(make_documents):
    rng = random.Random(3)
    shared = [f"Line {i} " + "é" * (20 + i) + "Ünïx words" for i in range(12)]

    def dressed(line):
        return rng.choice(["", " ", "\t", "\r", "\x0b"]) + rng.choice([line, line.translate(LOWER), line.upper()]) + rng.choice(["", "  ", "\r"])

    rows = []
    for doc in range(120):
        lines = [rng.choice(["", "short", " " + shared[0], dressed(rng.choice(shared)), f"own line {rng.random()} " * 3]) for _ in range(rng.randint(0, 12))]
        rows.append((doc, "\n".join(lines)))
    rows += [(500, None), (501, "\n\n"), (502, "\n".join([shared[3]] * 700)), (503, shared[3]), (504, "\n" + shared[3] + "\n")]
    got = sorted(map(tuple, without_common_lines(make_documents(rows, 5)).collect()))
    assert got == brute_force(rows)
    assert sum(r[2] for r in got) > 700


def test_one_document_keeps_its_copies_and_limits_are_exact(make_documents):
    line = "x" * 40
    got = {r.doc_id: r.text for r in without_common_lines(make_documents([(i, f"{line}\n{i}\n{line}") for i in range(5)])).collect()}
    assert got == {**{i: str(i) for i in range(4)}, 4: f"{line}\n4\n{line}"}
    for rows in ([(i, line) for i in range(4)], [(i, line[1:]) for i in range(9)], [(7, line)] * 9):
        assert all(r.n_dropped == 0 for r in without_common_lines(make_documents(rows)).collect())


def test_null_ids_repeated_rows_clashing_columns_and_no_rows(make_documents):
    line = "a shared line that is long enough to be judged"
    rows = [(None, line), *[(3, line)] * 2, (3, line + "\nb"), (4, line), (5, line), (6, line)]
    documents = make_documents(rows).withColumn("lines", F.lit(1)).withColumn("key", F.lit("x")).withColumn("doc", F.lit(0))
    got = without_common_lines(documents)
    assert sorted((r.doc_id or 0, r.n_dropped, r.text) for r in got.collect()) == [
        (0, 1, ""), (3, 1, ""), (3, 1, ""), (3, 1, "b"), (4, 1, ""), (5, 1, ""), (6, 0, line)
    ]
    assert without_common_lines(documents.limit(0)).count() == 0
