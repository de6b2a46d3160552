"""The stages of the corpus pipeline, one after the other, on texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from giftlens.llm.batches import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET = "Zk3vQ9xT1bN7mR5wY2cL8pH4"
CLASHES = ["_row", "row", "spans", "secrets", "fingerprint", "tag", "kept", "size"]


@pytest.fixture(scope="module")
def folder(spark, make_documents, tmp_path_factory):
    """Prose, junk, copies with one word changed, made-up secrets, and odd rows; with columns named like those that stages use."""
    rng, path = random.Random(8), tmp_path_factory.mktemp("corpus")
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=400)), f"s{i % 3}") for i in range(120)]
    rows += [(1000 + i, " ".join([*text.split(" ")[:-1], "changed"]), source) for i, text, source in rows[:40]]
    rows += [(2000 + i, "buy now " * 60, "s1") for i in range(40)]
    rows += [(3000, None, None), (3001, "", "s1"), (3002, " ".join(rng.choices(words, k=300)) + f" key {SECRET} end", None)]
    documents = make_documents(rows)
    documents.withColumns({c: F.lit(1) for c in CLASHES}).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, *_ in rows if i < 1000 or 2000 <= i < 2030]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, folder):
    docs = corpus_pipeline.read(spark, folder, "documents")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
        seen[name] = docs.collect()
        assert docs.columns == columns or name == "sequence_packing"
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert {*range(120), 3002} <= ids["quality_rules"] and not any(2000 <= i < 3002 for i in ids["quality_rules"])
    # Of a text and its copy with one word changed the first stays.
    assert ids["near_duplicates"] >= {*range(120), 3002} and len(ids["near_duplicates"] & set(range(1000, 1040))) <= 4
    assert ids["secret_scans"] == ids["near_duplicates"] and not any(SECRET in r.text for r in seen["secret_scans"])
    taken = sum(len(WORD.findall(r.text)) for r in seen["source_mix"])
    assert taken == pytest.approx(1.5 * sum(len(WORD.findall(r.text)) for r in seen["secret_scans"]), rel=0.05)
    packed = {}
    for r in seen["sequence_packing"]:
        packed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in packed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
