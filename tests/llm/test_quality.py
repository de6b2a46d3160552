"""Text statistics against plain Python, and the trees on held-out labels."""

import re

import numpy as np
from pyspark.sql import functions as F

from giftlens.llm.boosting import fit
from giftlens.llm.quality import fit_quality_model, good_documents, quality_verdicts
from tests.llm.conftest import made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = (text or "").split("\n")
    dup = sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i])
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated), failed


def test_counts_equal_plain_python(make_documents):
    texts = made_up_texts(21, 80) + [None, "a\nb\na\n \n \na", "# * $ <b> é| x\x85y", "one two three four five " * 2, "日本 語\x0b|"]
    rows = list(enumerate(texts))
    model = fit(np.empty((0, 10)), np.empty(0), np.zeros(10))
    got = {r.doc_id: tuple(r)[1:7] for r in quality_verdicts(make_documents(rows), model).collect()}
    assert got == {i: plain_counts(t) for i, t in rows}


def test_constrained_feature_never_raises_the_score():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    label = ((x[:, 0] + 0.1 * np.sin(20 * x[:, 1]) + 0.2 * rng.random(3000)) < 0.6).astype(float)
    trees = fit(x, label, np.array([-1, -1, 0]))
    assert ((trees.probability(x) > 0.5) == label).mean() > 0.85
    for f in (0, 1):
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, f] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.probability(grid).reshape(50, 40), axis=1) <= 1e-12).all()


def test_held_out_accuracy(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    model = fit_quality_model(documents, labels.where(part > 0))
    judged = quality_verdicts(documents, model).join(labels.where(part == 0), "doc_id").collect()
    right = [(r.good >= 0.5) == (r.quality == 1) for r in judged]
    assert len(right) > 50 and np.mean(right) > 0.9
    assert np.mean([r.kept for r in judged if r.quality == 1 and not r.base_failed]) > 0.95


def test_rows_stay_as_they_are_and_no_labels_keep_all(spark, make_documents):
    good = "This plain sentence has more than ten words and says each only once."
    rows = [(1, good), (2, "short"), (None, good), (3, None), (1, good)]
    documents = make_documents(rows).withColumn("kept", F.lit("mine"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = fit_quality_model(documents, labels)
    kept = good_documents(documents, model).collect()
    assert sorted((str(r.doc_id), r.kept) for r in kept) == [("1", "mine"), ("1", "mine"), ("None", "mine")]
    assert good_documents(documents.limit(0), model).count() == 0
