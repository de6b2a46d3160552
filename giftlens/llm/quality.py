"""Quality rules: boosted trees over statistics of each text.

Two fixed rules come first (too few words, too much repetition). What passes
them is judged by trees that are fitted on labelled documents. The score can
only fall as symbols, shouting or repetition grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import id_of, keyed_texts, slices, utf8
from giftlens.llm.boosting import Trees, fit
from giftlens.llm.hashing import BYTES, Prefix, mixed
from giftlens.llm.words import find_words

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2
LEAST_PROBABILITY = 0.5
# The trees learn from this many labelled documents at most, those with the least hashed ids.
TRAINING_DOCUMENTS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLASSES = {"symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "marks": b"!?", "stops": b".,;:", "lines": b"\n"}
FEATURES = ["log_words", "word_length", "symbols", "repeats", "repeated_lines", "capitals", "digits", "marks", "stops", "lines"]
MONOTONE = np.array([0, 0, -1, -1, -1, -1, 0, -1, 0, 0])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and its features for the trees."""
    words = find_words(texts)
    data, offsets, at = words.data, words.offsets, words.at
    n_words = np.diff(at)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.diff(np.concatenate([[0], np.cumsum(letters[words.end] - letters[words.start])])[at])
    counts = {name: per_text(np.isin(data, np.frombuffer(some, np.uint8)), offsets) for name, some in CLASSES.items()}

    size = words.start.size
    repeated = np.zeros(size, bool)
    if size >= WINDOW:
        text = np.repeat(np.arange(n_words.size), n_words)
        first = np.flatnonzero(text[: size - WINDOW + 1] == text[WINDOW - 1 :])
        hashes = Prefix(Prefix(BYTES[data]).of(words.start, words.end)).of(first, first + WINDOW)
        _, same, times = np.unique(mixed(hashes + mixed(text[first].astype(np.uint64))), return_inverse=True, return_counts=True)
        twice = first[times[same] > 1]
        for k in range(WINDOW):
            repeated[twice + k] = True
    raw = data.tobytes()
    dup_lines = np.array([repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], np.int64)
    numbers = dict(zip(COUNTS, (n_words, word_chars, counts["symbols"], dup_lines, per_text(repeated, at)), strict=True))

    w, c, lines = np.maximum(n_words, 1), np.maximum(word_chars, 1), counts["lines"] + 1
    shares = [numbers["n_symbols"] / c, numbers["n_repeat_words"] / w, dup_lines / lines]
    shares += [counts[x] / c for x in ("capitals", "digits", "marks", "stops")]
    return numbers, np.stack([np.log1p(n_words), word_chars / w, *shares, lines / w], axis=1)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > round(100 * MOST_REPEATED) * counts["n_words"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> Trees:
    """Trees for ``quality`` (0 or 1) of ``labels``, from the documents with those ids.

    Learns from at most ``rows`` labelled ids, those with the least hashes, so
    the sample that reaches the driver is bounded. Rows with a NULL id or label
    are left out. Without labels every document counts as good. Runs a Spark job.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, values = statistics(batch.column("text"))
            hashes = Prefix(BYTES[utf8(batch.column("text"))[0]])
            offsets = utf8(batch.column("text"))[1]
            order = hashes.of(offsets[:-1], offsets[1:]).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(order), batch.column("quality").cast(pa.int64()), lists],
                names=["doc_id", "text_hash", "quality", "features"],
            )

    found = texts.mapInArrow(features, "doc_id long, text_hash long, quality long, features array<double>")
    # Rows that share an id count once, so the sample stays bounded.
    found = found.groupBy("doc_id").agg(F.min(F.struct("text_hash", "quality", "features")).alias("x")).select("doc_id", "x.*")
    sampled = sorted((r.doc_id, r.quality, r.features) for r in found.collect())
    values = np.array([r[2] for r in sampled]).reshape(-1, len(FEATURES))
    return fit(values, np.array([r[1] for r in sampled], float), MONOTONE)


def quality_verdicts(documents: DataFrame, model: Trees) -> DataFrame:
    """``doc_id``, the counts in COUNTS, ``base_failed``, ``good`` (the trees'
    probability that the text is good) and ``kept`` for each row of ``documents``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside five-word windows that the text has twice or more,
    ``n_dup_lines`` the lines with a word that equal an earlier line. A text
    fails the base rules with fewer than LEAST_WORDS words or more than
    MOST_REPEATED repeated ones. It is kept if it passes them and ``good`` is at
    least LEAST_PROBABILITY. NULL texts count as empty, so they fail.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = statistics(batch.column("text"))
            failed, good = base_failed(counts), model.probability(features)
            columns = {"doc": batch.column("doc"), **counts, "base_failed": failed, "good": good, "kept": ~failed & (good >= LEAST_PROBABILITY)}
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    schema = f"doc long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, good double, kept boolean"
    judged = keyed_texts(documents).select("doc", "text").mapInArrow(judge, schema)
    return judged.select(id_of().alias("doc_id"), *judged.columns[1:])


def good_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``documents`` that ``quality_verdicts`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = statistics(batch.column("text"))
            yield batch.filter(pa.array(~base_failed(counts) & (model.probability(features) >= LEAST_PROBABILITY)))

    return documents.mapInArrow(keep, documents.schema)
