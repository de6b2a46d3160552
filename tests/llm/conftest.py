import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark: SparkSession):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows, parts=3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)

    return make


def made_up_texts(seed: int, n: int, copies: float = 0.5, length: int = 900) -> list[str]:
    """Texts made up for the tests: random words, whole and edited copies,
    texts that repeat themselves, empty and tiny ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé ñ") for _ in range(rng.randint(1, 7))).strip() or "x" for _ in range(400)]
    out = ["", "a", " \n ", "ab " * 300, "z" * 700]
    while len(out) < n:
        if len(out) > 8 and rng.random() < copies:
            base = list(rng.choice(out))
            for _ in range(rng.randint(0, 3)):
                if base:
                    base[rng.randrange(len(base))] = rng.choice("abc \n")
            lo = rng.randrange(len(base) // 3 + 1)
            out.append("".join(base[lo:]) + " ".join(rng.choices(vocabulary, k=rng.randint(0, 20))))
        else:
            out.append(rng.choice([" ", "\n", "\t"]).join(rng.choices(vocabulary, k=rng.randint(1, length // 5))))
    return out
