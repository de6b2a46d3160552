"""Find secrets in texts: known forms, and strings that look random.

Everything is a DataFrame expression. A regular expression yields the matches
of a text and the stretches between them, whose lengths give the positions.
Strings that could be keys are judged by the Shannon entropy of a window that
slides over them. Moving it by one character changes the counts of two, so the
counts and the entropy are updated, not taken anew.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import free_name, whole_text

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
VALUE_LENGTH = 8
# Nothing shorter can be a match, and a shorter run has no match inside either.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex"]


class Alphabet(NamedTuple):
    """Candidates of one character class, what they must hold (``needs``), and the entropy (bits
    for each character of a window) from which they count as random."""

    kind: str
    characters: str
    candidate: str
    needs: str
    window: int
    entropy: float


ALPHABETS = [
    Alphabet("random_hex", string.hexdigits, r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])", r"^(?=.*[0-9])(?=.*[A-Fa-f])", 24, 3.0),
    Alphabet("random_base64", f"{string.ascii_letters}{string.digits}+/_-=", r"[A-Za-z0-9+/_-]{24,}={0,2}", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 24, 3.9),
]
# The scale of entropy sums kept in whole numbers.
UNIT = 2.0**32
# Strings that look random but aren't secret: identifiers, placeholders and runs of the alphabet.
ALLOWED = [
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|dummy|xxxx",
    r"(?i)abcdefgh|0123456789",
    r"(?i)^(sha(1|256|512)|md5)-",
]


def matches(text: Column, pattern: str) -> Column:
    """Start, end (in code points) and text of each match, from left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    spans = F.aggregate(
        F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans")),
        lambda so_far, x: F.struct(
            (so_far["at"] + x["gap"] + F.length(x["match"])).alias("at"),
            F.concat(
                so_far["spans"],
                F.array(
                    F.struct(
                        (so_far["at"] + x["gap"]).alias("start"),
                        (so_far["at"] + x["gap"] + F.length(x["match"])).alias("end"),
                        x["match"].alias("match"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda total: total["spans"],
    )
    # Most texts have no match: one scan is enough for them.
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))


def highest_entropy(word: Column, window: int, characters: str) -> Column:
    """The highest entropy of a window of ``window`` characters of ``word``, which has no others than ``characters``.

    It is log2(w) - sum(c log2 c) / w over the counts c of the window's
    characters. The counts and the sum are carried along: a step takes one character
    out of them and puts one in, however long the word is.
    """
    # c log2 c for each count, in whole numbers, so that long sums stay exact.
    terms = F.array(*[F.lit(round(c * math.log2(c) * UNIT) if c else 0) for c in range(window + 1)])
    places = F.transform(F.split(word, ""), lambda c: F.instr(F.lit(characters), c))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), window), places), F.lit(1), F.size(places))
    steps = F.zip_with(places, left, lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def move(so_far: Column, step: Column) -> Column:
        new, old, counts = step["new"], step["old"], so_far["counts"]
        gone, come = F.get(counts, old), F.get(counts, new)
        change = F.get(terms, gone - 1) - F.get(terms, gone) + F.get(terms, come + 1) - F.get(terms, come)
        # Until the window is full nothing leaves it; its place 0 stands for that.
        first = F.get(terms, come + 1) - F.get(terms, come)
        total = so_far["sum"] + F.when(new == old, 0).when(old == 0, first).otherwise(change)
        moved = F.transform(counts, lambda c, i: F.when(i == new, c + 1).when(i == old, c - 1).otherwise(c))
        return F.struct(
            (so_far["at"] + 1).alias("at"),
            F.when(new == old, counts).otherwise(moved).alias("counts"),
            total.alias("sum"),
            F.when(so_far["at"] + 1 >= window, F.least(so_far["least"], total)).otherwise(so_far["least"]).alias("least"),
        )

    start = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), len(characters) + 1).alias("counts"),
        F.lit(0).cast("long").alias("sum"),
        F.lit(2**62).alias("least"),
    )
    return F.aggregate(steps, start, move, lambda end: F.log2(F.lit(window)) - end["least"] / UNIT / window)


def secret_spans(text: Column) -> Column:
    """All secrets of ``text``: ``start``, ``rank`` (the kind's place in the list), ``end`` and ``kind``, in that order."""

    def named(spans: Column, kind: str, rank: int) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"], F.lit(rank).alias("rank"), x["end"], F.lit(kind).alias("kind")))

    known = [
        F.filter(matches(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= VALUE_LENGTH),
        matches(text, ACCESS),
        matches(text, HEX),
    ]

    def looks_random(a: Alphabet):
        allowed = "|".join(f"(?:{p})" for p in ALLOWED)
        return lambda x: (
            F.rlike(x["match"], F.lit(a.needs)) & ~F.rlike(x["match"], F.lit(allowed)) & (highest_entropy(x["match"], a.window, a.characters) >= a.entropy)
        )

    random = [F.filter(matches(text, a.candidate), looks_random(a)) for a in ALPHABETS]
    kinds = [*KINDS, *(a.kind for a in ALPHABETS)]
    return F.array_sort(F.concat(*(named(spans, kind, i) for i, (spans, kind) in enumerate(zip([*known, *random], kinds, strict=True)))))


def scanned(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of each row of ``documents``, as from ``secret_spans``.

    Known forms are an assignment to a name like password with a value of
    VALUE_LENGTH characters or more, access key ids and long hexadecimal
    strings; matches of one kind don't overlap, those of different kinds may.
    Other strings count if they are random enough for their alphabet and not on
    the list of allowed forms. NULL texts count as empty and have no secrets.
    """
    return documents.select("doc_id", secret_spans(whole_text()).alias("secrets"))


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret replaced by ``mark``; overlapping secrets
    by one. ``n_chars``, if there, is the new length; texts without secrets and
    all other columns stay as they are."""
    name = free_name(documents, "secrets")
    found = documents.withColumn(name, secret_spans(whole_text()))
    text = F.col("text")
    cut = F.aggregate(
        F.col(name),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda so_far, x: F.struct(
            F.greatest(so_far["at"], x["end"]).alias("at"),
            F.when(
                (x["start"] >= so_far["at"]),
                F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, x["start"] - so_far["at"]), F.lit(mark)),
            )
            .otherwise(so_far["out"])
            .alias("out"),
        ),
        lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))),
    )
    clean = found.withColumn("text", F.when(F.size(name) > 0, cut).otherwise(text))
    if "n_chars" in documents.columns:
        changed = F.when(F.size(name) > 0, F.length("text").cast(documents.schema["n_chars"].dataType))
        clean = clean.withColumn("n_chars", changed.otherwise(F.col("n_chars")))
    return clean.select(documents.columns)
