"""Fingerprint documents as Merkle trees over sections, paragraphs and clauses.

A clause's hash is that of its text; every other node's is made from the hashes
right below it. So equal roots mean equal texts, and going down the branches
that differ leads to the edits. The whole tree is one
string, made and compared with DataFrame expressions only:

    root #section /paragraph -clause -clause /paragraph -clause #section ...

with 16 hexadecimal digits for the root, 8 for sections and paragraphs and 6 for
clauses, and no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import whole_text

# Sections are parted by empty lines, paragraphs by line ends. Clauses end with
# punctuation or symbols, or after 96 characters without any.
SECTION_END = r"\n(?=\n)"
CLAUSE = r"[^.,;:!?|#*$%&<>]{1,96}[.,;:!?|#*$%&<>]*|[.,;:!?|#*$%&<>]+"


def digits(value: Column, n: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(n)))


def over(children: Column) -> Column:
    """Hash of a node from the whole 64-bit hashes of its children, in order."""
    return F.xxhash64(children)


def fingerprint(text: Column) -> Column:
    """The tree of ``text`` (not NULL) as a string."""

    def leaves(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(CLAUSE), F.lit(0)), lambda c: F.xxhash64(c))

    def section_hash(paragraphs: Column) -> Column:
        return over(F.transform(paragraphs, over))

    def paragraph(clauses: Column) -> Column:
        below = F.transform(clauses, lambda c: F.concat(F.lit("-"), digits(c, 6)))
        return F.concat(F.lit("/"), digits(over(clauses), 8), F.array_join(below, ""))

    def section(paragraphs: Column) -> Column:
        return F.concat(F.lit("#"), digits(section_hash(paragraphs), 8), F.array_join(F.transform(paragraphs, paragraph), ""))

    def written(sections: Column) -> Column:
        return F.concat(digits(over(F.transform(sections, section_hash)), 16), F.array_join(F.transform(sections, section), ""))

    hashes = F.transform(F.split(text, SECTION_END, -1), lambda part: F.transform(F.split(part, "\n", -1), leaves))
    # As the one element of an array, the hashes are worked out once and used for the root and the branches.
    return F.get(F.transform(F.array(hashes), written), F.lit(0))


def parts(tree: Column, mark: str) -> Column:
    """The hashes of one level: mark # for sections, / for paragraphs, - for clauses."""
    return F.regexp_extract_all(tree, F.lit(f"{mark}([0-9a-f]+)"), F.lit(1))


def likeness(one: Column, other: Column) -> Column:
    """How much two trees have in common, from 0 to 1: twice the distinct clauses
    in both, over those of each. Equal trees have 1."""
    a, b = F.array_distinct(parts(one, "-")), F.array_distinct(parts(other, "-"))
    total = F.size(a) + F.size(b)
    shared = F.when(total > 0, 2.0 * F.size(F.array_intersect(a, b)) / total).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(shared)


def branches(node: Column, mark: str) -> Column:
    """The branches right below a node, each with all that is below it."""
    return F.filter(F.split(node, mark), lambda _, i: i > 0)


def differing(nodes: Column, others: Column) -> Column:
    """``nodes`` as structs of ``place`` (from 0) and ``node``, without those whose hash one of ``others`` has."""
    theirs = F.transform(others, lambda x: F.left(x, F.lit(8)))
    placed = F.transform(nodes, lambda x, i: F.struct(i.alias("place"), x.alias("node")))
    return F.filter(placed, lambda x: ~F.array_contains(theirs, F.left(x["node"], F.lit(8))))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Where ``one`` has paragraphs that ``other`` doesn't have: structs of ``section`` and
    ``paragraph`` in it, both from 0. Sections with equal hashes are not looked into."""
    mine, theirs = branches(one, "#"), branches(other, "#")
    against = F.flatten(F.transform(differing(theirs, mine), lambda s: branches(s["node"], "/")))

    def edits(section: Column) -> Column:
        found = differing(branches(section["node"], "/"), against)
        return F.transform(found, lambda p: F.struct(section["place"].alias("section"), p["place"].alias("paragraph")))

    found = F.flatten(F.transform(differing(mine, theirs), edits))
    return F.when(one == other, F.filter(found, lambda _: F.lit(False))).otherwise(found)


def fingerprinted(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row of ``documents``; NULL texts count as empty."""
    return documents.select("doc_id", fingerprint(whole_text()).alias("fingerprint"))
