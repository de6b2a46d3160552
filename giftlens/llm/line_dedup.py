"""Drop lines that many documents share, such as menus, notices and licences.

All steps are DataFrame expressions. Lines travel as two hashes with their
place, never as text; the texts themselves are shuffled once, to meet the places
of their dropped lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import NO_ID, id_of, stored, whole_text

SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What counts of a line: neither white space at its ends nor the case of A-Z."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def without_common_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """The text of each row of ``documents`` without the lines that ``min_documents`` or more share.

    Lines end at line feeds and are compared by ``line_key``; those whose key has
    fewer than ``min_chars`` code points stay. The document with the largest id
    keeps its copies of a shared line, all others lose theirs. Returns
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``text``, the
    lines that stay, joined by line feeds.

    NULL texts count as empty, which is one empty line. A NULL id comes before
    all others. Rows that share an id are one document when documents are
    counted. Other columns are ignored. Runs a Spark job when called.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        # Tells apart rows that share an id.
        F.xxhash64(whole_text()).alias("tag"),
        F.split(whole_text(), "\n", -1).alias("lines"),
    )
    keys = texts.select("doc", "tag", F.posexplode("lines").alias("at", "line")).where(F.length("line") >= min_chars)
    keys = keys.select("doc", "tag", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    # Two hashes with different seeds: one of 64 bits would mistake some lines among trillions.
    keys = keys.select("doc", "tag", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))

    # A line that every document has is counted by its documents first, in many tasks.
    common = keys.select("h1", "h2", "doc").distinct().groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
    # Stored, so that Spark sees its size, and can split the rows of a line that is everywhere when they are joined.
    common = stored(common.where(F.col("n") >= min_documents).drop("n"))
    dropped = keys.join(common, ["h1", "h2"]).where("doc < keeper").groupBy("doc", "tag").agg(F.collect_list("at").alias("dropped"))

    n_lines = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        texts.join(dropped, ["doc", "tag"], "left")
        .withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
        .select(
            id_of().alias("doc_id"),
            n_lines.cast("long").alias("n_lines"),
            F.coalesce(n_lines - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
            F.array_join(F.when(F.col("kept").isNull(), F.col("lines")).otherwise(F.transform("kept", lambda i: F.get("lines", i))), "\n").alias("text"),
        )
    )
