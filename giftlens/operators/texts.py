"""Conform text columns of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.text import clean_text
from giftlens.operators.scale import checkpoint_dir

# Up to this many bytes of different texts are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def with_clean_texts(df: DataFrame, *columns: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` with ``clean_text`` applied to ``columns``.

    Each different text is cleaned once and joined back, so Python sees one row
    for a text, not for a record. ``source`` is a table that is quicker to read and
    has all texts of these columns, under the same names. Runs a Spark job when called.
    """
    checkpoint_dir(df.sparkSession)
    texts = (source if source is not None else df).select(F.explode(F.array(*columns)).alias("_text")).where("_text is not null").distinct()
    clean = texts.withColumn("_clean", clean_text("_text")).checkpoint()
    size = clean.agg(F.sum(2 * F.octet_length("_text") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        clean = F.broadcast(clean)
    for column in columns:
        df = df.join(clean, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_clean")).drop("_text", "_clean")
    return df
