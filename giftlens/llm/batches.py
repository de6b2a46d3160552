"""Helpers for Spark tasks that work on Arrow batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.operators.scale import checkpoint_dir

# Texts are handled in runs of rows of about this many bytes, so a task's
# memory doesn't follow the size of an Arrow batch.
SLICE_BYTES = 1 << 20
# Stands for a NULL id: before every other id.
NO_ID = -(2**63)
TAGS = 4096


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts
    its lineage and outlives lost executors. Files stay until the folder is
    cleared, as those of ``checkpoint()`` do."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or what is made from it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Columns ``doc`` (doc_id; NULL before all), ``tag`` and ``text`` (NULL as
    empty). The tag, a checksum of the text, tells apart rows that share an id."""
    # No column can be NULL, so every join plans the same exchange of texts and Spark reuses it.
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.coalesce(F.pmod(F.crc32(whole_text().cast("binary")), F.lit(TAGS)), F.lit(0)).alias("tag"),
        whole_text().alias("text"),
    )


def id_of(doc: str = "doc") -> Column:
    """The doc_id that ``keyed_texts`` made ``doc`` from."""
    return F.when(F.col(doc) != NO_ID, F.col(doc))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose ``column`` holds about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(lo, hi - lo)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text begins
    (with the end of the last); NULL is empty."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (n[0] of them), start[1], ... in one array."""
    before = np.cumsum(n) - n
    return np.repeat(start - before, n) + np.arange(int(n.sum()))


def table(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )
