"""Running sums within groups of any size, computed over ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.llm.batches import stored


def with_running_sum(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over the earlier rows of its group.

    ``group`` (no NULLs) and ``value`` are longs; ``group`` and ``order`` sort
    the rows. Rows are spread by ranges, so a group that holds a third of them
    lies in many tasks; each task sums its own range, and the ranges' totals,
    one row for each range and group, carry the sums on. Runs a Spark job that
    stores the rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, values = (batch.column(c).to_numpy() for c in (group, value))
            sums = np.cumsum(values) - values
            first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            start = np.repeat(sums[first], np.diff(np.append(first, groups.size)))
            carried = np.where(groups == last, total, 0)
            before = sums - start + carried
            last, total = groups[-1], int(before[-1] + values[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before), pa.array(np.full(groups.size, part))], names=[*batch.schema.names, name, "_range"]
            )

    schema = df.withColumn(name, F.lit(0).cast("long")).withColumn("_range", F.lit(0).cast("long")).schema
    rows = stored(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).mapInArrow(add, schema))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    totals = totals.select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(totals, [group, "_range"]).withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before").select(*df.columns, name)
