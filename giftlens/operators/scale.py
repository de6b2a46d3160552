"""Building blocks that keep row-level work spread over tasks.

* ``attach_row``: put the columns of a one-row aggregate on every row.
* ``with_global_position``: 1-based position of each row in a total order,
  computed with range partitioning so no task holds more than its range.
* ``with_group_rank``: 1-based rank of each row within its group, exact
  even when one group holds a large share of all rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of ``one_row`` added.

    ``one_row`` must be a global aggregate (exactly one row); it is
    broadcast and matched on a constant key, so each task adds the columns
    locally.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "inner").drop("_one")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Taken from the context or from
    ``spark.checkpoint.dir``; only a local session without one gets a fresh
    temporary folder, since on a cluster the folder must be shared."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="giftlens-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts
    its lineage and outlives lost executors. Files stay until the folder is
    cleared, as those of ``checkpoint()`` do."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position", range_column: str | None = None
) -> DataFrame:
    """``df`` with ``name``, the 1-based position of each row in ``order``
    (which must be a total order), and ``<name>_of``, the row count.

    The rows are range partitioned on ``order`` and sorted within each
    range; each row's index inside its range plus the sizes of the earlier
    ranges gives its position. The ranged rows are checkpointed once so
    the sizes and the indexes come from the same materialisation and
    survive a lost executor. With ``range_column`` the number of each row's
    range is kept in that column. Runs Spark jobs when called.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns(
        {"_part": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a handful of rows, so an unpartitioned window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias(f"{name}_of"),
    )
    positioned = (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
        .drop("_mid", "_idx", "_offset")
    )
    if range_column:
        return positioned.withColumnRenamed("_part", range_column)
    return positioned.drop("_part")


def with_group_rank(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``, the 1-based rank of each row within its group of
    equal ``keys`` (NULL equal to NULL) in ``order``, which must be a total
    order within each group. Equal to ``row_number()`` over a window
    partitioned by ``keys``, without putting a whole group into one task.

    Rows get their global position in (``keys``, ``order``), computed over
    ranges, so a large group is spread over several ranges. A group's first
    position is the least of its per-range minimums: one row per group and
    range, so even a group holding a third of the rows contributes only as
    many rows as there are ranges. The rank is the position minus the
    group's first position plus 1, joined back on (range, keys), where each
    side holds at most one range's rows per key. Runs Spark jobs when called.
    """
    total = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    positioned = with_global_position(df, total, "_pos", range_column="_range")
    starts = (
        positioned.groupBy("_range", *keys)
        .agg(F.min("_pos").alias("_range_start"))
        .withColumn("_start", F.min("_range_start").over(Window.partitionBy(*keys)))
        .select(*[F.col(k).alias(f"_start_{k}") for k in keys], F.col("_range").alias("_start_range"), "_start")
    )
    cond = F.col("_range") == F.col("_start_range")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_start_{k}"))
    return (
        positioned.join(starts, cond)
        .withColumn(name, F.col("_pos") - F.col("_start") + 1)
        .drop("_pos", "_range", "_start", "_start_range", "_pos_of", *[f"_start_{k}" for k in keys])
    )
