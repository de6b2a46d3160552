"""Versioned tables on plain files: replace a table whole, never half-written.

A table ``<base>/<name>`` holds one folder per run under ``runs/``. The tables
of a base share the log ``<base>/commit-log``, with one JSON row per table and
committed run. A run first writes the folders of all its tables completely,
then one file with their commit rows, so they change together or not at all;
readers take the latest committed run. A run stopped midway leaves uncommitted
folders that no reader sees, and starting again writes fresh ones, so nothing
is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

COMMIT_SCHEMA = StructType(
    [
        StructField("table", StringType()),
        StructField("run_id", StringType()),
        StructField("rows", LongType()),
        StructField("high_water", TimestampNTZType()),
        StructField("note", StringType()),
    ]
)


# The default keeps milliseconds only, and the last rows merged would look new again.
MARKS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def new_run_id() -> str:
    """Sortable, unique id of a run: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_dir(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def run_dir(base: str, name: str, run_id: str) -> str:
    return f"{table_dir(base, name)}/runs/{run_id}"


def log_dir(base: str) -> str:
    return f"{base.rstrip('/')}/commit-log"


def commits(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The commit rows of table ``name``, or None if its base has no log yet."""
    reader = spark.read.schema(COMMIT_SCHEMA).options(recursiveFileLookup=True, **MARKS)
    try:
        return reader.json(log_dir(base)).where(F.col("table") == name)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_commit(spark: SparkSession, base: str, name: str):
    """The latest committed run's commit row, or None. Reads the commit log,
    one small row per run."""
    log = commits(spark, base, name)
    if log is None:
        return None
    rows = log.orderBy(F.col("run_id").desc()).limit(1).collect()
    return rows[0] if rows else None


def publish_all(
    tables: dict[str, DataFrame], base: str, run_id: str | None = None, high_water=None, note: str | None = None
) -> str:
    """Write each of ``tables`` as a new run and commit them together. Returns
    the run id. The tables are written side by side; a commit row records the
    rows written, read back from the run's folder, and an optional high-water
    mark."""
    run_id = run_id or new_run_id()
    spark = next(iter(tables.values())).sparkSession

    def write(item: tuple[str, DataFrame]) -> tuple:
        name, table = item
        path = run_dir(base, name, run_id)
        table.write.mode("errorifexists").parquet(path)
        return name, run_id, spark.read.parquet(path).count(), high_water, note

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        rows = list(pool.map(write, tables.items()))
    # A folder for each commit keeps concurrent runs out of each other's way; one file makes it atomic.
    commit = spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
    commit.write.options(**MARKS).json(f"{log_dir(base)}/{run_id}-{uuid.uuid4().hex[:8]}")
    return run_id


def publish(
    df: DataFrame, base: str, name: str, run_id: str | None = None, high_water=None, note: str | None = None
) -> str:
    """Write ``df`` as a new run of table ``name`` and commit it."""
    return publish_all({name: df}, base, run_id, high_water, note)


def read_latest(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The latest committed run of table ``name``, or None if there is none."""
    last = latest_commit(spark, base, name)
    if last is None:
        return None
    return spark.read.parquet(run_dir(base, name, last["run_id"]))


def read_all(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The rows of all committed runs of table ``name``, for tables that only
    grow, or None if there is none."""
    log = commits(spark, base, name)
    runs = [] if log is None else [row["run_id"] for row in log.select("run_id").distinct().collect()]
    return spark.read.parquet(*[run_dir(base, name, run) for run in runs]) if runs else None
