"""The two derived inputs every analysis starts from.

* Supporters: the distinct supporter rows. Rows that share a donor_id are
  copies, so one row per donor_id is kept.
* Gifts: the current version of each gift. The gift export repeats some rows
  exactly and re-sends corrected gifts with a later ``recorded_at``; the row
  with the latest ``recorded_at`` of each donation_id is the gift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.operators.scale import stored


def supporters(donors: DataFrame) -> DataFrame:
    """One row per donor_id (rows sharing an id are identical copies)."""
    return donors.dropDuplicates(["donor_id"])


def current_gifts(donations: DataFrame) -> DataFrame:
    """One row per donation_id: its latest ``recorded_at`` version.

    Planned as one shuffle on donation_id and one sort after it: a gift's
    versions come in order of load time, and the row that none follows is
    kept, so exact copies go as well. Nothing is sorted before the shuffle,
    a task holds its share of rows once, and columns not used downstream are
    pruned through the window. Gift ids are near-unique, so no task sees a
    large group.

    A table without ``recorded_at`` (see ``report_gifts``) has current gifts only and is returned as it is.
    """
    if "recorded_at" not in donations.columns:
        return donations
    in_load_order = Window.partitionBy("donation_id").orderBy("recorded_at")
    return (
        donations.where(F.col("recorded_at").isNotNull())
        .withColumn("_followed", F.lead(F.lit(True)).over(in_load_order))
        .where(F.col("_followed").isNull())
        .drop("_followed")
    )


REPORT_COLUMNS = ["donation_id", "donor_id", "amount", "donation_date", "campaign", "gift_aid"]


def report_gifts(donations: DataFrame) -> DataFrame:
    """The current gifts with the columns that reports use, stored once.

    Every operator on gifts takes it in place of the export. Several reports
    then share one read and one shuffle of the export, and each reads only its own
    columns of what is stored. Runs a Spark job when called.
    """
    if "recorded_at" not in donations.columns:
        return donations
    return stored(current_gifts(donations).select(*REPORT_COLUMNS))


# The same derivations in DuckDB SQL, as common table expressions that the
# reference SQL of each operator starts from.
GIFTS_CTE = """gifts AS (
    SELECT * EXCLUDE (_version) FROM (
        SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at DESC) AS _version
        FROM donations)
    WHERE _version = 1)"""

SUPPORTERS_CTE = """supporters AS (SELECT DISTINCT * FROM donors)"""


def with_params(sql: str, **params) -> str:
    """Fill ``$name`` placeholders of a reference SQL text."""
    for name, value in params.items():
        sql = sql.replace(f"${name}", str(value))
    return sql
