"""Typed readers for the four CRM exports.

Each export is a Parquet table named after it inside a data folder
(``<folder>/<name>.parquet``). Reading with an explicit schema keeps types
stable whatever the writer inferred, and lets Spark prune columns and push
filters into the Parquet scan.

Exports whose columns have other names are read as they are. The session
setting ``spark.giftlens.columns.<table>`` names them, for example
``acquisition_channel=channel, first_gift_date=first_gift`` for ``donors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DONORS_SCHEMA = StructType(
    [
        StructField("donor_id", StringType()),
        StructField("donor_type", StringType()),
        StructField("acquisition_channel", StringType()),
        StructField("region", StringType()),
        StructField("first_gift_date", DateType()),
        StructField("is_active", BooleanType()),
    ]
)

DONATIONS_SCHEMA = StructType(
    [
        StructField("donation_id", StringType()),
        StructField("donor_id", StringType()),
        StructField("amount", DecimalType(10, 2)),
        StructField("donation_date", DateType()),
        StructField("campaign", StringType()),
        StructField("fund_type", StringType()),
        StructField("gift_aid", BooleanType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

CAMPAIGNS_SCHEMA = StructType(
    [
        StructField("campaign_id", StringType()),
        StructField("campaign_name", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("target_amount", DecimalType(14, 2)),
        StructField("channel", StringType()),
    ]
)

DONOR_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("donor_id", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("change_type", StringType()),
        StructField("donor_type", StringType()),
        StructField("acquisition_channel", StringType()),
        StructField("region", StringType()),
        StructField("is_active", BooleanType()),
    ]
)

SCHEMAS = {
    "donors": DONORS_SCHEMA,
    "donations": DONATIONS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "donor_updates": DONOR_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def column_names(spark: SparkSession, name: str) -> dict[str, str]:
    """What the export calls those columns of table ``name`` that have another name there."""
    setting = spark.conf.get(f"spark.giftlens.columns.{name}", "") or ""
    names = dict((part.strip() for part in pair.split("=", 1)) for pair in setting.split(",") if "=" in pair)
    unknown = names.keys() - set(SCHEMAS[name].names)
    if unknown:
        raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")
    return names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read export ``name`` from ``data_dir`` with its declared schema."""
    names = column_names(spark, name)
    schema = StructType([StructField(names.get(f.name, f.name), f.dataType) for f in SCHEMAS[name]])
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).toDF(*SCHEMAS[name].names)


def read_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donors")


def read_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donations")


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def read_donor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donor_updates")
