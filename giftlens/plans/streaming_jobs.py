"""Run the streaming jobs over the gift export of a data folder until all
available rows are processed, and return each job's result table.

Checkpoints and outputs go to a fresh folder inside the session's shared
checkpoint folder unless the caller names one; with the same folder, a
second run resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftlens.plans.storage_jobs import default_output
from giftlens.streaming import gift_streams as gs


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    return gs.gift_stream(spark, gs.file_stream_path(data_dir, "donations"), max_files_per_trigger)


def gift_stream_load(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    work = work_dir or default_output(spark, "gift-stream")
    stream = gs.gift_stream(spark, source, max_files_per_trigger) if source else _stream(spark, data_dir, max_files_per_trigger)
    gs.start_gift_stream_load(stream, f"{work}/log", f"{work}/checkpoint")
    return gs.gift_table_from_log(spark, f"{work}/log")


def stream_campaign_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    work = work_dir or default_output(spark, "campaign-stream")
    stream = gs.gift_stream(spark, source, max_files_per_trigger) if source else _stream(spark, data_dir, max_files_per_trigger)
    gs.start_campaign_totals(stream, f"{work}/changes", f"{work}/checkpoint")
    return gs.campaign_totals_from_changes(spark, f"{work}/changes")


def stream_donor_last_gift(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    work = work_dir or default_output(spark, "donor-stream")
    stream = gs.gift_stream(spark, source, max_files_per_trigger) if source else _stream(spark, data_dir, max_files_per_trigger)
    gs.start_donor_totals(stream, f"{work}/changes", f"{work}/checkpoint")
    return gs.donor_last_gift_from_changes(spark, f"{work}/changes")


def stream_daily_income(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    work = work_dir or default_output(spark, "daily-stream")
    stream = gs.gift_stream(spark, source, max_files_per_trigger) if source else _stream(spark, data_dir, max_files_per_trigger)
    gs.start_daily_income(stream, f"{work}/out", f"{work}/late", f"{work}/checkpoint")
    return gs.daily_income_result(spark, f"{work}/out")


def stream_quality_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    work = work_dir or default_output(spark, "quality-stream")
    stream = gs.gift_stream(spark, source, max_files_per_trigger) if source else _stream(spark, data_dir, max_files_per_trigger)
    gs.start_quality_counts(stream, f"{work}/out", f"{work}/checkpoint")
    return gs.quality_counts_result(spark, f"{work}/out")
