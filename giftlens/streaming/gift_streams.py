"""Streaming jobs over the gift export; see the package docstring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from giftlens.operators.gifts import current_gifts
from giftlens.operators.scale import stored
from giftlens.sources import store
from giftlens.sources.tables import DONATIONS_SCHEMA

# A row loaded before midnight at the start of this many days after its gift
# date counts as on time in the daily income stream.
ON_TIME_DAYS = 8
# A row loaded this many days or more after its gift date is a late row.
LATE_ROW_DAYS = 30


def file_stream_path(data_dir: str, name: str) -> str:
    """A pattern matching exactly export ``name`` in ``data_dir``. File
    streams read folders or patterns, not single files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def gift_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The gift rows under ``path`` (a folder or pattern of Parquet files) as
    a stream, oldest files first."""
    reader = spark.readStream.schema(DONATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, name: str):
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------ gift_stream_load


def start_gift_stream_load(stream: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True):
    """Append every streamed gift row to an exactly-once Parquet log."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", log_dir)
    if available_now:
        return _run(writer, f"gift_stream_load_{abs(hash(log_dir)) % 10**8}")
    return writer.start()


def gift_table_from_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The deduplicated gift table: each gift's latest version in the log."""
    return current_gifts(spark.read.schema(DONATIONS_SCHEMA).parquet(log_dir))


def _publish_each_batch(base: str, name: str, result=lambda batch: batch):
    """foreachBatch sink publishing the ``result`` of each micro-batch as a
    committed run; a re-run batch is published once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prefix = f"b{batch_id:012d}-"
        log = store.commits(spark, base, name)
        if log is not None and log.where(F.col("run_id").startswith(prefix)).limit(1).count():
            return
        store.publish(result(batch), base, name, run_id=prefix + store.new_run_id())

    return sink


# --------------------------------------------------------------- gift changes


CHANGES = "gift_changes"
VERSION_COLUMNS = ["donation_id", "recorded_at", "donor_id", "donation_date", "campaign", "amount", "gift_aid"]


def gift_changes(batch: DataFrame, logged: DataFrame | None) -> DataFrame:
    """What a batch of gift rows changes: +1 for each version that becomes its
    gift's current one, -1 for the version that it replaces.

    ``logged`` are the changes of all earlier batches, None before the first.
    Only those of gifts that the batch holds are looked up, so a small batch
    costs one scan of them and no shuffle of other gifts.
    """
    newest = current_gifts(batch.select(*VERSION_COLUMNS))
    if logged is None:
        return newest.withColumn("sign", F.lit(1))
    # Stored, its size is known, and Spark can broadcast the ids of a small batch.
    newest = stored(newest)
    known = logged.where(F.col("sign") > 0).drop("sign").join(newest.select("donation_id"), "donation_id", "left_semi")
    replaced = current_gifts(known).select("donation_id", F.struct(*VERSION_COLUMNS, F.lit(-1).alias("sign")).alias("_old"))
    changed = newest.join(replaced, "donation_id", "left").where(
        F.col("_old").isNull() | (F.col("recorded_at") > F.col("_old.recorded_at"))
    )
    added = F.struct(*VERSION_COLUMNS, F.lit(1).alias("sign"))
    return changed.select(F.inline(F.array_compact(F.array(added, "_old"))))


def start_change_log(stream: DataFrame, base: str, checkpoint: str, name: str):
    """Log the gift changes of each micro-batch once; see ``gift_changes``."""

    def result(batch: DataFrame) -> DataFrame:
        return gift_changes(batch, store.read_all(batch.sparkSession, base, CHANGES))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_publish_each_batch(base, CHANGES, result))
    return _run(writer, f"{name}_{abs(hash(base)) % 10**8}")


# ------------------------------------------------------ stream_campaign_totals


def start_campaign_totals(stream: DataFrame, base: str, checkpoint: str):
    """Log the gift changes that running campaign totals are folded from."""
    return start_change_log(stream, base, checkpoint, "campaign_changes")


def campaign_totals_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Gift count, gross and Gift Aid gift count per campaign value over the
    current gift versions, folded from the change log; a corrected gift's
    old version is retracted under its old campaign."""
    totals = store.read_all(spark, base, CHANGES).groupBy("campaign").agg(
        F.sum("sign").alias("gifts"),
        F.sum(F.col("sign") * F.col("amount")).alias("gross"),
        F.sum(F.when(F.col("gift_aid"), F.col("sign")).otherwise(0)).alias("gift_aid_gifts"),
    )
    return totals.where(F.col("gifts") > 0).select(
        "campaign",
        F.col("gifts").cast(LongType()),
        F.coalesce(F.col("gross"), F.lit(0)).cast(DecimalType(20, 2)).alias("gross"),
        F.col("gift_aid_gifts").cast(LongType()),
    )


# ------------------------------------------------------ stream_donor_last_gift


def start_donor_totals(stream: DataFrame, base: str, checkpoint: str):
    """Log the gift changes that supporter totals are folded from."""
    return start_change_log(stream, base, checkpoint, "donor_changes")


def donor_last_gift_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per supporter id with current gifts: latest gift date, gift count and
    total, folded from the change log (one row per supporter and day first)."""
    changes = store.read_all(spark, base, CHANGES).where(F.col("donor_id").isNotNull())
    per_day = changes.groupBy("donor_id", "donation_date").agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("amount")).alias("t")
    )
    out = per_day.groupBy("donor_id").agg(
        F.max(F.when(F.col("n") > 0, F.col("donation_date"))).alias("last_gift"),
        F.sum("n").alias("gifts"),
        F.sum("t").alias("total"),
    )
    return out.where(F.col("gifts") > 0).select(
        "donor_id",
        "last_gift",
        F.col("gifts").cast(LongType()),
        F.coalesce(F.col("total"), F.lit(0)).cast(DecimalType(20, 2)).alias("total"),
    )


# --------------------------------------------------------- stream_daily_income


def start_daily_income(stream: DataFrame, out_base: str, late_dir: str, checkpoint: str):
    """Daily income by gift date from rows loaded on time; late rows go to
    an exactly-once side log. Every row counts once as read."""
    dated = stream.where(F.col("donation_date").isNotNull() & F.col("amount").isNotNull())
    deadline = F.date_add(F.col("donation_date"), ON_TIME_DAYS).cast("timestamp_ntz")
    on_time = dated.where(F.col("recorded_at") < deadline)
    late = dated.where(F.col("recorded_at") >= deadline)
    daily = on_time.groupBy("donation_date").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("income")
    )
    tag = abs(hash(out_base)) % 10**8
    late_query = _run(
        late.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/late").option("path", late_dir),
        f"late_rows_{tag}",
    )
    daily_query = _run(
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/daily")
        .foreachBatch(_publish_each_batch(out_base, "daily_income")),
        f"daily_income_{tag}",
    )
    return daily_query, late_query


def daily_income_result(spark: SparkSession, out_base: str) -> DataFrame:
    return store.read_latest(spark, out_base, "daily_income").select(
        "donation_date", F.col("gifts").cast(LongType()), F.col("income").cast(DecimalType(20, 2))
    )


# ------------------------------------------------------- stream_quality_counts


def quality_counters(stream: DataFrame) -> DataFrame:
    """Global running data-quality counters (a single state row)."""
    load_date = F.to_date("recorded_at")
    return stream.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("donor_id").isNull()).alias("null_donor_id"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(F.col("donation_date").isNull()).alias("null_date"),
        F.count_if(F.col("donation_date") > load_date).alias("future_date"),
        F.count_if(F.datediff(load_date, F.col("donation_date")) >= LATE_ROW_DAYS).alias("late_rows"),
        F.count_if(F.col("campaign").isNull()).alias("null_campaign"),
        F.count_if(F.col("gift_aid").isNull()).alias("null_gift_aid"),
    )


def start_quality_counts(stream: DataFrame, out_base: str, checkpoint: str):
    writer = (
        quality_counters(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(out_base, "quality_counts"))
    )
    return _run(writer, f"quality_counts_{abs(hash(out_base)) % 10**8}")


def quality_counts_result(spark: SparkSession, out_base: str) -> DataFrame:
    latest = store.read_latest(spark, out_base, "quality_counts")
    return latest.select(*[F.col(c).cast(LongType()) for c in latest.columns])


# Reference SQL: what each stream's final result equals, over the whole export.
STREAM_CAMPAIGN_TOTALS_SQL = """
WITH gifts AS (
    SELECT * EXCLUDE (_v) FROM (
        SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at DESC) AS _v FROM donations)
    WHERE _v = 1)
SELECT campaign, count(*)::BIGINT AS gifts, coalesce(sum(amount), 0)::DECIMAL(20,2) AS gross,
       count(*) FILTER (WHERE gift_aid)::BIGINT AS gift_aid_gifts
FROM gifts GROUP BY campaign
"""

STREAM_DONOR_LAST_GIFT_SQL = """
WITH gifts AS (
    SELECT * EXCLUDE (_v) FROM (
        SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at DESC) AS _v FROM donations)
    WHERE _v = 1)
SELECT donor_id, max(donation_date) AS last_gift, count(*)::BIGINT AS gifts,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS total
FROM gifts WHERE donor_id IS NOT NULL GROUP BY donor_id
"""

STREAM_DAILY_INCOME_SQL = """
SELECT donation_date, count(*)::BIGINT AS gifts, sum(amount)::DECIMAL(20,2) AS income
FROM donations
WHERE donation_date IS NOT NULL AND amount IS NOT NULL AND recorded_at < (donation_date + INTERVAL 8 DAY)
GROUP BY donation_date
"""

STREAM_QUALITY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE donor_id IS NULL)::BIGINT AS null_donor_id,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
       count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_amount,
       count(*) FILTER (WHERE amount = 0)::BIGINT AS zero_amount,
       count(*) FILTER (WHERE donation_date IS NULL)::BIGINT AS null_date,
       count(*) FILTER (WHERE donation_date > recorded_at::DATE)::BIGINT AS future_date,
       count(*) FILTER (WHERE recorded_at::DATE - donation_date >= 30)::BIGINT AS late_rows,
       count(*) FILTER (WHERE campaign IS NULL)::BIGINT AS null_campaign,
       count(*) FILTER (WHERE gift_aid IS NULL)::BIGINT AS null_gift_aid
FROM donations
"""
