"""Exports with other column names, and Gift Aid at another rate. All rows are made up."""

import datetime as dt
import tempfile

import pytest
from giftlens.sources.tables import DONATIONS_SCHEMA, read_campaigns, read_donations, read_donors


def test_columns_with_other_names(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    day = dt.date(2024, 5, 1)
    spark.createDataFrame([("Web", "D1", day)], "channel string, donor_id string, first_gift date").write.parquet(f"{folder}/donors.parquet")
    spark.conf.set("spark.giftlens.columns.donors", "acquisition_channel=channel, first_gift_date = first_gift")
    try:
        found = read_donors(spark, folder).where("first_gift_date = date'2024-05-01'")
        assert [tuple(r) for r in found.collect()] == [("D1", None, "Web", None, day, None)]
        assert "PushedFilters: [IsNotNull(first_gift)" in found._jdf.queryExecution().toString()
        spark.conf.set("spark.giftlens.columns.donors", "chanel=channel")
        with pytest.raises(ValueError, match="chanel"):
            read_donors(spark, folder)
    finally:
        spark.conf.unset("spark.giftlens.columns.donors")


def test_usual_names_need_no_setting(spark, sf_small):
    assert read_donations(spark, sf_small).schema == DONATIONS_SCHEMA
    assert read_campaigns(spark, sf_small).count() == 16
