"""Structured Streaming jobs over the gift export.

Gifts stream in load (``recorded_at``) order from Parquet files. Every job
keeps its progress in a checkpoint folder, so it can stop at any point and
resume with no row lost or counted twice, and its final result does not
depend on how rows were split into micro-batches.

* ``gift_stream_load``: an exactly-once append log of gift rows (the file
  sink); the current table is the latest version of each gift in it.
* ``stream_campaign_totals`` / ``stream_donor_last_gift``: each micro-batch
  logs +1 for each version that becomes its gift's current one and -1 for the
  version it replaces; totals fold the log, so a corrected gift moves to its
  new campaign. The log itself tells what is current, so no state of every
  gift is kept in memory.
* ``stream_daily_income`` / ``stream_quality_counts``: streaming
  aggregations whose state is bounded by the calendar or is a single row;
  each micro-batch publishes the complete small result.
"""
