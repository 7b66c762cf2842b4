"""Hourly busy-app detection over bids read as a stream.

A streaming aggregation counts rows per (bid_hour, site); its state lives in
the checkpoint, so a restart resumes the counts instead of recounting. Each
micro-batch emits the changed counts (absolute values) into a batch-id
folder, and the current table is the latest count per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.streaming.batches import current_state, latest_per_key, write_batch

_LATEST = latest_per_key(["bid_hour", "site"])


def start_busy_site_counts(bids: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the counting stream over a bids stream; returns the StreamingQuery."""
    counts = bids.groupBy("bid_hour", "site").agg(F.count(F.lit(1)).alias("rows"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id, _LATEST)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def busy_site_table(spark: SparkSession, table: str, min_rows: int) -> DataFrame:
    """(bid_hour, site, rows) with more than ``min_rows`` rows, from the current counts."""
    counts = current_state(spark, table)
    if counts is None:
        return spark.createDataFrame([], "bid_hour string, site string, rows bigint")
    return _LATEST(counts).where(F.col("rows") > min_rows).select("bid_hour", "site", F.col("rows").cast("bigint"))
