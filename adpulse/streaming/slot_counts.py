"""Slot and URL-class click/impression counts kept current over two streams.

Request lines and feed events arrive in one unioned stream. Each micro-batch
is reduced per request id (served-ad multiplicity on one side, click and
impression counts on the other) and staged; earlier batches are compacted to
one row per request. The batch's
contribution to the result is the join of its rows with everything staged
before it plus the join of the earlier rows with its own, so every
(request, event) pair is counted exactly once, whichever side came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.audiences import CLICK_MSG, FEED_STYLE, IMPRESSION_MSG
from adpulse.operators.logs import parse_request_log, served_ads
from adpulse.streaming.batches import batch_folder, current_state, read_state, sum_per_key, write_batch

_REQUESTS = sum_per_key(["kind", "req_id", "adc", "solt_id"])
_TOTALS = sum_per_key(["adc", "solt_id"])


def _served_side(request_lines: DataFrame) -> DataFrame:
    served = served_ads(parse_request_log(request_lines))
    return served.select(F.lit("served").alias("kind"), "req_id", "adc", "solt_id",
                         F.lit(1).cast("bigint").alias("m"), F.lit(0).cast("bigint").alias("c"),
                         F.lit(0).cast("bigint").alias("i"))


def _feed_side(feed: DataFrame) -> DataFrame:
    click = F.when(F.col("msg") == CLICK_MSG, 1).otherwise(0).cast("bigint")
    shown = F.when((F.col("msg") == IMPRESSION_MSG) & (F.col("style") == FEED_STYLE), 1).otherwise(0)
    return feed.select(F.lit("feed").alias("kind"), F.col("ad_req_id").alias("req_id"),
                       F.lit(None).cast("string").alias("adc"), F.lit(None).cast("string").alias("solt_id"),
                       F.lit(0).cast("bigint").alias("m"), click.alias("c"), shown.cast("bigint").alias("i"))


def _pairs(served: DataFrame, feed: DataFrame) -> DataFrame:
    s = served.select("req_id", "adc", "solt_id", "m")
    f = feed.groupBy("req_id").agg(F.sum("c").alias("c"), F.sum("i").alias("i"))
    return (s.join(f, "req_id")
            .select("adc", "solt_id", (F.col("m") * F.col("c")).alias("clicks"),
                    (F.col("m") * F.col("i")).alias("impressions")))


def start_slot_count_stream(spark: SparkSession, request_lines: DataFrame, feed: DataFrame,
                            work: str, checkpoint: str, available_now: bool = True):
    """Start the unioned stream; staging and results live under ``work``."""
    staging, results = f"{work}/staging", f"{work}/results"
    unioned = _served_side(request_lines).unionByName(_feed_side(feed))

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.groupBy("kind", "req_id", "adc", "solt_id")
                 .agg(F.sum("m").alias("m"), F.sum("c").alias("c"), F.sum("i").alias("i")))
        write_batch(delta, staging, batch_id, _REQUESTS)
        delta = spark.read.parquet(batch_folder(staging, batch_id))
        new_s, new_f = delta.where(F.col("kind") == "served"), delta.where(F.col("kind") == "feed")
        parts = [_pairs(new_s, new_f)]
        old = read_state(spark, staging, before=batch_id)
        if old is not None:
            parts += [_pairs(new_s, old.where(F.col("kind") == "feed")),
                      _pairs(old.where(F.col("kind") == "served"), new_f)]
        contrib = parts[0]
        for p in parts[1:]:
            contrib = contrib.unionByName(p)
        totals = (contrib.groupBy("adc", "solt_id")
                  .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))
        write_batch(totals, results, batch_id, _TOTALS)

    writer = unioned.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def slot_count_table(spark: SparkSession, work: str) -> DataFrame:
    """Current (adc, solt_id, clicks, impressions), pairs with both zero left out."""
    results = current_state(spark, f"{work}/results")
    if results is None:
        return spark.createDataFrame([], "adc string, solt_id string, clicks bigint, impressions bigint")
    return _TOTALS(results).where((F.col("clicks") > 0) | (F.col("impressions") > 0))
