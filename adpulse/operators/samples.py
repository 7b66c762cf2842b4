"""Labelled click-through samples from impressions, clicks and bids.

A sample is a valid bid joined to that day's first valid impression of the
same request, labelled 1 when the same day has a valid click on the request.
Days stay in every grouping and join key, so a click filed under the next
day's partition never labels an earlier impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import BID_SAMPLE_COLUMNS, IMPRESSION_SAMPLE_COLUMNS, SAMPLE_COLUMNS

REQUEST_ID_LENGTH = 32
VALID_PT_PREFIX = "10"

# Impression columns after logtime, in table order: the tie-break for equal logtimes.
_IMPRESSION_TIE_BREAK = [*IMPRESSION_SAMPLE_COLUMNS, "pt"]


def valid_impressions(shows: DataFrame, pt_prefix: str = VALID_PT_PREFIX) -> DataFrame:
    """Impressions with a 32-character request id and a ``pt`` of the wanted family."""
    return (shows
            .where(F.col("reqid").isNotNull()
                   & (F.length("reqid") == REQUEST_ID_LENGTH)
                   & F.col("pt").startswith(pt_prefix))
            .withColumnRenamed("reqid", "request_id"))


def first_impressions(valid: DataFrame) -> DataFrame:
    """Earliest impression per (dateline, request_id).

    Equal logtimes fall back to the remaining columns, NULLs first. The
    minimum is taken with a partial/final aggregate over a struct, so a hot
    request id is reduced map-side instead of being sorted in one task.
    """
    order = ["logtime", *_IMPRESSION_TIE_BREAK]
    picked = (valid.groupBy("dateline", "request_id")
              .agg(F.min(F.struct(*order)).alias("first")))
    return picked.select("dateline", "request_id",
                         *[F.col(f"first.{c}").alias(c) for c in IMPRESSION_SAMPLE_COLUMNS])


def distinct_clicks(clicks: DataFrame, pt_prefix: str = VALID_PT_PREFIX) -> DataFrame:
    """One row per (dateline, request_id) with a valid click."""
    return (clicks.where(F.col("reqid").isNotNull() & F.col("pt").startswith(pt_prefix))
            .select("dateline", F.col("reqid").alias("request_id"))
            .distinct())


def label_impressions(first: DataFrame, clicks: DataFrame) -> DataFrame:
    """Adds ``clicked``: 1 when the same day has a click on the request, else 0."""
    tagged = clicks.withColumn("_click", F.lit(1))
    return (first.join(tagged, ["dateline", "request_id"], "left")
            .withColumn("clicked", F.coalesce(F.col("_click"), F.lit(0)).cast("int"))
            .drop("_click"))


def bid_day(bid_hour):
    """``yyyy-MM-dd-HH`` -> ``yyyyMMdd``."""
    return F.concat(F.substring(bid_hour, 1, 4), F.substring(bid_hour, 6, 2),
                    F.substring(bid_hour, 9, 2))


def valid_bids(bids: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bids with a 32-character request id, keyed by (dateline, request_id)."""
    return (bids.where(F.col("req").isNotNull() & (F.length("req") == REQUEST_ID_LENGTH))
            .select(bid_day(F.col("bid_hour")).alias("dateline"),
                    F.col("req").alias("request_id"), *BID_SAMPLE_COLUMNS, *keep))


def join_bid_features(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each valid bid joined to its day's labelled impression; repeated bids stay repeated."""
    return bids.join(labelled, ["dateline", "request_id"], "inner")


def click_samples(shows: DataFrame, clicks: DataFrame, bids: DataFrame,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The 34-column labelled sample table (plus any ``keep`` bid columns)."""
    first = first_impressions(valid_impressions(shows))
    labelled = label_impressions(first, distinct_clicks(clicks))
    joined = join_bid_features(valid_bids(bids, keep), labelled)
    return joined.select(*SAMPLE_COLUMNS, *keep)
