"""Fraud queries: the app blocklist and the two timing-based blocklists.

The business thresholds (300,000 bids over three days for the blocklist,
5,000 for the timing lists) are sized for production traffic; the query
functions take them as arguments, and their defaults here suit the
sample-sized tables the library ships tests for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.fraud import (busy_site_edges, busy_sites, gap_regularity, overlap_pairs,
                                     keep_busy_sites, merge_blocklists, overlap_blocklist,
                                     regular_site_rate, regular_site_vote, stale_apps)
from adpulse.plans.adlog import DEFAULT_AS_OF
from adpulse.sources.files import days_before
from adpulse.sources.tables import read_table

PRODUCTION_BLOCKLIST_BUSY_MIN = 300_000
PRODUCTION_TIMING_BUSY_MIN = 5_000
SAMPLE_TABLE_BUSY_MIN = 10
BLOCKLIST_DAYS = 3
REGULAR_RATE = 0.7
VOTE_FRACTION = 0.001
DEFAULT_SEED = 17


def app_blocklist_from(bids: DataFrame, apps: DataFrame, as_of: str, busy_min: int,
                       allow: tuple[str, ...] = (), days: int = BLOCKLIST_DAYS) -> DataFrame:
    """(appid, reason) for overlap and stale apps, from the ``days`` before ``as_of``."""
    window = bids.where(F.substring("bid_hour", 1, 10).isin(days_before(as_of, days, "%Y-%m-%d")))
    overlap = overlap_blocklist(busy_site_edges(window, busy_min))
    snapshot = days_before(as_of, 1, "%Y%m%d")[0]
    stale = stale_apps(apps, snapshot, as_of[:4])
    return merge_blocklists({"overlap": overlap, "stale": stale}, allow)


def app_blocklist(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  busy_min: int = SAMPLE_TABLE_BUSY_MIN, allow: tuple[str, ...] = ()) -> DataFrame:
    """Apps whose audience is largely another app's, plus apps with stale metadata."""
    return app_blocklist_from(read_table(spark, root, "bids"), read_table(spark, root, "apps"),
                              as_of, busy_min, allow)


def timing_rate_blocklist(spark: SparkSession, root: str, busy_min: int = SAMPLE_TABLE_BUSY_MIN,
                          rate: float = REGULAR_RATE) -> DataFrame:
    """Busy apps where more than ``rate`` of device-app pairs request at regular intervals."""
    bids = read_table(spark, root, "bids").select("deviceid", "site", "time")
    rates = regular_site_rate(gap_regularity(bids), rate)
    return keep_busy_sites(rates, busy_sites(bids, busy_min)).select("site", "pairs", "flagged", "rate")


def timing_vote_blocklist(spark: SparkSession, root: str, busy_min: int = SAMPLE_TABLE_BUSY_MIN,
                          fraction: float = VOTE_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled requests vote on their device-app history; a majority of suspicious votes blocks."""
    bids = read_table(spark, root, "bids").select("deviceid", "site", "time")
    history = bids.where(F.col("deviceid").isNotNull())
    # Sampling the scan itself (before any shuffle) keeps the drawn rows
    # identical wherever the plan re-reads them.
    votes = regular_site_vote(history, history.sample(False, fraction, seed))
    return keep_busy_sites(votes, busy_sites(bids, busy_min))


def busy_site_hours(spark: SparkSession, root: str, min_rows: int = 20) -> DataFrame:
    """App-hours with more than ``min_rows`` bids: the batch form of the streaming detector."""
    bids = read_table(spark, root, "bids")
    counts = bids.groupBy("bid_hour", "site").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > min_rows)


def app_overlap_pairs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      busy_min: int = SAMPLE_TABLE_BUSY_MIN, days: int = BLOCKLIST_DAYS) -> DataFrame:
    """Why each overlap-blocked app is blocked: every other busy app covering half its devices."""
    bids = read_table(spark, root, "bids")
    window = bids.where(F.substring("bid_hour", 1, 10).isin(days_before(as_of, days, "%Y-%m-%d")))
    return overlap_pairs(busy_site_edges(window, busy_min))
