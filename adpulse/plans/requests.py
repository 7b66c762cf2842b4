"""Ad-request queries: served and first ads, devices, keyword reports, slot counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.audiences import (keyword_impressions, keyword_inventory,
                                         request_keyword_flags as flags_of, sensitive_ads,
                                         slot_class_counts)
from adpulse.operators.logs import first_ads, parse_request_log, request_devices, served_ads
from adpulse.operators.logs import request_log_rejects as rejects_of
from adpulse.sources.tables import read_table

# Default keyword list of the game-interest audience (matched as substrings).
GAME_KEYWORDS = ["棋局", "闯关", "战队", "卡牌", "闯关王"]

# Default word list of cosmetic-medicine ads for the sensitive-ad report.
COSMETIC_WORDS = ["医美", "香水", "口红", "精华"]
DEFAULT_SENSITIVE_SLOT = "1"


def requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_request_log(read_table(spark, root, "request_lines"))


def first_ad_report(spark: SparkSession, root: str) -> DataFrame:
    """First candidate ad of each request with its landing-URL class."""
    return first_ads(requests(spark, root))


def request_slot_devices(spark: SparkSession, root: str) -> DataFrame:
    """Slot, IMEI and device key of each request."""
    return request_devices(requests(spark, root))


def request_keyword_flags(spark: SparkSession, root: str,
                          keywords: list[str] | None = None) -> DataFrame:
    """Per request: device key, keyword match flag, ads present flag, hits and ads."""
    return flags_of(requests(spark, root), keywords or GAME_KEYWORDS)


def keyword_inventory_report(spark: SparkSession, root: str,
                             keywords: list[str] | None = None) -> DataFrame:
    """Total candidate ads and (ad, keyword) hits over all requests."""
    return keyword_inventory(requests(spark, root), keywords or GAME_KEYWORDS)


def slot_url_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and feed impressions per (URL class, slot) of the served ad."""
    return slot_class_counts(read_table(spark, root, "feed_events"),
                             served_ads(requests(spark, root)))


def keyword_impression_count(spark: SparkSession, root: str,
                             keywords: list[str] | None = None) -> DataFrame:
    """Feed impressions whose served ad mentions a keyword."""
    return keyword_impressions(read_table(spark, root, "feed_events"),
                               served_ads(requests(spark, root)), keywords or GAME_KEYWORDS)


def sensitive_ad_report(spark: SparkSession, root: str, slot: str = DEFAULT_SENSITIVE_SLOT,
                        words: list[str] | None = None) -> DataFrame:
    """Served cosmetic-medicine ads of one slot with third-party landing URLs."""
    return sensitive_ads(served_ads(requests(spark, root)), slot, words or COSMETIC_WORDS)


def request_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Request lines (holding 'params:') whose JSON does not parse."""
    return rejects_of(read_table(spark, root, "request_lines"))
