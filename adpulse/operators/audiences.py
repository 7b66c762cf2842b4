"""Keyword audiences and ad-request reports over feed events and served ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import approx_distinct_texts, contains_any, count_words_hit
from adpulse.operators.logs import device_key
from adpulse.operators.ordering import global_row_number

CLICK_MSG = "app_noticeUrl_click"
IMPRESSION_MSG = "app_noticeUrl_callback"
FEED_STYLE = "flowinfo"


def keyword_clicks(feed: DataFrame, keywords: list[str]) -> DataFrame:
    """Feed-ad clicks whose title or description mentions a keyword."""
    return feed.where(contains_any([F.col("ad_title"), F.col("ad_desc")], keywords)
                      & (F.col("msg") == CLICK_MSG) & (F.col("style") == FEED_STYLE))


def keyword_audience(feed: DataFrame, keywords: list[str]) -> DataFrame:
    """Distinct non-null devices that clicked a keyword-matching feed ad."""
    return keyword_clicks(feed, keywords).select("imei").where(F.col("imei").isNotNull()).distinct()


def slot_audience(feed: DataFrame, keywords: list[str]) -> DataFrame:
    """Distinct clicking devices per slot: (code_id, devices); 0 if no click names its device."""
    return keyword_clicks(feed, keywords).groupBy("code_id").agg(F.count_distinct("imei").alias("devices"))


def approx_slot_audience(feed: DataFrame, keywords: list[str]) -> DataFrame:
    """Estimated distinct clicking devices per slot, by sketches that are exact for small audiences."""
    return keyword_clicks(feed, keywords).groupBy("code_id").agg(approx_distinct_texts("imei").alias("devices"))


def rank_slots(slots: DataFrame) -> DataFrame:
    """Rank slots 1..n by devices descending, then code_id ascending."""
    ranked = global_row_number(slots, [F.col("devices").desc(), F.col("code_id").asc()], "rank")
    return ranked.select("code_id", "devices", F.col("rank").cast("int"))


def _entry_text(e):
    return [e["ad_title"], e["ad_desc"]]


def request_keyword_flags(requests: DataFrame, keywords: list[str]) -> DataFrame:
    """Per request: device key, any candidate matched, any candidate present, hits, ads."""
    ads = F.coalesce(F.size("adList"), F.lit(0)).cast("bigint")
    hits = F.aggregate(F.coalesce(F.col("adList"), F.array()), F.lit(0).cast("bigint"),
                       lambda acc, e: acc + count_words_hit(_entry_text(e), keywords))
    matched = F.exists(F.coalesce(F.col("adList"), F.array()),
                       lambda e: contains_any(_entry_text(e), keywords))
    return requests.select(
        "req_id", device_key(F.col("android_id"), F.col("idfa")).alias("device_key"),
        F.when(matched, 1).otherwise(0).alias("matched"),
        F.when(ads > 0, 1).otherwise(0).alias("has_ads"),
        hits.alias("hits"), ads.alias("ads"))


def keyword_inventory(requests: DataFrame, keywords: list[str]) -> DataFrame:
    """Candidate ads and (ad, keyword) hits summed over all requests: one row."""
    flags = request_keyword_flags(requests, keywords)
    return flags.agg(F.coalesce(F.sum("ads"), F.lit(0)).cast("bigint").alias("ads"),
                     F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"))


def slot_class_counts(feed: DataFrame, served: DataFrame) -> DataFrame:
    """Clicks and feed impressions per (adc, solt_id) of the served ad.

    Joined pairs multiply repeats on both sides; instead of materialising the
    product, each side is first counted per request id and the join sums
    products of counts, so a hot request id costs one row per side.
    """
    events = (feed.groupBy(F.col("ad_req_id").alias("req_id"))
              .agg(F.sum(F.when(F.col("msg") == CLICK_MSG, 1).otherwise(0)).alias("_c"),
                   F.sum(F.when((F.col("msg") == IMPRESSION_MSG) & (F.col("style") == FEED_STYLE), 1)
                         .otherwise(0)).alias("_i")))
    ads = served.groupBy("req_id", "adc", "solt_id").agg(F.count(F.lit(1)).alias("_m"))
    joined = ads.join(events, "req_id")
    totals = (joined.groupBy("adc", "solt_id")
              .agg(F.sum(F.col("_c") * F.col("_m")).cast("bigint").alias("clicks"),
                   F.sum(F.col("_i") * F.col("_m")).cast("bigint").alias("impressions")))
    return totals.where((F.col("clicks") > 0) | (F.col("impressions") > 0))


def keyword_impressions(feed: DataFrame, served: DataFrame, keywords: list[str]) -> DataFrame:
    """Feed impressions joined to served ads whose text mentions a keyword: one count."""
    shows = (feed.where((F.col("msg") == IMPRESSION_MSG) & (F.col("style") == FEED_STYLE))
             .groupBy(F.col("ad_req_id").alias("req_id")).agg(F.count(F.lit(1)).alias("_n")))
    ads = (served.where(contains_any([F.col("adt"), F.col("add")], keywords))
           .groupBy("req_id").agg(F.count(F.lit(1)).alias("_m")))
    joined = ads.join(shows, "req_id")
    return joined.agg(F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0))
                      .cast("bigint").alias("events"))


def sensitive_ads(served: DataFrame, slot: str, words: list[str]) -> DataFrame:
    """Served ads of one slot with third-party landing URLs whose text mentions a word."""
    return served.where((F.col("solt_id") == slot) & F.col("adc").isin("1", "2")
                        & contains_any([F.col("adt"), F.col("add")], words))
