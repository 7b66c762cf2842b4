"""Reports for planning and steering campaigns: spend, audiences, and what foretells clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.devices import md5_upper
from adpulse.operators.adlog import profile_rows
from adpulse.operators.attribution import request_outcomes
from adpulse.operators.audiences import keyword_audience
from adpulse.operators.cleaning import drop_placeholder_devices, filter_equals
from adpulse.operators.history import ad_spend, earlier_click_rates, returning_devices
from adpulse.operators.interests import interest_click_rates, reachable_audience, similar_devices
from adpulse.operators.ordering import global_row_number
from adpulse.operators.samples import REQUEST_ID_LENGTH
from adpulse.operators.topics import device_interests, parse_topic_dictionary, tag_topics
from adpulse.plans.adlog import DEFAULT_AS_OF, PROFILE_DAYS, labelled_ad_log
from adpulse.plans.audiences import page_view_user_labels
from adpulse.plans.ctr import click_samples
from adpulse.plans.jobs import EXPORTED_COLUMNS, labelled_log_export_rejects, read_labelled_log_export
from adpulse.plans.reports import device_identities
from adpulse.plans.requests import GAME_KEYWORDS
from adpulse.session import scratch_path
from adpulse.sources.files import days_before
from adpulse.sources.sinks import escaped_lines
from adpulse.sources.tables import read_table

HISTORY_FEATURES = ["site", "region", "dtmodel", "cid", "adgroupid", "planid"]


def ad_spend_report(spark: SparkSession, root: str, work: str | None = None, **only: str) -> DataFrame:
    """Daily spend, shows, clicks and cost per click of every ad, with its spend to date.

    Each day's labelled log is exported as text under ``work`` (or a new
    scratch folder) and read back from there; lines of the wrong width go to
    ``rejects``. ``only`` limits the report, as in ``appid="com.example"`` or
    ``codeid="9020"``.
    """
    work = work or scratch_path(spark, "ad-spend")
    log = labelled_ad_log(spark, root)
    days = sorted(r.log_day for r in log.select("log_day").distinct().collect())
    if not days:
        return ad_spend(log)
    log.select("log_day", escaped_lines(EXPORTED_COLUMNS)).write.partitionBy("log_day").text(f"{work}/exports")
    labelled_log_export_rejects(spark, f"{work}/exports").write.parquet(f"{work}/rejects")
    return ad_spend(filter_equals(read_labelled_log_export(spark, f"{work}/exports", days), **only))


def _interests(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    return device_interests(profile_rows(log), parse_topic_dictionary(read_table(spark, root, "topic_lines")))


def profile_click_lift(spark: SparkSession, root: str) -> DataFrame:
    """Click rate of ads on devices that earlier clicked, only viewed or never saw the ad's topic."""
    rows = profile_rows(labelled_ad_log(spark, root), keep=("log_day",))
    tagged = tag_topics(rows, parse_topic_dictionary(read_table(spark, root, "topic_lines")))
    return interest_click_rates(tagged, PROFILE_DAYS)


def interest_audience_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many devices and bid requests a campaign could reach per interest topic."""
    days = days_before(as_of, PROFILE_DAYS, "%Y-%m-%d")
    interests = _interests(spark, root, labelled_ad_log(spark, root).where(F.col("log_day").isin(days)))
    bids = read_table(spark, root, "bids").where(F.substring("bid_hour", 1, 10).isin(days))
    return reachable_audience(interests, device_identities(spark, root), bids)


def lookalike_audience(spark: SparkSession, root: str, keywords: list[str] | None = None) -> DataFrame:
    """Devices most like those that clicked keyword-matching feed ads, the likest first (``rank`` 1)."""
    seeds = keyword_audience(read_table(spark, root, "feed_events"), keywords or GAME_KEYWORDS)
    likest = similar_devices(_interests(spark, root, labelled_ad_log(spark, root)), seeds)
    # Sums of fractions depend on their order in the last digits, which must not decide ties.
    rounded = likest.withColumn("similarity", F.round("similarity", 9))
    return global_row_number(rounded, [F.desc("similarity"), F.asc("imei")], "rank").select("rank", "imei", "similarity")


def shopper_segment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Devices, bid requests, impressions and clicks of new, returning and buying shoppers."""
    labels = page_view_user_labels(spark, root).select(F.col("md5edid").alias("device"), "label")
    bids = (read_table(spark, root, "bids").where(F.length("req") == REQUEST_ID_LENGTH)
            .select("bid_hour", "req", md5_upper(F.col("deviceid")).alias("device")).join(labels, "device", "left"))
    devices = bids.groupBy("label").agg(F.count_distinct("device").alias("devices")).withColumnRenamed("label", "of")
    outcomes = request_outcomes(bids, read_table(spark, root, "impressions"), read_table(spark, root, "ad_clicks"), by=("label",))
    counts = outcomes.groupBy("label").agg(F.count(F.lit(1)).alias("requests"), F.sum("won").cast("long").alias("won"),
                                           F.sum("clicked").cast("long").alias("clicked"))
    return (counts.join(devices, F.col("label").eqNullSafe(F.col("of"))).select("label", "devices", "requests", "won", "clicked")
            .withColumn("click_rate", F.when(F.col("won") > 0, F.col("clicked") / F.col("won"))))


def past_click_rates(spark: SparkSession, root: str, features: list[str] | None = None) -> DataFrame:
    """Click history of every app, region, device model and campaign value before each day."""
    return earlier_click_rates(click_samples(spark, root), features or HISTORY_FEATURES)


def app_device_return(spark: SparkSession, root: str) -> DataFrame:
    """How many of an app's new devices come back on later days; apps whose devices never return are suspect."""
    return returning_devices(drop_placeholder_devices(read_table(spark, root, "bids")))
