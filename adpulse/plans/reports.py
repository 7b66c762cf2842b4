"""Reports on traffic, attribution, identities and inputs across the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.cleaning import label_from_text, scale_micro_price, whole_number
from adpulse.functions.devices import is_placeholder_device
from adpulse.operators.attribution import attribute_clicks, exposure_click_rates, funnel, request_outcomes
from adpulse.operators.drift import value_drift
from adpulse.operators.identities import MIN_ID_LENGTH, link_identifiers, real_identifiers
from adpulse.operators.logs import parse_kv_log, parse_request_log
from adpulse.operators.topics import parse_topic_dictionary
from adpulse.plans.adlog import labelled_ad_log
from adpulse.plans.ctr import SCORE_DAYS, TRAIN_DAYS, click_samples
from adpulse.plans.fraud import app_blocklist, timing_rate_blocklist
from adpulse.plans.jobs import daily_profiles
from adpulse.schemas import TRAINING_COLUMNS
from adpulse.session import materialize, scratch_path
from adpulse.sources.tables import read_table


def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each clicked request with the impression that led to it, across midnight and late partitions."""
    return attribute_clicks(read_table(spark, root, "impressions"), read_table(spark, root, "ad_clicks"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return request_outcomes(*(read_table(spark, root, t) for t in ("bids", "impressions", "ad_clicks")))


def traffic_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Requests, impressions and clicks per day, channel and app, with totals at every level."""
    return funnel(_outcomes(spark, root))


def ad_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by how often a device has already seen the same ad, to choose a frequency cap."""
    imei = F.col("imei")
    log = labelled_ad_log(spark, root).where(
        F.col("logdatetime").isNotNull() & (F.length(imei) >= MIN_ID_LENGTH) & ~is_placeholder_device(imei))
    return exposure_click_rates(log.select("imei", "adid", "logdatetime", "label"))


def device_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which IMEIs, Android ids and advertising ids belong to one device, from ad-log and request lines."""
    shown = parse_kv_log(read_table(spark, root, "ad_log_lines"))
    asked = parse_request_log(read_table(spark, root, "request_lines"))
    return link_identifiers(shown.select(real_identifiers(F.col("imei"), F.col("androidid"), F.col("idfa")).alias("identifiers"))
                            .union(asked.select(real_identifiers(F.col("imei"), F.col("android_id"), F.col("idfa")))))


def daily_profile_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Profile lines of every run of the daily job, one run per log day in ascending order.

    Exports and profiles go to ``work``, or to a new scratch folder.
    """
    work = work or scratch_path(spark, "daily-profiles")
    log = materialize(labelled_ad_log(spark, root))
    dictionary = materialize(parse_topic_dictionary(read_table(spark, root, "topic_lines")))
    days = sorted(r.log_day for r in log.select("log_day").distinct().collect())
    if not days:
        return spark.createDataFrame([], "as_of string, imei string, line string")
    written = daily_profiles(spark, log, dictionary, f"{work}/exports", f"{work}/profiles", days)
    lines = spark.read.text(written).select("value", F.col("_metadata.file_path").alias("path"))
    return lines.select(F.regexp_extract("path", r"as_of=([^/]+)", 1).alias("as_of"),
                        F.regexp_extract("value", r"^(.*):[^:]*$", 1).alias("imei"), F.col("value").alias("line"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs of the click model have changed between its training days and each day it scores."""
    features = [c for c in TRAINING_COLUMNS if c != "clicked"]
    samples = click_samples(spark, root).withColumn("min_cpm", scale_micro_price(F.col("min_cpm")))
    return value_drift(samples, features, "dateline", TRAIN_DAYS, SCORE_DAYS)


def label_coercion(spark: SparkSession, root: str) -> DataFrame:
    """What each raw page-view label becomes as a 0/1 tag and as a number, with the number of its lines."""
    fields = F.split("line", "\t", -1)
    label = F.when(F.size(fields) >= 3, F.element_at(fields, -1))
    counted = read_table(spark, root, "page_view_lines").groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("label", label_from_text(F.col("label")).alias("tag"), whole_number(F.col("label")).alias("number"), "rows")


def blocklist_impact(spark: SparkSession, root: str) -> DataFrame:
    """What blocking each listed app would cost: its requests, impressions and clicks, and the checks that list it."""
    listed = (app_blocklist(spark, root)
              .union(timing_rate_blocklist(spark, root).where("site is not null").select("site", F.lit("timing")))
              .groupBy("appid").agg(F.sort_array(F.collect_set("reason")).alias("reasons")))
    # A request bid for several apps counts once for each of them and once in the total.
    before = F.lag(F.struct("site")).over(Window.partitionBy("dateline", "request_id").orderBy("site"))
    marked = _outcomes(spark, root).select(
        "site", "won", "clicked", before.isNull().cast("int").alias("first"),
        (before.isNull() | ~before["site"].eqNullSafe(F.col("site"))).alias("first_of_app"))
    by_app = materialize(marked.where("first_of_app").groupBy("site").agg(
        F.count(F.lit(1)).alias("requests"), *(F.sum(c).alias(c) for c in ("won", "clicked", "first"))))
    every = by_app.agg(F.sum("first")).first()[0]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "won", "clicked")]
    share = F.col("requests") / F.lit(every) if every else F.lit(None).cast("double")
    return (listed.join(by_app, F.col("appid") == F.col("site"), "left").select("appid", "reasons", *counts)
            .withColumn("request_share", share))
