"""Ad-log queries: labelled log, interest profiles, topic report and price bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.cleaning import decimal_number, price_band
from adpulse.operators.adlog import label_ad_log, profile_rows
from adpulse.operators.logs import kv_log_rejects, parse_kv_log
from adpulse.operators.topics import (parse_topic_dictionary, profiles_from_dictionary,
                                      topic_counts_from_dictionary)
from adpulse.sources.files import days_before
from adpulse.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-17"
PROFILE_DAYS = 3


def labelled_ad_log(spark: SparkSession, root: str) -> DataFrame:
    """Shows (label 0) and clicks (label 1) of source 5 with creative attributes."""
    return label_ad_log(read_table(spark, root, "ad_log_lines"),
                        read_table(spark, root, "creatives"))


def interest_profiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      days: int | None = PROFILE_DAYS) -> DataFrame:
    """Per device, for each topic seen in the window, whether it only viewed or clicked."""
    log = labelled_ad_log(spark, root)
    if days is not None:
        log = log.where(F.col("log_day").isin(days_before(as_of, days, "%Y-%m-%d")))
    dictionary = parse_topic_dictionary(read_table(spark, root, "topic_lines"))
    return profiles_from_dictionary(profile_rows(log), dictionary)


def topic_label_report(spark: SparkSession, root: str) -> DataFrame:
    """Labelled-log rows per (topic, label); a row counts once in every topic it matches."""
    dictionary = parse_topic_dictionary(read_table(spark, root, "topic_lines"))
    return topic_counts_from_dictionary(labelled_ad_log(spark, root), dictionary)


def ad_price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Price band of each distinct win price in the ad log."""
    parsed = parse_kv_log(read_table(spark, root, "ad_log_lines"))
    prices = parsed.select("winprice").where(F.col("winprice").isNotNull()).distinct()
    value = decimal_number(F.col("winprice"))
    return prices.select("winprice", value.alias("value"), price_band(value).alias("bucket"))


def ad_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ad-log lines set aside because they do not hold exactly 31 tokens, with their width."""
    return kv_log_rejects(read_table(spark, root, "ad_log_lines")).select("file_name", "line", "tokens")
