"""Queries that clean and derive bid columns, one row per distinct input value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.cleaning import (fill_from_user_agent, hour_number, hour_text,
                                        scale_micro_price)
from adpulse.functions.devices import md5_upper, normalize_device_id
from adpulse.functions.hashing import hash_bucket
from adpulse.functions.text import approx_distinct_texts, prefix2, strip_brackets
from adpulse.operators.cleaning import (distinct_values, drop_placeholder_devices,
                                        fill_missing, unambiguous_lookup)
from adpulse.sources.tables import read_table

HASHED_COLUMNS = ["dtbrand", "dtmodel", "browser", "kernel"]
HASH_SPACE = 1000


def _distinct(spark: SparkSession, root: str, col: str) -> DataFrame:
    bids = read_table(spark, root, "bids")
    return bids.select(col).where(F.col(col).isNotNull()).distinct()


def device_id_md5(spark: SparkSession, root: str) -> DataFrame:
    """Device hash (MD5 of the upper-cased id) of each distinct device id."""
    return _distinct(spark, root, "deviceid").withColumn("md5edid", md5_upper(F.col("deviceid")))


def normalized_device_ids(spark: SparkSession, root: str) -> DataFrame:
    """Normalised id of each distinct device id: marker, 32-character id, or hash."""
    return (_distinct(spark, root, "deviceid")
            .withColumn("normalized", normalize_device_id(F.col("deviceid"))))


def placeholder_device_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bids whose device id is real: not NULL, not a placeholder, not a placeholder's hash."""
    return drop_placeholder_devices(read_table(spark, root, "bids"))


def bid_hour_extract(spark: SparkSession, root: str) -> DataFrame:
    """Hour of each distinct bid time, as written and as a number."""
    t = F.col("time")
    return _distinct(spark, root, "time").select(
        "time", hour_text(t).alias("hour_text"), hour_number(t).alias("hour"))


def region_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Two-character province prefix of each distinct region code."""
    return _distinct(spark, root, "region").withColumn("prefix", prefix2(F.col("region")))


def province_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Province of each distinct bid region, '00000' unless exactly one mapping row matches."""
    regions = _distinct(spark, root, "region")
    mapping = read_table(spark, root, "region_map").select("region", "province")
    return unambiguous_lookup(regions, mapping, "region", "province")


def missing_value_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every bid row with missing text as '-1' and a missing floor price as 9."""
    return fill_missing(read_table(spark, root, "bids"))


def floor_price_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Whole-unit floor price of each distinct micro-unit floor price."""
    return (_distinct(spark, root, "min_cpm")
            .withColumn("cpm", scale_micro_price(F.col("min_cpm"))))


def ua_feature_fill(spark: SparkSession, root: str) -> DataFrame:
    """Device model and browser of each bid, filled from the user agent when unknown."""
    bids = read_table(spark, root, "bids")
    ua = F.col("ua")
    return bids.select(
        "req",
        fill_from_user_agent(F.col("dtmodel"), ua, 3).alias("dtmodel_filled"),
        fill_from_user_agent(F.col("browser"), ua, 1).alias("browser_filled"))


def bracket_strip_lengths(spark: SparkSession, root: str) -> DataFrame:
    """User tag lists without square brackets, with the text length of the original."""
    u = F.col("usertagstr")
    return _distinct(spark, root, "usertagstr").select(
        "usertagstr", strip_brackets(u).alias("stripped"), F.length(u).alias("length"))


def hashed_features(spark: SparkSession, root: str, columns: list[str] | None = None,
                    space: int = HASH_SPACE) -> DataFrame:
    """Hash bucket (as text) of each distinct value of the categorical columns."""
    bids = read_table(spark, root, "bids")
    pairs = distinct_values(bids, columns or HASHED_COLUMNS)
    return pairs.withColumn("bucket", hash_bucket(F.col("value"), space))


def approx_site_audience(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per app (NULL devices not counted), exact for small audiences."""
    bids = read_table(spark, root, "bids")
    return bids.groupBy("site").agg(approx_distinct_texts("deviceid").alias("devices"))
