"""Feature queries over bids: category indices, one-hot encodings, feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.hashing import hash23
from adpulse.operators.features import (attach_index, feature_frame, fixed_one_hot_text,
                                        frequency_indices, indexed_vectors, materialized, one_hot,
                                        one_hot_layout)
from adpulse.schemas import CATEGORY_COLUMNS, INDEXED_FEATURE_COLUMNS, ONE_HOT_FEATURE_COLUMNS
from adpulse.sources.tables import read_table

# Fixed vocabularies of the hand-built one-hot text, in block order; each block
# gets one more "other" slot for NULL, '' and unseen values.
FIXED_VOCABULARIES = [
    ("stype", ["1", "3", "6", "7", "11", "13"]),
    ("position", ["0", "1", "2"]),
    ("dt", ["T", "P"]),
    ("pf", ["A", "W", "I"]),
    ("bklevel", ["0", "3", "4"]),
    ("grouptype", ["201", "202", "203", "401", "402"]),
    ("plantype", ["200", "400"]),
    ("nt", ["wifi", "4G", "ethernet"]),
    ("kernel", ["Webkit", "Presto", "Gecko", "Trident", "Blink"]),
    ("channel", ["axon", "corvid", "delta", "ember", "fjord", "glade", "harbor", "iris", "jade"]),
]


def category_indices(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked index of every value of the bid feature columns, NULL last."""
    return frequency_indices(read_table(spark, root, "bids"), CATEGORY_COLUMNS).drop("size")


def fitted_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Learned one-hot vectors of device type and network for every bid."""
    bids = read_table(spark, root, "bids")
    indices = materialized(frequency_indices(bids, ["dt", "nt"]))
    out = attach_index(attach_index(bids.select("req", "dt", "nt"), indices, "dt"), indices, "nt")
    return out.select("req", "dt_index", one_hot(F.col("dt_index"), F.col("dt_size")).alias("dt_vec"),
                      "nt_index", one_hot(F.col("nt_index"), F.col("nt_size")).alias("nt_vec"))


def expanded_one_hot_text(spark: SparkSession, root: str) -> DataFrame:
    """Device-type one-hot vector of every bid written as comma-separated 0/1 text."""
    bids = read_table(spark, root, "bids")
    out = attach_index(bids.select("req", "dt"), materialized(frequency_indices(bids, ["dt"])), "dt")
    digits = one_hot(F.col("dt_index"), F.col("dt_size"), F.lit("1"), F.lit("0"))
    return out.select("req", "dt", F.array_join(digits, ",").alias("dt_text"))


def fixed_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Hand-built one-hot text of bid attributes against fixed vocabularies (51 slots)."""
    bids = read_table(spark, root, "bids")
    return bids.select("req", fixed_one_hot_text(FIXED_VOCABULARIES).alias("onehot"))


def _frame(spark: SparkSession, root: str) -> DataFrame:
    return feature_frame(read_table(spark, root, "bids"), read_table(spark, root, "ad_clicks"))


def indexed_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready bids: device hash, click tag and nine category indices."""
    return indexed_vectors(_frame(spark, root), INDEXED_FEATURE_COLUMNS)


def one_hot_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready bids with ten concatenated one-hot blocks (as width and active slots)."""
    return one_hot_layout(_frame(spark, root), ONE_HOT_FEATURE_COLUMNS)


def sample_index_hash(spark: SparkSession, root: str) -> DataFrame:
    """Indexed feature vectors with a 23-bit index of device hash, '_' and the vector text."""
    vectors = indexed_feature_vectors(spark, root)
    text = F.concat(F.lit("["), F.array_join(F.transform("features", lambda x: x.cast("string")), ","),
                    F.lit("]"))
    key = F.concat(F.coalesce(F.col("md5edid"), F.lit("null")), F.lit("_"), text)
    return vectors.withColumn("sample_index", hash23(key))
