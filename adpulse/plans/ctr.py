"""Click-through queries: samples, daily click rates and the training export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.clickmodel import fit_and_save, score_saved
from adpulse.operators.samples import click_samples as build_click_samples
from adpulse.operators.sampling import cap_rows_per_group, shuffle_order
from adpulse.schemas import TRAINING_COLUMNS
from adpulse.session import scratch_path
from adpulse.sources.files import days_before
from adpulse.sources.tables import read_table


def click_samples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples over every day of the impression, click and bid tables."""
    return build_click_samples(read_table(spark, root, "impressions"),
                               read_table(spark, root, "ad_clicks"),
                               read_table(spark, root, "bids"))


def daily_channel_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Samples, clicks and click rate per (dateline, impression channel)."""
    samples = click_samples(spark, root)
    return (samples.groupBy("dateline", "channel")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.sum("clicked").cast("bigint").alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("samples")))


TRAINING_DAYS = 15
DAILY_CAP = 1_000_000
DEFAULT_SEED = 20240317


def training_rows(samples: DataFrame, as_of: str, days: int = TRAINING_DAYS,
                  cap: int = DAILY_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """Capped, shuffled training rows of the ``days`` before ``as_of`` (yyyy-MM-dd).

    Days are counted first, and only rows that the daily cap can keep are written.
    """
    window = samples.where(F.col("dateline").isin(days_before(as_of, days, "%Y%m%d")))
    capped = cap_rows_per_group(window, "dateline", cap, seed)
    ordered = shuffle_order(capped, seed + 1, copies="_copy")
    return ordered.select(*TRAINING_COLUMNS, F.col("row_order").cast("bigint"))


def click_training_set(spark: SparkSession, root: str, as_of: str = "2024-03-17",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Rolling training export: 15 days of samples, capped per day, in a seeded random order."""
    return training_rows(click_samples(spark, root), as_of, seed=seed)


TRAIN_DAYS = ("20240301", "20240314")
SCORE_DAYS = ("20240315", "20240316")


def click_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Click probability of each later-day request from a model fitted on earlier days."""
    samples = click_samples(spark, root)
    path = model_path or scratch_path(spark, "click-model")
    fit_and_save(samples.where(F.col("dateline").between(*TRAIN_DAYS)), path)
    later = samples.where(F.col("dateline").isin(*SCORE_DAYS))
    return score_saved(path, later, ["dateline", "request_id"])
