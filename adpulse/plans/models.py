"""Model evaluation and supervised-binning queries over scored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.binning import (approx_start_edges, assign_bins, chi_merge, kept_rows,
                                       label_histogram, start_edges)
from adpulse.operators.evaluation import (confusion_metrics as confusion, last_probability,
                                          roc_points as roc, score_segment, second_probability,
                                          segment_rates)
from adpulse.sources.tables import read_table

DEFAULT_EDGES = [0.0, 1.0, 2.0, 5.0, 10.0]
DEFAULT_MAX_BINS = 5


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_requests")


def fixed_edge_bins(spark: SparkSession, root: str, edges: list[float] | None = None) -> DataFrame:
    """Smallest fixed edge at or above each floor price (1e11 above all)."""
    return _scored(spark, root).select(
        "sample_id", "floor_price", assign_bins(F.col("floor_price"), edges or DEFAULT_EDGES).alias("bin"))


def positive_probability(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class probability read two ways from the probability vector."""
    p = F.col("probability")
    return _scored(spark, root).select("sample_id", last_probability(p).alias("last_prob"),
                                       second_probability(p).alias("real_prob"))


def score_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment 1 (highest scores) to 10 (lowest) of every scored request."""
    return _scored(spark, root).select("sample_id", "score", score_segment(F.col("score")).alias("segment"))


def score_segment_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Observed positive rate per score segment."""
    return segment_rates(_scored(spark, root))


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of hard predictions against labels."""
    return confusion(_scored(spark, root))


def daily_confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates per scoring day."""
    return confusion(_scored(spark, root), by=["day"])


def roc_points(spark: SparkSession, root: str, thresholds: list[float] | None = None) -> DataFrame:
    """True- and false-positive rates at each threshold."""
    return roc(_scored(spark, root), thresholds)


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return kept_rows(_scored(spark, root), "floor_price", "label")


def bin_label_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Starting bins of the floor price with bad (label 0), good and total counts."""
    kept = _kept(spark, root)
    return label_histogram(kept, start_edges(kept))


def approx_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    """Approximate starting-bin edges of the floor price from sketches of distinct values."""
    return approx_start_edges(_kept(spark, root))


def chi_merge_cuts(kept: DataFrame, max_bins: int = DEFAULT_MAX_BINS,
                   bad_rate: float | None = None) -> list[float]:
    """Cut points of ``kept`` (value, target) rows; bad_rate defaults to the share of target 0."""
    hist = label_histogram(kept, start_edges(kept)).collect()
    if bad_rate is None:
        total = sum(r["total"] for r in hist)
        bad_rate = sum(r["bad"] for r in hist) / total if total else 0.0
    return chi_merge([(r["bin"], r["bad"], r["total"]) for r in hist], max_bins, bad_rate)


def chi_merge_cut_points(spark: SparkSession, root: str, max_bins: int = DEFAULT_MAX_BINS,
                         bad_rate: float | None = None) -> DataFrame:
    """Supervised floor-price cut points, one row per final interval."""
    cuts = chi_merge_cuts(_kept(spark, root), max_bins, bad_rate)
    return spark.createDataFrame([(i + 1, float(c)) for i, c in enumerate(cuts)],
                                 "position int, cut double")


def floor_price_bin_report(spark: SparkSession, root: str, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Rows, bad, good and bad share per supervised floor-price bin (empty bins included)."""
    kept = _kept(spark, root)
    cuts = chi_merge_cuts(kept, max_bins)
    binned = kept.withColumn("cut", assign_bins(F.col("value"), cuts))
    counts = (binned.groupBy("cut")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(F.when(F.col("target") == 0, 1).otherwise(0)).cast("bigint").alias("bad"),
                   F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("bigint").alias("good")))
    all_cuts = spark.createDataFrame([(float(c),) for c in cuts], "cut double")
    report = all_cuts.join(counts, "cut", "left")
    return report.select(
        "cut", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
        F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
        F.when(F.col("rows") > 0, F.col("bad") / F.col("rows")).alias("bad_share"))
