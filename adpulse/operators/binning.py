"""Supervised binning: starting bins from ranks of distinct values, chi-square-like merging.

Starting bins are computed on the cluster (distinct values, a distributed
ranking and one aggregation); only the at most 100 bin summaries reach the
driver, where the merge runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.ordering import global_row_number

TOP_BIN = 1e11   # the bin above every edge
MAX_START_BINS = 100


def assign_bins(value: Column, edges: list[float]) -> Column:
    """Smallest edge >= value, or 1e11 above every edge; NULL stays NULL."""
    out = F.when(value.isNull(), F.lit(None).cast("double"))
    for e in sorted(set(edges)):
        out = out.when(value <= F.lit(float(e)), F.lit(float(e)))
    return out.otherwise(F.lit(TOP_BIN))


def kept_rows(df: DataFrame, value: str, target: str) -> DataFrame:
    """(value, target) rows with value >= 0 and a target."""
    return (df.select(F.col(value).cast("double").alias("value"), F.col(target).alias("target"))
            .where((F.col("value") >= 0) & F.col("target").isNotNull()))


def _rank_positions(n: int, bins: int = MAX_START_BINS) -> list[int]:
    return sorted({(i * n) // bins for i in range(1, bins)})


def start_edges(kept: DataFrame, max_bins: int = MAX_START_BINS) -> list[float] | None:
    """Edges at zero-based ranks floor(i*N/100) of the N distinct values, or None when N <= 100."""
    distinct = kept.select("value").distinct()
    n = distinct.count()
    if n <= max_bins:
        return None
    numbered = global_row_number(distinct, [F.col("value").asc()], "_r")
    wanted = [p + 1 for p in _rank_positions(n, max_bins)]
    edges = numbered.where(F.col("_r").isin(wanted)).select("value").collect()
    return sorted(r["value"] for r in edges)


def label_histogram(kept: DataFrame, edges: list[float] | None) -> DataFrame:
    """(bin, bad, good, total): bad counts target 0, good target 1."""
    b = F.col("value") if edges is None else assign_bins(F.col("value"), edges)
    return (kept.groupBy(b.alias("bin"))
            .agg(F.sum(F.when(F.col("target") == 0, 1).otherwise(0)).cast("bigint").alias("bad"),
                 F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("bigint").alias("good"),
                 F.count(F.lit(1)).alias("total")))


def approx_start_edges(kept: DataFrame, accuracy: int = 100_000,
                       max_bins: int = MAX_START_BINS) -> DataFrame:
    """(i, edge): approximate rank edges of the distinct values (exact when N <= 100).

    With more than ``max_bins`` distinct values, one mergeable quantile sketch
    over the distinct values replaces the sort (rank error about N/accuracy);
    every edge is an actual value. Otherwise every distinct value is an edge.
    """
    distinct = kept.select("value").distinct()
    n = distinct.count()
    if n <= max_bins:
        numbered = global_row_number(distinct, [F.col("value").asc()], "i")
        return numbered.select(F.col("i").cast("int").alias("i"), F.col("value").alias("edge"))
    fractions = [i / max_bins for i in range(1, max_bins)]
    sketch = distinct.agg(F.percentile_approx("value", fractions, accuracy).alias("q"))
    return sketch.select(F.posexplode("q").alias("p", "edge")).select(
        (F.col("p") + 1).cast("int").alias("i"), "edge")


@dataclass
class Interval:
    cut: float
    score: float


def chi_merge(histogram: list[tuple[float, int, int]], max_bins: int,
              bad_rate: float) -> list[float]:
    """Cut points after merging adjacent bins by summed chi-square-like scores.

    ``histogram`` holds (bin, bad, total) ascending. A bin scores
    (bad - e)^2 / e with e = total * bad_rate; an interval scores the sum of
    its bins' scores. The lowest interval (leftmost on ties) merges with its
    lower-scoring neighbour (left on ties) until ``max_bins`` remain.
    """
    bins = sorted(histogram)
    if len(bins) <= max_bins:
        return [b for b, _, _ in bins]
    intervals = []
    for b, bad, total in bins:
        e = total * bad_rate
        intervals.append(Interval(b, (bad - e) ** 2 / e if e else 0.0))
    while len(intervals) > max_bins:
        i = min(range(len(intervals)), key=lambda k: (intervals[k].score, k))
        if i == 0:
            j = 1
        elif i == len(intervals) - 1:
            j = i - 1
        else:
            j = i - 1 if intervals[i - 1].score <= intervals[i + 1].score else i + 1
        lo, hi = min(i, j), max(i, j)
        intervals[lo:hi + 1] = [Interval(intervals[hi].cut, intervals[lo].score + intervals[hi].score)]
    return [iv.cut for iv in intervals]
