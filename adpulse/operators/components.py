"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Each node from which a smaller one can be reached, with the smallest one reachable.

    ``edges`` has two columns of one ordered type; the result has columns
    ``node`` and ``root``. Rounds of star contraction (every node hands its
    larger neighbours to its smallest one, then the same for the smaller ones)
    end after about log(n) rounds, also on long chains. Only aggregates and
    joins on node keys are used, and every round is checkpointed.
    """
    left, right = (F.col(f"`{c}`") for c in edges.columns)
    stars = materialize(edges.where(left != right)
                        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
                        .distinct())
    seen = None
    while True:
        summary = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if summary == seen:
            return stars
        seen = summary
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low"))
                 .union(low))
        stars = materialize(small.toDF("node", "root").distinct())
