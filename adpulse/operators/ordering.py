"""Global ordering helpers that never funnel all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialize

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the given order, distributed.

    Rows are range-partitioned on the order, sorted within each partition and
    numbered locally; each partition's offset comes from a count per
    partition (one row per partition, so the offsets are tiny). The order must
    be total (add tie-breakers) for the numbering to be reproducible.

    The partitioned rows are checkpointed before they are counted: range
    boundaries come from a sample, so a second run of the same plan may deal
    the rows out differently, and counts of one run don't fit the other.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_BITS)))
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))
