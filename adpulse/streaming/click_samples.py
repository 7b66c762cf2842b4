"""Click-through samples built incrementally from impression, click and bid streams.

Each stream stages its rows under folders of days and, inside them, batch ids. A day is
closed once every stream has delivered a later day (files arrive in day
order); a closed day's samples are computed with the batch operators from
that day's staged rows only and written once as the day's output folder.
:func:`close_remaining_days` closes the last days when the input has ended.
Clicks only label impressions of the same day, so rows that arrive for a
closed day change that day alone: its folder is then computed again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.samples import bid_day, click_samples
from adpulse.sources.files import existing_paths

KINDS = ("impressions", "ad_clicks", "bids")

# The three staging streams may run at once in one application; their batch
# functions run in the Spark driver process, so one lock keeps closing serial.
_CLOSING = threading.Lock()


def _day_of(kind: str) -> F.Column:
    return bid_day(F.col("bid_hour")) if kind == "bids" else F.col("dateline")


def _list_days(spark: SparkSession, pattern: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return {s.getPath().getName().split("=", 1)[1] for s in found}


def staged_days(spark: SparkSession, work: str, kind: str) -> set[str]:
    return _list_days(spark, f"{work}/staging/{kind}/day=*")


def closed_days(spark: SparkSession, work: str) -> set[str]:
    return _list_days(spark, f"{work}/closed/day=*")


def _mark_closed(spark: SparkSession, work: str, days: list[str]) -> None:
    """An empty folder per closed day, also for days without samples."""
    jvm = spark.sparkContext._jvm
    for day in days:
        path = jvm.org.apache.hadoop.fs.Path(f"{work}/closed/day={day}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _emit_days(spark: SparkSession, work: str, days: list[str]) -> None:
    """Compute and write the samples of closed days in one job (one folder per day)."""
    def staged(kind: str) -> DataFrame:
        base = f"{work}/staging/{kind}"
        folders = existing_paths(spark, [f"{base}/day={d}" for d in days])
        return spark.read.option("basePath", base).parquet(*folders).drop("batch_id", "day") if folders else None

    shows, clicks, bids = (staged(k) for k in KINDS)
    if shows is None or bids is None:
        return
    if clicks is None:
        clicks = spark.createDataFrame([], "reqid string, pt string, logtime string, dateline string")
    inputs = [shows, clicks, bids]
    samples = click_samples(*inputs).withColumn("day", F.col("dateline"))
    (samples.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{work}/samples"))


def close_ready_days(spark: SparkSession, work: str, final: bool = False,
                     arrived: frozenset[str] | set[str] = frozenset()) -> list[str]:
    """Emit every day that all streams have moved past (or every staged day when ``final``).

    Closed days among those that just ``arrived`` are emitted again.
    """
    with _CLOSING:
        return _close(spark, work, final, arrived)


def _close(spark: SparkSession, work: str, final: bool, arrived: frozenset[str] | set[str]) -> list[str]:
    seen = {k: staged_days(spark, work, k) for k in KINDS}
    every = set().union(*seen.values())
    if final:
        ready = every
    elif all(seen.values()):
        frontier = min(max(days) for days in seen.values())
        ready = {d for d in every if d < frontier}
    else:
        ready = set()
    closed = closed_days(spark, work)
    ready = sorted((ready - closed) | (arrived & closed))
    if ready:
        _emit_days(spark, work, ready)
        _mark_closed(spark, work, ready)
    return ready


def close_remaining_days(spark: SparkSession, work: str) -> list[str]:
    return close_ready_days(spark, work, final=True)


def start_staging_stream(spark: SparkSession, kind: str, rows: DataFrame, work: str,
                         checkpoint: str, available_now: bool = True):
    """Stage one input stream by day and close the days that became complete."""
    staged, folder = rows.withColumn("day", _day_of(kind)), f"{work}/staging/{kind}"

    def process(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch holds the same rows, and so replaces just what it wrote before.
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(folder))
        arrived = {r.day for r in batch.select("day").distinct().collect()}
        close_ready_days(spark, work, arrived=arrived)

    writer = staged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def samples_table(spark: SparkSession, work: str) -> DataFrame:
    """All emitted sample rows."""
    return spark.read.parquet(f"{work}/samples").drop("day")
