"""Following requests from bid to impression to click, and ads from exposure to exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.operators.samples import REQUEST_ID_LENGTH, VALID_PT_PREFIX, bid_day

_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _seconds(time: Column) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` text, NULL for any other text."""
    return F.when(time.rlike(_TIME), F.unix_timestamp(F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss"))))


def _valid(rows: DataFrame) -> DataFrame:
    return rows.where((F.length("reqid") == REQUEST_ID_LENGTH) & F.col("pt").startswith(VALID_PT_PREFIX))


def attribute_clicks(shows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each clicked request with its first click and the latest impression up to that click.

    An as-of join on the request id, whatever days the rows are filed under.
    Both sides are reduced before they meet: clicks to one row per request,
    impressions to their distinct times, so repeated rows never multiply.
    ``same_day`` tells whether a click and an impression share a day's
    partition, as same-day labels require.
    """
    first = (_valid(clicks).groupBy("reqid")
             .agg(F.min("logtime").alias("click_time"), F.collect_set("dateline").alias("click_days")))
    shown = _valid(shows).groupBy("reqid", "logtime").agg(F.collect_set("dateline").alias("days"))
    before = F.when(F.col("logtime") <= F.col("click_time"), F.col("logtime"))
    found = (first.join(shown, "reqid", "left").groupBy("reqid", "click_time")
             .agg(F.max(before).alias("impression_time"),
                  F.coalesce(F.max(F.arrays_overlap("click_days", "days")), F.lit(False)).alias("same_day")))
    delay = _seconds(F.col("click_time")) - _seconds(F.col("impression_time"))
    return found.select(F.col("reqid").alias("request_id"), "click_time", "impression_time",
                        delay.alias("delay_seconds"), "same_day")


def request_outcomes(bids: DataFrame, shows: DataFrame, clicks: DataFrame,
                     by: tuple[str, ...] = ("channel", "site")) -> DataFrame:
    """Distinct (dateline, request_id, *by) of bids, with whether the request was ``won`` and ``clicked``."""
    def seen(rows: DataFrame, name: str) -> DataFrame:
        return (_valid(rows).select("dateline", F.col("reqid").alias("request_id")).distinct()
                .withColumn(name, F.lit(1)))
    asked = (bids.where(F.length("req") == REQUEST_ID_LENGTH)
             .select(bid_day(F.col("bid_hour")).alias("dateline"), F.col("req").alias("request_id"), *by)
             .distinct())
    joined = (asked.join(seen(shows, "_won"), ["dateline", "request_id"], "left")
              .join(seen(clicks, "_clicked"), ["dateline", "request_id"], "left"))
    won = F.coalesce("_won", F.lit(0))
    return joined.select("dateline", "request_id", *by, won.alias("won"),
                         (won * F.coalesce("_clicked", F.lit(0))).alias("clicked"))


def funnel(outcomes: DataFrame) -> DataFrame:
    """Distinct requests, won and clicked ones per (dateline, channel, site) and in total at each level above.

    A request bid for several apps counts once in every total. All rows of a
    request are marked in one pass: the first of its day, and the first of each
    of its channels. Totals are then sums of marks, so one shuffle by request
    serves all four levels instead of a distinct count for each.
    """
    order = Window.partitionBy("dateline", "request_id").orderBy("channel", "site")
    before = F.lag(F.struct("channel")).over(order)  # NULL on the request's first row only
    marked = outcomes.select("dateline", "channel", "site", "won", "clicked", before.isNull().alias("_day"),
                             (before.isNull() | ~before["channel"].eqNullSafe(F.col("channel"))).alias("_channel"))
    counts = {"requests": F.lit(1), "won": F.col("won"), "clicked": F.col("clicked")}
    marks = {"site": F.lit(True), "channel": F.col("_channel"), "day": F.col("_day")}
    summed = marked.groupBy("dateline", "channel", "site").agg(
        *(F.sum(F.when(mark, n).otherwise(0)).alias(f"{level}_{name}")
          for level, mark in marks.items() for name, n in counts.items()))

    def level(keys: list[str], counted: str) -> DataFrame:
        columns = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("dateline", "channel", "site")]
        totals = summed.groupBy(*keys).agg(*(F.sum(f"{counted}_{n}").alias(n) for n in counts))
        return totals.where("requests is not null").select(*columns, *counts)
    levels = (level(["dateline", "channel", "site"], "site").unionByName(level(["dateline", "channel"], "channel"))
              .unionByName(level(["dateline"], "day")).unionByName(level([], "day")))
    return (levels.withColumn("win_rate", F.col("won") / F.col("requests"))
            .withColumn("click_rate", F.when(F.col("won") > 0, F.col("clicked") / F.col("won"))))


def exposure_click_rates(events: DataFrame) -> DataFrame:
    """Click rate by how often a device had been shown an ad, from (imei, adid, logdatetime, label) rows.

    A device's exposures to an ad are the distinct times of its shows. A click
    belongs to the latest exposure up to it; earlier clicks count nowhere.
    Exposures are numbered within the hours of a pair and continued over its
    hours, so that one busy pair isn't sorted in one task.
    """
    pair = ["imei", "adid"]
    times = (events.groupBy(*pair, "logdatetime")
             .agg(F.max(F.when(F.col("label") == 0, 1).otherwise(0)).alias("shown"),
                  F.max(F.when(F.col("label") == 1, 1).otherwise(0)).alias("clicked"))
             .withColumn("hour", F.substring("logdatetime", 1, 13)))
    earlier = F.sum("shown").over(Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = (times.groupBy(*pair, "hour").agg(F.sum("shown").alias("shown"))
             .select(*pair, "hour", F.coalesce(earlier, F.lit(0)).alias("before")))
    within = F.sum("shown").over(Window.partitionBy(*pair, "hour").orderBy("logdatetime"))
    numbered = (times.withColumn("within", within).join(hours, [*pair, "hour"])
                .withColumn("exposure", F.col("before") + F.col("within")).where("exposure > 0"))
    exposures = numbered.groupBy(*pair, "exposure").agg(F.max("clicked").alias("clicked"))
    return (exposures.groupBy("exposure").agg(F.count(F.lit(1)).alias("shown"), F.sum("clicked").alias("clicked"))
            .withColumn("click_rate", F.col("clicked") / F.col("shown")))
