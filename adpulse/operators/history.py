"""Day-by-day history: earlier click rates, returning devices and spend to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def earlier_click_rates(samples: DataFrame, features: list[str]) -> DataFrame:
    """Per (dateline, feature, value), the samples and clicks with that value on all earlier days.

    A day's own clicks never count, so the rates can be model inputs of that day.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features)))
    daily = (samples.select("dateline", "clicked", pairs.alias("p")).groupBy("dateline", "p.feature", "p.value")
             .agg(F.count(F.lit(1)).alias("samples"), F.sum("clicked").alias("clicks")))
    earlier = Window.partitionBy("feature", "value").orderBy("dateline").rowsBetween(Window.unboundedPreceding, -1)
    past = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"past_{c}") for c in ("samples", "clicks")]
    return (daily.select("dateline", "feature", "value", *past)
            .withColumn("past_rate", F.when(F.col("past_samples") > 0, F.col("past_clicks") / F.col("past_samples"))))


def returning_devices(bids: DataFrame) -> DataFrame:
    """Of each site's devices that were new on a day, how many came back so many days later.

    A device's days are gathered in a set, which holds a few dates at most; no
    task ever holds a site's devices.
    """
    seen = (bids.groupBy("site", "deviceid").agg(F.collect_set(F.substring("bid_hour", 1, 10).try_cast("date")).alias("days"))
            .withColumn("first_day", F.array_min("days")))
    later = seen.select("site", "first_day", F.explode("days").alias("day"))
    counted = (later.groupBy("site", "first_day", F.datediff("day", "first_day").alias("days_later"))
               .agg(F.count(F.lit(1)).alias("devices")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("site", "first_day"))
    return (counted.withColumn("group_size", size).withColumn("first_day", F.col("first_day").cast("string"))
            .withColumn("return_rate", F.col("devices") / F.col("group_size")))


def _price(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def ad_spend(log: DataFrame) -> DataFrame:
    """Shows, clicks and spend per (log_day, adid), with the ad's spend up to that day.

    Rows that are equal but for their day are one event, counted on its first
    day. Of the columns that only tell events apart, a digest is shuffled.
    """
    counted = ["adid", "label", "winprice"]
    others = [F.col(f"`{c}`") for c in log.columns if c not in ("log_day", *counted)]
    events = (log.select("log_day", *counted, F.unhex(F.md5(F.to_json(F.struct(*others)))).alias("event"))
              .groupBy(*counted, "event").agg(F.min("log_day").alias("log_day")))
    daily = events.groupBy("log_day", "adid").agg(
        F.count_if(F.col("label") == 0).alias("shows"), F.count_if(F.col("label") == 1).alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, _price(F.col("winprice")))), F.lit(0.0)).alias("spend"))
    to_date = F.sum("spend").over(Window.partitionBy("adid").orderBy("log_day"))
    return daily.select("log_day", "adid", "shows", "clicks", "spend",
                        F.when(F.col("clicks") > 0, F.col("spend") / F.col("clicks")).alias("cost_per_click"),
                        to_date.alias("spend_to_date"))
