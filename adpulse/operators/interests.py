"""What device interests are worth: click lift, reachable audiences and look-alikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.operators.samples import REQUEST_ID_LENGTH, bid_day
from adpulse.session import materialize


def _interest(label: Column) -> Column:
    return F.when(label == 1, "clicked").when(label == 0, "viewed").otherwise("none")


def interest_click_rates(tagged: DataFrame, days: int) -> DataFrame:
    """Click rate per topic and earlier interest, from (imei, topic, log_day, label) rows.

    The interest is what the device did with ads of the topic on the ``days``
    before a row's day. Rows are first reduced to one per device, topic and
    day, so the window holds a few rows for even the busiest device.
    """
    daily = (tagged.groupBy("imei", "topic", F.unix_date(F.col("log_day").try_cast("date")).alias("day"))
             .agg(F.count_if(F.col("label") == 0).alias("shows"), F.count_if(F.col("label") == 1).alias("clicks"),
                  F.max("label").alias("label")))
    before = F.max("label").over(Window.partitionBy("imei", "topic").orderBy("day").rangeBetween(-days, -1))
    known = daily.withColumn("interest", _interest(F.when(F.col("day").isNotNull(), before)))
    return (known.groupBy("topic", "interest").agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
            .withColumn("click_rate", F.when(F.col("shows") > 0, F.col("clicks") / F.col("shows"))))


def reachable_audience(interests: DataFrame, identities: DataFrame, bids: DataFrame) -> DataFrame:
    """Devices per (topic, interest), those of them that bids can reach, and their distinct requests.

    ``interests`` holds (imei, topic, label) and ``identities`` (identifier,
    device_key) rows. Identifiers that belong to no known device are left out.
    """
    keys = materialize(identities.select("identifier", "device_key"))
    wants = materialize(interests.withColumn("identifier", F.upper("imei")).join(keys, "identifier")
                        .groupBy("device_key", "topic").agg(_interest(F.max("label")).alias("interest")))
    request = F.when(F.length("req") == REQUEST_ID_LENGTH, F.struct(bid_day(F.col("bid_hour")).alias("day"), "req"))
    asked = materialize(bids.select(F.upper("deviceid").alias("identifier"), request.alias("request")).distinct()
                        .join(keys, "identifier").select("device_key", "request").distinct())
    reached = asked.select("device_key").distinct().withColumn("reached", F.lit(True))
    devices = (wants.join(reached, "device_key", "left").groupBy("topic", "interest")
               .agg(F.count(F.lit(1)).alias("devices"), F.count("reached").alias("reachable")))
    requests = (wants.join(asked.where("request is not null"), "device_key").select("topic", "interest", "request").distinct()
                .groupBy("topic", "interest").agg(F.count(F.lit(1)).alias("requests")))
    return (devices.join(requests, ["topic", "interest"], "left")
            .select("topic", "interest", "devices", "reachable", F.coalesce("requests", F.lit(0)).alias("requests")))


def similar_devices(interests: DataFrame, seeds: DataFrame) -> DataFrame:
    """(imei, similarity) of devices that aren't seeds but share an interest with one.

    ``interests`` holds (imei, topic, label) rows. A device is a vector over
    topics in which clicks weigh twice as much as views and rare topics more
    than common ones. Its similarity is the mean cosine to all seeds. That mean
    equals the product with the mean of the seeds' unit vectors, which has one
    value per topic, so no pairs of devices are ever compared.
    """
    interests = materialize(interests)
    devices = interests.agg(F.count_distinct("imei").alias("all"))
    rarity = (interests.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(devices))
              .select("topic", F.log1p(F.col("all") / F.col("n")).alias("rarity")))
    weighed = interests.join(rarity, "topic").select("imei", "topic", ((F.col("label") + 1) * F.col("rarity")).alias("w"))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("imei")))
    marks = seeds.select("imei").distinct().withColumn("seed", F.lit(True))
    units = materialize(weighed.select("imei", "topic", (F.col("w") / length).alias("unit")).join(marks, "imei", "left"))
    chosen = units.where("seed")
    mean = (chosen.groupBy("topic").agg(F.sum("unit").alias("total"))
            .crossJoin(F.broadcast(chosen.agg(F.count_distinct("imei").alias("seeds"))))
            .select("topic", (F.col("total") / F.col("seeds")).alias("mean")))
    return (units.where("seed is null").join(mean, "topic").groupBy("imei")
            .agg(F.sum(F.col("unit") * F.col("mean")).alias("similarity")))
