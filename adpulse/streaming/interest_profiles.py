"""Per-device interest profiles kept current as ad-log lines stream in.

Each micro-batch parses and labels its lines (joined to the static creative
table), tags each row with its topic and keeps the largest label per
(device, topic). The changed devices' stored profiles are merged with these
codes (labels only rise, topics only get added) and the new profiles are
upserted into the profile table as a batch-id folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.adlog import label_ad_log, profile_rows
from adpulse.operators.topics import lowest_topic_by_join, topic_code
from adpulse.streaming.batches import current_state, latest_per_key, read_state, write_batch

PROFILE_SCHEMA = "imei string, codes array<string>, line string"
_LATEST = latest_per_key(["imei"])


def _profiles(pairs: DataFrame) -> DataFrame:
    codes = (pairs.groupBy("imei").agg(
        F.sort_array(F.collect_list(topic_code(F.col("topic"), F.col("label")))).alias("codes")))
    return codes.withColumn("line", F.concat(F.col("imei"), F.lit(":"), F.array_join("codes", ",")))


def start_profile_stream(spark: SparkSession, lines: DataFrame, creatives: DataFrame,
                         dictionary: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True):
    """Start the profile stream over a stream of (file_name, line) rows.

    ``dictionary`` holds (topic_id, keyword) and is joined inside each micro-batch.
    """
    rows = profile_rows(label_ad_log(lines, creatives))
    text = F.concat(F.col("title"), F.coalesce(F.col("desc"), F.lit("")))
    tagged = rows.select("imei", text.alias("_topic_text"), "label")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = lowest_topic_by_join(batch, dictionary).groupBy("imei", "topic").agg(F.max("label").alias("label"))
        stored = read_state(spark, table, before=batch_id)
        pairs = fresh
        if stored is not None:
            known = (_LATEST(stored.join(fresh.select("imei").distinct(), "imei", "left_semi"))
                     .select("imei", F.explode("codes").alias("code")))
            old = known.select("imei",
                               F.expr("substr(code, 1, length(code) - 1)").cast("int").alias("topic"),
                               F.expr("substr(code, length(code), 1)").cast("int").alias("label"))
            pairs = (fresh.unionByName(old).groupBy("imei", "topic")
                     .agg(F.max("label").alias("label")))
        write_batch(_profiles(pairs), table, batch_id, _LATEST)

    writer = tagged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    """The current profile of every device."""
    stored = current_state(spark, table)
    if stored is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return _LATEST(stored).select("imei", "codes", "line")
