"""Streaming queries run to completion over the tables under ``root``.

Each reads its tables as file streams, drains all available input with a
fresh checkpoint under the session's checkpoint folder and returns the
resulting table. The streaming modules hold the reusable jobs, which take
stable checkpoint and output folders for long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.topics import parse_topic_dictionary
from adpulse.schemas import SAMPLE_COLUMNS
from adpulse.session import scratch_path
from adpulse.sources.streams import stream_table
from adpulse.sources.tables import read_table
from adpulse.streaming import busy_sites, click_samples, interest_profiles, slot_counts

SAMPLE_TABLE_MIN_ROWS = 20


def streaming_busy_sites(spark: SparkSession, root: str, min_rows: int = SAMPLE_TABLE_MIN_ROWS,
                         work: str | None = None) -> DataFrame:
    """(bid_hour, site, rows) of busy app-hours, counted over bids read as a stream."""
    work = work or scratch_path(spark, "busy-sites")
    q = busy_sites.start_busy_site_counts(stream_table(spark, root, "bids"), f"{work}/counts",
                                          f"{work}/checkpoint")
    q.awaitTermination()
    return busy_sites.busy_site_table(spark, f"{work}/counts", min_rows)


def streaming_click_samples(spark: SparkSession, root: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Click-through samples emitted day by day from three input streams."""
    work = work or scratch_path(spark, "click-samples")
    for kind in click_samples.KINDS:
        q = click_samples.start_staging_stream(
            spark, kind, stream_table(spark, root, kind, max_files_per_trigger), work,
            f"{work}/checkpoint/{kind}")
        q.awaitTermination()
    click_samples.close_remaining_days(spark, work)
    return click_samples.samples_table(spark, work).select(*SAMPLE_COLUMNS)


def streaming_interest_profiles(spark: SparkSession, root: str, work: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Device profiles upserted as ad-log lines stream in (every log day counts)."""
    work = work or scratch_path(spark, "profiles")
    q = interest_profiles.start_profile_stream(
        spark, stream_table(spark, root, "ad_log_lines", max_files_per_trigger),
        read_table(spark, root, "creatives"),
        parse_topic_dictionary(read_table(spark, root, "topic_lines")), f"{work}/profiles",
        f"{work}/checkpoint")
    q.awaitTermination()
    return interest_profiles.profile_table(spark, f"{work}/profiles")


def streaming_slot_url_class_counts(spark: SparkSession, root: str, work: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Slot and URL-class counts kept current over request-line and feed-event streams."""
    work = work or scratch_path(spark, "slot-counts")
    q = slot_counts.start_slot_count_stream(
        spark, stream_table(spark, root, "request_lines", max_files_per_trigger),
        stream_table(spark, root, "feed_events", max_files_per_trigger), work, f"{work}/checkpoint")
    q.awaitTermination()
    return slot_counts.slot_count_table(spark, work)
