"""Batch jobs that read the platform's partitioned inputs and write their outputs.

Each job is a function of explicit paths and dates (no clock reads), and each
is runnable by name::

    python -m adpulse.plans.jobs click_samples --day 20240301 \\
        --impressions ROOT --clicks ROOT --bids ROOT --hourly OUT --daily OUT
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.adlog import label_ad_log, profile_rows
from adpulse.operators.audiences import keyword_audience, rank_slots, slot_audience, slot_class_counts
from adpulse.operators.fraud import busy_sites, gap_regularity, keep_busy_sites, regular_site_rate
from adpulse.operators.logs import AD_LOG_SEPARATOR, kv_log_rejects, parse_request_log, request_log_rejects, served_ads
from adpulse.operators.samples import click_samples
from adpulse.operators.sampling import number_copies, seeded_hash
from adpulse.operators.topics import profiles_from_dictionary
from adpulse.plans.ctr import DEFAULT_SEED, training_rows
from adpulse.plans.fraud import app_blocklist_from
from adpulse.plans.requests import GAME_KEYWORDS
from adpulse.schemas import LABELLED_LOG_COLUMNS, SAMPLE_COLUMNS, TRAINING_COLUMNS
from adpulse.session import materialize
from adpulse.sources.files import (days_before, scan_channel_hours, scan_csv, scan_day_partitions, scan_escaped,
                                   scan_text_logs, scan_topic_dictionary)
from adpulse.sources.sinks import (compact_partitions, escaped_lines, sink_delimited, sink_parquet,
                                   sink_text_folders, sink_text_lines)

DAILY_FILES = 10

TRAINING_SCHEMA = ", ".join(
    f"{c} bigint" if c == "min_cpm" else f"{c} int" if c in ("clicked", "row_order") else f"{c} string"
    for c in [*TRAINING_COLUMNS, "row_order"])
LABELLED_LOG_SCHEMA = ", ".join(
    f"`{c}` bigint" if c == "id" else f"`{c}` int" if c == "label" else f"`{c}` string"
    for c in LABELLED_LOG_COLUMNS)
FEED_SCHEMA = ("ad_req_id string, ad_title string, ad_desc string, style string, msg string, "
               "imei string, code_id string")


def click_samples_day(spark: SparkSession, impressions_root: str, clicks_root: str, bids_root: str,
                      hourly_root: str, daily_root: str, day: str,
                      channels: list[str] | None = None) -> None:
    """Samples of one day (yyyyMMdd): one table per bid hour, then 10 daily files.

    Rerunning a day replaces all hours and the daily folder of that day, and
    nothing else, also if the day now has fewer hours or no samples.
    """
    shows = scan_day_partitions(spark, impressions_root, [day])
    clicks = scan_day_partitions(spark, clicks_root, [day])
    d = dt.datetime.strptime(day, "%Y%m%d").strftime("%Y-%m-%d")
    bids = scan_channel_hours(spark, bids_root, f"{d}-00", f"{d}-23", channels)
    samples = click_samples(shows, clicks, bids, keep=("bid_hour",))
    hours = f"{hourly_root}/day={day}"
    sink_parquet(samples, hours, ["bid_hour"])
    compact_partitions(spark, hours, f"{daily_root}/dateline={day}", samples.schema, ["bid_hour", "dateline"], DAILY_FILES)


def training_export(spark: SparkSession, daily_root: str, out_path: str, as_of: str,
                    seed: int = DEFAULT_SEED) -> None:
    """One headerless CSV file of the 15 days before ``as_of``, in row_order order."""
    samples = scan_day_partitions(spark, daily_root, days_before(as_of, 15)).select(*SAMPLE_COLUMNS)
    rows = training_rows(samples, as_of, seed=seed)
    sink_delimited(rows, out_path, ",", single_file=True, order_by=["row_order"])


def read_training_export(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, TRAINING_SCHEMA)


EXPORTED_COLUMNS = [c for c in LABELLED_LOG_COLUMNS if c != "log_day"]


def labelled_log_export(spark: SparkSession, log_paths: str | list[str], creatives: DataFrame,
                        out_root: str, rejects_path: str, seed: int = DEFAULT_SEED) -> None:
    """Each day's labelled log as double-pipe text (``log_day=<day>`` folders) in random order.

    Lines of the wrong width are written to ``rejects_path``. Rows are range
    partitioned on (day, seeded hash) and sorted within partitions, so every
    day's files are written in parallel and read back in a random order. Only
    the folders of days in the input are replaced. Separators, line breaks and
    NULLs in values are escaped, so that reading gives back the same rows.
    """
    lines = scan_text_logs(spark, log_paths)
    kv_log_rejects(lines).write.mode("overwrite").parquet(rejects_path)
    log = number_copies(label_ad_log(lines, creatives))
    keyed = log.withColumn("_h", seeded_hash(log, seed, [*LABELLED_LOG_COLUMNS, "_copy"]))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, "log_day", "_h").sortWithinPartitions("log_day", "_h")
    (ordered.select("log_day", escaped_lines(EXPORTED_COLUMNS)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_day").text(out_root))


def read_labelled_log_export(spark: SparkSession, out_root: str, days: list[str]) -> DataFrame:
    """Exported labelled-log rows of the given days (yyyy-MM-dd); days without an export are empty."""
    schema = LABELLED_LOG_SCHEMA.replace("`log_day` string, ", "")
    rows = scan_escaped(spark, [f"{out_root}/log_day={d}" for d in days], schema)
    if "file_path" not in rows.columns:
        return rows.withColumn("log_day", F.lit(None).cast("string"))
    return rows.withColumn("log_day", F.regexp_extract("file_path", r"log_day=([^/]+)", 1)).drop("file_path")


def labelled_log_export_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Exported lines (value, file_path) that don't hold one value per exported column."""
    lines = spark.read.text(f"{out_root}/log_day=*").select("value", F.col("_metadata.file_path").alias("file_path"))
    return lines.where(F.size(F.split("value", AD_LOG_SEPARATOR, -1)) != len(EXPORTED_COLUMNS))


def interest_profile_export(spark: SparkSession, export_root: str, dictionary: DataFrame,
                            out_path: str, as_of: str | list[str], days: int = 3) -> None:
    """One ``imei:code,code`` line per device from three days of exported labelled logs.

    The profiles of a list of dates go to one ``as_of=<date>`` folder each
    under ``out_path``. Their windows overlap, so each day's export is read and
    parsed once for all of them.
    """
    dates = [as_of] if isinstance(as_of, str) else as_of
    window = sorted({d for date in dates for d in days_before(date, days, "%Y-%m-%d")})
    # Topics are matched per distinct text and joined back, which reads the rows twice.
    rows = materialize(profile_rows(read_labelled_log_export(spark, export_root, window), keep=("log_day",)))
    if isinstance(as_of, str):
        sink_text_lines(profiles_from_dictionary(rows, dictionary), "line", out_path)
        return
    later = F.array(*(F.date_add(F.to_date("log_day"), n).cast("string") for n in range(1, days + 1)))
    runs = F.array_intersect(later, F.array(*map(F.lit, dates)))
    sink_text_folders(profiles_from_dictionary(rows, dictionary, runs), "line", out_path, "as_of", dates)


def daily_profiles(spark: SparkSession, log: DataFrame, dictionary: DataFrame, export_root: str,
                   profile_root: str, days: str | list[str]) -> list[str]:
    """Export each day's labelled log, then write the profiles of the three days up to it; returns their folders.

    ``log`` holds labelled-log rows (:func:`adpulse.operators.adlog.label_ad_log`),
    of which those of ``days`` (yyyy-MM-dd) are exported. Several days give
    what one run per day gives in ascending order. A rerun replaces the exports
    and profiles of these days and nothing else, also if a day now has no rows.
    """
    days = [days] if isinstance(days, str) else days
    dates = [(dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat() for day in days]
    sink_text_folders(log, escaped_lines(EXPORTED_COLUMNS), export_root, "log_day", days)
    if len(dates) == 1:
        interest_profile_export(spark, export_root, dictionary, f"{profile_root}/as_of={dates[0]}", dates[0])
    else:
        interest_profile_export(spark, export_root, dictionary, profile_root, dates)
    return [f"{profile_root}/as_of={date}" for date in dates]


def run_stamp(moment: dt.datetime) -> str:
    """Folder name of a run: ``yyyy-MM-dd-HH``."""
    return moment.strftime("%Y-%m-%d-%H")


def app_blocklist_export(bids: DataFrame, apps: DataFrame, out_root: str, as_of: str,
                         busy_min: int, run_at: dt.datetime, allow: tuple[str, ...] = ()) -> str:
    """Save the blocklist as ``appid,reason`` text under ``<out_root>/<yyyy-MM-dd-HH>``.

    ``apps`` can come from the app database (:func:`adpulse.sources.files.scan_jdbc`).
    """
    path = f"{out_root}/{run_stamp(run_at)}"
    sink_delimited(app_blocklist_from(bids, apps, as_of, busy_min, allow), path, ",")
    return path


def timing_rate_export(bids: DataFrame, out_path: str, busy_min: int, rate: float = 0.7) -> None:
    """Save the sites of the timing-rate blocklist as a text list."""
    rates = regular_site_rate(gap_regularity(bids), rate)
    sink_text_lines(keep_busy_sites(rates, busy_sites(bids, busy_min)), "site", out_path)


def timing_vote_export(votes: DataFrame, out_path: str) -> None:
    """Save the sites blocked by the sampled vote as a text list."""
    sink_text_lines(votes.where("site_blocked").select("site").distinct(), "site", out_path)


def keyword_audience_export(feed: DataFrame, out_path: str, keywords: list[str] | None = None) -> None:
    """Save the keyword click audience as a text file of device ids."""
    sink_text_lines(keyword_audience(feed, keywords or GAME_KEYWORDS), "imei", out_path)


def slot_ranking_export(feed: DataFrame, out_path: str, keywords: list[str] | None = None) -> None:
    """Save the slot ranking as one comma-separated text file in rank order."""
    ranked = rank_slots(slot_audience(feed, keywords or GAME_KEYWORDS))
    sink_delimited(ranked.select("rank", "code_id", "devices"), out_path, ",",
                   single_file=True, order_by=["rank"])


def slot_report_from_files(spark: SparkSession, request_logs: str | list[str], feed_csv: str,
                           rejects_path: str) -> DataFrame:
    """Slot/URL-class report from request-log text and a pipe-separated feed export with header.

    Request lines whose JSON does not parse are written to ``rejects_path``.
    """
    lines = scan_text_logs(spark, request_logs)
    request_log_rejects(lines).write.mode("overwrite").parquet(rejects_path)
    feed = scan_csv(spark, feed_csv, FEED_SCHEMA, sep="|", header=True)
    return slot_class_counts(feed, served_ads(parse_request_log(lines)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adpulse.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    cs = sub.add_parser("click_samples", help="labelled samples of one day")
    cs.add_argument("--day", required=True, help="yyyyMMdd")
    for name in ("impressions", "clicks", "bids", "hourly", "daily"):
        cs.add_argument(f"--{name}", required=True)
    cs.add_argument("--channels", nargs="*")
    tr = sub.add_parser("training_set", help="rolling training export")
    tr.add_argument("--as-of", required=True, help="yyyy-MM-dd")
    tr.add_argument("--daily", required=True)
    tr.add_argument("--out", required=True)
    tr.add_argument("--seed", type=int, default=DEFAULT_SEED)
    ip = sub.add_parser("interest_profiles", help="export one day's labelled log, then write three-day device profiles")
    ip.add_argument("--day", required=True, help="yyyy-MM-dd; profiles cover it and the two days before")
    ip.add_argument("--logs", required=True, nargs="+", help="the day's ad-log text files")
    for name in ("creatives", "exports", "dictionary", "out"):
        ip.add_argument(f"--{name}", required=True)
    args = parser.parse_args(argv)

    from adpulse.session import build_session
    spark = build_session(f"adpulse-{args.job}")
    if args.job == "click_samples":
        click_samples_day(spark, args.impressions, args.clicks, args.bids, args.hourly,
                          args.daily, args.day, args.channels)
    elif args.job == "training_set":
        training_export(spark, args.daily, args.out, args.as_of, args.seed)
    elif args.job == "interest_profiles":
        log = label_ad_log(scan_text_logs(spark, args.logs), spark.read.parquet(args.creatives))
        daily_profiles(spark, log, scan_topic_dictionary(spark, args.dictionary), args.exports, args.out, args.day)


if __name__ == "__main__":
    main()
