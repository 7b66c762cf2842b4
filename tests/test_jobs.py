"""Batch jobs over partitioned and text layouts built from the test tables."""

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from adpulse.operators.topics import parse_topic_dictionary
from adpulse.plans import adlog, ctr, jobs, reports, requests
from adpulse.schemas import LABELLED_LOG_COLUMNS, SAMPLE_COLUMNS, TRAINING_COLUMNS
from adpulse.sources.files import read_partitioned, scan_csv, scan_escaped
from adpulse.sources.sinks import escaped_lines, sink_delimited
from tests.compare import spark_rows


def _layouts(spark, root, out):
    spark.read.parquet(f"{root}/impressions.parquet").write.partitionBy("dateline").parquet(f"{out}/imp")
    spark.read.parquet(f"{root}/ad_clicks.parquet").write.partitionBy("dateline").parquet(f"{out}/clk")
    spark.read.parquet(f"{root}/bids.parquet").write.partitionBy("channel", "bid_hour").parquet(f"{out}/bids")


def _day(df, day):
    return df.where(F.col("dateline") == day).select(*SAMPLE_COLUMNS)


def test_click_samples_day_job(spark, sf0001, workdir):
    _layouts(spark, sf0001, workdir)
    args = (f"{workdir}/imp", f"{workdir}/clk", f"{workdir}/bids", f"{workdir}/hourly", f"{workdir}/daily")
    jobs.click_samples_day(spark, *args, "20240305")
    jobs.click_samples_day(spark, *args, "20240306")
    jobs.click_samples_day(spark, *args, "20240305")
    want = ctr.click_samples(spark, sf0001)
    daily = read_partitioned(spark, f"{workdir}/daily")
    for day in ("20240305", "20240306"):
        assert spark_rows(_day(daily, day)) == spark_rows(_day(want, day))
        files = list(Path(f"{workdir}/daily/dateline={day}").glob("*.parquet"))
        assert len(files) == min(10, _day(want, day).count())
    hours = {p.name for p in Path(f"{workdir}/hourly").glob("day=*/bid_hour=*")}
    assert hours and all(h[9:19] in ("2024-03-05", "2024-03-06") for h in hours)


def test_job_cli_runs_by_name(spark, sf0001, workdir):
    _layouts(spark, sf0001, workdir)
    jobs.main(["click_samples", "--day", "20240307", "--impressions", f"{workdir}/imp",
               "--clicks", f"{workdir}/clk", "--bids", f"{workdir}/bids",
               "--hourly", f"{workdir}/hourly", "--daily", f"{workdir}/daily"])
    got = read_partitioned(spark, f"{workdir}/daily")
    assert spark_rows(_day(got, "20240307")) == spark_rows(_day(ctr.click_samples(spark, sf0001), "20240307"))


def test_training_export_round_trip(spark, sf0001, workdir):
    samples = ctr.click_samples(spark, sf0001)
    samples.write.partitionBy("dateline").parquet(f"{workdir}/daily")
    out = f"{workdir}/export"
    jobs.training_export(spark, f"{workdir}/daily", out, "2024-03-17", seed=9)
    jobs.training_export(spark, f"{workdir}/daily", out, "2024-03-17", seed=9)
    files = [p for p in Path(out).iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    back = jobs.read_training_export(spark, out).collect()
    want = ctr.training_rows(samples, "2024-03-17", seed=9).collect()
    assert [r.row_order for r in back] == list(range(1, len(want) + 1))
    assert Counter(tuple(r) for r in back) == Counter(tuple(r) for r in want)
    nulls = sum(1 for r in want for v in r if v is None)
    assert nulls == sum(1 for r in back for v in r if v is None)
    assert [c for c in back[0].asDict()] == [*TRAINING_COLUMNS, "row_order"]


def _write_logs(root, out):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line FROM read_parquet('{root}/ad_log_lines.parquet')").fetchall()
    by_file = {}
    for name, line in rows:
        by_file.setdefault(name, []).append(line)
    Path(out).mkdir(parents=True)
    for name, lines in by_file.items():
        (Path(out) / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_labelled_log_export_and_profiles(spark, sf0001, workdir):
    _write_logs(sf0001, f"{workdir}/logs")
    creatives = spark.read.parquet(f"{sf0001}/creatives.parquet")
    export = f"{workdir}/export"
    jobs.labelled_log_export(spark, f"{workdir}/logs/*.log", creatives, export, f"{workdir}/rejects")
    days = sorted(p.name.split("=")[1] for p in Path(export).glob("log_day=*"))
    back = jobs.read_labelled_log_export(spark, export, days).select(*LABELLED_LOG_COLUMNS)
    want = adlog.labelled_ad_log(spark, sf0001)
    assert spark_rows(back) == spark_rows(want)
    rejects = spark.read.parquet(f"{workdir}/rejects")
    widths = [r.tokens for r in rejects.collect()]
    assert widths and all(w != 31 for w in widths)

    dictionary = f"{workdir}/topics.txt"
    lines = [r.line for r in spark.read.parquet(f"{sf0001}/topic_lines.parquet").collect()]
    Path(dictionary).write_text("\n".join(lines) + "\n", encoding="utf-8")
    jobs.interest_profile_export(spark, export, jobs.scan_topic_dictionary(spark, dictionary), f"{workdir}/profiles", "2024-03-17")
    got = Counter(r.value for r in spark.read.text(f"{workdir}/profiles").collect())
    want = Counter(r.line for r in adlog.interest_profiles(spark, sf0001).collect())
    assert got == want


ODD_TEXTS = ["a\nb", "a|", "||", '"q"', "\\", "\\n", "\\0", "", None, " x ", "a\r\nb", "\\p|\\", "null", "，中 文"]


def test_exported_values_come_back_unchanged(spark, workdir):
    rows = [(a, b, n) for n, a in enumerate(ODD_TEXTS) for b in ODD_TEXTS]
    df = spark.createDataFrame(rows, "title string, `desc` string, id bigint")
    df.select(escaped_lines(df.columns)).write.text(f"{workdir}/lines")
    back = scan_escaped(spark, [f"{workdir}/lines", f"{workdir}/missing"], "title string, `desc` string, id bigint").drop("file_path")
    assert spark_rows(back) == Counter(rows)
    plain = [r for r in rows if "a\r\nb" not in r]
    sink_delimited(spark.createDataFrame(plain, df.schema), f"{workdir}/csv")
    back = scan_csv(spark, f"{workdir}/csv", "title string, `desc` string, id bigint", multi_line=True)
    assert spark_rows(back) == Counter(plain)
    with pytest.raises(ValueError):
        sink_delimited(df, f"{workdir}/no", "||")


def test_daily_profile_runs_equal_the_profiles_of_each_day(spark, sf0001, workdir):
    first = reports.daily_profile_job(spark, sf0001, workdir).collect()
    dictionary = parse_topic_dictionary(spark.read.parquet(f"{sf0001}/topic_lines.parquet"))
    folder = jobs.daily_profiles(spark, adlog.labelled_ad_log(spark, sf0001), dictionary, f"{workdir}/exports", f"{workdir}/profiles", "2024-03-09")
    assert Counter(r.value for r in spark.read.text(folder).collect()) == Counter(r.line for r in first if r.as_of == "2024-03-10")
    for as_of in ("2024-03-02", "2024-03-09", "2024-03-17"):
        want = Counter((r.imei, r.line) for r in adlog.interest_profiles(spark, sf0001, as_of).collect())
        assert Counter((r.imei, r.line) for r in first if r.as_of == as_of) == want


def test_several_profile_runs_read_each_export_once(spark, workdir, monkeypatch):
    """Invented log rows of four days; the second is rerun without rows beside one with others."""
    def log(rows):
        texts = {"imei", "title", "desc", "log_day"}
        df = spark.createDataFrame(rows, "log_day string, imei string, title string, `desc` string, label int")
        return df.select(*(F.col(f"`{c}`") if c in {*texts, "label"} else F.lit("1").alias(c) for c in LABELLED_LOG_COLUMNS))

    words = spark.createDataFrame([(3, "car"), (5, "game")], "topic_id int, keyword string")
    rows = [("2024-03-01", "dev1", "car|", None, 0), ("2024-03-01", "dev1", "car|", None, 0), ("2024-03-02", "dev1", "game\n", "car", 1),
            ("2024-03-02", None, "car", "", 1), ("2024-03-02", "dev2", None, "car", 1), ("2024-03-03", "null", "game", "", 1),
            ("2024-03-04", "dev2", "", "", 0), ("2024-03-04", "dev1", "game", "", 0)]
    days = sorted({r[0] for r in rows})
    again = [r for r in rows if r[0] != "2024-03-02"] + [("2024-03-03", "dev3", "game", None, 1)]
    reads, read = [], jobs.read_labelled_log_export
    monkeypatch.setattr(jobs, "read_labelled_log_export", lambda s, root, window: reads.extend(window) or read(s, root, window))

    def profiles(folders):
        return [sorted(r.value for r in spark.read.text(f).collect()) for f in folders]
    for given, some in ((rows, days), (again, ["2024-03-02", "2024-03-03"])):
        one_by_one = [f for day in some for f in jobs.daily_profiles(spark, log(given), words, f"{workdir}/e1", f"{workdir}/p1", day)]
        reads.clear()
        at_once = jobs.daily_profiles(spark, log(given), words, f"{workdir}/e2", f"{workdir}/p2", some)
        assert len(reads) == len(set(reads))
        assert profiles(at_once) == profiles(one_by_one)
    assert profiles(f"{workdir}/p2/as_of=2024-03-0{n}" for n in range(2, 6)) == [
        ["dev1:030"], ["dev1:030"], ["dev1:030", "dev3:051"], ["dev1:031,050", "dev2:000"]]


def test_profile_job_by_name_keeps_odd_titles(spark, sf0001, workdir):
    """An invented creative whose title holds separators and a line break still names its topic."""
    _write_logs(sf0001, f"{workdir}/logs")
    topic = spark.read.parquet(f"{sf0001}/topic_lines.parquet")
    topic.coalesce(1).write.text(f"{workdir}/topics")
    creatives = spark.read.parquet(f"{sf0001}/creatives.parquet")
    creatives.withColumn("title", F.concat(F.lit("||\n|"), "title", F.lit("|"))).write.parquet(f"{workdir}/creatives")
    for _ in range(2):
        for day in ("2024-03-04", "2024-03-05"):
            jobs.main(["interest_profiles", "--day", day, "--logs", f"{workdir}/logs/*{day}*.log", "--creatives", f"{workdir}/creatives",
                       "--exports", f"{workdir}/exports", "--dictionary", f"{workdir}/topics", "--out", f"{workdir}/profiles"])
    got = Counter(r.value for r in spark.read.text(f"{workdir}/profiles/as_of=2024-03-06").collect())
    assert got and got == Counter(r.line for r in adlog.interest_profiles(spark, sf0001, "2024-03-06", days=2).collect())


def test_slot_report_from_files(spark, sf0001, workdir):
    con = duckdb.connect()
    lines = [r[0] for r in con.execute(
        f"SELECT line FROM read_parquet('{sf0001}/request_lines.parquet')").fetchall()]
    Path(f"{workdir}/req").mkdir()
    Path(f"{workdir}/req/request.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    feed = spark.read.parquet(f"{sf0001}/feed_events.parquet")
    feed.coalesce(1).write.csv(f"{workdir}/feed", sep="|", header=True)
    got = jobs.slot_report_from_files(spark, f"{workdir}/req/*.log", f"{workdir}/feed", f"{workdir}/rej")
    assert spark_rows(got) == spark_rows(requests.slot_url_class_report(spark, sf0001))
    assert spark.read.parquet(f"{workdir}/rej").count() >= 0


def test_run_stamp():
    assert jobs.run_stamp(dt.datetime(2024, 3, 17, 5)) == "2024-03-17-05"


def test_text_exports_round_trip(spark, sf0001, workdir):
    from adpulse.plans import audiences, fraud
    feed = spark.read.parquet(f"{sf0001}/feed_events.parquet")
    bids = spark.read.parquet(f"{sf0001}/bids.parquet")
    apps = spark.read.parquet(f"{sf0001}/apps.parquet")

    jobs.keyword_audience_export(feed, f"{workdir}/audience")
    got = Counter(r.value for r in spark.read.text(f"{workdir}/audience").collect())
    assert got == Counter(r.imei for r in audiences.keyword_click_audience(spark, sf0001).collect())

    jobs.slot_ranking_export(feed, f"{workdir}/slots")
    files = [p for p in Path(f"{workdir}/slots").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    lines = [line.split(",") for line in files[0].read_text().splitlines()]
    assert [int(x[0]) for x in lines] == list(range(1, len(lines) + 1))
    want = sorted((r["rank"], r.code_id, r.devices)
                  for r in audiences.slot_audience_ranking(spark, sf0001).collect())
    assert [(int(a), b, int(c)) for a, b, c in lines] == want

    path = jobs.app_blocklist_export(bids, apps, f"{workdir}/blocklist", "2024-03-17", 10,
                                     dt.datetime(2024, 3, 17, 5))
    assert path.endswith("/2024-03-17-05")
    back = Counter(tuple(line.split(",")) for r in spark.read.text(path).collect() for line in [r.value])
    assert back == Counter((r.appid, r.reason) for r in fraud.app_blocklist(spark, sf0001).collect())

    jobs.timing_rate_export(bids, f"{workdir}/regular", 10)
    got = {r.value for r in spark.read.text(f"{workdir}/regular").collect()}
    assert got == {r.site for r in fraud.timing_rate_blocklist(spark, sf0001).collect()}

    votes = fraud.timing_vote_blocklist(spark, sf0001, fraction=0.2)
    jobs.timing_vote_export(votes, f"{workdir}/votes")
    got = {r.value for r in spark.read.text(f"{workdir}/votes").collect()}
    assert got == {r.site for r in votes.where("site_blocked").collect()}


def test_lzo_logs_round_trip(spark, workdir):
    lines = spark.createDataFrame([("a=1||b=2",), ("中文 line",), ("",)], "value string")
    lines.coalesce(1).write.option("compression", "io.airlift.compress.lzo.LzopCodec").text(f"{workdir}/lzo")
    got = [r.line for r in jobs.scan_text_logs(spark, f"{workdir}/lzo/*.lzo", lzo=True).collect()]
    assert sorted(got) == sorted(["a=1||b=2", "中文 line", ""])
    names = {r.file_name for r in jobs.scan_text_logs(spark, f"{workdir}/lzo/*.lzo", lzo=True).collect()}
    assert all(n.endswith(".lzo") for n in names)
