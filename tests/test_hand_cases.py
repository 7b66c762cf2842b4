"""Boundary cases worked out by hand, on small rows built here (all values made up)."""

from pyspark.sql import functions as F

from adpulse.functions.cleaning import price_band
from adpulse.operators.adlog import profile_rows
from adpulse.operators.binning import assign_bins
from adpulse.operators.cleaning import unambiguous_lookup
from adpulse.operators.evaluation import confusion_metrics, roc_points, score_segment
from adpulse.operators.features import fixed_one_hot_text
from adpulse.operators.logs import parse_kv_log, parse_page_views, parse_request_log, resolve_user_labels, served_ads
from adpulse.operators.samples import click_samples
from adpulse.operators.topics import lowest_topic_by_join, profiles_from_dictionary
from adpulse.plans.features import FIXED_VOCABULARIES
from adpulse.schemas import AD_LOG_FIELDS

IMPRESSION_SCHEMA = ("reqid string, logtime string, month string, week string, dayofweek string, "
                     "hour string, channel string, cid string, adgroupid string, tp string, "
                     "planid string, svs string, baseprice string, pt string, dateline string")
BID_COLUMNS = ["req", "channel", "bid_hour", "time", "deviceid", "site", "categoryid", "region",
               "width", "height", "stype", "position", "bkid", "mid", "dt", "pf", "min_cpm",
               "bklevel", "plantype", "grouptype", "nt", "browser", "kernel", "dtbrand", "dtmodel",
               "ua", "usertagstr"]
BID_SCHEMA = ", ".join(f"{c} bigint" if c == "min_cpm" else f"{c} string" for c in BID_COLUMNS)
R1 = "a" * 32


def _show(reqid, logtime, day, cid="1"):
    return (reqid, logtime, "03", "9", "5", "23", "axon", cid, "g", "1", "p", "1", "1.0", "101", day)


def _bid(req, hour):
    values = {c: "x" for c in BID_COLUMNS}
    values.update(req=req, bid_hour=hour, min_cpm=1)
    return tuple(values[c] for c in BID_COLUMNS)


def test_kv_log_width_rules(spark):
    tokens = [f"{f}=v{i}" for i, f in enumerate(AD_LOG_FIELDS)]
    lines = ["||".join(tokens + ["end=1"]),          # 31 tokens: kept
             "||".join(tokens + ["end=1"]) + "||",   # trailing separator ignored: kept
             "||".join(tokens) + "||",               # 30 tokens and a trailing separator: dropped
             "||".join(tokens + ["end=1", "x=2"])]   # 32 tokens: dropped
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert parse_kv_log(df).count() == 2


def test_served_ad_is_the_last_match(spark):
    # Made-up request lines.
    two = ('reqid: r1 Instance ServeInterface result:{"sign":"a2"} params:{"solt_id":"7","imei":"d",'
           '"android_id":"x","idfa":"","adList":[{"ad_id":"a2","click_url":"https://cpro.e/1",'
           '"ad_title":"first","ad_desc":"d1"},{"ad_id":"a2","click_url":"http://cpro.e/2",'
           '"ad_title":"second","ad_desc":"d2"}]}')
    none = ('reqid: r2 ServeInterface result:{"sign":"zz"} params:{"solt_id":"7","imei":"d",'
            '"android_id":"x","idfa":"","adList":[{"ad_id":"a2","click_url":"u","ad_title":"t","ad_desc":"d"}]}')
    cut = 'reqid: r3 Instance result:{"sign":"a2"} params:{"solt_id":"7","adList":[{"ad_id"'
    df = spark.createDataFrame([(two,), (none,), (cut,)], "line string")
    got = {r.req_id: (r.adt, r.add, r.adc) for r in served_ads(parse_request_log(df)).collect()}
    assert got == {"r1": ("second", "d2", "2"), "r2": ("", "", "")}


def test_click_on_next_day_does_not_label(spark):
    shows = spark.createDataFrame([_show(R1, "2024-03-01 23:59:00", "20240301")], IMPRESSION_SCHEMA)
    clicks = spark.createDataFrame([(R1, "101", "2024-03-02 00:00:30", "20240302")],
                                   "reqid string, pt string, logtime string, dateline string")
    bids = spark.createDataFrame([_bid(R1, "2024-03-01-23")], BID_SCHEMA)
    assert [r.clicked for r in click_samples(shows, clicks, bids).collect()] == [0]


def test_repeated_bids_and_clicks(spark):
    shows = spark.createDataFrame([_show(R1, "2024-03-01 10:00:00", "20240301", c)
                                   for c in ("3", "1", "2")], IMPRESSION_SCHEMA)
    clicks = spark.createDataFrame([(R1, "101", "t", "20240301")] * 2,
                                   "reqid string, pt string, logtime string, dateline string")
    bids = spark.createDataFrame([_bid(R1, "2024-03-01-10")] * 2, BID_SCHEMA)
    rows = click_samples(shows, clicks, bids).collect()
    assert [(r.clicked, r.cid) for r in rows] == [(1, "1"), (1, "1")]


def test_region_lookup_needs_exactly_one_row(spark):
    keys = spark.createDataFrame([("110000",), ("220000",), ("330000",)], "region string")
    mapping = spark.createDataFrame([("A", "110000"), ("B", "220000"), ("C", "220000")],
                                    "province string, region string")
    got = {r.region: r.province for r in unambiguous_lookup(keys, mapping, "region", "province").collect()}
    assert got == {"110000": "A", "220000": "00000", "330000": "00000"}


def test_profile_codes(spark):
    topics = spark.createDataFrame([(1, "ring"), (1, "gear"), (2, "red"), (3, "PROMO")], "topic_id int, keyword string")
    rows = spark.createDataFrame([
        ("dev1", "red ring", "x", 0), ("dev1", "gear", None, 1),   # topic 1 viewed and clicked
        ("dev1", "red", "", 0),                                    # topic 2 viewed
        ("dev1", "plain", "text", 0),                              # no topic
        ("null", "red", "x", 1), ("ab", "red", "x", 1),            # not devices
    ], "imei string, title string, desc string, label int")
    got = {r.imei: r.line for r in profiles_from_dictionary(profile_rows(rows), topics).collect()}
    assert got == {"dev1": "dev1:000,011,020"}


def test_topic_match_spans_title_and_description(spark):
    df = spark.createDataFrame([("red ri", "ng"), ("ring", None)], "title string, desc string")
    text = F.concat(F.col("title"), F.coalesce(F.col("desc"), F.lit("")))
    topics = spark.createDataFrame([(1, "ring"), (2, "red")], "topic_id int, keyword string")
    got = [r.topic for r in lowest_topic_by_join(df.select(text.alias("_topic_text")), topics).collect()]
    assert got == [1, 1]


def test_shopper_label_is_the_smallest(spark):
    # Made-up page-view lines of one device.
    dev = "123456789012345"
    lines = [f"t\tAndroid\t{dev}\turl\t2", f"t\tAndroid\t{dev}\turl\t0", f"t\tAndroid\t{dev}\turl\tnull",
             "t\tandroid\t123456789012346\turl\t0", "short\tline"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.os, r.label) for r in resolve_user_labels(parse_page_views(df)).collect()]
    assert got == [("Android", "0")]


def test_fixed_one_hot_device_type_block(spark):
    df = spark.createDataFrame([("P",), (None,)], "dt string")
    for col, _ in FIXED_VOCABULARIES:
        if col != "dt":
            df = df.withColumn(col, F.lit("unseen"))
    rows = [r.h.split(",") for r in df.select(fixed_one_hot_text(FIXED_VOCABULARIES).alias("h")).collect()]
    assert rows[0][11:14] == ["0", "1", "0"] and rows[1][11:14] == ["0", "0", "1"]


def test_bins_bands_and_segments(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (6.0,), (None,)], "x double")
    assert [r.b for r in df.select(assign_bins(F.col("x"), [1.0, 5.0]).alias("b")).collect()] == \
        [1.0, 1.0, 5.0, 1e11, None]
    prices = spark.createDataFrame([(-1.0,), (5.0,), (5.01,), (50.0,), (50.01,)], "v double")
    assert [r.b for r in prices.select(price_band(F.col("v")).alias("b")).collect()] == [0, 0, 1, 9, 10]
    scores = spark.createDataFrame([(0.05,), (0.1,), (0.9,), (None,)], "s double")
    assert [r.g for r in scores.select(score_segment(F.col("s")).alias("g")).collect()] == [10, 9, 1, None]


def test_confusion_ratios_and_roc_boundary(spark):
    rows = ([(1, 1.0)] * 3 + [(1, 0.0)] + [(0, 1.0)] * 2 + [(0, 0.0)] * 4 + [(None, 1.0)])
    m = confusion_metrics(spark.createDataFrame(rows, "label int, prediction double")).first()
    assert (m.tp, m.fn, m.fp, m.tn) == (3, 1, 2, 4)
    assert abs(m.accuracy - 0.7) < 1e-12 and abs(m.precision - 0.6) < 1e-12
    assert abs(m.recall - 0.75) < 1e-12 and abs(m.f1 - 2 / 3) < 1e-12
    empty = confusion_metrics(spark.createDataFrame([(0, 0.0)], "label int, prediction double")).first()
    assert empty.precision is None and empty.recall is None and empty.f1 is None
    scored = spark.createDataFrame([(1, 0.5), (0, 0.4), (1, None)], "label int, score double")
    point = roc_points(scored, [0.5]).first()
    assert point.tpr == 1.0 and point.fpr == 0.0


def test_equality_slices_and_unions(spark):
    from adpulse.operators.cleaning import filter_equals, union_all
    feed = spark.createDataFrame([("click", "flowinfo", "1"), ("click", "Flowinfo", "1"),
                                  ("callback", "flowinfo", "2"), (None, "flowinfo", "1")],
                                 "msg string, style string, code_id string")
    got = filter_equals(feed, msg="click", style="flowinfo").collect()
    assert [tuple(r) for r in got] == [("click", "flowinfo", "1")]
    day1 = spark.createDataFrame([("a", 1)], "k string, v int")
    day2 = spark.createDataFrame([(2, "b"), (2, "b")], "v int, k string")
    assert sorted(tuple(r) for r in union_all([day1, day2]).collect()) == [("a", 1), ("b", 2), ("b", 2)]


def test_price_bands_of_odd_numbers(spark):
    from adpulse.functions.cleaning import decimal_number, price_band
    df = spark.createDataFrame([("99999999999",), ("NaN",), ("Infinity",), ("5d",), ("5",), ("10.5",)], "p string")
    value = decimal_number(F.col("p"))
    assert [tuple(r) for r in df.select(value, price_band(value)).collect()] == [
        (99999999999.0, 10), (None, None), (None, None), (None, None), (5.0, 0), (10.5, 2)]


def test_slot_without_named_devices_counts_zero(spark):
    from adpulse.operators.audiences import slot_audience
    feed = spark.createDataFrame([("s1", "a game", None, "flowinfo", "app_noticeUrl_click", None)],
                                 "code_id string, ad_title string, ad_desc string, style string, msg string, imei string")
    assert [tuple(r) for r in slot_audience(feed, ["game"]).collect()] == [("s1", 0)]
