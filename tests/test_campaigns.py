"""Campaign reports against SQL over the tables, and against brute force on small invented rows."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators.history import ad_spend, returning_devices
from adpulse.operators.interests import interest_click_rates, reachable_audience, similar_devices
from adpulse.plans import campaigns
from adpulse.plans.jobs import labelled_log_export_rejects


def test_spend_of_one_app_and_rejected_lines(spark, sf0001, workdir):
    log = campaigns.labelled_ad_log(spark, sf0001)
    app = log.where("appid is not null").first().appid
    got = campaigns.ad_spend_report(spark, sf0001, f"{workdir}/spend", appid=app)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in ad_spend(log.where(F.col("appid") == app)).collect()}
    assert spark.read.parquet(f"{workdir}/spend/rejects").count() == 0
    spark.createDataFrame([("cut||line",)], "value string").write.text(f"{workdir}/broken/log_day=2024-03-01")
    assert [r.value for r in labelled_log_export_rejects(spark, f"{workdir}/broken").collect()] == ["cut||line"]


def test_spend_counts_a_repeated_event_once_on_its_first_day(spark):
    """Invented events: the first is logged on two days, and two shows have no usable price."""
    rows = [("2024-03-02", "a", 0, "12.5", "x"), ("2024-03-01", "a", 0, "12.5", "x"), ("2024-03-02", "a", 0, "1e3", "y"),
            ("2024-03-02", "a", 0, None, "z"), ("2024-03-02", "a", 1, "12.5", "x"), ("2024-03-03", "a", 0, "2", None)]
    got = ad_spend(spark.createDataFrame(rows, "log_day string, adid string, label int, winprice string, reqid string")).collect()
    assert sorted(map(tuple, got)) == [("2024-03-01", "a", 1, 0, 12.5, None, 12.5), ("2024-03-02", "a", 2, 1, 0.0, 0.0, 12.5),
                                       ("2024-03-03", "a", 1, 0, 2.0, None, 14.5)]


def test_interest_ends_after_its_days(spark):
    rows = [("d", 1, "2024-02-28", 1), ("d", 1, "2024-03-01", 0), ("d", 1, "2024-03-04", 0), ("d", 1, "2024-03-08", 0), ("e", 1, "2024-03-01", 0)]
    got = interest_click_rates(spark.createDataFrame(rows, "imei string, topic int, log_day string, label int"), 3).collect()
    assert {(r.interest, r.shows, r.clicks, r.click_rate) for r in got} == {("none", 2, 1, 0.5), ("clicked", 1, 0, 0.0), ("viewed", 1, 0, 0.0)}


def test_devices_return(spark):
    bids = [("s", "d", "2024-02-28-01"), ("s", "d", "2024-03-01-01"), ("s", "e", "2024-02-28-05"), ("t", "d", "2024-03-01-01")]
    got = returning_devices(spark.createDataFrame(bids * 2, "site string, deviceid string, bid_hour string")).collect()
    assert sorted(map(tuple, (r.asDict().values() for r in got))) == [
        ("s", "2024-02-28", 0, 2, 2, 1.0), ("s", "2024-02-28", 2, 1, 2, 0.5), ("t", "2024-03-01", 0, 1, 1, 1.0)]


def test_reachable_audience_joins_identifiers_of_a_device(spark):
    """Invented ids: A and B are one device, whose request both ids made; C makes no valid request; D is unknown."""
    interests = spark.createDataFrame([("a", 7, 0), ("b", 7, 1), ("c", 7, 1), ("c", 0, 0), ("d", 7, 1)], "imei string, topic int, label int")
    known = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "C")], "identifier string, device_key string")
    request = "r" * 32
    bids = spark.createDataFrame([("a", "2024-03-01-01", request), ("B", "2024-03-01-02", request), ("b", "2024-03-02-02", request),
                                  ("c", "2024-03-01-01", "short"), ("d", "2024-03-01-01", request), (None, "2024-03-01-01", request)],
                                 "deviceid string, bid_hour string, req string")
    assert {tuple(r) for r in reachable_audience(interests, known, bids).collect()} == {(7, "clicked", 2, 2, 2), (0, "viewed", 1, 1, 0)}


def test_similar_devices_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = {(f"d{rng.randrange(60)}", rng.randrange(12)): rng.randrange(2) for _ in range(200)}
    seeds = [f"d{i}" for i in range(9)] + ["unseen"]
    vectors, common = defaultdict(dict), defaultdict(int)
    for _, topic in rows:
        common[topic] += 1
    total = len({d for d, _ in rows})
    for (device, topic), label in rows.items():
        vectors[device][topic] = (label + 1) * math.log1p(total / common[topic])

    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())
    known = [vectors[s] for s in seeds if s in vectors]
    want = {d: sum(cosine(v, s) for s in known) / len(known) for d, v in vectors.items() if d not in seeds}
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()], "imei string, topic int, label int")
    got = {r.imei: r.similarity for r in similar_devices(df, spark.createDataFrame([(s,) for s in seeds * 2], "imei string")).collect()}
    assert got == pytest.approx({d: s for d, s in want.items() if s > 0})


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_lookalikes_and_forecast_over_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = campaigns.lookalike_audience(spark, root).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r.similarity, r.imei))] == list(range(1, len(found) + 1)) and found
    forecast = campaigns.interest_audience_forecast(spark, root).collect()
    assert forecast and all(r.reachable <= r.devices for r in forecast)
