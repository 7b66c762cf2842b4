"""Traffic reports against SQL over the tables and small invented cases."""

import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators.attribution import attribute_clicks, exposure_click_rates, funnel, request_outcomes
from adpulse.operators.components import components
from adpulse.operators.drift import value_drift
from adpulse.operators.identities import link_identifiers, real_identifiers
from adpulse.plans import reports, sql_statement
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["click_attribution", "traffic_funnel", "ad_frequency_report", "feature_drift", "label_coercion"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    assert_same(getattr(reports, name)(spark, root), duck_connection(root), sql_statement(name), digits=9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_blocklist_impact_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    sql = f"""
        WITH listed AS (SELECT appid, reason FROM ({sql_statement("app_blocklist")})
                        UNION SELECT site, 'timing' FROM ({sql_statement("timing_rate_blocklist")})),
        apps AS (SELECT appid, list_sort(list(reason)) AS reasons FROM listed GROUP BY appid),
        asked AS (SELECT DISTINCT replace(substr(bid_hour, 1, 10), '-', '') AS day, req, site FROM bids WHERE length(req) = 32),
        seen AS (SELECT *, (day, req) IN (SELECT (dateline, reqid) FROM impressions WHERE starts_with(pt, '10')) AS won,
                        (day, req) IN (SELECT (dateline, reqid) FROM ad_clicks WHERE starts_with(pt, '10')) AS clicked FROM asked)
        SELECT appid, reasons, count(req), count(req) FILTER (won), count(req) FILTER (won AND clicked),
               count(req) / (SELECT count(DISTINCT (day, req)) FROM asked)
        FROM apps LEFT JOIN seen ON site = appid GROUP BY appid, reasons"""
    assert_same(reports.blocklist_impact(spark, root), duck_connection(root), sql)


def _id(n):
    return f"{n:032d}"


def test_blocklist_impact_follows_requests_once(spark, monkeypatch):
    """Invented outcomes: request 1 is bid for two apps and on two channels, request 3 for no app; each row is read once."""
    rows = [("d1", _id(1), "a", "x", 1, 1), ("d1", _id(1), "b", "x", 1, 1), ("d1", _id(1), "a", "y", 1, 1),
            ("d2", _id(1), "a", "x", 0, 0), ("d1", _id(2), "a", "x", 1, 0), ("d1", _id(3), "a", None, 1, 1)]
    read = spark.sparkContext.accumulator(0)
    outcomes = spark.createDataFrame(rows, "dateline string, request_id string, channel string, site string, won int, clicked int")
    counted = outcomes.where(F.udf(lambda _: read.add(1) is None, "boolean")("request_id"))
    monkeypatch.setattr(reports, "_outcomes", lambda *_: counted)
    monkeypatch.setattr(reports, "app_blocklist", lambda *_: spark.createDataFrame([("x", "stale"), ("z", "overlap")], "appid string, reason string"))
    monkeypatch.setattr(reports, "timing_rate_blocklist", lambda *_: spark.createDataFrame([("x",), (None,)], "site string"))
    got = {r.appid: tuple(r)[1:] for r in reports.blocklist_impact(spark, "").collect()}
    assert got == {"x": (["stale", "timing"], 3, 2, 1, 3 / 4), "z": (["overlap"], 0, 0, 0, 0.0)}
    assert read.value == len(rows)


def test_clicks_across_midnight(spark):
    """Invented requests: 1 crosses midnight, 2 has a tie, 3 is clicked before it is shown, 4 is filed late, 5 has a broken time."""
    log = "reqid string, pt string, logtime string, dateline string"
    shows = [(_id(1), "101", "2024-03-01 23:59:50", "20240301"), (_id(2), "101", "2024-03-01 10:00:00", "20240301"),
             (_id(2), "101", "2024-03-01 10:00:05", "20240301"), (_id(2), "101", "2024-03-01 10:00:09", "20240301"),
             (_id(3), "101", "2024-03-01 12:00:00", "20240301"), (_id(4), "101", "2024-03-01 12:00:00", "20240302"),
             (_id(5), "101", "2024-03-01", "20240301"), (_id(1), "201", "2024-03-01 23:59:59", "20240301"), ("short", "101", "x", "20240301")]
    clicks = [(_id(1), "101", "2024-03-02 00:00:10", "20240302"), (_id(1), "101", "2024-03-02 00:05:10", "20240302"),
              (_id(2), "101", "2024-03-01 10:00:05", "20240301"), (_id(3), "101", "2024-03-01 11:00:00", "20240301"),
              (_id(4), "101", "2024-03-01 12:01:00", "20240302"), (_id(5), "101", "2024-03-01 9", "20240301"), (None, "101", "x", "20240301")]
    got = attribute_clicks(spark.createDataFrame(shows * 2, log), spark.createDataFrame(clicks * 2, log)).collect()
    assert {int(r.request_id): (r.impression_time, r.delay_seconds, r.same_day) for r in got} == {
        1: ("2024-03-01 23:59:50", 20, False), 2: ("2024-03-01 10:00:05", 0, True), 3: (None, None, True),
        4: ("2024-03-01 12:00:00", 60, True), 5: ("2024-03-01", None, True)}


def test_request_bid_for_two_apps_counts_once_in_totals(spark):
    bids = spark.createDataFrame([("2024-03-01-09", "a", "x", _id(1)), ("2024-03-01-10", "a", "y", _id(1)), ("2024-03-01-10", "b", "x", _id(1)),
                                  ("2024-03-01-10", "a", "x", _id(2)), ("2024-03-02-10", "a", "x", _id(1))] * 2,
                                 "bid_hour string, channel string, site string, req string")
    shows = spark.createDataFrame([("20240301", _id(1), "101")] * 3, "dateline string, reqid string, pt string")
    got = {(r.dateline, r.channel, r.site): (r.requests, r.won, r.clicked, r.click_rate)
           for r in funnel(request_outcomes(bids, shows, shows.where("false"))).collect()}
    assert got[None, None, None] == (3, 1, 0, 0.0) and got["20240301", None, None] == (2, 1, 0, 0.0)
    assert got["20240301", "a", None] == (2, 1, 0, 0.0) and got["20240301", "a", "x"] == (2, 1, 0, 0.0)
    assert got["20240301", "a", "y"] == (1, 1, 0, 0.0) and got["20240302", "a", "x"] == (1, 0, 0, None) and len(got) == 10
    assert funnel(request_outcomes(bids.where("false"), shows, shows)).count() == 0


def test_clicks_belong_to_the_exposure_before_them(spark):
    """Invented times over several hours; device 1 clicks before its first exposure and twice on its second."""
    rows = [("1", "ad", "2024-03-01 08:00:00", 1), ("1", "ad", "2024-03-01 09:00:00", 0), ("1", "ad", "2024-03-01 09:30:00", 0),
            ("1", "ad", "2024-03-01 09:30:00", 1), ("1", "ad", "2024-03-01 11:00:00", 1), ("1", "ad", "2024-03-02 07:00:00", 0),
            ("2", "ad", "2024-03-01 09:00:00", 0), ("3", "ad", "2024-03-01 09:00:00", 1)]
    got = exposure_click_rates(spark.createDataFrame(rows * 2, "imei string, adid string, logdatetime string, label int"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 0, 0.0), (2, 1, 1, 1.0), (3, 1, 0, 0.0)]


def test_drift_of_equal_and_disjoint_days(spark):
    rows = [("1", "a", None), ("1", "b", None), ("2", "b", None), ("2", "a", None), ("3", "c", "x"), ("4", "a", None)]
    df = spark.createDataFrame(rows, "day string, same string, other string")
    got = {(r.day, r.feature): (r.drift, r.new_share) for r in value_drift(df, ["same", "other"], "day", ("1", "1"), ("2", "3", "9")).collect()}
    assert got == {("2", "same"): (0, 0), ("2", "other"): (0, 0), ("3", "same"): (1, 1), ("3", "other"): (1, 1)}
    assert value_drift(df, ["same"], "day", ("7", "8"), ("2",)).count() == 0


def _groups(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_equal_brute_force(spark):
    """A long chain in random order, a hub, and random links."""
    rng = random.Random(5)
    names = [f"c{n:04d}" for n in range(600)]
    rng.shuffle(names)
    edges = list(zip(names, names[1:])) + [("hub", f"h{n}") for n in range(300)]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(90)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {k: v for k, v in _groups(edges).items() if k != v}


def test_identifiers_of_one_device(spark):
    """Invented identifiers; placeholders in any case and short ones link nothing."""
    rows = [("aaa1", "bbb1", None), ("BBB1", None, "ccc1"), ("unKNOWN", "ddd1", "02:00:00:00:00:00"), ("UNKNOWN", "eee1", "x1"),
            (None, None, None), ("fff1", "FFF1", "")]
    lines = spark.createDataFrame(rows * 2, "a string, b string, c string").select(
        real_identifiers(F.col("a"), F.col("b"), F.col("c")).alias("identifiers"))
    assert sorted(tuple(r) for r in link_identifiers(lines).collect()) == [
        ("AAA1", "AAA1", 3), ("BBB1", "AAA1", 3), ("CCC1", "AAA1", 3), ("DDD1", "DDD1", 1), ("EEE1", "EEE1", 1), ("FFF1", "FFF1", 1)]
