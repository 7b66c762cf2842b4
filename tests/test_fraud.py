import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators import fraud as operators
from adpulse.operators.fraud import gap_regularity, overlap_blocklist, regular_site_vote
from adpulse.plans import fraud, sql_statement
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("name", ["app_blocklist", "timing_rate_blocklist"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    assert_same(getattr(fraud, name)(spark, root), duck_connection(root), sql_statement(name))


def _edges(spark, sets):
    rows = [(str(d), s) for s, devs in sets.items() for d in devs]
    return spark.createDataFrame(rows, "device string, site string")


def _naive_overlap(sets, cover=0.5):
    out = set()
    for s, a in sets.items():
        for t, b in sets.items():
            if s != t and len(a) > 1 and len(b) > 1 and len(a & b) >= cover * len(a):
                out.add(s)
    return out


def test_overlap_hand_cases(spark):
    got = {r.site for r in overlap_blocklist(_edges(spark, {"A": {1, 2}, "B": {1, 3, 4}, "C": {3}})).collect()}
    assert got == {"A"}
    assert overlap_blocklist(_edges(spark, {"A": {1, 2}, "C": {1}})).count() == 0


def test_overlap_matches_all_pairs_on_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(4):
        sets = defaultdict(set)
        for s in range(30):
            size = rng.choice([1, 2, 3, 5, 8, 20])
            for _ in range(size):
                sets[f"s{s}"].add(rng.randrange(60))
            if rng.random() < 0.5:
                sets[f"s{s}"].add(0)  # a hot, shared device
        got = {r.site for r in overlap_blocklist(_edges(spark, sets)).collect()}
        assert got == _naive_overlap(sets)


def test_overlap_with_shared_devices_matches_all_pairs(spark):
    """Devices of more than three apps count as widely shared here."""
    rng = random.Random(8)
    for _ in range(4):
        sets = {f"s{s}": {100 * s + n for n in range(rng.randrange(4))} | set(rng.sample(range(6), rng.randrange(6)))
                | {rng.randrange(1000, 1030)} for s in range(40)}
        got = {r.site for r in overlap_blocklist(_edges(spark, sets), shared_by=3).collect()}
        assert got == _naive_overlap(sets)


def test_rarely_shared_devices_are_counted_in_one_join(spark, monkeypatch):
    """Each two of 25 apps share one device, and one app has most devices of another; no device is left to compare pair by pair."""
    sets = {f"s{s}": {f"{min(s, t)}-{max(s, t)}" for t in range(25) if t != s} for s in range(25)}
    sets |= {"part": {f"x{n}" for n in range(6)} | {"0-1"}, "whole": {f"x{n}" for n in range(2, 12)}}
    calls, covered = [], operators._covered
    monkeypatch.setattr(operators, "_covered", lambda *tables: calls.append(tables) or covered(*tables))
    assert {r.site for r in overlap_blocklist(_edges(spark, sets)).collect()} == _naive_overlap(sets) == {"part"}
    assert len(calls) == 1 and calls[0][2].isEmpty()


def test_many_apps_on_one_device_are_settled_without_pairs(spark):
    """20,000 apps of two devices and as many of four share one or two devices; pairing them would take 400 million rows."""
    n = 20_000
    apps = spark.range(n).selectExpr("concat('two', id) site", "explode(array('hot', concat('own', id))) device").union(
        spark.range(n).selectExpr("concat('four', id) site", "explode(array('h1', 'h2', concat('x', id), concat('y', id))) device")).union(
        spark.range(n).selectExpr("concat('five', id) site", "explode(array('h3', 'h4', concat('v', id), concat('w', id), concat('z', id))) device"))
    kinds = overlap_blocklist(apps).groupBy(F.regexp_extract("site", "[a-z]+", 0).alias("kind")).count().collect()
    assert {r["kind"]: r["count"] for r in kinds} == {"two": n, "four": n}


def _bids(spark, seconds_by_pair):
    rows = []
    for (dev, site), secs in seconds_by_pair.items():
        for s in secs:
            rows.append((dev, site, f"2024-03-01 {s // 3600}:{s % 3600 // 60:02d}:{s % 60:02d}"))
    return spark.createDataFrame(rows, "deviceid string, site string, time string")


def test_gap_regularity_hand_cases(spark):
    cases = {("d1", "a"): [0], ("d2", "a"): [0, 60], ("d3", "a"): [0, 60, 120],
             ("d4", "a"): [0, 60, 130], ("d5", "a"): [0, 3590, 7180, 10770],
             ("d6", "a"): [0, 0, 60, 120]}
    got = {r.device: r.flag for r in gap_regularity(_bids(spark, cases)).collect()}
    assert got == {"d1": 0, "d2": 0, "d3": 1, "d4": 0, "d5": 1, "d6": 1}


def test_gap_profile_shuffles_by_hour_and_by_pair_only(spark):
    """Times that repeat, come out of order, fill an hour or lie in other hours, with missing devices and apps."""
    rng = random.Random(5)
    times = {("d1", "a"): [3599, 0, 3600, 0, 7300, 3599], ("d2", "a"): list(range(3700)), ("d1", "b"): [5], (None, "a"): [1, 3, 5, 9000],
             ("d3", None): [-1, 0, 1], ("d4", "a"): [rng.randrange(20_000) for _ in range(500)]}
    rows = spark.createDataFrame([(d, s, t) for (d, s), ts in times.items() for t in ts], "device string, site string, ts bigint")
    profile = operators.gap_profile(rows.repartition(3))
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    want = {}
    for pair, ts in times.items():
        distinct = sorted(set(ts))
        want[pair] = (len(ts), len(distinct), len({b - a for a, b in zip(distinct, distinct[1:])}))
    assert {(r.device, r.site): tuple(r)[2:] for r in profile.collect()} == want


@pytest.fixture
def shuffled(spark):
    """Joins by shuffling, as large tables do, into eight partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_app_is_dealt_over_tasks(spark, tmp_path, monkeypatch, shuffled):
    _bids(spark, {(f"d{n}", "hot"): [0, 60, 120] for n in range(200)}).write.parquet(f"{tmp_path}/bids.parquet")
    seen, rate_of = [], fraud.regular_site_rate
    monkeypatch.setattr(fraud, "regular_site_rate", lambda flags, rate: seen.append(flags) or rate_of(flags, rate))
    assert [tuple(r) for r in fraud.timing_rate_blocklist(spark, str(tmp_path)).collect()] == [("hot", 200, 200, 1.0)]
    tasks = seen[0].groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 100


def test_timing_rate_matches_sql_when_shuffled(spark, sf001, shuffled):
    assert_same(fraud.timing_rate_blocklist(spark, sf001), duck_connection(sf001), sql_statement("timing_rate_blocklist"))


def test_vote_hand_cases(spark):
    cases = {("d1", "a"): [0], ("d2", "a"): [0, 60], ("d3", "a"): [0, 0, 0]}
    bids = _bids(spark, cases)
    got = {r.deviceid: r.vote for r in regular_site_vote(bids, bids).collect()}
    assert got == {"d1": "suspicious", "d2": "normal", "d3": "suspicious"}


def test_vote_is_exact_for_the_drawn_sample(spark, sf001):
    out = fraud.timing_vote_blocklist(spark, sf001, fraction=0.05).collect()
    con = duck_connection(sf001)
    hist = defaultdict(list)
    for dev, site, ts in con.execute(
            "SELECT deviceid, site, epoch(try_strptime(time, '%Y-%m-%d %H:%M:%S')) FROM bids "
            "WHERE deviceid IS NOT NULL AND site IN (SELECT site FROM bids GROUP BY site HAVING count(*) > 10)"
    ).fetchall():
        if ts is not None:
            hist[(dev, site)].append(ts)
    n = sum(len(v) for v in hist.values())
    assert abs(len(out) - 0.05 * n) <= 4 * (0.05 * 0.95 * n) ** 0.5 + 3
    votes = defaultdict(lambda: [0, 0])
    for r in out:
        ts = sorted(hist[(r.deviceid, r.site)])
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        expected = "suspicious" if len(set(gaps)) <= 0.5 * len(gaps) else "normal"
        assert r.vote == expected
        votes[r.site][0 if expected == "suspicious" else 1] += 1
    for r in out:
        assert r.site_blocked == (votes[r.site][0] > votes[r.site][1])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_overlap_pairs_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(fraud.app_overlap_pairs(spark, root), duck_connection(root),
                sql_statement("app_overlap_pairs"))


def test_gap_profile_matches_brute_force_across_hours(spark):
    from adpulse.operators.fraud import gap_profile
    rng = random.Random(11)
    rows = []
    for pair in range(40):
        n = rng.choice([1, 2, 3, 5, 20, 400 if pair == 0 else 8])  # pair 0 is a hot pair
        step = rng.choice([60, 600, 3599, 3600, 7200])
        start = rng.randrange(0, 86400 * 3)
        for i in range(n):
            ts = start + (i * step if rng.random() < 0.7 else rng.randrange(0, 86400 * 5))
            rows.append((f"d{pair}", "s", ts))
            if rng.random() < 0.1:
                rows.append((f"d{pair}", "s", ts))  # repeated time
    df = spark.createDataFrame(rows, "device string, site string, ts long")
    got = {r.device: (r.rows, r.distinct_times, r.distinct_gaps) for r in gap_profile(df).collect()}
    by_pair = defaultdict(list)
    for d, _, ts in rows:
        by_pair[d].append(ts)
    for d, ts in by_pair.items():
        uniq = sorted(set(ts))
        gaps = {b - a for a, b in zip(uniq, uniq[1:])}
        assert got[d] == (len(ts), len(uniq), len(gaps))
