import hashlib

import pytest

from adpulse.plans import bids, sql_statement
from tests.compare import assert_same, duck_connection

SQL_QUERIES = ["device_id_md5", "normalized_device_ids", "placeholder_device_filter",
               "bid_hour_extract", "region_prefix", "province_lookup", "missing_value_fill",
               "floor_price_scaling", "bracket_strip_lengths"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    df = getattr(bids, name)(spark, root)
    assert_same(df, duck_connection(root), sql_statement(name))


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hashed_features_brute_force(spark, odd):
    got = {(r["column"], r["value"]): r["bucket"] for r in bids.hashed_features(spark, odd).collect()}
    con = duck_connection(odd)
    want = {}
    for col in bids.HASHED_COLUMNS:
        for (v,) in con.execute(f"SELECT DISTINCT {col} FROM bids WHERE {col} IS NOT NULL").fetchall():
            want[(col, v)] = str(abs(_java_hash(v)) % 1000)
    assert got == want
    assert want.get(("dtbrand", "")) in (None, "0")


def test_approx_site_audience_within_tolerance(spark, sf001):
    got = {r["site"]: r["devices"] for r in bids.approx_site_audience(spark, sf001).collect()}
    exact = dict(duck_connection(sf001).execute(
        "SELECT site, count(DISTINCT deviceid) FROM bids GROUP BY site").fetchall())
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.05 * n


def test_ua_fill_examples(spark):
    from pyspark.sql import functions as F

    from adpulse.functions.cleaning import fill_from_user_agent
    rows = [("Unknown", "Dalvik/2.1.0 (Linux; U; Android 7.0; ZX 5 Build/N1)"),
            ("", "app/1.0 os"), ("kept", "app/1.0 os"), (None, "x"), ("Unknown", None),
            ("Unknown", "///")]
    df = spark.createDataFrame(rows, "v string, ua string")
    out = df.select(*[fill_from_user_agent(F.col("v"), F.col("ua"), i).alias(f"i{i}")
                      for i in (1, 2, 3, 4)]).collect()
    assert tuple(out[0]) == ("Dalvik/2.1.0", "Android 7.0", "ZX", "Dalvik")
    assert tuple(out[1]) == ("app", "1.0", "app", "app")
    assert tuple(out[2]) == ("kept",) * 4
    assert tuple(out[3]) == (None,) * 4
    assert tuple(out[4]) == (None,) * 4
    assert tuple(out[5]) == (None,) * 4


def test_md5_example(spark):
    from pyspark.sql import functions as F

    from adpulse.functions.devices import md5_upper
    v = spark.range(1).select(md5_upper(F.lit("abc")).alias("h")).first()["h"]
    assert v == "902fbdd2b1df0c4f70b4a5d23525e932" == hashlib.md5(b"ABC").hexdigest()


def test_hash_values_match_brute_force_on_random_text():
    import random

    import pandas as pd

    from adpulse.functions.hashing import hash32_values
    rng = random.Random(3)
    # Made-up strings mixing ASCII, CJK, emoji (surrogate pairs) and spaces.
    values = ["", None, "hello"] + ["".join(chr(rng.choice([65, 97, 0x4E2D, 0x1F600, 32]))
                                            for _ in range(rng.randrange(0, 200))) for _ in range(300)]
    got = hash32_values(pd.Series(values, dtype=object)).tolist()
    for g, v in zip(got, values):
        assert (g is pd.NA) if v is None else g == _java_hash(v)


def _ua_fill(value, ua, index):
    """The user-agent fill rules written out in plain Python, for comparison."""
    import re
    if value is None or (value != "Unknown" and value != ""):
        return value
    if ua is None:
        return None
    tokens = [t for t in re.split(r"[ /\-;_()\[\]%+]", ua) if t != ""]
    if not tokens:
        return None
    parts = re.split(r"; U;|;|\)|%3B", ua)
    while parts and parts[-1] == "":
        parts.pop()
    if (ua.startswith("Dalvik") or ua.startswith("Mozilla")) and len(parts) > 2:
        structured = [re.split(r" |%", ua)[0].strip(), parts[1].strip(),
                      parts[2].strip().split(" ")[0], tokens[0].strip()]
        return structured[index - 1]
    return tokens[index - 1] if 0 < index < len(tokens) else tokens[0]


def test_ua_fill_matches_plain_rules(spark, sf001, odd):
    for root in (sf001, odd):
        got = bids.ua_feature_fill(spark, root)
        raw = spark.read.parquet(f"{root}/bids.parquet").select("req", "dtmodel", "browser", "ua")
        rows = raw.collect()
        want = sorted(((r.req, _ua_fill(r.dtmodel, r.ua, 3), _ua_fill(r.browser, r.ua, 1)) for r in rows),
                      key=str)
        assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_approximate_counts_include_the_empty_id(spark, workdir):
    """Invented ids; '' is one of them, NULL isn't."""
    rows = [("a", d) for d in ("", "", "1", "2", "3", "4", None)] + [("b", None), ("c", "")]
    spark.createDataFrame(rows, "site string, deviceid string").write.parquet(f"{workdir}/bids.parquet")
    assert {r.site: r.devices for r in bids.approx_site_audience(spark, workdir).collect()} == {"a": 5.0, "b": 0.0, "c": 1.0}
