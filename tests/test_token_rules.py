"""Token rules and distributed numbering checked against plain Python on many inputs."""

import itertools
import random
import re

from pyspark.sql import functions as F

from adpulse.functions.text import kv_value, split_trimmed
from adpulse.operators.ordering import global_row_number


def _kv(token):
    stripped = token.rstrip("=")
    if stripped.count("=") != 1:
        return None
    value = stripped.split("=", 1)[1]
    return value or None


def _split_trimmed(text):
    parts = re.split(r"\|\|", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_kv_and_split_rules_on_all_short_strings(spark):
    words = ["".join(p) for n in range(1, 7) for p in itertools.product("kv=|", repeat=n)]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = df.select("t", kv_value(F.col("t")).alias("v"),
                    split_trimmed(F.col("t"), r"\|\|").alias("parts")).collect()
    for r in got:
        assert r.v == _kv(r.t), r.t
        assert list(r.parts) == _split_trimmed(r.t), r.t


def test_global_row_number_matches_a_sort(spark):
    rng = random.Random(5)
    for parts in (1, 3, 8):
        rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(50), i) for i in range(700)]
        df = spark.createDataFrame(rows, "g string, v int, id int").repartition(4)
        order = [F.col("v").desc(), F.col("g").asc_nulls_first(), F.col("id").asc()]
        got = {r.id: r.n for r in global_row_number(df, order, "n", partitions=parts).collect()}
        want = sorted(rows, key=lambda r: (-r[1], (r[0] is not None, r[0] or ""), r[2]))
        assert got == {r[2]: i + 1 for i, r in enumerate(want)}
