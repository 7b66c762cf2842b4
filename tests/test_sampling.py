from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators import sampling
from adpulse.operators.sampling import cap_rows_per_group, shuffle_order
from adpulse.plans import ctr, sql_statement
from adpulse.schemas import TRAINING_COLUMNS
from tests.compare import duck_connection


def test_cap_per_group_exact_sizes_and_subset(spark):
    rows = [("a", i % 7) for i in range(500)] + [("b", i) for i in range(30)] + [("c", 1)] * 40
    df = spark.createDataFrame(rows, "g string, v int")
    out = cap_rows_per_group(df, "g", 25, seed=3).drop("_copy")
    got = Counter(r.g for r in out.collect())
    assert got == {"a": 25, "b": 25, "c": 25}
    src = Counter(rows)
    assert not Counter(tuple(r) for r in out.collect()) - src
    again = cap_rows_per_group(df.repartition(5), "g", 25, seed=3).drop("_copy")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in out.collect())


def test_only_rows_near_the_cap_are_written(spark, monkeypatch):
    """A sample of 1,000 from 60,000 rows of a day, half of them equal, is exact, even and never writes the whole day."""
    written = []

    def counted(df):
        written.append(df.count())
        return df
    monkeypatch.setattr(sampling, "materialize", counted)
    df = spark.range(60_000).select(F.lit("d").alias("g"), F.when(F.col("id") < 30_000, F.col("id")).otherwise(-1).alias("v"))
    got = [r.v for r in cap_rows_per_group(df, "g", 1_000, seed=3).collect()]
    assert len(got) == 1_000 and all(n < 2_000 for n in written)
    assert abs(got.count(-1) - 500) < 80 and abs(sum(0 <= v < 15_000 for v in got) - 250) < 70


def test_shuffle_order_is_a_permutation(spark):
    rows = [(i % 5,) for i in range(200)]
    df = spark.createDataFrame(rows, "v int")
    out = shuffle_order(df, 11).collect()
    assert sorted(r.row_order for r in out) == list(range(1, 201))
    assert Counter(r.v for r in out) == Counter(v for (v,) in rows)
    again = {r.row_order: r.v for r in shuffle_order(df.repartition(7), 11).collect()}
    assert again == {r.row_order: r.v for r in out}


def test_training_set_rows_match_window(spark, sf001):
    out = ctr.click_training_set(spark, sf001)
    assert out.columns == [*TRAINING_COLUMNS, "row_order"]
    got = out.collect()
    con = duck_connection(sf001)
    sql = sql_statement("click_samples")
    want = con.execute(f"SELECT {', '.join(TRAINING_COLUMNS)} FROM ({sql}) "
                       "WHERE dateline BETWEEN '20240302' AND '20240316'").fetchall()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(want)
    assert sorted(r.row_order for r in got) == list(range(1, len(want) + 1))


def test_training_set_cap_applies(spark, sf001):
    samples = ctr.click_samples(spark, sf001)
    out = ctr.training_rows(samples, "2024-03-17", cap=100, seed=5)
    assert out.count() == 15 * 100
    days = samples.where(F.col("dateline").between("20240302", "20240316")).groupBy("dateline").count()
    assert days.where(F.col("count") > 100).count() == 15


def test_number_copies_spreads_large_repeats(spark):
    from adpulse.operators.sampling import number_copies
    rows = [("hot",)] * 250 + [("cold",)] * 3 + [(None,)] * 2
    df = spark.createDataFrame(rows, "v string")
    out = number_copies(df, chunk=100).collect()
    copies = {}
    for r in out:
        copies.setdefault(r.v, []).append(r._copy)
    assert sorted(copies["hot"]) == list(range(1, 251))
    assert sorted(copies["cold"]) == [1, 2, 3] and sorted(copies[None]) == [1, 2]
