"""Streams over tables split into per-day files that arrive in two waves."""

import itertools
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adpulse.operators.samples import bid_day
from adpulse.plans import streams
from adpulse.streaming import batches

def day_of(name):
    """The day a table's rows are filed under (or a hash chunk), used to cut it into files."""
    file_day = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)
    return {"impressions": F.col("dateline"), "ad_clicks": F.col("dateline"),
            "bids": bid_day(F.col("bid_hour")), "ad_log_lines": file_day,
            "request_lines": file_day,
            "feed_events": F.pmod(F.hash("ad_req_id"), F.lit(4)).cast("string")}.get(name)


@pytest.fixture()
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)


def _split_by_day(spark, root, name, out, key):
    """Write one file per day into out/<name>.parquet/, returning the files in day order."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    day = key if key is not None else F.lit("all")
    days = sorted(r[0] for r in df.select(day.alias("d")).distinct().collect())
    stage = Path(out) / "all" / name
    files = []
    for i, d in enumerate(days):
        df.where(day == d).coalesce(1).write.parquet(str(stage / f"part{i:03d}"))
        files.extend(sorted((stage / f"part{i:03d}").glob("*.parquet")))
    return files


_ARRIVAL = itertools.count(int(time.time()) - 100_000, 10)


def _deliver(files, dest, name):
    """Copy files in order, stamping increasing modification times (the stream's arrival order)."""
    target = Path(dest) / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for f in files:
        copy = target / f"{f.parent.name}-{f.name}"
        copy.write_bytes(f.read_bytes())
        stamp = next(_ARRIVAL)
        os.utime(copy, (stamp, stamp))


def _two_waves(spark, src, workdir, names):
    split = {n: _split_by_day(spark, src, n, workdir, day_of(n)) for n in names}
    dest = f"{workdir}/input"
    return split, dest


def test_state_reads_few_batches_and_replays_exactly(spark, workdir):
    """40 invented batches; the last one is replayed after its snapshot was written."""
    merge, table = batches.sum_per_key(["k"]), f"{workdir}/state"
    for b in [*range(40), 39]:
        write = spark.createDataFrame([(b % 3, 1), (7, b)], "k long, n long")
        batches.write_batch(write, table, b, merge)
        state = batches.read_state(spark, table, b + 1)
        assert len({r.batch_id for r in state.select("batch_id").distinct().collect()}) <= batches.COMPACT_EVERY
    want = {0: 14, 1: 13, 2: 13, 7: sum(range(40))}
    assert {r.k: r.n for r in merge(batches.current_state(spark, table)).collect()} == want
    before = {r.k: r.n for r in merge(batches.read_state(spark, table, 39)).collect()}
    assert before == want | {0: 13, 7: sum(range(39))}
    assert batches.current_state(spark, f"{workdir}/none") is None


def test_profile_stream_join_path(spark, sf0001, workdir):
    from adpulse.operators.topics import parse_topic_dictionary
    from adpulse.sources.streams import stream_table
    from adpulse.streaming import interest_profiles
    from tests.compare import spark_rows
    dictionary = parse_topic_dictionary(spark.read.parquet(f"{sf0001}/topic_lines.parquet"))
    q = interest_profiles.start_profile_stream(
        spark, stream_table(spark, sf0001, "ad_log_lines"),
        spark.read.parquet(f"{sf0001}/creatives.parquet"), dictionary,
        f"{workdir}/profiles", f"{workdir}/checkpoint")
    q.awaitTermination()
    got = interest_profiles.profile_table(spark, f"{workdir}/profiles")
    assert spark_rows(got) == spark_rows(streams.streaming_interest_profiles(spark, sf0001))
