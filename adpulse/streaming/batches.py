"""Tables kept by streams: a folder per micro-batch, compacted into snapshots.

Each micro-batch writes its rows into a folder named after its batch id, which
a replay replaces. Every ``COMPACT_EVERY`` batches the state up to there is also
written as a snapshot. Reading the state takes the latest snapshot and the
batches after it, so the work per batch depends on the number of keys and not
on how long the stream has run.

A snapshot covers a fixed range of batches and is used by later batches only. A
batch that is replayed after a failure therefore sees the same state as before.
Older folders are never read again; whoever runs the stream may remove them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.files import existing_paths

BATCH_COLUMN = "batch_id"
COMPACT_EVERY = 10


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def _snapshot_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/snapshots/{BATCH_COLUMN}={batch_id:012d}"


def last_batch(spark: SparkSession, table: str) -> int | None:
    """The highest batch id written so far."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{BATCH_COLUMN}=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(s.getPath().getName().split("=", 1)[1]) for s in found), default=None)


def read_state(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    """Rows of the latest snapshot and of the batches after it, up to ``before`` (excluded), with their ``batch_id``."""
    start, folders = before // COMPACT_EVERY * COMPACT_EVERY, []
    while start > 0:
        snapshot = _snapshot_folder(table, start - 1)
        if existing_paths(spark, [f"{snapshot}/_SUCCESS"]):
            folders = [(snapshot, start - 1)]
            break
        start -= COMPACT_EVERY
    batches = {batch_folder(table, b): b for b in range(start, before)}
    folders += [(f, batches[f]) for f in existing_paths(spark, list(batches))]
    parts = [spark.read.parquet(f).withColumn(BATCH_COLUMN, F.lit(b).cast("long")) for f, b in folders]
    state = None
    for part in parts:
        state = part if state is None else state.unionByName(part)
    return state


def current_state(spark: SparkSession, table: str) -> DataFrame | None:
    last = last_batch(spark, table)
    return None if last is None else read_state(spark, table, last + 1)


def write_batch(df: DataFrame, table: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch's rows, and a snapshot when one is due.

    ``merge`` turns state rows (with ``batch_id``) into one row per key.
    """
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        merge(read_state(df.sparkSession, table, batch_id + 1)).write.mode("overwrite").parquet(_snapshot_folder(table, batch_id))


def latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merges state into the row of the highest batch id for each key (a partial/final aggregate)."""
    def merge(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
        best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return merge


def sum_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merges state by adding up the other columns of each key."""
    def merge(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
        return df.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in values))
    return merge
