"""Compress vectors to short codes with ball k-means codebooks.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry in that part's codebook. Codebooks are improved in rounds of
k-means. A round compares few parts with all entries:

* the members of an entry form a ball, and only entries less than two radii
  away (its neighbours) can take members from it;
* members nearer to their entry than half the way to its nearest neighbour form
  the ball's stable core and stay;
* the others lie in rings, and are compared only with the neighbours that are
  less than twice as far from the entry as they are themselves.

All numbers are whole and small enough to be exact in doubles, so skipping never
changes a result. Each task works on blocks of vectors and gives back sums and
counts per entry; what reaches the Spark driver has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import discard_scratch, scratch_path

SCALE = 4096
_BLOCK = 20_000


def usable(vector: str, length: int | None = None):
    """Whether a vector column holds finite numbers only (and has the given length)."""
    v = F.col(f"`{vector}`")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & ((F.size(v) == length) if length else (F.size(v) > 0)), F.lit(False))


def _whole(column: pa.Array, parts: int) -> list[np.ndarray]:
    """The parts of all vectors as scaled whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    width = -(-flat.shape[1] // parts)
    limit = float(int((2 ** 53 / width) ** 0.5) // 2)
    return np.array_split(np.clip(np.floor(flat * SCALE), -limit, limit), parts, axis=1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lower of equals) and the squared distance to it."""
    best, least = np.zeros(len(points), np.int64), ((points - entries[0]) ** 2).sum(axis=1)
    for j in range(1, len(entries)):
        distance = ((points - entries[j]) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = j, distance[closer]
    return best, least


def ball_nearest(points: np.ndarray, entries: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest``, starting from the entries that the points had ``before``."""
    own = ((points - entries[before]) ** 2).sum(axis=1)
    best, least = before.copy(), own.copy()
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    by_entry = np.argsort(before, kind="stable")
    for i, members in enumerate(np.split(by_entry, np.cumsum(np.bincount(before, minlength=len(entries)))[:-1])):
        if not len(members):
            continue
        reach = 4 * own[members]
        neighbours = [j for j in np.argsort(between[i], kind="stable") if j != i and between[i, j] <= reach.max()]
        for j in neighbours:
            inside = reach >= between[i, j]  # the first neighbour leaves out the stable core, each further one a ring
            members, reach = members[inside], reach[inside]
            distance = ((points[members] - entries[j]) ** 2).sum(axis=1)
            closer = (distance < least[members]) | ((distance == least[members]) & (j < best[members]))
            best[members[closer]], least[members[closer]] = j, distance[closer]
    return best, least


@dataclass
class Codebooks:
    """Entries of each part as whole numbers."""

    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        numbers = np.concatenate([e.reshape(-1) for e in self.entries]) if self.entries else np.empty(0)
        return hashlib.sha256(",".join(map(str, numbers.astype(np.int64).tolist())).encode()).hexdigest()

    def moved(self, totals: dict[tuple[int, int], tuple[int, list[int]]]) -> Codebooks:
        """Each entry at the mean of its members, rounded down; entries without members stay."""
        entries = [e.copy() for e in self.entries]
        for (part, entry), (count, sums) in totals.items():
            entries[part][entry] = [s // count for s in sums]
        return Codebooks(entries)


def _assign(vectors: DataFrame, books: Codebooks, path: str) -> None:
    """Write the vectors with their new codes, and for each block the members' count and sums by part and entry."""
    parts, first = len(books.entries), "codes" not in vectors.columns
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    total = pa.struct([("part", pa.int32()), ("entry", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _BLOCK) for i in range(0, whole.num_rows, _BLOCK)):
                codes, totals = [], []
                before = None if first else np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
                for p, (points, entries) in enumerate(zip(_whole(batch.column("vector"), parts), shared.value.entries)):
                    found, _ = nearest(points, entries) if first else ball_nearest(points, entries, before[:, p].astype(np.int64))
                    counts = np.bincount(found, minlength=len(entries))
                    sums = np.stack([np.bincount(found, x, len(entries)) for x in points.T], axis=1).astype(np.int64)
                    totals += [{"part": p, "entry": int(e), "count": int(counts[e]), "sums": sums[e].tolist()} for e in np.flatnonzero(counts)]
                    codes.append(found.astype(np.uint8))
                rows = [r.tobytes() for r in np.stack(codes, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("key", "vector", "label")), pa.array(rows, pa.binary()),
                     pa.array([totals] + [None] * (len(rows) - 1), pa.list_(total))], ["key", "vector", "label", "codes", "totals"])

    kept = [vectors.schema[c] for c in ("key", "vector", "label")]
    added = T._parse_datatype_string("codes binary, totals array<struct<part:int,entry:int,count:long,sums:array<long>>>")
    vectors.mapInArrow(assign, T.StructType([*kept, *added.fields])).write.parquet(path)


def _totals(written: DataFrame) -> dict[tuple[int, int], tuple[int, list[int]]]:
    rows = (written.where("totals is not null").select(F.explode("totals").alias("t"))
            .select("t.part", "t.entry", "t.count", F.posexplode("t.sums").alias("at", "x"))
            .groupBy("part", "entry", "at").agg(F.sum("count").alias("count"), F.sum("x").alias("x")).collect())
    totals: dict = {}
    for r in sorted(rows):
        totals.setdefault((r.part, r.entry), (r["count"], []))[1].append(r.x)
    return totals


def compress(df: DataFrame, key: str, vector: str, label: str, parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """A code for every usable vector, and the codebooks.

    Columns of the table: ``key``, ``label``, ``code`` (two hex digits per
    part) and ``error`` (squared distance between the vector and what its code
    stands for, in units of 1/``SCALE`` squared). Codebooks begin with the
    vectors of the ``entries`` smallest keys. Rows take no part if their
    vector is null, empty, holds null or non-finite components, or has another
    length than the vector of the smallest key. Components beyond what doubles
    hold exactly when squared (4,096 in parts of up to eight) count as that
    limit. If the length isn't a multiple of ``parts``, the first parts are one
    longer. Repeated rows stay repeated.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = df.sparkSession
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"), F.col(f"`{label}`").alias("label"))
    smallest = rows.where(usable("vector")).orderBy(F.asc_nulls_last("key"), "vector").limit(1).collect()
    length = len(smallest[0].vector) if smallest else None
    rows = rows.where(usable("vector", length))
    start = rows.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = Codebooks(_whole(start, parts) if smallest else [])
    written, path = rows, None
    for _ in range(rounds if smallest else 0):
        before, path = path, scratch_path(spark, "vector-codes")
        _assign(written, books, path)
        written = spark.read.parquet(path)
        books = books.moved(_totals(written))
        if before:
            discard_scratch(spark, before)
    shared, first = spark.sparkContext.broadcast(books), "codes" not in written.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = [], np.zeros(batch.num_rows)
            before = None if first else np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for p, (points, book) in enumerate(zip(_whole(batch.column("vector"), parts), shared.value.entries)):
                found, distance = nearest(points, book) if first else ball_nearest(points, book, before[:, p].astype(np.int64))
                codes.append(found.astype(np.uint8))
                error += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([r.tobytes().hex() for r in np.stack(codes, axis=1)]),
                 pa.array(error.astype(np.int64))], ["key", "label", "code", "error"])

    schema = T.StructType([rows.schema["key"], rows.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = written.select(*(c for c in written.columns if c != "totals")).mapInArrow(encode, schema)
    return coded.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error"), books

