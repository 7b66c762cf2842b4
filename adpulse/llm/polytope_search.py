"""Nearest vectors by inner product, found through cross-polytope hashing.

A table turns all vectors by a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and files each under the signed axis that it
is nearest to. A query looks into the cells of its ``probes`` nearest axes in
each table. Whatever it meets there is ranked by the exact inner product.

How many probes are needed depends on the data. They are fitted on a bounded
sample, so that searching the sample finds at least ``RECALL`` of its nearest
vectors. In the whole table neighbours are nearer than in a sample, and are
therefore found more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adpulse.session import materialize

TABLES = 4
RECALL = 0.95
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
BLOCK_ROWS = 20_000
_SEED = 7
_PAIRS_AT_ONCE = 4_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Rotations:
    """The signed axes nearest to a vector, in each of ``TABLES`` rotated copies of the space."""

    def __init__(self, length: int) -> None:
        self.size = 1 << max(length - 1, 0).bit_length()
        self.signs = np.random.default_rng(_SEED).choice([-1.0, 1.0], (TABLES, 3, self.size))

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        out = np.zeros((len(vectors), self.size))
        out[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        for signs in self.signs[table]:
            out = out * signs
            half = 1
            while half < self.size:
                pairs = out.reshape(len(out), -1, 2, half)
                out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
                half *= 2
        return out

    def cell(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return self.nearest_axes(vectors, table, 1)[:, 0]

    def nearest_axes(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Numbers of the ``probes`` nearest signed axes; tables don't share numbers."""
        turned = self.turned(vectors, table)
        both = np.concatenate([turned, -turned], axis=1)
        return np.argsort(-both, axis=1, kind="stable")[:, :probes] + 2 * self.size * table


def fit_probes(vectors: np.ndarray, rotations: Rotations, k: int) -> int:
    """The fewest probes a table with which queries among ``vectors`` find ``RECALL`` of their ``k`` nearest."""
    queries = np.arange(0, len(vectors), max(1, len(vectors) // SAMPLE_QUERIES))
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    k = min(k, len(vectors) - 1)
    if k < 1:
        return 1
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    needed = np.full(nearest.shape, 2 * rotations.size)
    for table in range(TABLES):
        order = rotations.nearest_axes(vectors[queries], table, 2 * rotations.size) - 2 * rotations.size * table
        rank = np.argsort(order, axis=1)
        home = rotations.cell(vectors, table) - 2 * rotations.size * table
        needed = np.minimum(needed, np.take_along_axis(rank, home[nearest], axis=1) + 1)
    return int(np.quantile(needed, RECALL, method="higher"))


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows, added up in the order of the components."""
    total = np.zeros(len(queries))
    for i in range(queries.shape[1]):
        total += queries[:, i] * vectors[:, i]
    return total


def _best(queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query at least its ``k`` nearest: query number, key and inner product."""
    rough = queries @ vectors.T
    least = np.full(len(queries), -np.inf)
    if len(keys) > k:
        least = np.partition(rough, len(keys) - k, axis=1)[:, len(keys) - k]
        least = least - 1e-9 * (np.abs(least) + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max())
    asked, found = np.nonzero(rough >= least[:, None])
    return asked, keys[found], _exact(queries[asked], vectors[found])


def _searched(points: DataFrame, queries: DataFrame, rotations: Rotations, probes: int, k: int) -> DataFrame:
    """``query``, ``found`` and ``score`` of the ``k`` nearest in the probed cells, ties included."""
    spark = points.sparkSession
    cells = 2 * rotations.size * TABLES
    number = T.StructField("cell", T.IntegerType())

    def filed(df: DataFrame, count: int) -> DataFrame:
        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch.column("vector"))
                for table in range(TABLES):
                    axes = rotations.nearest_axes(vectors, table, count)
                    rows = batch.take(pa.array(np.repeat(np.arange(len(axes)), count)))
                    yield pa.RecordBatch.from_arrays([pa.array(axes.reshape(-1).astype(np.int32)), *rows.columns], ["cell", "key", "vector"])
        return df.mapInArrow(file, T.StructType([number, *df.schema.fields]))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for table in range(TABLES):
                counts += np.bincount(rotations.cell(_matrix(batch.column(0)), table), minlength=cells)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["cell", "n"])

    # Full cells are split into blocks, and queries go to every block of a cell.
    totals = points.select("vector").mapInArrow(sizes, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    blocks = [0] * cells
    for r in totals:
        blocks[r.cell] = -(-r.n // BLOCK_ROWS)
    split = F.get(F.lit(blocks), F.col("cell"))
    members = filed(points, 1).withColumn("block", F.pmod(F.xxhash64("key"), split).cast("int")).withColumn("asks", F.lit(False))
    asking = (filed(queries, probes).where(split > 0)
              .withColumn("block", F.explode(F.sequence(F.lit(0), (split - 1).cast("int")))).withColumn("asks", F.lit(True)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by cell and block, members before queries."""
        at, keys, vectors = None, [], []
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "block", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1).tolist(), len(places)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                some, place = batch.slice(start, end - start), tuple(places[start, :2])
                if place != at:
                    at, keys, vectors = place, [], []
                values = _matrix(some.column("vector"))
                if not places[start, 2]:
                    keys.append(some.column("key").to_numpy())
                    vectors.append(values)
                elif keys:
                    keys, vectors = [np.concatenate(keys)], [np.concatenate(vectors)]
                    step = max(1, _PAIRS_AT_ONCE // len(keys[0]))
                    for i in range(0, len(values), step):
                        asked, found, scores = _best(values[i:i + step], keys[0], vectors[0], k)
                        yield pa.RecordBatch.from_arrays([some.column("key").take(pa.array(asked + i)), pa.array(found), pa.array(scores)],
                                                         ["query", "found", "score"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = (members.unionByName(asking).repartition(parts, "cell", "block").sortWithinPartitions("cell", "block", "asks")
           .mapInArrow(search, "query long, found long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    # A vector met in several tables has the same rank each time.
    return met.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).drop("rank").distinct()


def nearest_vectors(df: DataFrame, is_query: Column, key: str, vector: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` holds for.

    Columns: ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner
    product of the original vectors; the smaller key comes first among equals.
    Keys are whole numbers that occur once; of rows that share a key one is
    used. A query that meets fewer than ``k`` vectors is compared with all rows.
    Rows take no part if their key is null, or their vector is null or zero,
    holds null or non-finite components, or has another length than that of
    the smallest key.
    """
    v = F.col("vector")
    usable = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    rows = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{vector}`").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("key").isNotNull() & F.coalesce(usable, F.lit(False)))
    smallest = rows.orderBy("key", "vector").limit(1).collect()
    length = len(smallest[0].vector) if smallest else 1
    rows = rows.where(F.size("vector") == length).groupBy("key").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    # Of equal vectors only the k + 1 smallest keys can be among the k nearest of another row.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    points = materialize(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("key", "vector"))
    asked = rows.where("asks").select(F.col("key").alias("query_id"), "vector")
    queries = materialize(asked.groupBy("vector").agg(F.min("query_id").alias("key")).select("key", "vector"))
    rotations = Rotations(length)
    sample = points.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks()
    probes = fit_probes(_matrix(sample), rotations, k) if len(sample) else 1
    found = materialize(_searched(points, queries, rotations, probes, k + 1))
    met = found.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    short = queries.join(met.where(F.col("n") > k).select(F.col("query").alias("key")), "key", "left_anti")
    if probes < 2 * rotations.size and not short.isEmpty():
        again = _searched(points, short, rotations, 2 * rotations.size, k + 1)
        found = found.join(short.select(F.col("key").alias("query")), "query", "left_anti").unionByName(again)
    answers = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "found"))).alias("near"))
    by_vector = queries.join(answers, F.col("key") == F.col("query")).select("vector", "near")
    others = F.slice(F.filter("near", lambda n: n["found"] != F.col("query_id")), 1, k)
    return (asked.join(by_vector, "vector").select("query_id", F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.found").alias(key), (-F.col("n.away")).alias("score")))
