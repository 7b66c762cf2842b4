"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits have at least four of their
eight bytes in common, at the same positions. The search indexes fingerprints
by positional bytes, tallies the bytes that two entries of a posting share,
and compares the bits of those that reach four.

Postings are keyed by three positional bytes. Twenty of the 56 triples are
enough for any four positions to contain one of them, so each fingerprint has
twenty entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.components import components
from adpulse.session import materialize

SEED = 42
_CHUNK = 1 << 16


def _byte_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions contain one of them.

    The positions form three groups. Of four positions, either three lie in
    one group, or two lie in one and another in the next group.
    """
    groups = ((0, 1, 2), (3, 4, 5), (6, 7))
    triples = [g for g in groups if len(g) == 3]
    for group, following in zip(groups, groups[1:] + groups[:1]):
        triples += [(*pair, other) for pair in combinations(group, 2) for other in following]
    return triples


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - size, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(size, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text, as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is
    set if it is set in more than half of the hashes of all shingles, repeats
    included. A text with fewer words is one shingle; null and empty texts
    have fingerprint zero.
    """
    @F.pandas_udf(T.LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _spanning_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each key, whatever is linked directly or through others of that key."""
    parent = np.arange(len(keys))
    found: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first, step = np.flatnonzero(keys[:-1] == keys[1:]), 1
    while len(first):
        other = first + step
        differing = (prints[first] ^ prints[other]).view(np.uint64)
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        close = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
        for i, j in zip(first[close].tolist(), other[close].tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, j))
        step += 1
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints reachable in steps of at most ``max_bits`` bits.

    ``fingerprints`` has one column of distinct 64-bit numbers. A group of
    similar fingerprints yields a spanning set of its links instead of all
    pairs. ``max_bits`` may be at most 4, which the index guarantees.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    value = F.col(f"`{fingerprints.columns[0]}`")

    def entry(number: int, positions: tuple[int, ...]) -> Column:
        key = F.lit(number).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftright(value, 8 * p).bitwiseAND(F.lit(255)))
        return key

    index = fingerprints.select(value.alias("print"), F.explode(F.array(
        *(entry(i, t) for i, t in enumerate(_byte_triples())))).alias("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy()])
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            if whole:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _spanning_links(keys[:whole], prints[:whole], max_bits)], ["a", "b"])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in _spanning_links(keys, prints, max_bits)], ["a", "b"])

    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(parts, "key").sortWithinPartitions("key")
            .mapInArrow(links, "a long, b long").distinct())


def near_duplicates(df: DataFrame, key: str, text: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """For each row its ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key among all rows reachable through
    fingerprints that differ in at most ``max_bits`` bits, the row itself
    included. Repeated rows stay repeated. A null key never becomes the
    smallest one while another key is in its component.
    """
    prints = materialize(df.select(F.col(f"`{key}`").alias("_key"),
                                   simhash(F.col(f"`{text}`"), shingle_words).alias("print")))
    distinct = materialize(prints.groupBy("print").agg(F.min("_key").alias("first")))
    roots = components(near_links(distinct.select("print"), max_bits))
    placed = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
