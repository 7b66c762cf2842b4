"""Resample documents towards a target distribution, by the hashed words and word runs that they use.

Features are all runs of one to three words, hashed by CRC-32 into buckets. A
bucket that is more common in the target than in the documents adds weight.
Documents are then drawn without replacement by weight plus Gumbel noise.

Hashing every run letter by letter would dominate the cost. CRC-32 is linear,
so the CRC of a run follows from those of its words. The most frequent words
(the head of the vocabulary) are sent to all tasks with their CRC states, and
the CRCs of pairs of the commonest ones ready-made. Runs with any other word
are hashed directly. Both ways give the same exact buckets, so the choice of
head words changes the speed only.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.ordering import global_row_number
from adpulse.session import materialize

LONGEST_RUN = 3
HEAD_SHARE = 1_000_000  # a head word is at least one in so many words, so there can't be more of them
PAIR_WORDS = 1_024
_LONGEST_WORD = 32  # bytes of a head word
_COUNTED_AT_ONCE = 500_000
_WORDS_AT_ONCE = 200_000
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_CLEAN).split()


def _shifts() -> np.ndarray:
    """What following bytes do to a CRC: by their number, the CRC's byte position and that byte's value."""
    table = np.zeros((_LONGEST_WORD + 2, 4, 256), np.uint32)
    for size in range(len(table)):
        after = bytes(size)
        for place in range(4):
            table[size, place] = [zlib.crc32(after, v << 8 * place) ^ zlib.crc32(after) for v in range(256)]
    return table


class Head:
    """Frequent words, the CRCs of each alone and after a space, and the CRCs of pairs of the first ones."""

    def __init__(self, words: list[bytes]) -> None:
        self.index = {w: i for i, w in enumerate(words)}
        self.alone = np.array([zlib.crc32(w) for w in words], np.uint32)
        self.spaced = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
        self.sizes = np.array([len(w) + 1 for w in words], np.int64)
        self.shifts = _shifts()
        first = np.arange(min(PAIR_WORDS, len(words)))
        self.pairs = self.followed(np.repeat(self.alone[first], len(first)), np.tile(first, len(first))).reshape(len(first), len(first))

    def followed(self, crcs: np.ndarray, by: np.ndarray) -> np.ndarray:
        """CRCs of runs after one more head word."""
        out, sizes = self.spaced[by], self.sizes[by]
        for place in range(4):
            out = out ^ self.shifts[sizes, place, crcs >> np.uint32(8 * place) & np.uint32(255)]
        return out

    def run_hashes(self, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each run length, where in the row of all words its runs start, and their CRCs."""
        flat = list(chain.from_iterable(texts))
        slots = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        joined = b" ".join(flat)
        ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1) - 1
        known, crcs = slots >= 0, np.zeros(len(flat), np.uint32)
        crcs[known] = self.alone[slots[known]]
        for size in range(1, LONGEST_RUN + 1):
            if size > 1:
                count = max(len(flat) - size + 1, 0)
                last = slots[size - 1:]
                known, crcs = known[:count] & (last >= 0), crcs[:count].copy()
                ready = known & (slots[:count] < len(self.pairs)) & (last < len(self.pairs)) & (size == 2)
                crcs[ready] = self.pairs[slots[:count][ready], last[ready]]
                rest = known & ~ready
                crcs[rest] = self.followed(crcs[rest], last[rest])
            inside = owner[:len(crcs)] == owner[size - 1:]
            direct = np.flatnonzero(inside & ~known)
            starts = np.concatenate([[0], ends + 1])[direct]
            runs = map(joined.__getitem__, map(slice, starts.tolist(), ends[direct + size - 1].tolist()))
            crcs[direct] = np.fromiter(map(zlib.crc32, runs), np.uint32, len(direct))
            at = np.flatnonzero(inside)
            yield at, crcs[at]


def frequent_words(texts: DataFrame) -> list[bytes]:
    """Words of the single binary column that make up a ``HEAD_SHARE``th of all, the commonest first; no very long ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(_words(text.as_py()))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()
    counted = materialize(texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where((F.col("n") * HEAD_SHARE >= total) & (F.octet_length("word") <= _LONGEST_WORD)).collect()
    return [bytes(r.word) for r in sorted(frequent, key=lambda r: (-r.n, r.word))]


def _in_groups(texts: Iterator[bytes | None]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append(_words(text))
        size += len(group[-1])
        if size >= _WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_totals(texts: DataFrame, head, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``head`` is a broadcast ``Head``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for group in _in_groups(t.as_py() for batch in batches for t in batch.column(0)):
            for _, crcs in head.value.run_hashes(group):
                totals += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])
    out = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the documents, rounded down."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(text: Column, head, gains: np.ndarray) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = []
            for group in _in_groups(texts):
                sizes = np.array([len(words) for words in group])
                ends = np.cumsum(sizes)
                by_word = np.zeros(int(ends[-1]) + 1, np.int64)
                for at, crcs in head.value.run_hashes(group):
                    by_word[at + 1] += gains[crcs % np.uint32(len(gains))]
                upto = np.cumsum(by_word)
                features = sum(np.maximum(sizes - n, 0) for n in range(LONGEST_RUN))
                done.append(pd.DataFrame({"n_words": sizes, "n_features": features, "weight": upto[ends] - upto[ends - sizes]}))
            yield pd.concat(done, ignore_index=True) if done else pd.DataFrame(
                {"n_words": [], "n_features": [], "weight": []}, dtype="int64")
    return weigh(text)


def resample(documents: DataFrame, target: DataFrame, key: str, text: str, target_text: str, percent: int = 5,
             min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Each document's ``key``, ``n_features``, ``weight``, ``score`` and, if it was drawn, ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    the highest scores first and the smaller key among equals. ``score`` is
    the weight plus noise that depends on the seed and the key alone. Null
    texts have no features. Repeated rows stay and may both be drawn; rows
    without a key never are, and have no score.
    """
    bodies = [df.select(F.col(f"`{c}`").cast("binary").alias("text")) for df, c in ((documents, text), (target, target_text))]
    head = documents.sparkSession.sparkContext.broadcast(Head(frequent_words(bodies[0])))
    gains = bucket_gains(*(bucket_totals(b, head, buckets) for b in bodies))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0 ** 32)))
    weighed = materialize(documents.select(F.col(f"`{key}`").alias("key"), _weigh(F.col(f"`{text}`").cast("binary"), head, gains).alias("w"))
                          .select("key", "w.*", (F.col("w.weight") + noise).alias("score"))
                          .withColumn("eligible", (F.col("n_words") >= min_words) & F.col("key").isNotNull()))
    order = [F.desc("eligible"), F.desc("score"), F.asc("key"), F.asc("weight")]
    ranked = materialize(global_row_number(weighed, order, "place"))
    drawn = ranked.where("eligible").count() * percent // 100
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))

