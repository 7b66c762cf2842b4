"""Passages that several documents share, found with a sparse suffix array.

A full suffix array has an entry per word. This one keeps only suffixes that
start at minimisers: in every stretch of ``MIN_WORDS`` words, the place whose
next ``ANCHOR_WORDS`` words have the smallest hash. The choice depends on the
words alone, so copies of a passage keep the same suffixes.

Neighbouring stretches that keep the same suffix form a block. The suffixes are
sorted, and each is compared with its neighbours in that order. Most meet no
equal neighbour and are done. Where all equal neighbours have the same block
around the suffix, the whole block is shared. Elsewhere a passage begins or
ends: one copy of each block is read again, and the match is extended to the
left and right as far as other documents have the same ``MIN_WORDS`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adpulse.session import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 8
_KNOWN_WORDS = 200_000  # hashes kept by a task; more would save little time and take much memory
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


class _Hashes:
    """Hashes of all runs of words in a text, from one running sum of hashed words."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def sums(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if len(self.words) > _KNOWN_WORDS:
            self.words.clear()
        known, digest = self.words, xxhash.xxh64_intdigest
        for w in set(words):
            if w not in known:
                known[w] = digest(w)
        self._powers(len(words) + 1)
        hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * self.up[:len(words)], dtype=np.uint64)])

    def runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each place on."""
        count = max(len(sums) - length, 0)
        mixed = (sums[length:] - sums[:count]) * self.down[:count]
        return mixed ^ (mixed >> np.uint64(31))

    def spans(self, sums: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hash of ``length[i]`` words from each place ``at[i]`` on."""
        mixed = (sums[at + length] - sums[at]) * self.down[at] + length.astype(np.uint64)
        return mixed ^ (mixed >> np.uint64(31))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    least, width = values, 1
    while 2 * width <= size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    count = len(values) - size + 1
    return np.minimum(least[:count], least[size - width:size - width + count])


def _blocks(hashes: _Hashes, text: str | None) -> tuple[np.ndarray, ...]:
    """Start, length, hash and kept suffix of each block: neighbouring stretches that keep the same suffix."""
    sums = hashes.sums(text or "")
    starts = hashes.runs(sums, ANCHOR_WORDS)
    if len(starts) < MIN_WORDS - ANCHOR_WORDS + 1:
        return tuple(np.empty(0, t) for t in (np.int32, np.int32, np.uint64, np.uint64))
    kept = _least(starts, MIN_WORDS - ANCHOR_WORDS + 1)
    at = np.flatnonzero(np.concatenate([[True], kept[1:] != kept[:-1]]))
    size = np.diff(at, append=len(kept))
    return at.astype(np.int32), size.astype(np.int32), hashes.spans(sums, at, size + MIN_WORDS - 1), kept[at]


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (suffix, block, doc, at, size) rows to one row per block that has a neighbour with the same suffix.

    A block is ``settled`` if all these neighbours have the same words around
    the suffix. What lies beyond a batch is unknown, so blocks at its ends
    count as unsettled, and may come again from the next batch.
    """
    for batch in batches:
        suffix, block = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(block):
            continue
        opens = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        ends = np.append(opens[1:], len(block)) - 1
        first, last = (batch.column(2).take(pa.array(i)) for i in (opens, ends))
        several = pc.not_equal(first, last).to_numpy(zero_copy_only=False)
        same = np.concatenate([[True], suffix[opens[1:]] == suffix[ends[:-1]], [True]])
        settled = ~(same[1:] | same[:-1])
        keep = pa.array(several | ~settled)
        columns = [batch.column(1).take(pa.array(opens)), first, batch.column(3).take(pa.array(opens)),
                   batch.column(4).take(pa.array(opens)), pa.array(several), pa.array(settled)]
        yield _batch(columns, ["block", "doc", "at", "size", "several", "settled"]).filter(keep)


def repeated_passages(df: DataFrame, key: str, text: str) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that occur in more than one document.

    Columns: ``key``; ``start_word`` and ``end_word`` (the end excluded), which
    count words without white space; ``is_first``, set where no document with
    a smaller key has the passage; ``first_id``, the smallest key that has any
    of its stretches. Case and the kind of white space don't matter. Repeats
    inside one document don't count, rows that share a key are one document,
    and null keys or texts have no passages.
    """
    texts = df.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("body")).where(
        "doc is not null and body is not null")
    doc_type = df.select(F.col(f"`{key}`").alias("doc")).schema["doc"]

    def table(columns: str) -> T.StructType:
        return T.StructType([doc_type, *T.StructType.fromDDL(columns)])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            found = [_blocks(hashes, body.as_py()) for body in batch.column(1)]
            docs = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            at, size, block, suffix = (np.concatenate(c) for c in zip(*found)) if found else _blocks(hashes, None)
            yield _batch([docs, pa.array(at), pa.array(size), pa.array(block.view(np.int64)), pa.array(suffix.view(np.int64))],
                         ["doc", "at", "size", "block", "suffix"])

    array = materialize(texts.mapInArrow(suffixes, table("at int, size int, block long, suffix long")))
    near = (array.select("suffix", "block", "doc", "at", "size").sort("suffix", "block", "doc")
            .mapInArrow(_compare_neighbours, T.StructType([
                T.StructField("block", T.LongType()), doc_type,
                *T.StructType.fromDDL("at int, size int, several boolean, settled boolean")])))
    blocks = materialize(near.groupBy("block").agg(
        F.min(F.struct("doc", "at", "size")).alias("one"), F.min("settled").alias("settled"),
        (F.max("several") | (F.min("doc") < F.max("doc"))).alias("several")).select("block", "one.*", "settled", "several"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for i in range(batch.num_rows):
                sums = hashes.sums(batch.column(1)[i].as_py())
                at, size, block, several = (c.to_numpy(zero_copy_only=False) for c in batch.column(2)[i].values.flatten())
                # Another text under the same key may lack the block.
                inside = np.flatnonzero(at + size + MIN_WORDS <= len(sums))
                here = inside[hashes.spans(sums, at[inside], size[inside] + MIN_WORDS - 1).view(np.int64) == block[inside]]
                at, size, block, several = at[here], size[here], block[here], several[here]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                runs = hashes.runs(sums, MIN_WORDS)[np.repeat(at, size) + offset]
                docs = batch.column(0).take(pa.array(np.full(len(runs), i)))
                yield _batch([docs, pa.array(np.repeat(block, size)), pa.array(offset.astype(np.int32)),
                              pa.array(runs.view(np.int64)), pa.array(np.repeat(several, size))],
                             ["doc", "block", "offset", "stretch", "several"])

    unsettled = (blocks.where("not settled").groupBy("doc")
                 .agg(F.collect_list(F.struct("at", "size", "block", "several")).alias("blocks")))
    runs = materialize(texts.join(unsettled, "doc").select("doc", "body", "blocks").mapInArrow(
        stretches, table("block long, offset int, stretch long, several boolean")))
    owners = (runs.groupBy("stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.max("several").alias("s"))
              .where("s or first < last").select("stretch", "first"))
    nth = F.row_number().over(Window.partitionBy("block", "first").orderBy("offset"))
    extended = (runs.select("block", "offset", "stretch").distinct().join(owners, "stretch")
                .select("block", "first", "offset", (F.col("offset") - nth).alias("island"))
                .groupBy("block", "first", "island").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
                .select("block", "first", "low", "high"))
    matches = extended.union(blocks.where("settled and several").select(
        "block", F.col("doc").alias("first"), F.lit(0).alias("low"), (F.col("size") - 1).alias("high")))

    by_place = Window.partitionBy("doc", "is_first").orderBy("low")
    matched = (array.select("doc", "at", "block").join(matches, "block")
               .select("doc", "first", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"),
                       (F.col("doc") == F.col("first")).alias("is_first"))
               .withColumn("opens", F.coalesce(F.col("low") - F.lag("high").over(by_place) > MIN_WORDS, F.lit(True)).cast("int"))
               .withColumn("passage", F.sum("opens").over(by_place)))
    return (matched.groupBy("doc", "is_first", "passage")
            .agg(F.min("low").alias("start_word"), (F.max("high") + MIN_WORDS).alias("end_word"), F.min("first").alias("first_id"))
            .select(F.col("doc").alias(key), "start_word", "end_word", "is_first", "first_id"))


def remove_repeats(df: DataFrame, key: str, text: str) -> DataFrame:
    """``df`` with each shared passage left only in the document with the smallest key that has it.

    All columns stay. A text that consisted of such passages becomes empty.
    """
    @F.pandas_udf(T.StringType())
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for body, ranges in zip(bodies, spans):
            if body is not None and ranges is not None:
                data = body.encode()
                words = _WORD.findall(data)
                tail = data[sum(map(len, words)):]
                keep = np.ones(len(words), bool)
                for span in ranges:
                    keep[span["start_word"]:span["end_word"]] = False
                body = b"".join([*(words[i] for i in np.flatnonzero(keep)), tail]).decode()
            out.append(body)
        return pd.Series(out, dtype=object)

    longest = max(df.columns, key=len)
    doc, spans = f"{longest}_doc", f"{longest}_spans"  # longer than any column, so they clash with none
    later = (repeated_passages(df, key, text).where("not is_first").groupBy(F.col(f"`{key}`").alias(doc))
             .agg(F.collect_list(F.struct("start_word", "end_word")).alias(spans)))
    joined = df.join(later, F.col(f"`{key}`") == F.col(f"`{doc}`"), "left")
    return joined.withColumn(text, cut(F.col(f"`{text}`"), F.col(f"`{spans}`"))).select(*(f"`{c}`" for c in df.columns))
