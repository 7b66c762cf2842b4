"""Interpolated modified Kneser-Ney bigram model, counted and applied by Spark.

Bigrams are counted as pairs of word hashes. The counts are merged by ranges of
the context's hash, so that no task holds more than its range, and stored as
files of sorted arrays under the shared checkpoint folder. Workers map these
files into memory when they score texts, and the system loads only the pages
that their bigrams lie on.

Model size grows with the number of distinct bigrams of the corpus. Words are
told apart by 32 bits of their hash in bigrams and by 64 bits in word counts.
"""

from __future__ import annotations

import glob
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.word_blocks import pack, unpack
from adpulse.session import materialize, scratch_path

_BEGIN, _END = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b"\t", b"\n"))  # no word contains white space
_BATCH_TOKENS = 1_500_000
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_TABLES = {"words": ("<u8", "<i8"), "bigrams": ("<u8", "<u4"), "contexts": ("<u8", "<f8"), "endings": ("<u8", "<f8")}
_ROWS = "part int, kind string, payload binary"


class _Tokens:
    """Word hashes of texts; A-Z are lower-cased, and an end token follows the last word."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.known) > 1_000_000:
            self.known.clear()
        for w in set(words):
            if w not in self.known:
                self.known[w] = xxhash.xxh64_intdigest(w)
        return np.append(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)), _END)


def _bigrams(tokens: list[np.ndarray]) -> np.ndarray:
    """Context hash in the upper half, word hash in the lower half, for every token."""
    before = [np.concatenate([[_BEGIN], t[:-1]]) for t in tokens]
    return (np.concatenate(before) >> _HALF << _HALF) | (np.concatenate(tokens) >> _HALF)


def _merged(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their values."""
    keys, values = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values, starts)


def _dealt(kind: str, keys: np.ndarray, values: np.ndarray, parts: int) -> Iterator[tuple[int, str, bytes]]:
    """Sorted keys cut into ``parts`` equal ranges of hashes; gaps compress better than keys."""
    home = ((keys >> _HALF) * np.uint64(parts) >> _HALF).astype(np.int64)
    cuts = np.flatnonzero(np.diff(home)) + 1
    for k, v in zip(np.split(keys, cuts), np.split(values, cuts)) if len(keys) else []:
        gaps = np.diff(k, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
        part = int((int(k[0]) >> 32) * parts >> 32)
        yield part, kind, pack((np.ascontiguousarray(gaps), v.astype(np.min_scalar_type(int(v.max())))))


def _unpacked(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, values = unpack(payload)
    return np.cumsum(np.ascontiguousarray(gaps.T).view(np.uint64).reshape(-1), dtype=np.uint64), values.astype(np.int64)


def _out(rows: Iterator[tuple[int, str, bytes]]) -> Iterator[pa.RecordBatch]:
    for part, kind, payload in rows:
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([kind]), pa.array([payload], pa.binary())],
                                         ["part", "kind", "payload"])


def _merge_parts(rows: DataFrame, parts: int) -> DataFrame:
    """One row per part and kind, with the sums of all its rows."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, str], list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                pairs = waiting.setdefault((row["part"], row["kind"]), [])
                pairs.append(_unpacked(row["payload"]))
                if sum(len(k) for k, _ in pairs[1:]) > len(pairs[0][0]) + _BATCH_TOKENS:
                    pairs[:] = [_merged(pairs)]
        for (_, kind), pairs in waiting.items():
            yield from _out(_dealt(kind, *_merged(pairs), parts))
    return rows.repartitionById(parts, "part").mapInArrow(merge, _ROWS)


def _discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What to take off counts of 1, 2, and 3 or more (index 0 is unused)."""
    n1, n2, n3, n4 = (max(n, 1) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class Model:
    """Where the sorted arrays lie, and the totals of the training text."""

    path: str
    parts: int
    tokens: int
    distinct: int
    discounts: np.ndarray
    unseen: float


def _summary(rows: DataFrame) -> dict[str, list[int]]:
    """For each kind: how many keys have value 1, 2, 3 and 4, the number of keys, and the sum of values."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = _unpacked(row["payload"])[1]
                sizes = [*np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist(), len(values), int(values.sum())]
                yield pa.RecordBatch.from_pylist([{"kind": row["kind"], **{f"n{i}": n for i, n in enumerate(sizes)}}])
    names = [f"n{i}" for i in range(6)]
    counted = rows.mapInArrow(count, "kind string, " + ", ".join(f"{n} long" for n in names))
    return {r.kind: [r[n] for n in names] for r in counted.groupBy("kind").agg(*(F.sum(n).alias(n) for n in names)).collect()}


def _write(rows: DataFrame, table: str, path: str, to_arrays) -> None:
    """A file per part: the number of keys, the sorted keys, their values, and eight zero bytes."""
    key_type, value_type = _TABLES[table]

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, values = to_arrays(*_unpacked(row["payload"]))
                data = np.uint64(len(keys)).tobytes() + keys.astype(key_type).tobytes() + values.astype(value_type).tobytes()
                # The file writer ends the row with the last zero byte.
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]], pa.int32()), pa.array([data + bytes(7)], pa.binary())],
                                                 ["part", "data"])
    (rows.mapInArrow(lay_out, "part int, data binary").select("part", F.col("data").cast("string"))
     .write.partitionBy("part").option("lineSep", "\0").text(f"{path}/{table}"))


def train(texts: DataFrame) -> Model:
    """Count the single text column of ``texts`` (null: empty) and store the model's arrays."""
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, waiting, size = _Tokens(), [], 0

        def rows():
            words, times = np.unique(np.concatenate(waiting), return_counts=True)
            yield from _dealt("words", words, times, parts)
            yield from _dealt("bigrams", *np.unique(_bigrams(waiting), return_counts=True), parts)
        for batch in batches:
            for text in batch.column(0):
                waiting.append(tokens.of(text.as_py()))
                size += len(waiting[-1])
                if size >= _BATCH_TOKENS:
                    yield from _out(rows())
                    waiting, size = [], 0
        if waiting:
            yield from _out(rows())

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, contexts = np.unique(_unpacked(row["payload"])[0] & _LOW, return_counts=True)
                yield from _out(_dealt("endings", words << _HALF, contexts, parts))

    counts = materialize(_merge_parts(texts.mapInArrow(count, _ROWS), parts))
    bigrams = counts.where("kind = 'bigrams'")
    followed = materialize(_merge_parts(bigrams.mapInArrow(endings, _ROWS), parts))
    totals = _summary(counts.unionByName(followed))
    *_, distinct, tokens = totals.get("words", [0] * 6)
    discounts, ending_discounts = (_discounts(totals.get(k, [0] * 6)[:4]) for k in ("bigrams", "endings"))
    n1, n2, n3, _, keys, pairs = totals.get("endings", [0] * 6)
    spare = float(ending_discounts @ [0, n1, n2, keys - n1 - n2]) / pairs if pairs else 1.0
    unseen = spare / (distinct + 1)

    def contexts(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each context two entries: its count (even key) and its weight of the lower order (odd key)."""
        names, starts = np.unique(keys >> _HALF << np.uint64(1), return_index=True)
        total = np.add.reduceat(times, starts)
        spared = np.add.reduceat(discounts[np.minimum(times, 3)], starts) / total
        return np.stack([names, names | np.uint64(1)], axis=1).reshape(-1), np.stack([total, spared], axis=1).reshape(-1)

    path = scratch_path(spark, "bigram-model")
    _write(counts.where("kind = 'words'"), "words", path, lambda k, v: (k, v))
    _write(bigrams, "bigrams", path, lambda k, v: (k, v))
    _write(bigrams, "contexts", path, contexts)
    _write(followed, "endings", path,
           lambda k, v: (k >> _HALF, (v - ending_discounts[np.minimum(v, 3)]) / max(pairs, 1) + unseen))
    return Model(path, parts, tokens, distinct, discounts, unseen)


class _Arrays:
    """Lookups in the files of one table, each mapped into memory when it is first needed."""

    def __init__(self, folder: str, table: str, parts: int) -> None:
        self.folder, self.table, self.parts, self.maps = folder, table, parts, {}

    def _part(self, part: int) -> tuple[np.ndarray, np.ndarray] | None:
        if part not in self.maps:
            files = glob.glob(f"{self.folder}/{self.table}/part={part}/part-*")
            self.maps[part] = None
            if files:
                key_type, value_type = _TABLES[self.table]
                size = int(np.fromfile(files[0], "<u8", 1)[0])
                self.maps[part] = (np.memmap(files[0], key_type, "r", 8, (size,)),
                                   np.memmap(files[0], value_type, "r", 8 + 8 * size, (size,)))
        return self.maps[part]

    def look_up(self, keys: np.ndarray, upper: np.ndarray, missing: float) -> np.ndarray:
        """Values of sorted keys; ``upper`` is the half of the hash that the parts were cut by."""
        out = np.full(len(keys), missing, np.float64)
        home = (upper * np.uint64(self.parts) >> _HALF).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(home)) + 1, [len(keys)]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start and (found := self._part(int(home[start]))):
                stored, values = found
                at = np.minimum(np.searchsorted(stored, keys[start:end]), len(stored) - 1)
                out[start:end] = np.where(stored[at] == keys[start:end], values[at], missing)
        return out


def _scores(model: Model, tables: dict[str, _Arrays], tokens: list[np.ndarray]) -> pd.DataFrame:
    flat = np.concatenate(tokens)
    starts = np.cumsum([0, *map(len, tokens[:-1])])
    words, slots = np.unique(flat, return_inverse=True)
    times = tables["words"].look_up(words, words >> _HALF, 0)[slots]
    base = np.log10((times + 1) / (model.tokens + model.distinct + 1))
    endings, places = np.unique(flat >> _HALF, return_inverse=True)
    lower = tables["endings"].look_up(endings, endings, model.unseen)[places]
    pairs, places = np.unique(_bigrams(tokens), return_inverse=True)
    together = tables["bigrams"].look_up(pairs, pairs >> _HALF, 0)[places]
    contexts, owners = np.unique(pairs >> _HALF, return_inverse=True)
    total = tables["contexts"].look_up(contexts << np.uint64(1), contexts, 0)[owners][places]
    spared = tables["contexts"].look_up(contexts << np.uint64(1) | np.uint64(1), contexts, 1)[owners][places]
    taken = model.discounts[np.minimum(together, 3).astype(np.int64)]
    chance = np.where(total > 0, (together - taken) / np.maximum(total, 1), 0) + spared * lower
    return pd.DataFrame({"n_tokens": [len(t) for t in tokens],
                         "n_known": np.add.reduceat((times > 0).astype(np.int64), starts),
                         "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(np.log10(chance), starts)})


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """Struct of ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text with its end, and
    ``10 ** (-score / n_tokens)`` its perplexity. ``base_score`` is that of
    single tokens with add-one smoothing. A null text counts as empty: it has
    its end token only.
    """
    location = urlparse(model.path)
    if location.scheme not in ("", "file"):
        spark.sparkContext.addFile(model.path, recursive=True)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = location.path if location.scheme in ("", "file") else SparkFiles.get(location.path.rpartition("/")[2])
        tables = {name: _Arrays(local, name, model.parts) for name in _TABLES}
        split = _Tokens()
        for texts in batches:
            done, waiting, size = [], [], 0
            for text in texts:
                waiting.append(split.of(text))
                size += len(waiting[-1])
                if size >= _BATCH_TOKENS:
                    done.append(_scores(model, tables, waiting))
                    waiting, size = [], 0
            if waiting:
                done.append(_scores(model, tables, waiting))
            yield pd.concat(done, ignore_index=True)
    return apply(text)
