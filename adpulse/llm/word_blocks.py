"""Answer a question once per distinct word of a corpus and bring the answers back to the documents.

A shuffle of one row per word occurrence would move several times the size of
the text. Here each task groups its documents into blocks. A block keeps its
documents as positions in the block's own word list, and sends each distinct
word once, together with the words of the same hash part. All occurrences of
a word meet in one part, where it is answered once; the answers then travel
back to their blocks and are put in place by position.

A frequent word costs one entry per block, however often it occurs, so no
part is hot. Blocks are bounded in characters (a longer text is a block of its
own), and a part holds the distinct words of its hash share only.

The first step must give the same blocks when a lost task runs again, so read
the documents from files or a checkpoint.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_CHARS = 16_000_000
_TAKE = 1 << 17
_ROWS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("documents", pa.bool_()),
                   ("payload", pa.binary())])
_ROWS_DDL = "block long, part int, documents boolean, payload binary"


def pack(value) -> bytes:
    return zstandard.ZstdCompressor(level=9).compress(pickle.dumps(value, 5))


def unpack(data: bytes):
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def ragged_take(flat: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs that ``index`` names, and return them with their lengths.

    ``flat`` holds consecutive runs of the given lengths.
    """
    starts = np.cumsum(lengths) - lengths
    taken = lengths[index]
    out, done = np.empty(int(taken.sum()), flat.dtype), 0
    for i in range(0, len(index), _TAKE):
        some = taken[i:i + _TAKE]
        before, size = np.cumsum(some) - some, int(some.sum())
        out[done:done + size] = flat[np.repeat(starts[index[i:i + _TAKE]] - before, some) + np.arange(size)]
        done += size
    return out, taken


def planes(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers in as few bytes as the largest needs, bytes of equal weight side by side."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return np.ascontiguousarray(small.view(np.uint8).reshape(-1, small.itemsize).T)


def from_planes(stored: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(stored.T).view(f"<u{len(stored)}").reshape(-1)


def _block_rows(block: int, parts: int, kept: list[pa.RecordBatch], slots: list[np.ndarray],
                words: list[str] | list[bytes], frequencies: bool) -> Iterator[tuple[int, int, bool, bytes]]:
    lengths = np.array([len(s) for s in slots], np.int64)
    flat = np.concatenate(slots) if slots else np.empty(0, np.uint32)
    # Frequent words get small numbers.
    order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words), dtype=np.uint32)
    flat, counts = rank[flat], None
    if frequencies:
        width = max(len(words), 1)
        pairs, counts = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + flat,
                                  return_counts=True)
        lengths, flat = np.bincount(pairs // width, minlength=len(lengths)), pairs % width
        counts = planes(counts)
    home = np.fromiter((zlib.crc32(w if isinstance(w, bytes) else w.encode()) for w in words),
                       np.uint32, len(words)) % parts
    yield block, block % parts, True, pack((pa.Table.from_batches(kept), lengths, planes(flat), counts))
    by_home = order[np.argsort(home[order], kind="stable")]
    cuts = np.flatnonzero(np.diff(home[by_home])) + 1
    for members in np.split(by_home, cuts) if len(words) else []:
        gaps = planes(np.diff(rank[members].astype(np.int64), prepend=0))
        yield block, int(home[members[0]]), False, pack((gaps, [words[i] for i in members]))


def _table(rows: Iterable[tuple[int, int, bool, bytes]]) -> Iterator[pa.RecordBatch]:
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ROWS)], schema=_ROWS)


def answer_words(df: DataFrame, text: str, split: Callable[[str], list[str]],
                 answerer: Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]],
                 assemble: Callable, columns: list[T.StructField], frequencies: bool = False,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every row of ``df`` without ``text``, with ``columns`` made from the answers for its words.

    ``split`` cuts a text (null counts as empty) into words. ``answerer()``
    gives, once per task, a function from distinct words to the lengths of
    their answers and all answers in a row. ``assemble(lengths, slots, counts,
    answer_lengths, answers)`` gets the documents of one block: the number of
    slots of each document, the slots, and the counts of each slot if
    ``frequencies`` is set (else ``None``: slots in text order); it returns
    one Arrow array per column. Input columns named like a new column are replaced.
    """
    new = {c.name for c in columns}
    keep = [c for c in df.columns if c != text and c not in new]
    kept_fields = [df.schema[c] for c in keep]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        kept, slots, chars, words = [], [], 0, defaultdict()
        words.default_factory = words.__len__
        for batch in batches:
            texts, rest, start = batch.column(0), batch.select(range(1, batch.num_columns)), 0
            for i in range(len(texts)):
                value = texts[i].as_py() or ""
                pieces = split(value)
                slots.append(np.fromiter(map(words.__getitem__, pieces), np.uint32, len(pieces)))
                chars += len(value)
                if chars >= block_chars:
                    kept.append(rest.slice(start, i + 1 - start))
                    yield from _table(_block_rows(block, parts, kept, slots, list(words), frequencies))
                    block, start, kept, slots, chars = block + 1, i + 1, [], [], 0
                    words.clear()
            if start < len(texts):
                kept.append(rest.slice(start))
        if slots:
            yield from _table(_block_rows(block, parts, kept, slots, list(words), frequencies))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ask, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if not row["documents"]:
                    ask = ask or answerer()
                    gaps, words = unpack(row["payload"])
                    fresh = [w for w in words if w not in known]
                    if fresh:
                        lengths, flat = ask(fresh)
                        known.update(zip(fresh, np.split(flat, np.cumsum(lengths)[:-1])))
                    found = [known[w] for w in words]
                    row["payload"] = pack((gaps, planes(np.array([len(f) for f in found])),
                                           planes(np.concatenate(found))))
                yield from _table([tuple(row.values())])

    def to_documents(rows: pa.Table) -> pa.Table:
        slots, lengths, flats = [], [], []
        for is_documents, payload in zip(rows["documents"], rows["payload"]):
            value = unpack(payload.as_py())
            if is_documents.as_py():
                kept, sizes, placed, counts = value
            else:
                gaps, answer_lengths, answers_found = map(from_planes, value)
                slots.append(np.cumsum(gaps, dtype=np.int64))
                lengths.append(answer_lengths.astype(np.int64))
                flats.append(answers_found)
        if slots:
            slots, lengths, flat = np.concatenate(slots), np.concatenate(lengths), np.concatenate(flats)
            order = np.argsort(slots)
            flat, lengths = ragged_take(flat, lengths, order)
        else:
            lengths, flat = np.empty(0, np.int64), np.empty(0, np.uint8)
        made = assemble(sizes, from_planes(placed), None if counts is None else from_planes(counts), lengths, flat)
        return pa.table([*kept.columns, *made], names=[*keep, *(c.name for c in columns)])

    return (df.select(text, *keep).mapInArrow(to_blocks, _ROWS_DDL)
            .repartitionById(parts, "part").mapInArrow(answers, _ROWS_DDL)
            .groupBy("block").applyInArrow(to_documents, T.StructType([*kept_fields, *columns])))
