"""Byte-level BPE: token ids of whole texts and back.

Encoding works on the distinct words of the corpus: each is encoded once, and
its ids are joined back to the positions where it occurs. A word here is a run
of visible characters with the white space before it. Such runs end where the
split pattern's matches end, so encoding them one by one gives the same ids as
encoding the text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.word_blocks import answer_words, ragged_take

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode white space, as the split pattern's \s takes it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 token, space, rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(df: DataFrame, text: str, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the token ids of each whole text.

    Every row keeps its other columns; a column already named like ``ids`` is
    replaced. Null and empty texts have no ids, repeated rows stay repeated,
    and strings that look like special tokens are ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def answerer():
        import tiktoken
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                     special_tokens={})

        def ids_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [encoding.encode_ordinary(w) for w in words]
            lengths = np.array([len(f) for f in found])
            return lengths, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())
        return ids_of

    def assemble(sizes, slots, _counts, lengths, flat):
        tokens, taken = ragged_take(flat, lengths, slots)
        ends = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(sizes)])]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.astype(np.int32)))]

    return answer_words(df, text, _RUNS.findall, answerer, assemble,
                        [T.StructField(ids, T.ArrayType(T.IntegerType()))])


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; null for null.

    The token table is part of the tokenizer, a fixed file, so every task
    holds a copy and looks all ids of a batch up at once.
    """
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast((np.frombuffer(b"".join(table), np.uint8),
                                           np.array([len(t) for t in table])))

    @F.pandas_udf(T.BinaryType())
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        flat, lengths = shared.value
        for batch in batches:
            out = [None if x is None else ragged_take(flat, lengths, np.asarray(x, np.int64))[0].tobytes()
                   for x in batch]
            yield pd.Series(out, dtype=object)

    return look_up(ids)
