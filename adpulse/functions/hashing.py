"""The 32-bit string hash used for feature hashing and sample indexing.

The hash is the classic polynomial over UTF-16 code units (h = 31*h + unit,
wrapping at 32 bits). Spark has no built-in for it and a per-character fold
in SQL higher-order functions is interpreted and slow, so it runs as an
Arrow-batched pandas UDF: each batch is hashed with a handful of numpy
operations, h = sum(unit_i * 31^(n-1-i)) mod 2^32, with no per-character
Python loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

_MASK = np.uint64(0xFFFFFFFF)


def _powers(n: int) -> np.ndarray:
    out = np.ones(max(n, 1), dtype=np.uint64)
    for i in range(1, n):
        out[i] = (out[i - 1] * np.uint64(31)) & _MASK
    return out


def hash32_values(values: pd.Series) -> pd.Series:
    """Signed 32-bit polynomial hash of each string's UTF-16 code units (NULL stays NULL)."""
    missing = values.isna().to_numpy()
    encoded = [b"" if m else v.encode("utf-16-be") for v, m in zip(values, missing)]
    lengths = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    result = np.zeros(len(encoded), dtype=np.uint64)
    total = int(lengths.sum())
    if total:
        units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint64)
        ends = np.cumsum(lengths)
        from_end = np.repeat(ends, lengths) - 1 - np.arange(total)
        terms = (units * _powers(int(lengths.max()))[from_end]) & _MASK
        nonempty = lengths > 0
        starts = (ends - lengths)[nonempty]
        result[nonempty] = np.add.reduceat(terms, starts) & _MASK
    signed = result.astype(np.uint32).view(np.int32)
    return pd.Series(pd.array(signed, dtype="Int32")).mask(missing)


@pandas_udf(IntegerType())
def _hash32_udf(values: pd.Series) -> pd.Series:
    return hash32_values(values)


def string_hash32(col: Column) -> Column:
    """Signed 32-bit polynomial hash of the string's UTF-16 code units."""
    return _hash32_udf(col)


def hash_bucket(col: Column, space: int) -> Column:
    """|hash| in 64 bits modulo ``space``, as decimal text."""
    return (F.abs(string_hash32(col).cast("bigint")) % F.lit(space).cast("bigint")).cast("string")


def hash23(col: Column) -> Column:
    """Low 23 bits of the 32-bit hash, a non-negative sample index."""
    return string_hash32(col).bitwiseAND(F.lit(0x7FFFFF)).cast("int")
