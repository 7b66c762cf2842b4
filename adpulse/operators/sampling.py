"""Seeded, reproducible sampling and shuffling.

Randomness comes from a 64-bit hash of a seed and the row's values, so a
rerun (or a recomputed partition after an executor loss) draws exactly the
same rows in the same order. Identical rows are told apart by a copy number
derived from their multiplicity, so repeated rows stay repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.ordering import global_row_number
from adpulse.session import materialize

_UNIT = float(2 ** 53)


COPY_CHUNK = 100_000


def number_copies(df: DataFrame, name: str = "_copy", chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row once per copy, with copy numbers 1..m among identical rows.

    Identical rows are counted with a partial aggregate (no task holds all
    copies of a hot row), then expanded back in two steps: chunks of up to
    ``chunk`` copy numbers are spread over tasks by a hash of the row and the
    chunk, and each task expands its own chunks.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    chunks = counted.select(*cols, "_m", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk).cast("int"))).alias("_c"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_c")))
    first = (F.col("_c") * chunk + 1).cast("bigint")
    last = F.least(F.col("_m"), ((F.col("_c") + 1) * chunk).cast("bigint"))
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(name))


def seeded_hash(df: DataFrame, seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def seeded_uniform(df: DataFrame, seed: int, cols: list[str]) -> Column:
    """A uniform number in [0, 1) from the seed and the row's values."""
    h = seeded_hash(df, seed, cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def cap_rows_per_group(df: DataFrame, group: str, cap: int, seed: int, sigmas: float = 8.0) -> DataFrame:
    """At most ``cap`` rows per group, with copy numbers in ``_copy``: all rows of small groups, a uniform subset of large ones.

    Groups are counted first (one count per group reaches the Spark driver).
    The seeded uniform draw of a row then has to lie under a cut-off a few
    standard deviations above cap / n, so that of a large group only slightly
    more than ``cap`` rows are ever written and ranked. Should a group fall
    short, which happens about once in 10^15 times, all its rows are ranked.
    """
    cols = df.columns
    sizes = {r[group]: r["n"] for r in df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    large = {g: n for g, n in sizes.items() if n > cap}
    numbered = number_copies(df)
    keyed = numbered.withColumn("_u", seeded_uniform(numbered, seed, [*cols, "_copy"]))

    def cut_off(n: int) -> float:
        p = cap / n
        return min(1.0, p + sigmas * math.sqrt(p * (1 - p) / n) + 10.0 / n)

    def under(cuts: dict) -> DataFrame:
        if not cuts:
            return materialize(keyed)
        by_group = F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair))
        return materialize(keyed.where(F.col("_u") < F.coalesce(by_group[F.col(group)], F.lit(1.0))))

    near = under({g: cut_off(n) for g, n in large.items()})
    if not large:
        return near.drop("_u")
    is_large = F.coalesce(F.col(group).isin(list(large)), F.lit(False))
    left = {r[group]: r["n"] for r in near.where(is_large).groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(left.get(g, 0) < cap for g in large):
        near = under({g: cut_off(n) for g, n in large.items() if left.get(g, 0) >= cap})
    order = [F.asc(group), F.asc("_u"), *(F.asc(c) for c in cols), F.asc("_copy")]
    ranked = materialize(global_row_number(near.where(is_large), order, "_g"))
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"))
    kept = ranked.join(starts, group).where(F.col("_g") - F.col("_start") < cap).drop("_g", "_start")
    return near.where(~is_large).unionByName(kept).drop("_u")


def shuffle_order(df: DataFrame, seed: int, name: str = "row_order",
                  copies: str | None = None) -> DataFrame:
    """Adds ``name`` = 1..N in a random order fixed by the seed and the data.

    ``copies`` names a copy-number column the input already has (it is kept).
    """
    if copies is None:
        cols = df.columns
        numbered, copy_col = number_copies(df), "_copy"
    else:
        cols = [c for c in df.columns if c != copies]
        numbered, copy_col = df, copies
    keyed = numbered.withColumn("_h", seeded_hash(numbered, seed, [*cols, copy_col]))
    order = [F.col("_h").asc(), *[F.col(c).asc() for c in cols], F.col(copy_col).asc()]
    out = global_row_number(keyed, order, name).drop("_h")
    return out if copies else out.drop("_copy")
