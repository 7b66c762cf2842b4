"""Order MinHash fingerprints: signatures whose likeness follows edit distance.

Ordinary MinHash sees a text as a set of k-mers, so moving a passage changes
nothing. Here every k-mer (a run of ``KMER_WORDS`` words) carries its
occurrence number. Each component of the signature orders all numbered k-mers
in its own way, selects two minimal ones, keeps them in text order and hashes
the pair.

A component's order begins with the k-mers whose hash ends in the component's
number, and goes on with those of the next numbers by exclusive or. So every
component finds two k-mers in any text that has two. K-mers with the same
number compete in ``LANES`` lanes, of which each gives its smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KMER_WORDS = 3
COMPONENTS = 64
LANES = 4
_DIGITS = 4
_NONE = "0" * _DIGITS
_POSITION_BITS = 31  # an array can't hold more words than that


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


def order_minhash(df: DataFrame, keys: list[str], text: str, name: str = "fingerprint") -> DataFrame:
    """The columns ``keys`` of every row, and the fingerprint of its whole text.

    Partition ``df`` by ``keys[0]`` beforehand (``df.repartition(key)``): the
    texts then move once, and their k-mers are numbered and reduced where they
    are. Any other partitioning gives the same result but shuffles k-mers.

    Equal texts have equal fingerprints, null counts as empty, and repeated
    rows stay repeated, also under null keys. A text of fewer words than a
    k-mer has the k-mers that its end has in longer texts.
    """
    words = F.split(F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(" \t\n\r\x0b\x0c")), r"[ \t-\r]+")
    columns = [f"_key{i}" for i in range(len(keys))]
    rows = df.select(*(F.col(f"`{k}`").alias(c) for k, c in zip(keys, columns)), words.alias("_words"),
                     F.monotonically_increasing_id().alias("_row"))
    shifted = [F.slice("_words", i + 1, F.size("_words")).alias(f"w{i}") for i in range(KMER_WORDS)]
    kmers = (rows.select(*columns, "_row", F.posexplode(F.arrays_zip(*shifted)).alias("_at", "_kmer"))
             .select(*columns, "_row", "_at", F.xxhash64(*(f"_kmer.w{i}" for i in range(KMER_WORDS))).alias("_hash")))

    row = [*columns, "_row"]
    # The hash comes first: rows are then sorted by it without comparing the other columns.
    nth = F.row_number().over(Window.partitionBy("_hash", *row).orderBy("_at"))
    numbered = kmers.withColumn("_hash", F.xxhash64("_hash", nth))
    number = F.col("_hash").bitwiseAND(F.lit(LANES * COMPONENTS - 1))
    packed = F.shiftleft(_hash_part(F.col("_hash")), _POSITION_BITS).bitwiseOR(F.col("_at").cast("long"))
    lanes = (numbered.select(*row, (number % COMPONENTS).cast("int").alias("_part"), F.floor(number / COMPONENTS).alias("_lane"),
                             packed.alias("_packed"))
             .groupBy(*row, "_part")
             .agg(*(F.min(F.when(F.col("_lane") == i, F.col("_packed"))).alias(f"_m{i}") for i in range(LANES))))
    smallest = F.slice(F.array_sort(F.array_compact(F.array(*(f"_m{i}" for i in range(LANES))))), 1, 2)
    parts = F.map_from_entries(F.collect_list(F.struct("_part", smallest.alias("_two"))))
    found = (lanes.groupBy(*row).agg(parts.alias("_parts"))
             .select(*row, F.transform(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda i: F.coalesce(
                 F.col("_parts")[i], F.array().cast("array<bigint>"))).alias("_pairs")))
    step = 1
    while step < COMPONENTS:  # a component that still lacks k-mers takes those of its next neighbour
        found = found.withColumn("_pairs", F.transform("_pairs", lambda two, i: F.when(F.size(two) == 2, two).otherwise(
            F.slice(F.concat(two, F.get("_pairs", i.bitwiseXOR(F.lit(step)))), 1, 2))))
        step *= 2

    def component(two: Column) -> Column:
        one, other = F.get(two, 0), F.get(two, 1)
        swapped = _position(other) < _position(one)
        pair = F.xxhash64(F.when(swapped, _hash_part(other)).otherwise(_hash_part(one)),
                          F.when(swapped, _hash_part(one)).otherwise(_hash_part(other)))
        return F.substring(F.lpad(F.hex(pair), 16, "0"), 1, _DIGITS)
    return found.select(*(F.col(c).alias(k) for k, c in zip(keys, columns)),
                        F.array_join(F.transform("_pairs", component), "").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components, from 0 to 1, among those that either fingerprint has; null for null."""
    def count(test) -> Column:
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda i: test(
            F.substring(a, i * _DIGITS + 1, F.lit(_DIGITS)), F.substring(b, i * _DIGITS + 1, F.lit(_DIGITS)))))
    same = count(lambda x, y: (x == y) & (x != _NONE))
    either = count(lambda x, y: (x != _NONE) | (y != _NONE))
    return F.when(a.isNotNull() & b.isNotNull(), same / F.greatest(either, F.lit(1)))
