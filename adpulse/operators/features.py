"""Categorical feature encoding: frequency indices, one-hot blocks, feature vectors.

Indices are learned with aggregations and applied with joins against small
per-column index tables (one row per distinct value), so vocabularies never
pass through the Spark driver. A NULL value gets the last index of its column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import md5_upper
from adpulse.operators.ordering import global_row_number
from adpulse.session import scratch_path

TIME_FORMAT = "yyyy-MM-dd H:mm:ss"


def materialized(df: DataFrame) -> DataFrame:
    """An index table written once and read back.

    Spark then plans joins by the table's own size. It takes the size of a
    checkpoint from the rows that the table was made of, and would shuffle
    them all on a column with few values.
    """
    path = scratch_path(df.sparkSession, "indices")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequency_indices(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, rows, index, size) for every value of each column, NULL included.

    Non-null values are indexed 0..k-1 by descending row count, ties by value;
    NULL gets k; ``size`` is k + 1 (the one-hot width). The ranking is a
    distributed global numbering of the (column, value) counts minus each
    column's first position.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = counts.where(F.col("value").isNotNull())
    numbered = global_row_number(known, [F.col("column").asc(), F.col("rows").desc(),
                                         F.col("value").asc()], "_g")
    starts = numbered.groupBy("column").agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("_k"))
    ranked = (numbered.join(starts, "column")
              .select("column", "value", "rows", (F.col("_g") - F.col("_start")).cast("int").alias("index"),
                      (F.col("_k") + 1).cast("int").alias("size")))
    sizes = (counts.select("column").distinct()
             .join(starts, "column", "left")
             .select("column", F.coalesce(F.col("_k"), F.lit(0)).cast("int").alias("_k")))
    nulls = (counts.where(F.col("value").isNull()).join(sizes, "column")
             .select("column", "value", "rows", F.col("_k").alias("index"),
                     (F.col("_k") + 1).alias("size")))
    return ranked.unionByName(nulls)


def attach_index(df: DataFrame, indices: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Adds ``<prefix>_index`` and ``<prefix>_size`` for ``col`` (NULL matches the NULL slot).

    The indices must have been learned on the same rows, so every value has a slot.
    """
    p = prefix or col
    table = (indices.where(F.col("column") == col)
             .select(F.col("value").alias(f"_{p}_value"), F.col("index").alias(f"{p}_index"),
                     F.col("size").alias(f"{p}_size")))
    joined = df.join(table, df[col].cast("string").eqNullSafe(table[f"_{p}_value"]), "left")
    return joined.drop(f"_{p}_value")


def one_hot(index: Column, size: Column, one: Column | None = None, zero: Column | None = None) -> Column:
    """Array of ``size`` slots with ``one`` at ``index`` and ``zero`` elsewhere."""
    one = F.lit(1.0) if one is None else one
    zero = F.lit(0.0) if zero is None else zero
    return F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(i == index, one).otherwise(zero))


def bid_hour(time: Column) -> Column:
    """Integer hour of a 'yyyy-MM-dd H:mm:ss' time, as text."""
    return F.hour(F.try_to_timestamp(time, F.lit(TIME_FORMAT))).cast("string")


def click_tags(bids: DataFrame, clicks: DataFrame) -> DataFrame:
    """Adds ``positive_tag``: 1 when any day has a valid click on the bid's request."""
    clicked = (clicks.where(F.col("reqid").isNotNull() & F.col("pt").startswith("10"))
               .select(F.col("reqid").alias("_clicked")).distinct())
    tagged = bids.join(clicked, bids["req"] == clicked["_clicked"], "left")
    return (tagged.withColumn("positive_tag", F.when(F.col("_clicked").isNotNull(), 1).otherwise(0))
            .drop("_clicked"))


def feature_frame(bids: DataFrame, clicks: DataFrame) -> DataFrame:
    """Bids with md5edid, positive_tag and the text hour used by the feature encoders."""
    return (click_tags(bids, clicks)
            .withColumn("md5edid", md5_upper(F.col("deviceid")))
            .withColumn("hour", bid_hour(F.col("time"))))


def indexed_vectors(frame: DataFrame, cols: list[str]) -> DataFrame:
    """md5edid, positive_tag and the indices of ``cols`` as a double array."""
    indices = materialized(frequency_indices(frame, cols))
    out = frame
    for c in cols:
        out = attach_index(out, indices, c)
    features = F.array(*[F.col(f"{c}_index").cast("double") for c in cols])
    return out.select("md5edid", "positive_tag", features.alias("features"))


def one_hot_layout(frame: DataFrame, cols: list[str]) -> DataFrame:
    """md5edid, positive_tag, total width, active positions and the raw values."""
    indices = materialized(frequency_indices(frame, cols))
    out = frame
    for c in cols:
        out = attach_index(out, indices, c)
    offset = F.lit(0)
    active = []
    for c in cols:
        active.append((offset + F.col(f"{c}_index")).cast("int"))
        offset = offset + F.col(f"{c}_size")
    return out.select("md5edid", "positive_tag", offset.cast("int").alias("width"),
                      F.array(*active).alias("active"), *cols)


def fixed_one_hot_text(vocabularies: list[tuple[str, list[str]]]) -> Column:
    """Digits of fixed-vocabulary one-hot blocks, each followed by an 'other' slot, joined by ','."""
    digits = []
    for col, vocab in vocabularies:
        c = F.col(col)
        for v in vocab:
            digits.append(F.when(c == v, F.lit("1")).otherwise(F.lit("0")))
        digits.append(F.when(c.isin(*vocab), F.lit("0")).otherwise(F.lit("1")))
    return F.concat_ws(",", *digits)
