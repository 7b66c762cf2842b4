"""Table-level cleaning: sentinel fills, placeholder removal, lookups, unpivots."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from adpulse.functions.cleaning import fill_text_missing
from adpulse.functions.devices import PLACEHOLDER_DEVICE_IDS, is_placeholder_device

NUMERIC_FILL = 9.99
TEXT_FILL = "-1"
UNKNOWN_PROVINCE = "00000"


def fill_missing(df: DataFrame, numeric: float = NUMERIC_FILL, text: str = TEXT_FILL) -> DataFrame:
    """NULL or '' text becomes ``text``; NULL numbers become ``numeric`` cast to the column type."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = fill_text_missing(c, text)
        elif isinstance(field.dataType, NumericType):
            c = F.coalesce(c, F.lit(numeric).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def drop_placeholder_devices(df: DataFrame, col: str = "deviceid",
                             placeholders: Iterable[str] = PLACEHOLDER_DEVICE_IDS) -> DataFrame:
    """Rows whose device id is non-null and neither a placeholder nor a placeholder's hash."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~is_placeholder_device(c, placeholders))


def unambiguous_lookup(keys: DataFrame, mapping: DataFrame, key: str, value: str,
                       default: str = UNKNOWN_PROVINCE) -> DataFrame:
    """``value`` for each key when exactly one mapping row has the key, else ``default``.

    The mapping is reduced to one row per key before the join, so the join
    never multiplies rows; Spark broadcasts it when its size allows.
    """
    single = (mapping.groupBy(key)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_v")))
    joined = keys.join(single, key, "left")
    return joined.select(*keys.columns, F.when(F.col("_n") == 1, F.col("_v"))
                         .otherwise(F.lit(default)).alias(value))


def distinct_values(df: DataFrame, cols: list[str], column_name: str = "column",
                    value_name: str = "value") -> DataFrame:
    """Distinct non-null (column, value) pairs of several string columns."""
    long = df.select(*cols).unpivot([], cols, column_name, value_name)
    return long.where(F.col(value_name).isNotNull()).distinct()


def filter_equals(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal the given values exactly (a slice by message, style, slot...)."""
    out = df
    for col, value in equals.items():
        out = out.where(F.col(col) == value)
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name (for example several days of one table)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
