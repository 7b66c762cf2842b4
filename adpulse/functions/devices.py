"""Device identifier hashing and cleaning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device ids that stand for "no device": blanks, zero ids and common
# placeholders written by SDKs when the real id is unavailable.
PLACEHOLDER_DEVICE_IDS = (
    "", "null", "unknown", "000000000000000", "0000000000000000",
    "00000000-0000-0000-0000-000000000000", "02:00:00:00:00:00", "111111111111111",
)

NO_DEVICE_MARKER = "has_no_deviceid"


def md5_upper(col: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the upper-cased id (how devices are keyed)."""
    return F.md5(F.upper(col))


def md5_upper_text(value: str) -> str:
    """The same hash computed in Python, for building small literal lists."""
    return hashlib.md5(value.upper().encode("utf-8")).hexdigest()


def normalize_device_id(col: Column) -> Column:
    """Empty id -> marker; 32-character ids (already hashed) unchanged; others hashed."""
    return (F.when(col == "", F.lit(NO_DEVICE_MARKER))
            .when(F.length(col) == 32, col)
            .otherwise(md5_upper(col)))


def placeholder_ids_with_hashes(ids: Iterable[str] = PLACEHOLDER_DEVICE_IDS) -> list[str]:
    """The placeholder list plus the device hash of each entry."""
    ids = list(ids)
    return sorted(set(ids) | {md5_upper_text(v) for v in ids})


def is_placeholder_device(col: Column, ids: Iterable[str] = PLACEHOLDER_DEVICE_IDS) -> Column:
    """True when the id is a placeholder or the hash of one (exact comparison)."""
    return col.isin(placeholder_ids_with_hashes(ids))
