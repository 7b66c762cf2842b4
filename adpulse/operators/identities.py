"""Which device identifiers belong to one device.

Identifiers that stand on one log line belong together, and so do those linked
through any chain of lines. Placeholders are left out first: a single one would
merge all devices that report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import PLACEHOLDER_DEVICE_IDS, placeholder_ids_with_hashes
from adpulse.operators.components import components
from adpulse.session import materialize

MIN_ID_LENGTH = 3


def real_identifiers(*ids: Column) -> Column:
    """The distinct upper-cased identifiers among ``ids``, without short ones and placeholders in any case."""
    known = sorted({p.upper() for p in placeholder_ids_with_hashes(PLACEHOLDER_DEVICE_IDS)})
    upper = F.array_distinct(F.array(*(F.upper(i) for i in ids)))
    return F.filter(upper, lambda i: i.isNotNull() & (F.length(i) >= MIN_ID_LENGTH) & ~i.isin(known))


def link_identifiers(lines: DataFrame) -> DataFrame:
    """(identifier, device_key, ids) from the array column ``identifiers`` of log lines.

    ``device_key`` is the smallest identifier of the device and ``ids`` the
    number of its identifiers. Equal lines are reduced before any shuffle.
    """
    sets = materialize(lines.select(F.array_sort("identifiers").alias("s")).where(F.size("s") > 0).distinct())
    edges = (sets.where(F.size("s") > 1)
             .select(F.get("s", 0).alias("a"), F.explode(F.slice("s", 2, F.size("s"))).alias("b")))
    keys = (sets.select(F.explode("s").alias("identifier")).distinct()
            .join(components(edges), F.col("identifier") == F.col("node"), "left")
            .select("identifier", F.coalesce("root", "identifier").alias("device_key")))
    sizes = keys.groupBy("device_key").agg(F.count(F.lit(1)).alias("ids"))
    return keys.join(sizes, "device_key").select("identifier", "device_key", "ids")
