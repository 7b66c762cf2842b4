"""How far the values of table columns have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_drift(rows: DataFrame, features: list[str], day: str, reference: tuple[str, str],
                compared: tuple[str, ...]) -> DataFrame:
    """(day, feature, drift, new_share) of each compared day against the reference days.

    ``drift`` is half the sum of absolute differences between the shares of all
    values: 0 for equal shares, 1 for no common value. ``new_share`` is the
    share of rows whose value the reference days lack. NULL is a value. All
    columns are counted in one pass, and only counts per value are shuffled.
    """
    is_reference = F.col(day).between(*reference)
    period = F.when(~is_reference, F.col(day))  # NULL for the reference days together
    used = rows.where(is_reference | F.col(day).isin(*compared)).withColumn("_period", period)
    long = used.select("_period", F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features))).alias("f"))
    counts = long.groupBy("_period", "f.feature", "f.value").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum(F.when(F.col("_period").isNull(), F.col("n")))
    by_value = counts.groupBy("feature", "value").agg(
        F.coalesce(before, F.lit(0)).alias("before"),
        *(F.coalesce(F.sum(F.when(F.col("_period") == d, F.col("n"))), F.lit(0)).alias(f"on_{d}") for d in compared))
    totals = used.groupBy("_period").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per day
    sizes = {r["_period"]: r["n"] for r in totals}
    present = [d for d in compared if d in sizes] if None in sizes else []
    if not present:
        return rows.sparkSession.createDataFrame([], f"{day} string, feature string, drift double, new_share double")
    days = F.explode(F.array(*(F.struct(F.lit(d).alias(day), F.col(f"on_{d}").alias("n"), F.lit(sizes[d]).alias("size"))
                               for d in present)))
    shares = by_value.select("feature", "before", days.alias("d")).select("feature", "before", "d.*")
    apart = F.abs(F.col("n") / F.col("size") - F.col("before") / F.lit(sizes[None]))
    new = F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)) / F.first("size")
    return shares.groupBy(day, "feature").agg((F.sum(apart) / 2).alias("drift"), new.alias("new_share"))
