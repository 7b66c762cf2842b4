"""Reading the platform's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a partitioned folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
