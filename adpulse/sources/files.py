"""Scans of dated Parquet layouts, text logs, CSV exports, JDBC tables and recent files.

Partitioned layouts are read through their root with partition filters, so
Spark lists and reads only the wanted day or hour folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.functions.text import unescape_text
from adpulse.operators.logs import parse_positional_log
from adpulse.operators.topics import parse_topic_dictionary

LZO_CODECS = "io.airlift.compress.lzo.LzopCodec"

# Read-side NULL marker: the CSV parser yields it for an unquoted empty field,
# which Spark then maps to NULL, while a quoted "" stays an empty string.
_CSV_NULL_MARKER = "\u0001null\u0001"


_INFERENCE = "spark.sql.sources.partitionColumnTypeInference.enabled"


def read_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Read a ``key=value`` partitioned Parquet folder keeping partition values as text.

    Day and hour folder names such as ``20240301`` stay strings; the session
    setting is changed only while the folder is listed.
    """
    before = spark.conf.get(_INFERENCE, "true")
    spark.conf.set(_INFERENCE, "false")
    try:
        return spark.read.parquet(root)
    finally:
        spark.conf.set(_INFERENCE, before)


def days_before(as_of: str, days: int, fmt: str = "%Y%m%d") -> list[str]:
    """The ``days`` dates before ``as_of`` (yyyy-MM-dd), oldest first, as_of excluded."""
    end = dt.date.fromisoformat(as_of)
    return [(end - dt.timedelta(days=i)).strftime(fmt) for i in range(days, 0, -1)]


def scan_day_partitions(spark: SparkSession, root: str, days: list[str],
                        column: str = "dateline") -> DataFrame:
    """Rows of the ``column=<day>`` folders under ``root`` for the given days."""
    return read_partitioned(spark, root).where(F.col(column).isin(days))


def scan_channel_hours(spark: SparkSession, root: str, start: str, end: str,
                       channels: list[str] | None = None) -> DataFrame:
    """Bids of ``channel=<c>/bid_hour=<yyyy-MM-dd-HH>`` folders in an inclusive hour range."""
    bids = read_partitioned(spark, root).where(F.col("bid_hour").between(start, end))
    return bids.where(F.col("channel").isin(channels)) if channels else bids


def scan_text_logs(spark: SparkSession, paths: str | list[str], lzo: bool = False) -> DataFrame:
    """(file_name, line) of plain or LZO-compressed text logs (globs allowed)."""
    reader = spark.read.format("text")
    if lzo:
        reader = reader.option("io.compression.codecs", LZO_CODECS)
    lines = reader.load(paths if isinstance(paths, list) else [paths])
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of ``paths`` that exist."""
    conf, hadoop_path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    return [p for p in paths if (at := hadoop_path(p)).getFileSystem(conf).exists(at)]


def scan_escaped(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Rows of escaped double-pipe text (:func:`adpulse.sources.sinks.escaped_lines`); missing folders are empty.

    Every value comes back unchanged, whatever characters it holds.
    """
    fields = StructType.fromDDL(schema).fields
    found = existing_paths(spark, paths)
    if not found:
        return spark.createDataFrame([], schema)
    lines = spark.read.text(found).select("value", F.col("_metadata.file_path").alias("file_path"))
    rows = parse_positional_log(lines, [f.name for f in fields], "value", keep=["file_path"])
    return rows.select(*(unescape_text(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in fields), "file_path")


def scan_csv(spark: SparkSession, path: str, schema: str, sep: str = ",",
             header: bool = False, multi_line: bool = False) -> DataFrame:
    """Delimited text with a declared schema (no inference).

    ``multi_line`` reads quoted values with line breaks; each file is then read by one task.
    A quote inside a quoted value is doubled.
    Unquoted empty fields are NULL and quoted empty fields are '', matching
    what :func:`adpulse.sources.sinks.sink_delimited` writes.
    """
    return spark.read.csv(path, schema=schema, sep=sep, header=header,
                          nullValue=_CSV_NULL_MARKER, emptyValue="", mode="PERMISSIVE", escape='"', multiLine=multi_line)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A database table or ``(query) alias``, read in parallel ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def scan_topic_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """(topic_id, keyword) rows of a dictionary text file."""
    return parse_topic_dictionary(spark.read.text(path).withColumnRenamed("value", "line"))


def latest_files(spark: SparkSession, folder: str, prefix: str, n: int) -> list[str]:
    """Paths of the ``n`` most recently modified files in ``folder`` whose name starts with ``prefix``.

    Only file metadata is read (the content column is never selected).
    """
    meta = (spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*")
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "modificationTime"))
    newest = meta.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(n)
    return [r["path"] for r in newest.collect()]


def scan_latest_files(spark: SparkSession, folder: str, prefix: str, n: int, schema: str,
                      sep: str = ",") -> DataFrame:
    """Rows of the ``n`` newest export files with a name prefix, with their file name."""
    paths = latest_files(spark, folder, prefix, n)
    if not paths:
        return spark.createDataFrame([], f"{schema}, file_name string")
    return scan_csv(spark, paths, schema, sep).withColumn("file_name", F.col("_metadata.file_name"))
