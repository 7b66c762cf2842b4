"""Writers: partitioned Parquet with per-partition replacement, delimited text, lines, JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.functions.text import escape_text
from adpulse.sources.files import existing_paths

ESCAPED_SEPARATOR = "||"


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, files: int | None = None) -> None:
    """Replace the Parquet folder ``path``, also its partitions that ``df`` no longer has."""
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def compact_partitions(spark: SparkSession, src: str, dst: str, schema: StructType, drop: list[str],
                       files: int = 10) -> None:
    """Rewrite a partitioned folder as ``files`` files in the folder ``dst``, without the columns to ``drop``."""
    sink_parquet(spark.read.schema(schema).parquet(src).drop(*drop), dst, files=files)


def _laid_out(df: DataFrame, single_file: bool, order_by: list[str] | None) -> DataFrame:
    """Rows in the order of the files to write; a single file is sorted after its rows have met."""
    if single_file:
        one = df.repartition(1)
        return one.sortWithinPartitions(*order_by) if order_by else one
    return df.orderBy(*order_by) if order_by else df


def sink_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                   order_by: list[str] | None = None, header: bool = False) -> None:
    """Headerless (by default) delimited text; NULL is written as an unquoted empty field.

    ``sep`` is one character; longer ones would merge with values that end in
    them (:func:`escaped_lines` has no such limit). Values keep their
    surrounding spaces. Empty strings are written quoted (``""``), so NULL, ''
    and the text 'null' stay distinct when read back with
    :func:`adpulse.sources.files.scan_csv`. Line feeds need its ``multi_line``;
    carriage returns are kept by :func:`escaped_lines` only.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    (_laid_out(df, single_file, order_by).write.mode("overwrite").option("sep", sep).option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').csv(path))


def escaped_lines(columns: list[str], name: str = "value") -> Column:
    """The values of ``columns`` as one double-pipe line that :func:`adpulse.sources.files.scan_escaped` reads back."""
    return F.concat_ws(ESCAPED_SEPARATOR, *(escape_text(F.col(f"`{c}`")) for c in columns)).alias(name)


def sink_text_lines(df: DataFrame, line: Column | str, path: str, single_file: bool = False,
                    order_by: list[str] | None = None, partition_by: str | None = None) -> None:
    """One text line per row. With ``partition_by``, only the folders of the values in ``df`` are replaced."""
    col = F.col(line) if isinstance(line, str) else line
    rows = _laid_out(df, single_file, order_by)
    if partition_by is None:
        rows.select(col.alias("value")).write.mode("overwrite").text(path)
    else:
        (rows.select(col.alias("value"), partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).text(path))


def sink_text_folders(df: DataFrame, line: Column | str, root: str, column: str, values: list[str]) -> list[str]:
    """Replace the folder ``<column>=<value>`` under ``root`` for each of ``values`` and return these folders.

    All are written in one pass over ``df``. A value without rows gets an empty folder.
    """
    folders = [f"{root}/{column}={v}" for v in values]
    rows = df.where(F.col(column).isin(values))
    if len(folders) == 1:
        sink_text_lines(rows, line, folders[0])
        return folders
    spark = df.sparkSession
    nothing = spark.createDataFrame([], "value string")
    for folder in existing_paths(spark, folders):
        sink_text_lines(nothing, "value", folder)
    sink_text_lines(rows, line, root, partition_by=column)
    for folder in sorted(set(folders) - set(existing_paths(spark, folders))):
        sink_text_lines(nothing, "value", folder)
    return folders


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
              properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Write rows into a database table over JDBC (one connection per partition)."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
