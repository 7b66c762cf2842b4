"""Parsers that turn raw log lines into typed rows, with rejects kept apart.

All parsing is done with built-in string, regex and JSON expressions, so the
work runs in the JVM next to the scan and only the needed fields survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from adpulse.functions.devices import md5_upper
from adpulse.functions.text import kv_value, split_trimmed
from adpulse.functions.urls import url_class
from adpulse.schemas import AD_LOG_FIELDS

AD_LOG_SEPARATOR = r"\|\|"
AD_LOG_WIDTH = 31


def _ad_log_tokens(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.withColumn("_tokens", split_trimmed(F.col(line_col), AD_LOG_SEPARATOR))


def parse_kv_log(lines: DataFrame, line_col: str = "line", fields: list[str] | None = None,
                 width: int = AD_LOG_WIDTH) -> DataFrame:
    """Key=value log lines of exactly ``width`` tokens to one column per field.

    Values bind by position (key names are ignored); a token that is not a
    single clean ``key=value`` pair gives NULL. Other columns pass through.
    """
    fields = fields or AD_LOG_FIELDS
    tokens = _ad_log_tokens(lines, line_col)
    kept = tokens.where(F.size("_tokens") == width)
    others = [c for c in lines.columns if c != line_col]
    return kept.select(*others, *[kv_value(F.get(F.col("_tokens"), i)).alias(name)
                                  for i, name in enumerate(fields)])


def kv_log_rejects(lines: DataFrame, line_col: str = "line",
                   width: int = AD_LOG_WIDTH) -> DataFrame:
    """Lines set aside because they do not have ``width`` tokens."""
    tokens = _ad_log_tokens(lines, line_col)
    return (tokens.where(F.size("_tokens") != width)
            .withColumn("tokens", F.size("_tokens")).drop("_tokens"))


def log_kind_and_day(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Adds ``label`` (0 show, 1 click, from the file name) and ``log_day`` (yyyy-MM-dd)."""
    name = F.col(file_col)
    return (lines
            .withColumn("label", F.when(name.startswith("adshow"), F.lit(0))
                        .when(name.startswith("adclick"), F.lit(1)))
            .withColumn("log_day", F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1)))


# ----------------------------------------------------------------- ad requests

AD_ENTRY = StructType([
    StructField("ad_id", StringType()), StructField("click_url", StringType()),
    StructField("ad_title", StringType()), StructField("ad_desc", StringType()),
])
REQUEST_PARAMS = StructType([
    StructField("solt_id", StringType()), StructField("imei", StringType()),
    StructField("android_id", StringType()), StructField("idfa", StringType()),
    StructField("adList", ArrayType(AD_ENTRY)),
    StructField("_corrupt", StringType()),
])
REQUEST_RESULT = StructType([StructField("sign", StringType()),
                             StructField("_corrupt", StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _request_fields(lines: DataFrame, line_col: str) -> DataFrame:
    line = F.col(line_col)
    head = F.substring_index(line, "params:", 1)
    params_text = F.expr(f"substr({line_col}, instr({line_col}, 'params:') + 7)")
    result_text = F.regexp_extract(head, r"result:(.*)$", 1)
    req_id = F.when(head.contains("reqid:"), F.trim(
        F.regexp_extract(head, r"reqid:(.*?)(?:Instance|ServeInterface|$)", 1)))
    fields = F.struct(req_id.alias("req_id"),
                      F.from_json(result_text, REQUEST_RESULT, _JSON_OPTIONS).alias("_result"),
                      F.from_json(params_text, REQUEST_PARAMS, _JSON_OPTIONS).alias("_params"))
    # Later filters can't be moved below inline(), which would copy the parsing into each of them.
    return lines.where(line.contains("params:")).select("*", F.inline(F.array(fields)))


def _parsed_ok():
    return (F.col("_result").isNotNull() & F.col("_params").isNotNull()
            & F.col("_result._corrupt").isNull() & F.col("_params._corrupt").isNull())


def parse_request_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ad-request lines to (req_id, sign, solt_id, imei, android_id, idfa, adList).

    Only lines holding ``params:`` are requests; lines whose JSON does not
    parse are dropped (see :func:`request_log_rejects`).
    """
    fields = _request_fields(lines, line_col).where(_parsed_ok())
    return fields.select(
        "req_id", F.col("_result.sign").alias("sign"),
        *[F.col(f"_params.{c}").alias(c) for c in ("solt_id", "imei", "android_id", "idfa", "adList")])


def request_log_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Request lines whose JSON does not parse."""
    fields = _request_fields(lines, line_col)
    return fields.where(~_parsed_ok()).select(*lines.columns)


def device_key(android_id, idfa):
    """Android id followed directly by IDFA, NULL read as empty."""
    return F.concat(F.coalesce(android_id, F.lit("")), F.coalesce(idfa, F.lit("")))


def served_ads(requests: DataFrame) -> DataFrame:
    """The ad each request served: the last candidate whose id equals ``sign``.

    Gives (req_id, solt_id, adt, add, adc); all three are '' when no candidate matches.
    """
    chosen = F.try_element_at(
        F.filter(F.col("adList"), lambda e: e["ad_id"] == F.col("sign")), F.lit(-1))
    found = chosen.isNotNull()
    return requests.select(
        "req_id", "solt_id",
        F.when(found, chosen["ad_title"]).otherwise(F.lit("")).alias("adt"),
        F.when(found, chosen["ad_desc"]).otherwise(F.lit("")).alias("add"),
        F.when(found, url_class(chosen["click_url"])).otherwise(F.lit("")).alias("adc"))


def first_ads(requests: DataFrame) -> DataFrame:
    """First candidate of each request with a non-empty list: (req_id, solt_id, adt, adc)."""
    first = F.get(F.col("adList"), 0)
    return (requests.where(F.size("adList") > 0)
            .select("req_id", "solt_id", first["ad_title"].alias("adt"),
                    url_class(first["click_url"]).alias("adc")))


def request_devices(requests: DataFrame) -> DataFrame:
    """Slot and device identifiers of each request."""
    return requests.select("req_id", "solt_id", "imei",
                           device_key(F.col("android_id"), F.col("idfa")).alias("device_key"))


# ------------------------------------------------------------------ page views

ZERO_UUID = "00000000-0000-0000-0000-000000000000"
PAGE_VIEW_OS = ("iOS", "Android")
PAGE_VIEW_DEVICE_LENGTHS = (15, 16, 36)


def parse_page_views(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated page views to (md5edid, os, label) for well-formed devices.

    OS is field 1, the device field 2 and the label the last field; a label
    longer than 5 characters or equal to 'null' becomes 'Unknown'.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    device = F.get(fields, 2)
    label = F.element_at(fields, -1)
    parsed = (lines.where(F.size(fields) >= 3)
              .select(F.get(fields, 1).alias("os"), device.alias("device"), label.alias("raw_label")))
    kept = parsed.where(F.length("device").isin(*PAGE_VIEW_DEVICE_LENGTHS)
                        & (F.col("device") != ZERO_UUID)
                        & F.col("os").isin(*PAGE_VIEW_OS))
    return kept.select(
        md5_upper(F.col("device")).alias("md5edid"), "os",
        F.when((F.length("raw_label") > 5) | (F.col("raw_label") == "null"), F.lit("Unknown"))
        .otherwise(F.col("raw_label")).alias("label"))


def resolve_user_labels(views: DataFrame) -> DataFrame:
    """One row per device: the smallest label, with the smallest OS carrying it."""
    best = views.groupBy("md5edid").agg(F.min(F.struct("label", "os")).alias("b"))
    return best.select("md5edid", F.col("b.os").alias("os"), F.col("b.label").alias("label"))


def parse_positional_log(lines: DataFrame, fields: list[str], line_col: str = "line",
                         separator: str = AD_LOG_SEPARATOR, null_token: str | None = None,
                         keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Lines of exactly ``len(fields)`` separated values to one column per field, after the columns to ``keep``.

    ``null_token`` (for example 'null' in exports that wrote NULL as text) is read as NULL.
    """
    tokens = F.split(F.col(line_col), separator, -1)
    kept = lines.where(F.size(tokens) == len(fields))

    def value(i: int):
        v = F.get(tokens, i)
        return F.when(v == null_token, F.lit(None)).otherwise(v) if null_token is not None else v
    return kept.select(*keep, *[value(i).alias(name) for i, name in enumerate(fields)])
