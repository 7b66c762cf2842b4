"""The labelled ad log: shows and clicks of one traffic source with creative attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.logs import log_kind_and_day, parse_kv_log
from adpulse.schemas import CREATIVE_COLUMNS, LABELLED_LOG_EVENT_COLUMNS

DEFAULT_SOURCE = 5


def source_events(lines: DataFrame, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Parsed show/click rows of one traffic source with an ad id, labelled 0/1.

    A clicked show appears twice: once from the show log and once from the click log.
    """
    parsed = parse_kv_log(log_kind_and_day(lines).where(F.col("label").isNotNull()))
    return (parsed.where((F.col("src").try_cast("int") == source) & F.col("adid").isNotNull())
            .drop("title", "desc"))


def label_ad_log(lines: DataFrame, creatives: DataFrame, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Log rows joined to their creative: log_day, adid, creative columns, log columns, label.

    The creative table is a dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    events = source_events(lines, source)
    joined = creatives.select(*CREATIVE_COLUMNS).join(events, "adid")
    return joined.select("log_day", *CREATIVE_COLUMNS, *LABELLED_LOG_EVENT_COLUMNS,
                         F.col("label").cast("int"))


def profile_rows(log: DataFrame, null_token: str | None = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """(imei, title, desc, label) rows usable for profiles, with the columns to ``keep``: device longer than 2 characters."""
    imei = F.col("imei")
    if null_token is not None:
        imei = F.when(imei == null_token, F.lit(None)).otherwise(imei)
    rows = log.select(imei.alias("imei"), "title", "desc", "label", *keep)
    return rows.where(F.col("imei").isNotNull() & F.col("title").isNotNull()
                      & F.col("label").isNotNull() & (F.length("imei") > 2))
