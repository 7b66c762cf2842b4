"""Feed-event audiences: keyword clickers and slot rankings; page-view shopper labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.audiences import (approx_slot_audience as approx_slots, keyword_audience,
                                         rank_slots, slot_audience)
from adpulse.operators.logs import parse_page_views, resolve_user_labels
from adpulse.plans.requests import GAME_KEYWORDS
from adpulse.sources.tables import read_table


def keyword_click_audience(spark: SparkSession, root: str,
                           keywords: list[str] | None = None) -> DataFrame:
    """Devices that clicked a feed ad mentioning a keyword."""
    return keyword_audience(read_table(spark, root, "feed_events"), keywords or GAME_KEYWORDS)


def slot_audience_ranking(spark: SparkSession, root: str,
                          keywords: list[str] | None = None) -> DataFrame:
    """Slots ranked by distinct devices clicking keyword-matching feed ads."""
    return rank_slots(slot_audience(read_table(spark, root, "feed_events"),
                                    keywords or GAME_KEYWORDS))


def approx_slot_audience(spark: SparkSession, root: str,
                         keywords: list[str] | None = None) -> DataFrame:
    """Estimated distinct clicking devices per slot for keyword-matching feed ads."""
    return approx_slots(read_table(spark, root, "feed_events"), keywords or GAME_KEYWORDS)


def page_view_user_labels(spark: SparkSession, root: str) -> DataFrame:
    """One shopper label per hashed device from raw page-view lines."""
    return resolve_user_labels(parse_page_views(read_table(spark, root, "page_view_lines")))
