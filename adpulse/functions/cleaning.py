"""Value derivation and cleaning of bid and log columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import split_trimmed

# Time text 'yyyy-MM-dd H:mm:ss': the hour is between the first space and the next ':'.
_HOUR_PATTERN = r"^[^ ]* ([^:]*):"


def hour_text(time: Column) -> Column:
    """Hour of a time text as written ('7', not '07'); NULL without ' ...:'."""
    return F.when(time.rlike(_HOUR_PATTERN), F.regexp_extract(time, _HOUR_PATTERN, 1))


def hour_number(time: Column) -> Column:
    """Hour of a time text as an integer, NULL when not a number."""
    return hour_text(time).try_cast("int")


def scale_micro_price(col: Column, unit: int = 1_000_000) -> Column:
    """Micro-units to whole units, truncating toward zero, exact for any bigint."""
    exact = col.cast("decimal(20,0)") / F.lit(unit).cast("decimal(20,0)")
    return exact.cast("bigint")


def decimal_number(text: Column) -> Column:
    """A decimal number written as text; NULL for anything else, such as 'NaN', 'Infinity' or '5d'."""
    return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))


def price_band(value: Column, width: int = 5, top: int = 10) -> Column:
    """0 up to ``width``; (w, 2w] is 1 and so on; capped at ``top``. NULL stays NULL."""
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value <= width, F.lit(0))
            .when(value > width * top, F.lit(top))
            .otherwise((F.ceil(value / width) - 1).cast("int")))


def fill_text_missing(col: Column, token: str = "-1") -> Column:
    """NULL or '' becomes ``token``."""
    return F.when(col.isNull() | (col == ""), F.lit(token)).otherwise(col)


def label_from_text(col: Column) -> Column:
    """Click tag of a text label: exactly '1' is 1; anything else, NULL included, is 0."""
    return F.when(col == "1", F.lit(1)).otherwise(F.lit(0))


def whole_number(text: Column) -> Column:
    """The 32-bit number that a text of an optional sign and digits stands for, else NULL."""
    return F.when(text.rlike(r"\A[-+]?[0-9]+\z"), text.try_cast("int"))


# Separators of user-agent tokens, and of the parenthesised system parts.
_UA_TOKEN_SPLIT = r"[ /\-;_()\[\]%+]"
_UA_PART_SPLIT = r"; U;|;|\)|%3B"


def fill_from_user_agent(value: Column, ua: Column, index: int) -> Column:
    """Fill an empty or 'Unknown' feature from the user agent.

    Index 1..4 of a Dalvik/Mozilla agent with more than two parts is the
    product before the first space or '%', the second part, the first word
    of the third part, or the first token. Other agents give token ``index``
    (one-based) when it exists before the last token, else the first token.
    """
    tokens = F.filter(F.split(ua, _UA_TOKEN_SPLIT, -1), lambda x: x != "")
    parts = split_trimmed(ua, _UA_PART_SPLIT)
    first_token = F.get(tokens, 0)
    structured = {
        1: F.trim(F.regexp_extract(ua, r"^([^ %]*)", 1)),
        2: F.trim(F.get(parts, 1)),
        3: F.get(F.split(F.trim(F.get(parts, 2)), " ", -1), 0),
        4: F.trim(first_token),
    }
    is_structured = ((ua.startswith("Dalvik") | ua.startswith("Mozilla"))
                     & (F.size(parts) > 2))
    if 0 < index < 5:
        chosen = F.when(is_structured, structured[index])
    else:
        chosen = F.when(is_structured, F.lit(None).cast("string"))
    by_position = (F.get(tokens, index - 1) if index > 0 else F.lit(None).cast("string"))
    fallback = F.when((F.size(tokens) > index) & F.lit(index > 0), by_position).otherwise(first_token)
    known = value.isNull() | ((value != "Unknown") & (value != ""))
    return (F.when(known, value)
            .when(ua.isNull() | (F.size(tokens) == 0), F.lit(None).cast("string"))
            .when(is_structured, chosen)
            .otherwise(fallback))
