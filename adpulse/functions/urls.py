"""Landing-URL classes of served ads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the first '.' of a click URL, mapped to its class; anything else is "3".
URL_CLASS_PREFIXES = (("https://cpro", "1"), ("http://cpro", "2"))
OTHER_URL_CLASS = "3"


def url_class(click_url: Column) -> Column:
    """'1' for https://cpro..., '2' for http://cpro..., else '3' (NULL included)."""
    head = F.substring_index(click_url, ".", 1)
    out = F.when(F.lit(False), F.lit(None))
    for prefix, cls in URL_CLASS_PREFIXES:
        out = out.when(head == prefix, F.lit(cls))
    return out.otherwise(F.lit(OTHER_URL_CLASS))
