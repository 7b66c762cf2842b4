"""Splitting and token rules of the platform's text logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key=value token: text after the '=' when, trailing '=' removed, exactly one
# '=' remains and at least one character follows it.
KV_VALUE_PATTERN = r"^[^=]*=([^=]+)=*$"


def split_trimmed(col: Column, pattern: str) -> Column:
    """Split on a regex and drop trailing empty pieces (leading ones stay)."""
    parts = F.split(col, pattern, -1)
    width = F.coalesce(
        F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0))),
        F.lit(0))
    return F.slice(parts, 1, width)


def kv_value(token: Column) -> Column:
    """Value of a ``key=value`` token, or NULL when it is not a single clean pair."""
    return F.nullif(F.regexp_extract(token, KV_VALUE_PATTERN, 1), F.lit(""))


def strip_brackets(col: Column) -> Column:
    """Remove every '[' and ']'."""
    return F.translate(col, "[]", "")


def prefix2(col: Column) -> Column:
    """First two characters (the whole value when shorter)."""
    return F.substring(col.cast("string"), 1, 2)


def contains_any(cols: list[Column], words: list[str]) -> Column:
    """True when any word is a case-sensitive substring of any column; NULL never matches."""
    words = list(dict.fromkeys(words))
    if not words or not cols:
        return F.lit(False)
    tests = [F.coalesce(c.contains(w), F.lit(False)) for c in cols for w in words]
    while len(tests) > 1:  # a balanced tree, so that long lists don't nest deeply
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) & ~1:]
    return tests[0]


def count_words_hit(cols: list[Column], words: list[str]) -> Column:
    """Number of distinct words found in at least one of the columns."""
    words = list(dict.fromkeys(words))
    if not words:
        return F.lit(0).cast("bigint")
    hits = [F.when(contains_any(cols, [w]), 1).otherwise(0) for w in words]
    out = hits[0]
    for h in hits[1:]:
        out = out + h
    return out.cast("bigint")


def approx_distinct_texts(name: str) -> Column:
    """Aggregate: estimated number of distinct non-null texts. Sketches skip empty texts, so '' is counted apart."""
    seen = F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(14)))
    return (seen + F.coalesce(F.max(F.when(F.col(name) == "", 1)), F.lit(0))).cast("double")


# What stands for characters that would end a value or a line. The backslash comes first when
# writing and last when reading, so that every backslash of a written value starts a code.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"), ("|", "\\p"))
_NULL = "\\0"


def escape_text(value: Column) -> Column:
    """The value without line breaks and ``|``; NULL becomes a code of its own."""
    text = value.cast("string")
    for raw, code in _ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(code))
    return F.coalesce(text, F.lit(_NULL))


def unescape_text(text: Column) -> Column:
    """What :func:`escape_text` was given, as text."""
    value = text
    for raw, code in reversed(_ESCAPES):
        value = F.replace(value, F.lit(code), F.lit(raw))
    return F.when(text != _NULL, value)
