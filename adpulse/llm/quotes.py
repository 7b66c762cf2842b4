"""Conversations from messages that quote each other with ``>`` marks.

A reply repeats what it answers at quote level one, and what that message
answered at level two. The paragraphs of each level are normalised and hashed.
A message's parent is an earlier one whose own words have a paragraph that the
reply quotes; the level-two quote decides between several. Conversations are
then the trees of replies, in order, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.session import materialize

_MARKS = r"^\s*((?:>\s?)*)"
_STRETCHES = 4096
_ANY, _NOTHING = 0, 1  # stand for whatever a message quotes, and for no quote


def _passage(level: int) -> Column:
    """The lines of one quote level, joined; empty if there are none."""
    return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["words"]), "\n")


def _keys(level: int) -> Column:
    """Length and hash of each paragraph of one quote level, and of all of them together.

    Case, punctuation and white space don't count. Blank lines and lines of other levels end a paragraph.
    """
    lines = F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["words"]).otherwise("")), "\n")
    letters = F.transform(F.split(F.lower(lines), r"\n\s*\n"), lambda p: F.regexp_replace(p, r"[^\p{L}\p{N}]+", ""))
    both = F.flatten(F.transform(F.array(letters), lambda ps: F.array_append(ps, F.array_join(ps, ""))))
    return F.transform(F.array_distinct(F.filter(both, lambda p: p != "")),
                       lambda p: F.struct(F.length(p).alias("length"), F.xxhash64(p).alias("hash")))


def _pairs(messages: DataFrame, words: str, quote: str, original: bool) -> DataFrame:
    """One row per paragraph of ``words`` and paragraph of ``quote``, and one per paragraph of ``words`` alone."""
    def standing(length: int, hashed: int) -> Column:
        return F.struct(F.lit(length).alias("length"), F.lit(hashed).cast("long").alias("hash"))
    quotes = F.array_append(F.when(F.size(quote) == 0, F.array(standing(1, _NOTHING))).otherwise(F.col(quote)), standing(0, _ANY))
    return (messages.select("id", F.explode(words).alias("w"), quotes.alias("quotes"))
            .select("id", "w", F.explode("quotes").alias("q"))
            .select("id", F.xxhash64("w.hash", "q.hash").alias("k"), F.struct("w.length", F.col("q.length").alias("quote")).alias("fit"),
                    F.lit(original).alias("original")))


def _parents(messages: DataFrame) -> DataFrame:
    """Each reply's ``id`` and ``parent``: the earlier message that shares the longest paragraph with its quote.

    Among equals the one that shares the longest paragraph of the nested quote
    is taken, then the latest. Places are cut into stretches, so that a text
    sent many times isn't sorted in one task: a stretch without an earlier
    match takes the last one of the stretches before.
    """
    ends = messages.agg(F.min("id").alias("a"), F.max("id").alias("b")).first()
    width = max(1, ((ends.b or 0) - (ends.a or 0)) // _STRETCHES)
    both = (_pairs(messages, "own", "quoted", True).union(_pairs(messages, "quoted", "inner", False))
            .withColumn("stretch", F.floor(F.col("id") / width)))
    known = F.when(F.col("original"), F.col("id"))
    inside = Window.partitionBy("k", "stretch").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("k").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = (both.groupBy("k", "stretch").agg(F.max(known).alias("last"))
            .select("k", "stretch", F.max("last").over(before).alias("earlier")))
    return (both.withColumn("near", F.max(known).over(inside)).where(~F.col("original"))
            .join(last, ["k", "stretch"]).select("id", "fit", F.coalesce("near", "earlier").alias("parent"))
            .where("parent is not null").groupBy("id").agg(F.max(F.struct("fit", "parent")).alias("best"))
            .select("id", "best.parent"))


def link_quotes(messages: DataFrame, key: str, text: str) -> DataFrame:
    """Each message with its place in its conversation and its own words.

    ``key`` is a whole number that grows with time. Columns: ``key``,
    ``parent_id`` (null at the start of a conversation, and where the quoted
    message is absent), ``conversation_id`` (the first message's key),
    ``depth`` (replies since then) and ``text`` without quoted lines. Ordered by
    ``conversation_id``, ``depth`` and ``key``, a conversation reads in reply
    order. A null or empty text, or a null key, starts a conversation of its
    own; of rows with equal keys each stays, linked alike.
    """
    lines = F.transform(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("words")))
    parsed = messages.select(F.col(f"`{key}`").cast("long").alias("id"), lines.alias("lines"))
    levels = materialize(parsed.select("id", _passage(0).alias("text"),
                                       *(_keys(n).alias(c) for n, c in enumerate(("own", "quoted", "inner")))))
    distinct = levels.where("id is not null").select("id", "own", "quoted", "inner").distinct()
    parents = materialize(_parents(distinct))

    # Every round doubles the number of replies that a jump towards the first message spans.
    jumps = materialize(distinct.select("id").distinct().join(parents, "id", "left").select(
        "id", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")))
    jumps = jumps.withColumn("open", F.col("depth") > 0)
    while not jumps.where("open").isEmpty():
        above = jumps.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = jumps.where("open").join(above, "top").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("open"))
        jumps = materialize(jumps.where("not open").select("id", "top", "depth", "open").union(further))
    jumps = jumps.drop("open")
    return (levels.select("id", "text").join(jumps, "id", "left").join(parents, "id", "left")
            .select(F.col("id").alias(key), F.col("parent").alias("parent_id"),
                    F.coalesce("top", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.btrim("text", F.lit(" \n\r\t")).alias("text")))
