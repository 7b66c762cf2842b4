"""Topic dictionaries: parsing, per-row topic classification and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import split_trimmed

TOPIC_SEPARATOR = "："   # U+FF1A between topic id and keywords
KEYWORD_SEPARATOR = "、"  # U+3001 between keywords


def parse_topic_dictionary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines ``<id>：<kw>、<kw>...`` to one (topic_id, keyword) row per keyword."""
    line = F.col(line_col)
    topic = F.substring_index(line, TOPIC_SEPARATOR, 1).try_cast("int")
    words = F.expr(f"substr({line_col}, instr({line_col}, '{TOPIC_SEPARATOR}') + 1)")
    return (lines.where(line.contains(TOPIC_SEPARATOR))
            .select(topic.alias("topic_id"),
                    F.explode(split_trimmed(words, KEYWORD_SEPARATOR)).alias("keyword"))
            .where(F.col("topic_id").isNotNull() & (F.col("keyword") != ""))
            .distinct())


def topic_code(topic: Column, label: Column) -> Column:
    """Topic zero-padded to at least two digits, followed by the label."""
    return F.concat(F.format_string("%02d", topic), label.cast("string"))


def _text_topics(texts: DataFrame, dictionary: DataFrame, text_col: str) -> DataFrame:
    """(text, topic_id) for every dictionary topic with a keyword inside the text.

    Each distinct text is cut into its substrings of the keyword lengths in
    the dictionary, and the substrings are equi-joined with the keywords, so
    no keyword list is compiled into an expression or sent whole anywhere.
    """
    lengths = sorted(r[0] for r in dictionary.select(F.length("keyword")).distinct().collect())
    t = F.col(text_col)
    if not lengths:
        return texts.select(t, F.lit(None).cast("int").alias("topic_id")).where(F.lit(False))

    def substrings(n: int):
        starts = F.sequence(F.lit(1), F.greatest(F.length(t) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.when(F.length(t) >= n, F.substring(t, i, F.lit(n))))
    pieces = [substrings(n) for n in lengths]
    subs = (texts.select(t.alias("_text"), F.explode(F.array_distinct(F.flatten(F.array(*pieces))))
                         .alias("keyword"))
            .where(F.col("keyword").isNotNull()))
    words = dictionary.select("topic_id", "keyword").distinct()
    return (subs.join(words, "keyword").select(F.col("_text").alias(text_col), "topic_id")
            .distinct())


def lowest_topic_by_join(rows: DataFrame, dictionary: DataFrame, text: str = "_topic_text") -> DataFrame:
    """Adds ``topic``: the lowest topic with a keyword in column ``text``, else 0."""
    texts = rows.select(text).where(F.col(text).isNotNull()).distinct()
    lowest = (_text_topics(texts, dictionary, text).groupBy(text)
              .agg(F.min("topic_id").alias("topic")))
    return (rows.join(lowest, text, "left")
            .withColumn("topic", F.coalesce(F.col("topic"), F.lit(0))))


def tag_topics(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``topic``: the lowest topic with a keyword in title and description, else 0."""
    text = F.concat(F.col("title"), F.coalesce(F.col("desc"), F.lit("")))
    return lowest_topic_by_join(rows.withColumn("_topic_text", text), dictionary).drop("_topic_text")


def device_interests(rows: DataFrame, dictionary: DataFrame, runs: Column | None = None) -> DataFrame:
    """(imei, topic, label) per topic that a device saw; ``label`` is 1 if it ever clicked.

    ``runs``, an array of the dates that a row counts for, gives the interests
    of each date, named in a first column ``as_of``.
    """
    tagged = tag_topics(rows, dictionary)
    if runs is None:
        return tagged.groupBy("imei", "topic").agg(F.max("label").alias("label"))
    return tagged.withColumn("as_of", F.explode(runs)).groupBy("as_of", "imei", "topic").agg(F.max("label").alias("label"))


def profiles_from_dictionary(rows: DataFrame, dictionary: DataFrame, runs: Column | None = None) -> DataFrame:
    """Per device, one code per topic seen, a click beating a view; sorted codes and a line.

    Input columns: imei, title, desc, label. Each distinct text is classified
    once, whatever the size of the dictionary and the number of ``runs``
    (:func:`device_interests`), each of which has profiles of its own.
    """
    codes = (device_interests(rows, dictionary, runs).groupBy(*(["imei"] if runs is None else ["as_of", "imei"]))
             .agg(F.sort_array(F.collect_list(topic_code(F.col("topic"), F.col("label"))))
                  .alias("codes")))
    return codes.withColumn("line", F.concat(F.col("imei"), F.lit(":"), F.array_join("codes", ",")))


def topic_counts_from_dictionary(rows: DataFrame, dictionary: DataFrame,
                                 columns: tuple[str, ...] = ("title", "desc")) -> DataFrame:
    """Rows per (topic_id, label) for a dictionary table of any size.

    It groups interchangeable rows (same texts and label) first,
    then unites the topics each text column matches, so a row counts once per topic.
    """
    groups = rows.groupBy(*columns, "label").agg(F.count(F.lit(1)).alias("_n"))
    texts = None
    for c in columns:
        part = groups.select(F.col(c).alias("_t")).where(F.col("_t").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    matched = _text_topics(texts.distinct(), dictionary, "_t")
    hits = None
    for c in columns:
        part = groups.join(matched, groups[c] == matched["_t"]).select(*columns, "label", "_n", "topic_id")
        hits = part if hits is None else hits.unionByName(part)
    per_group = hits.distinct()
    return (per_group.groupBy("topic_id", "label").agg(F.sum("_n").cast("bigint").alias("rows"))
            .select(F.col("topic_id").cast("int"), F.col("label").cast("int"), "rows"))
