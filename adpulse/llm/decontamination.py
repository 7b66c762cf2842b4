"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of a benchmark item's template are looked up in all documents. A
passage counts if its placeholders were filled consistently: equal values of
the item must have become equal values of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize

WINDOW = 8
MIN_LITERAL = 4
BROADCAST_ROWS = 500_000

# Units of measurement and currency that may follow a number.
UNITS = ("%|°|€|$|£|mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|ms|min|h|hours|hour|minutes|minute|seconds|second|days|day|weeks|"
         "week|months|month|years|year|miles|mile|feet|foot|inches|inch|pounds|pound|dollars|dollar|cents|cent|euros|"
         "euro|meters|meter|metres|metre|kilometers|kilometres|grams|gram|kilograms|kilogram|liters|litres|liter|litre")
_UNIT = "|".join("\\" + u if u in "$" else u for u in UNITS.split("|"))
_NUMBER = rf"(\d+(?:[.,]\d+)*)(?:\s?({_UNIT})(?![\p{{L}}\p{{N}}]))?"
_NAME = r"\p{Lu}(?=\p{Ll})(?<=[\p{Ll}\p{N},;:] .)"
_BETWEEN = r"(?:(?![.,]\d)[^\p{L}\p{N}#@~])+"
_MARKS = "[#@~]"


def _marked(text: Column) -> Column:
    """Lower-case words with single spaces; ``#`` before a number, ``~`` before its unit, ``@`` before a name.

    A name is a capitalised word inside a sentence; words all in capitals aren't names.
    """
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), _NUMBER, " #$1 ~$2 ")
    names = F.regexp_replace(numbers, _NAME, "@$0")
    return F.btrim(F.regexp_replace(F.lower(names), _BETWEEN, " "))


def _template(marked: Column) -> Column:
    return F.split(F.regexp_replace(marked, f"({_MARKS})[^ ]*", "$1"), " ")


def _windows(df: DataFrame, template: Column, *keep: str, shorter: tuple[int, ...] = ()) -> DataFrame:
    """One row per window of ``WINDOW`` template words: its start ``at``, its ``hash`` and its number of ordinary words.

    With ``shorter``, also one row per window of each of these lengths.
    """
    least = min((WINDOW, *shorter))
    shifted = [F.slice(template, i + 1, F.greatest(F.size(template) - (least - 1), F.lit(0))).alias(f"w{i}")
               for i in range(WINDOW)]
    rows = df.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    words = [F.col(f"w.w{i}") for i in range(WINDOW)]
    literal = sum((F.when(w.rlike(f"^{_MARKS}"), 0).otherwise(1) for w in words), F.lit(0))
    if not shorter:
        return rows.select(*keep, "at", F.xxhash64(*words).alias("hash"), literal.alias("literal"))
    hashes = F.array(*(F.when(words[n - 1].isNotNull(), F.xxhash64(*words[:n])) for n in (*shorter, WINDOW)))
    return rows.select(*keep, "at", F.explode(hashes).alias("hash"), literal.alias("literal")).where("hash is not null")


def _wanted(items: DataFrame) -> tuple[DataFrame, tuple[int, ...]]:
    """The windows to look up for each item, and the lengths of those shorter than ``WINDOW``.

    An item without a window of ``MIN_LITERAL`` ordinary words is ``whole``: it
    has one row, for its window with the most ordinary words or, if it is
    shorter than a window, for all its words.
    """
    columns = ["item", "version", "length", F.col("at").alias("item_at"), "hash"]
    windows = materialize(_windows(items, F.col("template"), "item", "version", "length"))
    usable = windows.where(F.col("literal") >= MIN_LITERAL).select(*columns, F.lit(False).alias("whole"))
    rest = items.join(usable.select("item", "version").distinct(), ["item", "version"], "left_anti")
    best = (windows.join(rest.select("item", "version"), ["item", "version"]).groupBy("item", "version", "length")
            .agg(F.max(F.struct("literal", "at", "hash")).alias("b")).select("item", "version", "length", "b.at", "b.hash"))
    short = rest.where(F.col("length") < WINDOW).select(
        "item", "version", "length", F.lit(0).alias("at"),
        F.xxhash64(*(F.get("template", F.lit(i)) for i in range(WINDOW))).alias("hash"))
    wanted = materialize(usable.union(best.union(short).select(*columns, F.lit(True).alias("whole"))))
    lengths = wanted.where(F.col("length") < WINDOW).select("length").distinct().collect()
    return wanted, tuple(sorted(r.length for r in lengths))


def _filled(passage: Column) -> Column:
    """The passage with its ``pairs``: each placeholder asked for, and what is written there.

    Where several shifts cover a placeholder, the one nearest to the passage's own counts.
    """
    def written(i: Column) -> Column:
        covering = F.filter(passage["runs"], lambda r: i.between(r["first"], r["last"]))
        nearest = F.array_min(F.transform(covering, lambda r: F.struct(F.abs(r["shift"] - passage["shift"]), r["shift"].alias("shift"))))
        return F.get("written", i + nearest["shift"])
    places = F.filter(F.sequence(F.lit(0), F.size("asked") - 1), lambda i: F.col("asked")[i].rlike(f"^{_MARKS}")
                      & F.exists(passage["runs"], lambda r: i.between(r["first"], r["last"])))
    pairs = F.transform(places, lambda i: F.struct(F.col("asked")[i].alias("asked"), written(i).alias("written")))
    return F.struct(passage["share"].alias("share"), passage["shift"].alias("shift"), F.size(places).alias("slots"),
                    F.array_distinct(pairs).alias("pairs"))


def _judged(passage: Column) -> Column:
    """Whether the passage ``fits`` the item, and whether all placeholders are the ``same``."""
    same = ~F.exists(passage["pairs"], lambda p: ~p["asked"].eqNullSafe(p["written"]))
    consistent = F.size(passage["pairs"]) == F.size(F.array_distinct(F.transform(passage["pairs"], lambda p: p["asked"])))
    entire = ((passage["shift"] >= 0) & (same | F.exists("template", lambda w: ~w.rlike(f"^{_MARKS}")))
              & (F.slice("found", F.greatest(passage["shift"], F.lit(0)) + 1, F.size("template")) == F.col("template")))
    return F.struct((consistent & (~F.col("whole") | entire)).alias("fits"), passage["share"].alias("share"),
                    same.alias("same"), passage["slots"].alias("slots"))


def contaminated(documents: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", doc_text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", min_share: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item whose template it contains.

    Columns: ``doc_key``, ``item_key``, ``share`` (of the item's windows found in
    one passage, at least ``min_share``), ``slots`` (placeholders compared) and
    ``changed`` (whether any was filled differently). Words may be inserted or
    removed within a passage, up to half of the item's length. Passages filled
    inconsistently don't count; of the others the one with the largest share is
    returned, and among equals one that is unchanged.

    Windows with fewer than ``MIN_LITERAL`` ordinary words are not searched. An
    item that has no others is found where its whole template occurs, and if
    it consists of placeholders only, where they are unchanged. Rows with a
    null key or text match nothing, and repeated rows count once.
    """
    items = benchmark.select(F.col(f"`{item_key}`").alias("item"), _marked(F.col(f"`{item_text}`")).alias("words"))
    items = materialize(items.where("item is not null and words <> ''").distinct().select(
        "item", F.xxhash64("words").alias("version"), F.split("words", " ").alias("asked"),
        _template(F.col("words")).alias("template")).withColumn("length", F.size("template")))
    wanted, shorter = _wanted(items)
    small = wanted.count() <= BROADCAST_ROWS
    totals = wanted.groupBy("item", "version", "length", "whole").agg(F.count(F.lit(1)).alias("windows"))

    texts = documents.select(F.col(f"`{doc_key}`").alias("doc"), F.col(f"`{doc_text}`").alias("body")).where(
        "doc is not null and body is not null")
    searched = _windows(texts.select("doc", _template(_marked(F.col("body"))).alias("t")), F.col("t"), "doc", shorter=shorter)
    looked_up = wanted.select("item", "version", "item_at", "hash")
    found = (searched.select("doc", "at", "hash").join(F.broadcast(looked_up) if small else looked_up, "hash")
             .groupBy("doc", "item", "version", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("hits"))
             .join(F.broadcast(totals) if small else totals, ["item", "version"]))
    # Each inserted or removed word moves the rest of a passage by one. Less than half an item apart, two shifts
    # belong to one passage; copies that follow each other are further apart.
    run = F.struct("shift", F.when(F.col("whole"), 0).otherwise(F.array_min("hits")).alias("first"),
                   F.when(F.col("whole"), F.col("length") - 1).otherwise(F.array_max("hits") + (WINDOW - 1)).alias("last"))
    near = ("over (partition by doc, item, version order by cast(shift as double) / length"
            " range between 0.5D preceding and 0.5D following)")
    passages = (found.withColumn("run", run)
                .withColumn("runs", F.when(F.col("whole"), F.array("run")).otherwise(F.expr(f"collect_list(run) {near}")))
                .withColumn("share", F.when(F.col("whole"), 1.0).otherwise(
                    F.size(F.array_distinct(F.flatten(F.expr(f"collect_list(hits) {near}")))) / F.col("windows")))
                .where(F.col("share") >= min_share)
                .groupBy("doc", "item", "version", "whole")
                .agg(F.collect_list(F.struct("share", "shift", "runs")).alias("passages")))
    passages = materialize(passages)

    # The words of each document are split before the join, so that they are split once and not per placeholder.
    marked = _marked(F.col("body"))
    leaking = (texts.join(passages.select("doc").distinct(), "doc", "left_semi")
               .select("doc", F.split(marked, " ").alias("written"), _template(marked).alias("found")))
    words = items.select("item", "version", "asked", "template")
    pairs = leaking.join(passages, "doc").join(F.broadcast(words) if small else words, ["item", "version"])
    fitting = F.filter(F.transform(F.transform("passages", _filled), _judged), lambda p: p["fits"])
    return (pairs.select("doc", "item", F.array_max(F.transform(
                fitting, lambda p: F.struct(p["share"].alias("share"), p["same"].alias("same"), p["slots"].alias("slots"))))
                .alias("best")).where("best is not null")
            .groupBy("doc", "item").agg(F.max("best").alias("best"))
            .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), "best.share", "best.slots",
                    (~F.col("best.same")).alias("changed")))
