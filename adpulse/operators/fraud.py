"""Fraudulent-app detection from bid traffic.

Three signals:

* audience overlap: an app whose devices are largely another app's devices;
* timing regularity: devices that hit an app at machine-regular intervals;
* stale metadata: apps without a name or without an update this year.

All of them start from "busy" apps, those with more bids than a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialize

TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
SHARED_BY = 200  # a device of more apps isn't searched app by app
BUCKET_SECONDS = 3600  # a (device, app, hour) window holds at most 3,600 distinct seconds


def busy_sites(bids: DataFrame, threshold: int) -> DataFrame:
    """Sites with strictly more than ``threshold`` rows (repeats counted)."""
    return (bids.groupBy("site").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > threshold).select("site"))


def keep_busy_sites(rows: DataFrame, busy: DataFrame) -> DataFrame:
    """Rows of busy sites; meant for results with few rows per site.

    Joining the bids themselves by site would bring all bids of a hot app, and
    every later step by (device, site), into one task.
    """
    return rows.join(busy, "site", "left_semi")


def device_site_edges(bids: DataFrame, device: str = "deviceid") -> DataFrame:
    """Distinct (device, site) edges with a non-null device (placeholders kept)."""
    return (bids.where(F.col(device).isNotNull())
            .select(F.col(device).alias("device"), "site").distinct())


def busy_site_edges(bids: DataFrame, threshold: int, device: str = "deviceid") -> DataFrame:
    """Distinct (device, site) edges of sites with more than ``threshold`` rows, in one scan.

    Rows are first counted per (site, device), NULL devices included, so the
    busy test and the edges come from the same partial aggregate.
    """
    pairs = bids.groupBy("site", device).agg(F.count(F.lit(1)).alias("_n"))
    busy = (pairs.groupBy("site").agg(F.sum("_n").alias("_rows"))
            .where(F.col("_rows") > threshold).select("site"))
    return (pairs.where(F.col(device).isNotNull()).join(busy, "site", "left_semi")
            .select(F.col(device).alias("device"), "site"))


def site_audience(edges: DataFrame) -> DataFrame:
    """Distinct devices per site."""
    return edges.groupBy("site").agg(F.count(F.lit(1)).alias("audience"))


def _need(cover: float):
    return F.ceil(F.col("audience") * F.lit(cover)).cast("bigint")


def _prefix_cuts(graph: DataFrame) -> DataFrame:
    """(site, need, cut_degree): the rarest devices of a site, of which every covering site has one.

    ``graph`` has columns site, device, audience, degree and need. The cut lies
    at a degree boundary, which may only enlarge the set.
    """
    running = Window.partitionBy("site").orderBy("degree").rowsBetween(Window.unboundedPreceding, 0)
    return (graph.groupBy("site", "audience", "need", "degree").agg(F.count(F.lit(1)).alias("k"))
            .withColumn("reached", F.sum("k").over(running))
            .where(F.col("reached") > F.col("audience") - F.col("need"))
            .groupBy("site", "need").agg(F.min("degree").alias("cut_degree")))


def _covered(probes: DataFrame, others: DataFrame, rest: DataFrame, held: DataFrame) -> DataFrame:
    """(site, need) of sites of which another site has at least ``need`` devices.

    Every covering site has one of ``probes`` (site, device, need). The join
    that finds it among ``others`` (other, device, size) also counts how many
    of them it has. The site's further devices, ``rest`` (site, device), are
    looked up in ``held`` (other, device) only where they can make up for what
    is missing.
    """
    pair = ["site", "need", "other"]
    found = (probes.join(others, "device").where((F.col("site") != F.col("other")) & (F.col("size") >= F.col("need")))
             .groupBy(*pair).agg(F.count(F.lit(1)).alias("shared")))
    left = rest.groupBy("site").agg(F.count(F.lit(1)).alias("left"))
    short = found.where("shared < need").join(left, "site").where("shared + left >= need").drop("left")
    more = (short.join(rest, "site").join(held, ["other", "device"], "left_semi")
            .groupBy(*pair, "shared").agg(F.count(F.lit(1)).alias("more")).where("shared + more >= need"))
    return found.where("shared >= need").select("site", "need").union(more.select("site", "need")).distinct()


def overlap_blocklist(edges: DataFrame, cover: float = 0.5, shared_by: int = SHARED_BY) -> DataFrame:
    """Sites covered by another site, as :func:`overlap_pairs` defines it.

    Only one covering site has to exist, so devices that many sites share are
    settled without pairing those sites:

    * Where one common device is enough, the device's degree decides.
    * Devices of more than ``shared_by`` sites are *heavy*. A covering site
      shares either one of the rare (light) devices, which are counted site by
      site, or nothing but heavy ones. For the latter only the set of a site's
      heavy devices matters: sites with equal sets cover each other, and
      different sets are compared once, whatever the number of their sites.
    """
    audience = site_audience(edges).where(F.col("audience") > 1)
    graph = edges.join(audience, "site")
    degree = graph.groupBy("device").agg(F.count(F.lit(1)).alias("degree"))
    graph = materialize(graph.join(degree, "device").withColumn("need", _need(cover)))
    by_one = graph.where((F.col("need") <= 1) & (F.col("degree") > 1)).select("site").distinct()

    cuts = materialize(_prefix_cuts(graph.where(F.col("need") > 1)))
    common = graph.where(F.col("degree") > 1)
    light = common.where(F.col("degree") <= shared_by)
    heavy = common.where(F.col("degree") > shared_by).select("site", "device", "need")
    # Where the cut lies at degree 1, too few devices of the site are shared at all.
    probes = light.join(cuts.where("cut_degree > 1"), "site", "left_semi").select("site", "device", "need")
    by_light = _covered(probes, light.select(F.col("site").alias("other"), "device", F.col("audience").alias("size")),
                        heavy.drop("need"), heavy.select(F.col("site").alias("other"), "device")).select("site")
    found = by_one.union(by_light)
    if not heavy.isEmpty():
        found = found.union(_covered_by_heavy(heavy, cuts.where(F.col("cut_degree") > shared_by).select("site")))
    return found.distinct()


def _covered_by_heavy(heavy: DataFrame, asking: DataFrame) -> DataFrame:
    """Sites among ``asking`` of which another site has ``need`` or more of the heavy devices."""
    same = ["size", "h1", "h2"]  # two hashes and the size stand for a set
    sets = heavy.groupBy("site", "need").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("device").cast("decimal(38,0)")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(1), "device")).alias("h2"))
    sets = materialize(sets)
    kinds = sets.groupBy(*same).agg(F.min("site").alias("kind"), F.count(F.lit(1)).alias("sites"))
    able = materialize(sets.join(asking, "site", "left_semi").where((F.col("need") > 1) & (F.col("size") >= F.col("need")))
                       .join(kinds, same))
    edges = heavy.join(kinds.select(F.col("kind").alias("site"), F.col("size").alias("audience")), "site").drop("need")
    edges = materialize(edges.join(edges.groupBy("device").agg(F.count(F.lit(1)).alias("degree")), "device"))
    asked = able.where("sites = 1").select(F.col("kind").alias("site"), "need").distinct()
    graph = edges.join(asked, "site")
    graph = graph.join(_prefix_cuts(graph), ["site", "need"])
    others = edges.select(F.col("site").alias("other"), "device", F.col("audience").alias("size"))
    covered = _covered(graph.where(F.col("degree") <= F.col("cut_degree")).select("site", "device", "need"), others,
                       graph.where(F.col("degree") > F.col("cut_degree")).select("site", "device"),
                       others.drop("size")).withColumnRenamed("site", "kind")
    return able.where("sites > 1").select("site").union(able.join(covered, ["kind", "need"]).select("site"))


def overlap_pairs(edges: DataFrame, cover: float = 0.5) -> DataFrame:
    """(site, other, shared, audience, other_audience, share) for every covering pair.

    Site s is covered by site t when t shares at least ``cover`` of the devices of s.

    Both s and t need more than one device. The exact answer is found without
    joining every pair of sites of a device (quadratic for shared or
    placeholder devices) by prefix filtering: order devices rarest first; if
    s shares at least ``need = ceil(cover * n_s)`` devices with t, then t
    holds one of the first ``n_s - need + 1`` devices of s. Only those prefix
    devices are probed for candidate sites, and candidates are verified by
    an exact count. The prefix is cut at a device-degree boundary, which may
    only enlarge it, so no per-site sort of devices is needed.
    """
    audience = site_audience(edges).where(F.col("audience") > 1)
    graph = edges.join(audience, "site")
    degree = graph.groupBy("device").agg(F.count(F.lit(1)).alias("degree"))
    # The graph is read by five branches below; it is written once.
    graph = materialize(graph.join(degree, "device"))

    cut = _prefix_cuts(graph.withColumn("need", _need(cover)))

    probes = (graph.join(cut, "site")
              .where((F.col("degree") <= F.col("cut_degree")) & (F.col("degree") > 1))
              .select("site", "device", "need"))
    shared = graph.where(F.col("degree") > 1).select(
        F.col("site").alias("other"), "device", F.col("audience").alias("other_audience"))
    # A site with fewer devices than needed can't cover another one.
    candidates = (probes.join(shared, "device")
                  .where((F.col("site") != F.col("other")) & (F.col("other_audience") >= F.col("need")))
                  .select("site", "other").distinct())

    own = graph.where(F.col("degree") > 1).select("site", "device")
    overlap = (candidates.join(own, "site")
               .join(shared, ["other", "device"], "left_semi")
               .groupBy("site", "other").agg(F.count(F.lit(1)).alias("overlap")))
    sizes = audience.select(F.col("site").alias("other"), F.col("audience").alias("other_audience"))
    return (overlap.join(cut.select("site", "need"), "site")
            .where(F.col("overlap") >= F.col("need"))
            .join(audience, "site").join(sizes, "other")
            .select("site", "other", F.col("overlap").alias("shared"), "audience", "other_audience",
                    (F.col("overlap") / F.col("audience")).alias("share")))


def parsed_times(bids: DataFrame, device: str = "deviceid") -> DataFrame:
    """(device, site, ts) with ts in epoch seconds; unparseable times dropped."""
    ts = F.unix_timestamp(F.try_to_timestamp(F.col("time"), F.lit(TIME_FORMAT)))
    return (bids.select(F.col(device).alias("device"), "site", ts.alias("ts"))
            .where(F.col("ts").isNotNull()))


def gap_profile(times: DataFrame, keys: tuple[str, ...] = ("device", "site")) -> DataFrame:
    """Per key: rows, distinct times and distinct consecutive gaps between distinct times.

    Consecutive gaps come from the sorted distinct times of (key, hour)
    buckets, at most 3,600 seconds each, and from a window over the per-bucket
    extremes of one key (one row per hour the key was active). Neither grows
    with the number of events of a hot device or app. The distinct gaps of a
    bucket add up to less than an hour, so there are at most 84 of them.
    """
    keys = list(keys)
    by_bucket = Window.partitionBy(*keys).orderBy("bucket")
    seen = F.col("seen")
    gaps = F.transform(F.slice(seen, 2, BUCKET_SECONDS), lambda ts, i: ts - F.get(seen, i))
    buckets = (times.groupBy(*keys, F.floor(F.col("ts") / BUCKET_SECONDS).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("ts")).alias("seen"))
               .select(*keys, "bucket", "n", F.size(seen).alias("times"), F.get(seen, F.lit(0)).alias("lo"),
                       F.element_at(seen, -1).alias("hi"), F.array_distinct(gaps).alias("gaps")))
    across = F.array_compact(F.array(F.col("lo") - F.lag("hi").over(by_bucket)))
    return (buckets.withColumn("gaps", F.concat("gaps", across)).groupBy(*keys)
            .agg(F.sum("n").alias("rows"), F.sum("times").alias("distinct_times"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("gaps")))).cast("bigint").alias("distinct_gaps")))


def gap_regularity(bids: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Per (device, site): flag 1 when distinct gaps are at most ``ratio`` of the gaps.

    Gaps are taken between distinct times, so a pair needs at least one gap
    (two distinct times) and in practice three events to be flagged.
    """
    profile = gap_profile(parsed_times(bids.where(F.col("deviceid").isNotNull())))
    gaps = F.col("distinct_times") - 1
    flag = F.when((gaps >= 1) & (F.col("distinct_gaps") <= gaps * F.lit(ratio)), 1).otherwise(0)
    return profile.select("device", "site", flag.alias("flag"))


def regular_site_rate(flags: DataFrame, rate: float = 0.7) -> DataFrame:
    """Sites whose share of regular (flagged) pairs is strictly above ``rate``."""
    per_site = flags.groupBy("site").agg(F.count(F.lit(1)).alias("pairs"),
                                         F.sum("flag").cast("bigint").alias("flagged"))
    return (per_site.withColumn("rate", F.col("flagged") / F.col("pairs"))
            .where(F.col("rate") > rate))


def regular_site_vote(history: DataFrame, sample: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Each sampled row votes on its (device, app) history; a strict majority blocks the app.

    Unlike :func:`gap_regularity`, equal times are kept (they add zero gaps),
    so a lone event votes suspicious (0 <= 0).
    """
    pairs = sample.select(F.col("deviceid").alias("device"), "site").distinct()
    times = parsed_times(history).join(pairs, ["device", "site"], "left_semi")
    profile = gap_profile(times)
    gaps = F.col("rows") - 1
    distinct_gaps = F.col("distinct_gaps") + F.when(F.col("rows") > F.col("distinct_times"), 1).otherwise(0)
    verdict = profile.select(F.col("device").alias("_device"), F.col("site").alias("_site"),
                             (distinct_gaps <= gaps * F.lit(ratio)).alias("suspicious"))
    rows = sample.select("site", "deviceid", "time")
    voted = (rows.join(verdict, (F.col("deviceid") == F.col("_device"))
                       & (F.col("site") == F.col("_site")), "left")
             .select("site", "deviceid", "time",
                     F.coalesce(F.col("suspicious"), F.lit(True)).alias("suspicious")))
    tally = (voted.groupBy("site")
             .agg(F.sum(F.when(F.col("suspicious"), 1).otherwise(0)).alias("_s"),
                  F.sum(F.when(F.col("suspicious"), 0).otherwise(1)).alias("_n"))
             .select("site", (F.col("_s") > F.col("_n")).alias("site_blocked")))
    return (voted.join(tally, "site")
            .select("site", "deviceid", "time",
                    F.when(F.col("suspicious"), F.lit("suspicious")).otherwise(F.lit("normal")).alias("vote"),
                    "site_blocked"))


def stale_apps(apps: DataFrame, snapshot_day: str, year: str) -> DataFrame:
    """Apps in one daily snapshot with an empty name or no update in ``year``."""
    return (apps.where(F.col("dateline") == snapshot_day)
            .where((F.col("appname") == "") | ~F.col("recentupdatetime").startswith(year))
            .select("appid"))


def merge_blocklists(lists: dict[str, DataFrame], allow: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(appid, reason) rows of several lists, without empty or allowed app ids."""
    parts = [df.select(F.col(df.columns[0]).alias("appid"), F.lit(reason).alias("reason"))
             for reason, df in lists.items()]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    merged = merged.where(F.col("appid").isNotNull() & (F.col("appid") != ""))
    if allow:
        merged = merged.where(~F.col("appid").isin(list(allow)))
    return merged.distinct()
