import pytest

from adpulse.operators.binning import chi_merge
from adpulse.plans import features, models, sql_statement
from tests.compare import assert_same, duck_connection

SQL_QUERIES = {
    "category_indices": features.category_indices,
    "fitted_one_hot": features.fitted_one_hot,
    "expanded_one_hot_text": features.expanded_one_hot_text,
    "fixed_one_hot": features.fixed_one_hot,
    "indexed_feature_vectors": features.indexed_feature_vectors,
    "one_hot_feature_vectors": features.one_hot_feature_vectors,
    "fixed_edge_bins": models.fixed_edge_bins,
    "positive_probability": models.positive_probability,
    "score_segments": models.score_segments,
    "score_segment_click_rate": models.score_segment_click_rate,
    "confusion_metrics": models.confusion_metrics,
    "daily_confusion_metrics": models.daily_confusion_metrics,
    "roc_points": models.roc_points,
    "bin_label_histogram": models.bin_label_histogram,
}


def test_index_joins_do_not_move_the_bids(spark, sf001):
    """Index tables are planned by their own size, also where a broadcast may hold only 100 kB."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")
    try:
        for query in (features.fitted_one_hot, features.expanded_one_hot_text):
            plan = query(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(limit, before)


def test_chi_merge_hand_case():
    hist = [(1.0, 5, 10), (2.0, 6, 10), (3.0, 9, 10), (4.0, 1, 10)]
    assert chi_merge(hist, 3, 0.5) == [2.0, 3.0, 4.0]
    assert chi_merge(hist, 2, 0.5) == [3.0, 4.0]
    assert chi_merge(hist, 4, 0.5) == [1.0, 2.0, 3.0, 4.0]


def test_chi_merge_cut_points_follow_histogram(spark, sf001):
    hist = models.bin_label_histogram(spark, sf001).collect()
    total = sum(r["total"] for r in hist)
    rate = sum(r["bad"] for r in hist) / total
    want = chi_merge([(r["bin"], r["bad"], r["total"]) for r in hist], 5, rate)
    got = [r["cut"] for r in models.chi_merge_cut_points(spark, sf001).orderBy("position").collect()]
    assert got == want and len(got) == 5


def test_floor_price_bin_report_partitions_kept_rows(spark, sf001):
    report = models.floor_price_bin_report(spark, sf001).collect()
    con = duck_connection(sf001)
    kept = con.execute("SELECT count(*), sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) FROM scored_requests "
                       "WHERE floor_price >= 0 AND label IS NOT NULL").fetchone()
    assert sum(r["rows"] for r in report) == kept[0]
    assert sum(r["bad"] for r in report) == kept[1]
    cuts = [r["cut"] for r in models.chi_merge_cut_points(spark, sf001).collect()]
    assert sorted(r["cut"] for r in report) == sorted(cuts)
    for r in report:
        lo = max([c for c in cuts if c < r["cut"]], default=-1.0)
        n = con.execute(f"SELECT count(*) FROM scored_requests WHERE label IS NOT NULL AND floor_price >= 0 "
                        f"AND floor_price > {lo} AND floor_price <= {r['cut']}").fetchone()[0]
        assert n == r["rows"]


def test_approx_bin_edges_within_rank_slack(spark, sf001):
    con = duck_connection(sf001)
    values = [v for (v,) in con.execute(
        "SELECT DISTINCT floor_price FROM scored_requests WHERE floor_price >= 0 AND label IS NOT NULL "
        "ORDER BY 1").fetchall()]
    n = len(values)
    edges = sorted((r["i"], r["edge"]) for r in models.approx_bin_edges(spark, sf001).collect())
    if n <= 100:
        assert edges == [(i + 1, v) for i, v in enumerate(values)]
    else:
        assert [i for i, _ in edges] == list(range(1, 100))
        for i, e in edges:
            assert e in values and abs(values.index(e) - (i * n) // 100) <= 0.01 * n
        assert all(a[1] <= b[1] for a, b in zip(edges, edges[1:]))


def test_sample_index_hash_is_23_bits(spark, sf0001):
    rows = features.sample_index_hash(spark, sf0001).select("sample_index").collect()
    assert rows and all(0 <= r[0] < 2 ** 23 for r in rows)


def test_rank_edge_paths_on_many_distinct_values(spark):
    from tests.conftest import data_dir
    root = str(data_dir() / "sf0.1")  # the only table set with more than 100 distinct floor prices
    con = duck_connection(root)
    assert_same(models.bin_label_histogram(spark, root), con, sql_statement("bin_label_histogram"))
    bins = models.bin_label_histogram(spark, root).collect()
    assert len(bins) <= 100 and max(r["bin"] for r in bins) == 1e11
    values = [v for (v,) in con.execute(
        "SELECT DISTINCT floor_price FROM scored_requests WHERE floor_price >= 0 AND label IS NOT NULL "
        "ORDER BY 1").fetchall()]
    n = len(values)
    assert n > 100
    edges = sorted((r["i"], r["edge"]) for r in models.approx_bin_edges(spark, root).collect())
    assert [i for i, _ in edges] == list(range(1, 100))
    for i, e in edges:
        assert e in values and abs(values.index(e) - (i * n) // 100) <= 0.01 * n
    cuts = [r["cut"] for r in models.chi_merge_cut_points(spark, root).orderBy("position").collect()]
    assert len(cuts) == 5 and cuts == sorted(cuts) and cuts[-1] == 1e11
