"""Properties that hold whatever the data, and checks on the physical plans."""

import pytest

import adpulse.plans.adlog as adlog
import adpulse.plans.audiences as audiences
import adpulse.plans.bids as bids
import adpulse.plans.ctr as ctr
import adpulse.plans.features as features
import adpulse.plans.fraud as fraud
import adpulse.plans.models as models
import adpulse.plans.requests as requests
from adpulse.operators.samples import (distinct_clicks, first_impressions, label_impressions,
                                       valid_impressions)
from tests.compare import spark_rows


def test_fixed_one_hot_blocks_sum_to_one(spark, odd):
    widths = [len(v) + 1 for _, v in features.FIXED_VOCABULARIES]
    for row in features.fixed_one_hot(spark, odd).collect():
        digits = [int(d) for d in row.onehot.split(",")]
        assert len(digits) == sum(widths) == 51
        start = 0
        for w in widths:
            assert sum(digits[start:start + w]) == 1
            start += w


def test_fitted_one_hot_has_one_slot_set(spark, odd):
    for row in features.fitted_one_hot(spark, odd).collect():
        assert sum(row.dt_vec) == 1.0 and row.dt_vec[row.dt_index] == 1.0
        assert sum(row.nt_vec) == 1.0 and row.nt_vec[row.nt_index] == 1.0


def test_roc_rates_never_rise(spark, odd):
    points = sorted((r.threshold, r.tpr, r.fpr) for r in models.roc_points(spark, odd).collect())
    for (_, t1, f1), (_, t2, f2) in zip(points, points[1:]):
        assert t2 <= t1 and f2 <= f1


def test_labelling_keeps_impression_rows(spark, odd):
    shows = spark.read.parquet(f"{odd}/impressions.parquet")
    clicks = spark.read.parquet(f"{odd}/ad_clicks.parquet")
    first = first_impressions(valid_impressions(shows))
    assert label_impressions(first, distinct_clicks(clicks)).count() == first.count()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        narrow = {name: spark_rows(fn(spark, sf0001)) for name, fn in [
            ("samples", ctr.click_samples), ("ranking", audiences.slot_audience_ranking),
            ("indices", features.category_indices), ("histogram", models.bin_label_histogram)]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert narrow["samples"] == spark_rows(ctr.click_samples(spark, sf0001))
    assert narrow["ranking"] == spark_rows(audiences.slot_audience_ranking(spark, sf0001))
    assert narrow["indices"] == spark_rows(features.category_indices(spark, sf0001))
    assert narrow["histogram"] == spark_rows(models.bin_label_histogram(spark, sf0001))


PLANNED = [ctr.click_samples, ctr.daily_channel_click_rate, adlog.labelled_ad_log,
           adlog.topic_label_report, requests.slot_url_class_report, requests.request_keyword_flags,
           audiences.keyword_click_audience, fraud.timing_rate_blocklist, bids.province_lookup,
           bids.missing_value_fill, features.fixed_one_hot, models.roc_points]


@pytest.mark.parametrize("fn", PLANNED, ids=lambda f: f.__name__)
def test_plans_have_no_cartesian_product_or_python(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = bids.region_prefix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<region:string>" in plan
    plan = audiences.keyword_click_audience(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(msg,app_noticeUrl_click)" in plan


def test_hash_is_the_only_python_step(spark, sf0001):
    plan = bids.hashed_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
