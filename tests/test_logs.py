import pytest

from adpulse.plans import adlog, audiences, sql_statement, requests
from adpulse.schemas import LABELLED_LOG_COLUMNS
from tests.compare import assert_same, duck_connection

SQL_QUERIES = {
    "labelled_ad_log": adlog.labelled_ad_log,
    "interest_profiles": adlog.interest_profiles,
    "topic_label_report": adlog.topic_label_report,
    "ad_price_buckets": adlog.ad_price_buckets,
    "first_ad_report": requests.first_ad_report,
    "request_slot_devices": requests.request_slot_devices,
    "request_keyword_flags": requests.request_keyword_flags,
    "keyword_inventory_report": requests.keyword_inventory_report,
    "slot_url_class_report": requests.slot_url_class_report,
    "keyword_impression_count": requests.keyword_impression_count,
    "sensitive_ad_report": requests.sensitive_ad_report,
    "keyword_click_audience": audiences.keyword_click_audience,
    "slot_audience_ranking": audiences.slot_audience_ranking,
    "page_view_user_labels": audiences.page_view_user_labels,
}


def test_labelled_log_columns(spark, sf0001):
    assert adlog.labelled_ad_log(spark, sf0001).columns == LABELLED_LOG_COLUMNS


def test_approx_slot_audience(spark, sf001):
    got = {r["code_id"]: r["devices"] for r in audiences.approx_slot_audience(spark, sf001).collect()}
    exact = {r["code_id"]: r["devices"]
             for r in audiences.slot_audience_ranking(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reject_reports(spark, request, tables):
    root = request.getfixturevalue(tables)
    con = duck_connection(root)
    assert_same(adlog.ad_log_rejects(spark, root), con, sql_statement("ad_log_rejects"))
    assert_same(requests.request_log_rejects(spark, root), con, sql_statement("request_log_rejects"))


def test_busy_site_hours(spark, sf001):
    from adpulse.plans import fraud
    assert_same(fraud.busy_site_hours(spark, sf001), duck_connection(sf001),
                sql_statement("busy_site_hours"))


def test_positional_log(spark):
    from adpulse.operators.logs import parse_positional_log
    df = spark.createDataFrame([("a||null||c",), ("a||b",), ("x||||z",)], "line string")
    got = [tuple(r) for r in parse_positional_log(df, ["f1", "f2", "f3"], null_token="null").collect()]
    assert sorted(got, key=str) == sorted([("a", None, "c"), ("x", "", "z")], key=str)


def test_topics_of_long_and_empty_dictionaries(spark):
    from adpulse.operators.topics import profiles_from_dictionary, topic_counts_from_dictionary
    rows = spark.createDataFrame([("dev1", "a word4999 here", None, 1), ("dev1", "nothing", "word1 too", 0)],
                                 "imei string, title string, desc string, label int")
    words = spark.range(5000).selectExpr("7 as topic_id", "concat('word', id) as keyword")
    assert [r.line for r in profiles_from_dictionary(rows, words).collect()] == ["dev1:071"]
    assert {(r.topic_id, r.label, r.rows) for r in topic_counts_from_dictionary(rows, words).collect()} == {
        (7, 0, 1), (7, 1, 1)}
    none = words.where("false")
    assert [r.line for r in profiles_from_dictionary(rows, none).collect()] == ["dev1:001"]
    assert topic_counts_from_dictionary(rows, none).count() == 0


def test_long_keyword_lists_compile(spark):
    from adpulse.functions.text import contains_any
    df = spark.createDataFrame([("has word1999 in it",), ("none",), (None,)], "t string")
    assert [r[0] for r in df.select(contains_any([df.t], [f"word{i}" for i in range(1000, 3000)])).collect()] == [
        True, False, False]



def test_request_lines_are_parsed_once(spark, sf0001):
    def parses(words):
        plan = requests.keyword_impression_count(spark, sf0001, words)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("from_json")
    assert parses(["a"]) == parses([f"w{i}" for i in range(40)]) <= 4
