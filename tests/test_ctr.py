from adpulse.plans import ctr, sql_statement
from adpulse.schemas import SAMPLE_COLUMNS
from tests.compare import assert_same, duck_connection


def test_click_samples_matches_sql(spark, sf001):
    df = ctr.click_samples(spark, sf001)
    assert df.columns == SAMPLE_COLUMNS
    assert_same(df, duck_connection(sf001), sql_statement("click_samples"))


def test_click_samples_odd_rows(spark, odd):
    assert_same(ctr.click_samples(spark, odd), duck_connection(odd),
                sql_statement("click_samples"))


def test_daily_channel_click_rate(spark, sf001):
    assert_same(ctr.daily_channel_click_rate(spark, sf001), duck_connection(sf001),
                sql_statement("daily_channel_click_rate"))
