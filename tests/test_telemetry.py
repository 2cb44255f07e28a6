import pytest
from compare import assert_same

from tagtrail.operators.telemetry import SQL
from tagtrail.plans import jobs


@pytest.mark.parametrize("name", sorted(SQL))
def test_telemetry_jobs_match_sql(spark, medium, name):
    assert_same(getattr(jobs, name)(spark, medium), medium, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_telemetry_jobs_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


def test_js_rounding(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (-0.4,), (0.5,), (1.49,)], "x double")
    from tagtrail.functions.web import js_round
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(js_round(F.col("x"))).collect()]
    assert got == [3, -2, 0, 1, 1]


def test_client_error_count_is_sum_of_parts(spark, medium):
    total = jobs.client_error_events(spark, medium).count()
    parts = sum(
        getattr(jobs, n)(spark, medium).count()
        for n in ("resource_errors", "script_errors", "console_errors", "network_errors")
    )
    assert total == parts


def test_packed_events_feed_the_reports(spark, medium):
    from tagtrail.operators.errors import website_errors
    from tagtrail.operators.vitals import web_vitals_summary

    packed = jobs.telemetry_to_export(spark, medium)
    assert packed.schema.simpleString() == jobs.export(spark, medium).schema.simpleString()
    errors = website_errors(packed).count()
    expected = jobs.client_error_events(spark, medium).count()
    assert errors == expected
    summary = web_vitals_summary(packed)
    assert summary.where("call_timestamp IS NOT NULL OR page_timestamp IS NOT NULL").count() == 0
    assert summary.count() > 0
