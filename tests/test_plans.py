"""Physical plans: pushed filters, pruned columns, exchange counts, no Python in the hot path."""

import datetime as dt

import pytest

from tagtrail.operators import customers, errors, sessions, telemetry, vitals
from tagtrail.plans import jobs
from tagtrail.sources.telemetry import read_table
from tagtrail.sources.export import shard_range


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return plan(df).count("Exchange hashpartitioning") + plan(df).count("Exchange rangepartitioning")


def test_bounded_scan_pushes_suffix_bounds(spark, small):
    df = sessions.user_sessions(shard_range(jobs.export(spark, small), dt.date(2024, 1, 17), dt.date(2024, 1, 31)))
    p = plan(df)
    assert "GreaterThanOrEqual(table_suffix,20240117)" in p
    assert "LessThanOrEqual(table_suffix,20240131)" in p


def test_event_name_filter_reaches_scan(spark, small):
    p = plan(errors.website_errors(jobs.export(spark, small)))
    assert "EqualTo(event_name,exception)" in p


def test_error_log_reads_only_named_columns(spark, small):
    p = plan(errors.website_errors(jobs.export(spark, small)))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    for unused in ("user_properties", "ecommerce", "user_ltv", "traffic_source", "geo"):
        assert unused not in read


def test_sessions_shuffle_once(spark, small):
    assert exchanges(sessions.user_sessions(jobs.export(spark, small))) == 1


def test_events_that_occur_once_are_not_shuffled(spark, small):
    p = plan(customers.clean_export(jobs.export(spark, small)))
    once = p[p.index("Union") : p.index("HashAggregate")]
    assert "LeftAnti" in once and "Exchange hashpartitioning" not in once


def test_projections_do_not_shuffle(spark, small):
    assert exchanges(errors.website_errors(jobs.export(spark, small))) == 0
    assert exchanges(telemetry.normalize_vitals(read_table(spark, small, "vital_beacons"))) == 0
    assert exchanges(jobs.client_error_events(spark, small)) == 0


@pytest.mark.parametrize(
    "name",
    [
        "user_sessions", "web_vitals_summary", "ttfb_distribution", "website_errors", "missing_pages",
        "vitals_p75_by_page", "client_error_events", "gap_sessions", "page_transitions",
        "export_quality_report", "daily_session_kpis", "retention_cohorts", "telemetry_to_export",
    ],
)
def test_no_python_evaluation(spark, small, name):
    from tagtrail.operators import quality, reports, sequences

    ev = jobs.export(spark, small)
    build = {
        "user_sessions": lambda: sessions.user_sessions(ev),
        "web_vitals_summary": lambda: vitals.web_vitals_summary(ev),
        "ttfb_distribution": lambda: vitals.ttfb_distribution(ev),
        "website_errors": lambda: errors.website_errors(ev),
        "missing_pages": lambda: errors.missing_pages(ev),
        "vitals_p75_by_page": lambda: vitals.vitals_p75_by_page(ev),
        "client_error_events": lambda: jobs.client_error_events(spark, small),
        "gap_sessions": lambda: sequences.gap_sessions(ev),
        "page_transitions": lambda: sequences.page_transitions(ev),
        "export_quality_report": lambda: quality.export_quality_report(ev),
        "daily_session_kpis": lambda: reports.daily_session_kpis(ev),
        "retention_cohorts": lambda: reports.retention_cohorts(ev),
        "telemetry_to_export": lambda: jobs.telemetry_to_export(spark, small),
    }[name]
    p = plan(build())
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_json_checks_are_arrow_batched(spark, small):
    p = plan(jobs.jsonld_errors(spark, small))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p
