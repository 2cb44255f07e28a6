"""Page settings of made-up telemetry rows."""

import datetime as dt

from tagtrail.operators import page_context
from tagtrail.plans import jobs
from tagtrail.schema import PAGE_LOADS


def _at(minute):
    return dt.datetime(2024, 1, 1, 12, minute)


def test_latest_load_at_or_before(spark):
    loads = [(1, _at(0), "u", 1, "/p", "r1", "home", "4g", "unknown", 1, 2), (2, _at(5), "u", 1, "/p", "r2", None, "3g", None, None, 0), (3, _at(5), "u", 1, "/p", "r3", None, None, None, 7, 7), (4, _at(1), None, 1, "/p", "r4", *[None] * 5)]
    rows = [("early", _at(0), "u", 1, "/p"), ("tie", _at(5), "u", 1, "/p"), ("tie", _at(5), "u", 1, "/p"), ("before", dt.datetime(2023, 1, 1), "u", 1, "/p"), ("page", _at(9), "u", 1, "/P"), ("nobody", _at(9), None, 1, "/p")]
    table = spark.createDataFrame(rows, "name string, ts timestamp, user_pseudo_id string, ga_session_id long, page_location string")
    got = page_context.with_page_settings(table, spark.createDataFrame(loads, PAGE_LOADS)).collect()
    assert sorted((r.name, r.site_release, r.width) for r in got) == [("before", None, None), ("early", "r1", 1), ("nobody", None, None), ("page", None, None), ("tie", "r3", 7), ("tie", "r3", 7)]


def test_log_keeps_every_row(spark, small):
    log = jobs.telemetry_with_page_context(spark, small)
    parts = [jobs.normalize_vitals(spark, small), jobs.client_error_events(spark, small), jobs.jsonld_errors(spark, small)]
    assert log.count() == sum(p.count() for p in parts)
    assert spark.table("tagtrail.telemetry_events").count() == log.count()
    assert log.where("site_release is not null").count() > 0


def test_release_health(spark, small):
    rows = jobs.release_health(spark, small).orderBy("first_load").collect()
    assert [r.previous_release for r in rows] == [None, *(r.site_release for r in rows[:-1])]
    assert all(r.page_loads > 0 and r.errors_per_1000_loads == 1000 * r.errors / r.page_loads for r in rows)
