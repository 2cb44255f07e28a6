"""Hand-written cases with literal expected rows."""

import datetime as dt

from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.operators.errors import missing_pages, website_errors
from tagtrail.operators.quality import export_quality_report
from tagtrail.operators.sessions import user_sessions
from tagtrail.operators.telemetry import network_errors, resource_errors
from tagtrail.operators.vitals import ttfb_distribution, ttfb_null_report, web_vitals_summary
from tagtrail.schema import EXPORT_SCHEMA, NET_REQUESTS, RAW_ERRORS
from tagtrail.sources.export import shard_range


def test_landing_page_type_skips_views_without_one(spark):
    df = frame(spark, [
        event("page_view", "2024-01-05T10:00:00", params=[("page_location", "https://shop/a")]),
        event("page_view", "2024-01-05T10:01:00", params=[("page_type", 404)]),
        event("page_view", "2024-01-05T10:02:00", params=[("page_type", "home")]),
    ])
    row = user_sessions(df).first()
    assert row.session_landing_page_type == "404"
    assert row.session_page_view_count == 3


def test_repeated_key_takes_first_entry_and_bad_flag_is_not_engaged(spark):
    df = frame(spark, [
        event("page_view", "2024-01-05T10:00:00",
              params=[("session_engaged", "yes"), ("campaign", "first"), ("campaign", "second")]),
    ])
    row = user_sessions(df).first()
    assert row.session_campaign == "first"
    assert row.session_engaged is False


def test_engagement_text_with_spaces_counts(spark):
    df = frame(spark, [event("page_view", "2024-01-05T10:00:00", params=[("session_engaged", " 1")])])
    assert user_sessions(df).first().session_engaged is True


def test_session_needs_page_view_and_ids(spark):
    df = frame(spark, [
        event("session_start", "2024-01-05T10:00:00", user="a"),
        event("page_view", "2024-01-05T10:00:00", user=None),
        event("page_view", "2024-01-05T10:00:00", user="b", session=None),
        event("page_view", "2024-01-05T10:00:00", user="c", params=[("ga_session_id", "7")], session=None),
    ])
    assert user_sessions(df).count() == 0


def test_pacific_date_and_export_date(spark):
    # 03:00 UTC on Jan 6 is still Jan 5 in California.
    df = frame(spark, [event("page_view", "2024-01-06T03:00:00")])
    row = user_sessions(df).first()
    assert row.session_date_pt == dt.date(2024, 1, 5)
    assert row.session_date == dt.date(2024, 1, 6)


def test_shared_session_id_merges_labels_unless_per_user(spark):
    rows = [
        event("first_visit", "2024-01-05T10:00:00", user="a", session=5),
        event("LCP", "2024-01-05T10:00:01", user="a", session=5, params=[("metric_id", "m1"), ("metric_value", 2500)]),
        event("LCP", "2024-01-05T10:00:02", user="b", session=5, params=[("metric_id", "m2"), ("metric_value", 1200)]),
    ]
    df = frame(spark, rows)
    shared = {r.metric_id: r.user_type for r in web_vitals_summary(df).collect()}
    assert shared == {"m1": "New user", "m2": "New user"}
    own = {r.metric_id: r.user_type for r in web_vitals_summary(df, per_user=True).collect()}
    assert own == {"m1": "New user", "m2": "Returning user"}


def test_summary_drops_label_rows_and_keeps_raw_value(spark):
    df = frame(spark, [
        event("first_visit", "2024-01-05T10:00:00"),
        event("purchase", "2024-01-05T10:00:05", ecommerce=(10.0, 11.0)),
        event("LCP", "2024-01-05T10:00:01", params=[("metric_id", "m1"), ("metric_value", 2500)]),
    ])
    rows = web_vitals_summary(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_type, r.metric_value, r.session_revenue) == ("New user", 2500.0, None)
    assert web_vitals_summary(df, seconds=True).first().metric_value == 2.5


def test_repeated_reports_keep_largest_value(spark):
    df = frame(spark, [
        event("INP", "2024-01-05T10:00:01", params=[("metric_id", "m"), ("metric_value", 600), ("metric_rating", "poor")]),
        event("INP", "2024-01-05T10:00:09", params=[("metric_id", "m"), ("metric_value", 150), ("metric_rating", "good")]),
    ])
    r = web_vitals_summary(df).first()
    assert (r.metric_value, r.metric_status) == (600.0, "Poor")


def test_ttfb_slots(spark):
    df = frame(spark, [
        event("TTFB", "2024-01-05T10:00:01", params=[("metric_value", 99.9)]),
        event("TTFB", "2024-01-05T10:00:02", params=[("metric_value", 100.0)]),
        event("TTFB", "2024-01-05T10:00:03", params=[("metric_value", 100)]),
        event("TTFB", "2024-01-05T10:00:04", params=[]),
        event("TTFB", "2024-01-05T10:00:05", params=[("metric_value", -50.0)]),
    ])
    hist = [(r.TTFB_from_ms, r.TTFB_to_ms, r.page_views) for r in ttfb_distribution(df).collect()]
    assert hist == [(0.0, 100.0, 2), (100.0, 200.0, 1)]
    assert ttfb_null_report(df).agg(F.sum("page_views")).first()[0] == 2
    coerced = [(r.TTFB_from_ms, r.page_views) for r in ttfb_distribution(df, coerce=True).collect()]
    assert coerced == [(0.0, 2), (100.0, 2)]


def test_bounded_scan_skips_intraday(spark):
    df = frame(spark, [
        event("page_view", "2024-01-30T10:00:00", suffix="20240130"),
        event("page_view", "2024-01-30T11:00:00", suffix="intraday_20240130"),
    ])
    assert df.count() == 2
    assert [r.table_suffix for r in shard_range(df, "2024-01-29", "2024-01-31").collect()] == ["20240130"]


def test_page_views_have_no_page_type_filter(spark):
    df = frame(spark, [event("page_view", "2024-01-05T10:00:00", params=[("page_type", "home")])])
    assert missing_pages(df).count() == 1
    assert missing_pages(df, page_types=["404"]).count() == 0


def test_error_fields_read_string_slot_only(spark):
    df = frame(spark, [
        event("exception", "2024-01-05T10:00:00",
              params=[("error_lineno", 12), ("error_colno", "7"), ("error_message", "boom")]),
    ])
    r = website_errors(df).first()
    assert (r.error_lineno, r.error_colno, r.error_message) == (None, "7", "boom")
    assert r.event_date == dt.datetime(2024, 1, 5)
    assert website_errors(df, coerce=True).first().error_lineno == "12"


def _identity(i):
    return (i, dt.datetime(2024, 1, 5, 10, 0, i), "u", 1, "https://shop/p")


def test_resource_error_description(spark):
    rows = [
        (*_identity(1), "object", ("IMG", "https://cdn/x.png", None), None, None, None, None, None, None),
        (*_identity(2), "object", ("LINK", "", "https://cdn/s.css"), None, None, None, None, None, None),
        (*_identity(3), "object", ("SCRIPT", None, None), None, None, None, None, None, None),
        (*_identity(4), "object", ("", None, None), "x", None, None, None, None, None),
    ]
    out = {r.beacon_id: r.description for r in resource_errors(spark.createDataFrame(rows, RAW_ERRORS)).collect()}
    assert out == {
        1: "Load IMG tag error https://cdn/x.png",
        2: "Load LINK tag error https://cdn/s.css",
        3: "Load SCRIPT tag error undefined",
    }


def test_network_failures(spark):
    rows = [
        (*_identity(1), "xhr", 4, 0, "https://api/a", "", None),
        (*_identity(2), "fetch", None, 0, "https://api/b", "", None),
        (*_identity(3), "fetch", None, 399, "https://api/c", "https://api/c", None),
        (*_identity(4), "fetch", None, 400, "https://api/d", "https://api/d", None),
        (*_identity(5), "XHR", 3, 500, "https://api/e", "https://api/e", None),
        (*_identity(6), "fetch", None, None, "https://api/f", "", "TypeError: Failed to fetch"),
        (*_identity(7), "xhr", 4, None, "https://api/g", "", None),
    ]
    out = {r.beacon_id: r.description for r in network_errors(spark.createDataFrame(rows, NET_REQUESTS)).collect()}
    assert out == {
        1: "XMLHttpRequest Response: 0: ",
        4: "Fetch Response: 400: https://api/d",
        6: "Fetch Error: TypeError: Failed to fetch",
    }


def test_rating_and_target_come_from_the_largest_report_that_has_them(spark):
    def report(value, *params):
        return event("LCP", "2024-01-05T10:00:00", params=[("metric_id", "m"), ("metric_value", float(value)), *params])

    rows = [
        report(100, ("metric_rating", "good"), ("debug_target", "#small")),
        report(200, ("metric_rating", "poor")),
        report(300),
    ]
    got = web_vitals_summary(frame(spark, rows)).first()
    assert (got.metric_value, got.metric_rating, got.debug_target) == (300.0, "poor", "#small")


def test_a_value_in_a_neighbouring_column_is_no_repeat(spark):
    base = event("page_view", "2024-01-05T10:00:00", user=None, params=[("a", "x")])

    def changed(**columns):
        row = dict(zip(EXPORT_SCHEMA.names, base, strict=True)) | columns
        return tuple(row.values())

    rows = [
        base,
        changed(user_pseudo_id="a"),
        changed(user_id="a"),
        changed(geo=("Europe", None, None)),
        changed(geo=(None, "Europe", None)),
        changed(event_params=[("a", ("1", None, None))]),
        changed(event_params=[("a", (None, 1, None))]),
        changed(event_params=[("a", (None, None, 1.0))]),
        changed(event_params=[]),
        changed(event_params=None),
    ]
    assert export_quality_report(frame(spark, rows)).first().repeat_rows == 0
    assert export_quality_report(frame(spark, [*rows, rows[3], rows[3]])).first().repeat_rows == 2
