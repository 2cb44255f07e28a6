"""Session reports over a few made-up sessions, with the expected rows written out."""

import datetime as dt

import pytest
from rows import event, frame

from tagtrail.operators import reports

MONDAY, NEXT_WEEK = dt.date(2024, 1, 1), dt.date(2024, 1, 9)
A, B = "https://shop.test/a?q=1", "https://shop.test/b"


@pytest.fixture(scope="module")
def events(spark):
    """A new visitor who buys and comes back the week after to an error, one who only looks, and a sale without a page view."""
    first, last = "2024-01-01T10:00:00", "2024-01-01T10:00:45"
    return frame(
        spark,
        [
            event("first_visit", first, user="buyer", session=1),
            event("page_view", first, user="buyer", session=1, params=[("page_location", A), ("source", "news"), ("medium", "mail"), ("session_engaged", "1")]),
            event("user_engagement", last, user="buyer", session=1, params=[("page_location", A), ("engagement_time_msec", 1000)]),
            event("user_engagement", last, user="buyer", session=1, params=[("page_location", A), ("engagement_time_msec", 3000)]),
            event("purchase", last, user="buyer", session=1, params=[("currency", "eur"), ("transaction_id", "T1")], ecommerce=(4.0, 5.0)),
            event("page_view", "2024-01-09T18:00:00", user="buyer", session=2, params=[("page_location", B)]),
            event("exception", "2024-01-09T18:00:00", user="buyer", session=2, params=[("error_message", "broken")]),
            event("page_view", "2024-01-01T18:00:00", user="looker", session=1, params=[("page_location", A)]),
            event("user_engagement", "2024-01-01T18:00:00", user="looker", session=1, params=[("page_location", A)]),
            event("purchase", "2024-01-01T18:00:00", user="unseen", session=1, params=[("currency", " EUR"), ("transaction_id", "T1")], ecommerce=(1.0, 1.5)),
        ],
    )


CASES = {
    "daily_session_kpis": [(MONDAY, 2, 2, 1, 1, 2, 1, 5.0), (NEXT_WEEK, 1, 1, 0, 0, 1, 0, 0.0)],
    "traffic_source_performance": [("news", "mail", None, 1, 1, 1, 5.0), (None, None, None, 2, 0, 0, 0.0)],
    "landing_page_report": [("https://shop.test/a", 2, 1, 1, 0.5), (B, 1, 0, 0, 0.0)],
    "new_vs_returning_conversion": [("New user", 1, 1, 1.0, 5.0), ("Returning user", 2, 0, 0.0, 0.0)],
    "device_breakdown": [(None, None, None, 3, 1, 1)],
    "session_duration_histogram": [(0, 10, 2), (10, 30, 0), (30, 60, 1), (60, 180, 0), (180, 600, 0), (600, 1800, 0), (1800, None, 0)],
    "retention_cohorts": [(MONDAY, 0, 1, 1), (MONDAY, 1, 1, 1), (MONDAY, 2, 1, 0), (MONDAY, 3, 1, 0), (MONDAY, 4, 1, 0)],
    "revenue_by_country_currency": [(None, "EUR", 2, 1, 5.0, 6.5)],
    "engagement_time_by_page": [("https://shop.test/a", 2, 1, 4000, 2000.0)],
    "error_impact_on_conversion": [(False, 2, 1, 0.5), (True, 1, 0, 0.0)],
}


@pytest.mark.parametrize("name", CASES)
def test_report(events, name):
    assert sorted(map(tuple, getattr(reports, name)(events).collect()), key=str) == sorted(CASES[name], key=str)


def test_funnel_steps(events):
    reached = {(r.session_date_pt, r.step): (r.sessions_reaching, r.share) for r in reports.funnel_conversion_by_day(events).collect() if r.sessions_reaching}
    assert reached == {(MONDAY, "page_view"): (2, 1.0), (MONDAY, "purchase"): (1, 0.5), (NEXT_WEEK, "page_view"): (1, 1.0)}


def test_user_values(events):
    got = {r.user_pseudo_id: (r.sessions, r.purchases, r.revenue_usd, r.first_seen.day, r.last_seen.day) for r in reports.user_value_snapshot(events).collect()}
    assert got == {"buyer": (2, 1, 5.0, 1, 9), "looker": (1, 0, 0.0, 1, 1)}
