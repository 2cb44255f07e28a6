import pytest
from compare import assert_same

from tagtrail.operators import quality, reports
from tagtrail.plans import jobs

CASES = [(n, reports.SQL[n]) for n in sorted(reports.SQL)] + [(n, quality.SQL[n]) for n in sorted(quality.SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, medium, name, sql):
    # The text form of a double is not fixed; compare it as a number.
    assert_same(getattr(jobs, name)(spark, medium), medium, sql, numeric_text=("value_text",) if name == "flatten_event_params" else ())


@pytest.mark.parametrize("name", ["export_quality_report", "quarantine_bad_events", "daily_session_kpis", "device_breakdown", "sessions_by_landing_source"])
def test_reports_odd_rows(spark, odd, name):
    sql = {**reports.SQL, **quality.SQL}[name]
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


def test_quarantine_splits_every_row(spark, medium):
    from tagtrail.operators.quality import split_quarantine

    ev = jobs.export(spark, medium)
    clean, bad = split_quarantine(ev)
    assert clean.count() + bad.count() == ev.count()
    assert clean.schema == ev.schema
