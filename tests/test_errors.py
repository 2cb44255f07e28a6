import pytest
from compare import assert_same

from tagtrail.operators.errors import ERROR_COLUMNS, PAGE_VIEW_COLUMNS, SQL
from tagtrail.plans import jobs

NAMES = sorted(SQL)


@pytest.mark.parametrize("name", NAMES)
def test_error_jobs_match_sql(spark, medium, name):
    assert_same(getattr(jobs, name)(spark, medium), medium, SQL[name])


@pytest.mark.parametrize("name", ["website_errors", "missing_pages", "top_error_messages"])
def test_error_jobs_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


def test_columns(spark, small):
    assert jobs.website_errors(spark, small).columns == ERROR_COLUMNS
    assert jobs.missing_pages(spark, small).columns == PAGE_VIEW_COLUMNS
