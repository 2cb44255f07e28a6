from compare import assert_same

from tagtrail.operators.sessions import SESSION_COLUMNS, USER_SESSIONS_SQL
from tagtrail.plans import jobs


def test_user_sessions_match_sql(spark, medium):
    df = jobs.user_sessions(spark, medium)
    assert df.columns == SESSION_COLUMNS
    assert_same(df, medium, USER_SESSIONS_SQL)


def test_user_sessions_odd_rows(spark, odd):
    assert_same(jobs.user_sessions(spark, odd), odd, USER_SESSIONS_SQL)


def test_sessions_do_not_depend_on_partitioning(spark, medium):
    from tagtrail.operators.sessions import user_sessions

    ev = jobs.export(spark, medium)
    a = user_sessions(ev).drop("last_updated")
    b = user_sessions(ev.repartition(3).sortWithinPartitions("event_name")).drop("last_updated")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
