"""Hand-written refresh cases on tables of made-up rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.operators.sessions import user_sessions
from tagtrail.plans import tables
from tagtrail.plans.incremental import refresh_errors, refresh_sessions
from tagtrail.schema import EXPORT_SCHEMA
from tagtrail.streaming.export import late_data_refresh


def _name(kind):
    return f"cases_{uuid.uuid4().hex[:8]}.{kind}"


def test_errors_on_cutoff_day_and_without_message_are_stored_once(spark):
    rows = [
        event("exception", "2024-01-03T10:00:00", params=[("error_message", "early")]),
        event("exception", "2024-01-08T10:00:00", params=[("error_message", "on cutoff")]),
        event("exception", "2024-01-09T10:00:00", params=[]),
        event("exception", "2024-01-10T09:00:00", params=[("error_message", "late")]),
        event("exception", "2024-01-10T09:00:00", params=[("error_message", "late")]),
    ]
    df = frame(spark, rows)
    name = _name("errors")
    refresh_errors(spark, df.where("table_suffix <= '20240110'"), name, dt.date(2024, 1, 11))
    assert spark.table(name).count() == 5
    for _ in range(2):
        refresh_errors(spark, df, name, dt.date(2024, 1, 11))
        assert spark.table(name).count() == 5


def test_session_straddling_the_cutoff_is_one_row(spark):
    rows = [
        event("page_view", "2024-01-17T23:59:00", user="a", session=1),
        event("page_view", "2024-01-18T00:01:00", user="a", session=1),
        event("page_view", "2024-01-20T12:00:00", user="b", session=2),
    ]
    df = frame(spark, rows)
    name = _name("sessions")
    first = df.where("table_suffix <= '20240117'")
    refresh_sessions(spark, first, name, dt.date(2024, 1, 18))
    assert spark.table(name).count() == 1
    refresh_sessions(spark, df, name, dt.date(2024, 1, 21))
    got = {r.unique_session_id: r.session_page_view_count for r in spark.table(name).collect()}
    assert got == {"a.1": 2, "b.2": 1}
    full = user_sessions(df).drop("last_updated")
    stored = spark.table(name).select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def _equals(spark, name, full):
    full = full.drop("last_updated")
    stored = spark.table(name).select(*full.columns)
    return stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def _views(day, user, n):
    return [event("page_view", f"2024-01-{day:02d}T12:{m:02d}:00", user=user, session=day) for m in range(n)]


@pytest.mark.parametrize("day", [9, 3])
def test_a_day_exported_again_leaves_the_days_after_it(spark, tmp_path, day):
    """One day lies inside the lookback, the other long before it; both come back with a changed session."""
    folder, name, errors = str(tmp_path / "export"), _name("sessions"), _name("errors")

    def arrive(rows, mode="append"):
        frame(spark, rows).write.mode(mode).partitionBy("table_suffix").parquet(folder)
        late_data_refresh(spark, folder, str(tmp_path / "checkpoint"), name, errors)

    arrive([r for d in range(1, 11) for r in _views(d, "a", 2) + [event("exception", f"2024-01-{d:02d}T13:00:00", session=d)]])
    arrive(_views(day, "a", 1) + _views(day, "b", 3) + [event("exception", f"2024-01-{day:02d}T14:00:00", session=day)])
    events = spark.read.schema(EXPORT_SCHEMA).parquet(folder)
    assert _equals(spark, name, user_sessions(events))
    assert spark.table(name).where("session_page_view_count = 3").count() == 2
    assert spark.table(errors).count() == 11


def test_refresh_as_of_an_earlier_day_keeps_later_days(spark):
    df, name = frame(spark, [r for d in range(1, 11) for r in _views(d, "a", 1)]), _name("sessions")
    refresh_sessions(spark, df, name, dt.date(2024, 1, 11))
    refresh_sessions(spark, df, name, dt.date(2024, 1, 5))
    assert _equals(spark, name, user_sessions(df))


def test_new_version_drops_rows_staged_for_the_old_table(spark):
    df, name = frame(spark, [r for d in range(1, 6) for r in _views(d, "a", 1)]), _name("sessions")
    refresh_sessions(spark, df, name, dt.date(2024, 1, 6), version="1")
    spark.table(name).limit(1).write.saveAsTable(f"{name}__staging")
    tables.set_table_property(spark, f"{name}__staging", tables.STAGED_KEY, "true")
    refresh_sessions(spark, df, name, dt.date(2024, 1, 6), version="2")
    assert _equals(spark, name, user_sessions(df))


def test_errors_without_a_readable_time_are_stored_once(spark):
    rows = [event("exception", "2024-01-05T10:00:00", params=[("error_message", "x")])]
    odd = list(rows[0])
    odd[2] = 2**62  # no timestamp can hold it
    df, name = frame(spark, [*rows, tuple(odd)]), _name("errors")
    for _ in range(3):
        refresh_errors(spark, df, name, dt.date(2024, 1, 6))
        assert spark.table(name).count() == 2


def test_failed_rebuild_keeps_the_old_table_and_opened_results(spark):
    name = f"{tables.report_namespace(spark)}.case_{uuid.uuid4().hex[:8]}"
    day = F.to_date(F.lit("2024-01-01"))
    first = spark.table(tables.replace_table(spark.range(5), name, day))
    with pytest.raises(Exception, match="made up"):
        tables.replace_table(spark.range(9).where(F.raise_error(F.lit("made up")).isNull()), name, day)
    assert spark.table(name).count() == 5
    tables.replace_table(spark.range(7), name, day)
    assert (spark.table(name).count(), first.count()) == (7, 5)


def test_long_session_is_stored_once(spark):
    rows = [
        event("page_view", "2024-01-01T12:00:00", user="a", session=1),
        event("page_view", "2024-01-08T12:00:00", user="b", session=2),
        event("page_view", "2024-01-10T12:00:00", user="a", session=1),
    ]
    df, name = frame(spark, rows), _name("sessions")
    refresh_sessions(spark, df.where("table_suffix <= '20240108'"), name, dt.date(2024, 1, 9))
    refresh_sessions(spark, df, name, dt.date(2024, 1, 11))
    assert sorted(r[0] for r in spark.table(name).select("unique_session_id").collect()) == ["a.1", "b.2"]


def test_only_unreadable_errors_are_stored_once(spark):
    odd = list(event("exception", "2024-01-05T10:00:00", params=[("error_message", "x")]))
    odd[2] = 2**62  # no timestamp can hold it
    df, name = frame(spark, [tuple(odd)]), _name("errors")
    for _ in range(3):
        refresh_errors(spark, df, name, dt.date(2024, 1, 6))
        assert spark.table(name).count() == 1


def test_old_builds_go_but_not_the_shown_one(spark):
    name = f"{tables.report_namespace(spark)}.case_{uuid.uuid4().hex[:8]}"
    day = F.to_date(F.lit("2024-01-01"))
    builds = [tables.replace_table(spark.range(n), name, day) for n in (1, 2, 3)]
    assert tables.expire_builds(spark, name, dt.timedelta(days=1)) == []
    assert tables.expire_builds(spark, name, dt.timedelta(0)) == sorted(builds[:2])
    assert spark.table(name).count() == 3


@pytest.mark.parametrize("kind", ["sessions", "errors"])
def test_an_interrupted_first_load_is_done_again(spark, monkeypatch, kind):
    days = ["2024-01-03T10:00:00", "2024-01-09T10:00:00", "2024-01-10T09:00:00"]
    rows = [event("page_view", d, user=d, session=1) for d in days]
    rows += [event("exception", d, user=d, session=1, params=[("error_message", d)]) for d in days]
    df, name = frame(spark, rows), _name(kind)
    refresh = refresh_sessions if kind == "sessions" else refresh_errors
    mark = tables.set_table_property

    def stop_at_the_end(spark, table, key, value):
        if value == "done":
            raise KeyboardInterrupt
        mark(spark, table, key, value)

    monkeypatch.setattr(tables, "set_table_property", stop_at_the_end)
    with pytest.raises(KeyboardInterrupt):  # some days are in, and nothing says that the others aren't
        refresh(spark, df.where("table_suffix > '20240105'"), name, dt.date(2024, 1, 11))
    monkeypatch.undo()
    assert spark.table(name).count() == 2
    assert refresh(spark, df, name, dt.date(2024, 1, 11))["mode"] == "initial"
    assert spark.table(name).count() == 3
    assert refresh(spark, df, name, dt.date(2024, 1, 11))["mode"] == "incremental"
    assert spark.table(name).count() == 3
