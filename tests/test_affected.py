"""Refreshes by affected keys, over made-up shards that come, change and go."""

import random
import uuid

import pytest
from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.operators.sessions import user_sessions
from tagtrail.plans import affected, tables
from tagtrail.plans.affected import refresh_affected, sessions_report, web_vitals_report
from tagtrail.schema import EXPORT_SCHEMA
from tagtrail.streaming.export import late_data_refresh


def _name(kind):
    return f"affected_{uuid.uuid4().hex[:8]}.{kind}"


def _same(spark, name, full):
    full = full.drop("last_updated")
    stored = spark.table(name).select(*full.columns)
    return stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def _view(day, user="a", session=1, hour=12):
    return event("page_view", f"2024-01-{day:02d}T{hour}:00:00", user=user, session=session)


def test_session_of_any_length_is_rebuilt_whole(spark):
    df, name = frame(spark, [_view(1), _view(5, "b", 2), _view(10)]), _name("sessions")
    refresh_affected(spark, df.where("table_suffix < '20240110'"), name, sessions_report())
    done = refresh_affected(spark, df, name, sessions_report())
    assert (done["came"], done["days"]) == (["20240110"], ["2024-01-01"])
    assert {r.unique_session_id: r.session_page_view_count for r in spark.table(name).collect()} == {"a.1": 2, "b.2": 1}
    assert refresh_affected(spark, df, name, sessions_report()) == {"came": [], "went": [], "days": []}


def test_old_day_exported_again_leaves_other_days_alone(spark, tmp_path):
    folder, name, errors = str(tmp_path / "export"), _name("sessions"), _name("errors")

    def arrive(rows):
        frame(spark, rows).write.mode("append").partitionBy("table_suffix").parquet(folder)
        late_data_refresh(spark, folder, str(tmp_path / "checkpoint"), name, errors)

    arrive([_view(d, session=d) for d in range(1, 9)] + [_view(9, session=1)])
    before = {r.unique_session_id: r.last_updated for r in spark.table(name).collect()}
    arrive([_view(3, session=3), _view(3, "new", 3)])
    after = {r.unique_session_id: r.last_updated for r in spark.table(name).collect()}
    assert {k for k in after if after[k] != before.get(k)} == {"a.3", "new.3"}
    assert _same(spark, name, user_sessions(spark.read.schema(EXPORT_SCHEMA).parquet(folder)))


def test_session_that_left_a_replaced_shard_goes(spark):
    name = _name("sessions")
    refresh_affected(spark, frame(spark, [_view(1), _view(2, "b", 2)]), name, sessions_report())
    refresh_affected(spark, frame(spark, [_view(1), _view(2, "c", 3)]), name, sessions_report(), ["20240102"])
    assert sorted(r[0] for r in spark.table(name).select("unique_session_id").collect()) == ["a.1", "c.3"]


def test_recreated_table_is_filled_again(spark):
    df, name = frame(spark, [_view(1), _view(2, "b", 2)]), _name("sessions")
    refresh_affected(spark, df, name, sessions_report())
    spark.sql(f"DROP TABLE {name}")
    refresh_affected(spark, df, name, sessions_report())
    assert spark.table(name).count() == 2


def test_stopped_refresh_is_done_again(spark, monkeypatch):
    df, name = frame(spark, [_view(1), _view(4)]), _name("sessions")
    refresh_affected(spark, df.where("table_suffix = '20240101'"), name, sessions_report())
    replace = tables.replace_partitions

    def stop_before_index(spark, table, *rest):
        if table.endswith("__keys"):
            raise RuntimeError("made-up failure")
        replace(spark, table, *rest)

    monkeypatch.setattr(tables, "replace_partitions", stop_before_index)
    with pytest.raises(RuntimeError):
        refresh_affected(spark, df, name, sessions_report())
    monkeypatch.undo()
    assert refresh_affected(spark, df, name, sessions_report())["came"] == ["20240104"]
    assert _same(spark, name, user_sessions(df))


def test_first_load_writes_its_rows_once(spark, monkeypatch):
    df, name, staged = frame(spark, [_view(1), _view(2, "b", 2)]), _name("sessions"), []
    replace = tables.replace_partitions

    def note(spark, table, *rest):
        staged.append(table)
        replace(spark, table, *rest)

    monkeypatch.setattr(tables, "replace_partitions", note)
    done = refresh_affected(spark, df, name, sessions_report())
    assert staged == [f"{name}__keys"]
    assert done == {"came": ["20240101", "20240102"], "went": [], "days": ["2024-01-01", "2024-01-02"]}
    assert _same(spark, name, user_sessions(df))


def test_first_load_that_stopped_is_done_again(spark):
    df, name = frame(spark, [_view(1), _view(2, "b", 2)]), _name("sessions")
    refresh_affected(spark, df.limit(0), name, sessions_report())
    tables.load_first(user_sessions(frame(spark, [_view(5, "gone", 9)])), name, "session_date_pt")
    tables.set_table_property(spark, name, tables.LOADING_KEY, "running")
    refresh_affected(spark, df, name, sessions_report())
    assert _same(spark, name, user_sessions(df))


def _vital(day, session, metric, value, suffix=None):
    params = [("metric_id", metric), ("metric_value", float(value)), ("metric_rating", "good")]
    return event("LCP", f"2024-01-{day:02d}T12:00:00", user=f"u{session}", session=session, params=params, suffix=suffix)


def test_late_label_reaches_old_rows(spark):
    rows = [_vital(1, 1, "m1", 900), _vital(1, 2, "m2", 800), _vital(8, 1, "m3", 700)]
    rows += [event("first_visit", "2024-01-09T12:00:00", user="u1", session=1)]
    df, name = frame(spark, rows), _name("vitals")
    refresh_affected(spark, df.where("table_suffix < '20240109'"), name, web_vitals_report())
    before = {r.metric_id: r.last_updated for r in spark.table(name).collect()}
    refresh_affected(spark, df, name, web_vitals_report())
    after = {r.metric_id: r for r in spark.table(name).collect()}
    assert {m: r.user_type for m, r in after.items()} == {"m1": "New user", "m2": "Returning user", "m3": "New user"}
    assert {m for m, r in after.items() if r.last_updated != before[m]} == {"m1", "m3"}


def test_daily_shard_replaces_its_intraday_shard(spark):
    early = [_vital(3, 1, "m1", 900, "intraday_20240103"), _vital(3, 2, "gone", 5, "intraday_20240103")]
    name = _name("vitals")
    refresh_affected(spark, frame(spark, early), name, web_vitals_report())
    done = refresh_affected(spark, frame(spark, [*early, _vital(3, 1, "m1", 700)]), name, web_vitals_report())
    assert (done["came"], done["went"]) == (["20240103"], ["intraday_20240103"])
    assert [(r.metric_id, r.metric_value) for r in spark.table(name).collect()] == [("m1", 0.7)]


def test_rows_do_not_depend_on_how_shards_are_spread_over_runs(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(150):
        day, session = rng.randrange(1, 13), rng.randrange(1, 9)
        rows.append(_vital(day, session, f"m{rng.randrange(30)}", rng.randrange(5000)))
        if rng.random() < 0.1:
            rows.append(event("first_visit", f"2024-01-{day:02d}T01:00:00", user="x", session=session))
    df, name = frame(spark, rows).checkpoint(), _name("vitals")
    present = []
    for shards in ([3, 4, 9], [1], [2, 12, 5], [6, 7, 8, 10, 11]):
        present += [f"202401{d:02d}" for d in shards]
        refresh_affected(spark, df.where(F.col("table_suffix").isin(present)), name, web_vitals_report())
    assert _same(spark, name, web_vitals_report().build(df))


def test_counted_shards(spark):
    df = frame(spark, [_vital(1, 1, "m", 1, s) for s in ("20240101", "intraday_20240101", "intraday_20240102")])
    assert affected.counted_shards(df) == ["20240101", "intraday_20240102"]
