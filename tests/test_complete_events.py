"""Complete export events from made-up telemetry, and the report jobs over them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tagtrail.operators import complete_events, errors, page_context, vitals
from tagtrail.plans import jobs
from tagtrail.schema import PAGE_LOADS, TABLE_SCHEMAS


def _at(minute):
    return dt.datetime(2024, 1, 1, 12, minute)


def _table(spark, name, rows):
    """Rows given as dicts; columns they leave out are NULL."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


HERE = {"user_pseudo_id": "u", "ga_session_id": 7, "page_location": "/p"}


def _events(spark):
    vital = HERE | {"beacon_id": 1, "ts": _at(5), "name": "LCP", "id": "m1", "value": 2500.0, "delta": 100.0}
    vital |= {"rating": "good", "attribution": {"element": "x" * 150, "eventType": "", "loadState": None}}
    image = HERE | {"beacon_id": 2, "ts": _at(1), "payload_kind": "object", "target": {"nodeName": "IMG", "src": "/a.png"}}
    script = HERE | {"beacon_id": 3, "ts": _at(6), "payload_kind": "object", "message": "", "filename": "/a.js", "lineno": 4}
    page = {"page_id": 1, "url": "/q", "fetched_at": _at(9), "html": '<script type="application/ld+json">{</script>'}
    load = HERE | {"load_id": 1, "ts": _at(2), "site_release": "r9", "effective_connection_type": "4g", "width": 0}
    tables = {
        "vital_beacons": [vital],
        "raw_errors": [image, script],
        "console_calls": [{"beacon_id": 4, "ts": _at(7), "args": ["oops"]}],
        "net_requests": [{"beacon_id": 5, "ts": _at(8), "api": "xhr", "ready_state": 4, "status": 500, "request_url": "/api"}],
        "stored_pages": [page],
        "page_loads": [load],
    }
    log = complete_events.telemetry_log(*(_table(spark, n, rows) for n, rows in tables.items()))
    return complete_events.to_events(log)


def test_every_event_is_complete(spark):
    events = _events(spark).checkpoint()
    flat = {(r.source, r.beacon_id): r for r in complete_events.from_events(events).collect()}
    assert set(flat) == {("vital_beacons", 1), ("raw_errors", 2), ("raw_errors", 3), ("console_calls", 4), ("net_requests", 5), ("stored_pages", None)}
    vital = flat["vital_beacons", 1]
    assert (vital.value, vital.metric_value, vital.debug_target, vital.debug_event_type) == (100.0, 2500.0, "x" * 150, "")
    assert (vital.site_release, vital.effective_connection_type, vital.width, vital.fatal) == ("r9", "4g", 0, None)
    script = flat["raw_errors", 3]
    assert (script.error_object_type, script.error_message, script.error_filename, script.error_lineno) == ("Event", "", "/a.js", 4)
    assert (script.fatal, script.site_release, script.metric_id) == (0, "r9", None)
    assert flat["raw_errors", 2].site_release is None  # before the page load
    broken = flat["stored_pages", None]
    assert (broken.page_location, broken.error_type, broken.fatal, broken.ts) == ("/q", "jsonld", 0, _at(9))


def test_bags_hold_set_fields_once(spark):
    for event in _events(spark).collect():
        keys = [p.key for p in event.event_params]
        assert len(keys) == len(set(keys))
        assert all(sum(v is not None for v in p.value) == 1 for p in event.event_params)


def test_reports_read_the_stored_events(spark, small):
    flat = jobs.complete_telemetry_events(spark, small)
    log = jobs.telemetry_with_page_context(spark, small)
    same = [c for c in log.columns if c in flat.columns]
    assert flat.count() == log.count()
    assert flat.select(same).exceptAll(log.select(same)).count() == 0
    events = spark.table("tagtrail.complete_telemetry_events")
    failed = errors.website_errors(events)
    assert failed.count() == flat.where("event_name = 'exception'").count()
    for own, column in (("error_filename", "error_filename"), ("error_object_type", "error_object_type")):
        assert failed.where(F.col(own).isNotNull()).count() == flat.where(F.col(column).isNotNull()).count() > 0
    by_connection = vitals.vitals_by_connection(events)
    assert by_connection.where("effective_connection_type = '4g'").count() > 0


def test_page_settings_equal_a_search_over_all_loads(spark):
    rng = random.Random(6)

    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(40))

    def place():
        return rng.choice(["a", "a", "a", "b", None]), rng.choice([1, 1, 2]), rng.choice("/x /y".split())

    loads = [(i, moment(), *place(), f"r{i}", None, None, None, i, None) for i in range(60)]
    rows = [(i, moment(), *place()) for i in range(300)]
    table = spark.createDataFrame(rows, "n int, ts timestamp, user_pseudo_id string, ga_session_id long, page_location string")
    got = page_context.with_page_settings(table, spark.createDataFrame(loads, PAGE_LOADS)).collect()
    for r in got:
        fitting = [x for x in loads if x[2:5] == tuple(r[2:5]) and x[1] <= r.ts and r.user_pseudo_id]
        expected = max(fitting, key=lambda x: (x[1], x[0]), default=[None] * 11)
        assert (r.site_release, r.width) == (expected[5], expected[9])
    assert sorted(r.n for r in got) == list(range(300))
