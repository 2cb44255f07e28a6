"""Streaming jobs: final results equal their batch counterparts, and restarts are clean."""

import os
import tempfile
import urllib.parse

import pytest
from compare import assert_same
from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.plans import jobs
from tagtrail.schema import NOTIFICATIONS
from tagtrail.sources.telemetry import read_table
from tagtrail.streaming import export, notifications as notes
from tagtrail.streaming.export import SQL as EXPORT_STREAM_SQL
from tagtrail.streaming.runner import append_to_folder, drain
from tagtrail.streaming.telemetry import SQL as TELEMETRY_STREAM_SQL

STREAM_SQL = {**TELEMETRY_STREAM_SQL, **EXPORT_STREAM_SQL}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resource_rules():
    # Made-up message texts for the test.
    assert notes.resource_of('{"protoPayload":{"resourceName":"tables/events_1"}}') == ("tables/events_1", False)
    assert notes.resource_of(' {"protoPayload":{"resourceName":5}}\n') == ("unknown", False)
    assert notes.resource_of('{"protoPayload":[1]}') == ("unknown", False)
    assert notes.resource_of("not json") == ("unknown", True)
    assert notes.resource_of('{"protoPayload":{"resourceName":"x"}') == ("unknown", True)
    assert notes.resource_of('{"a":1} tail') == ("unknown", True)
    assert notes.resource_of('{"protoPayload":{"resourceName":"x","resourceName":"y"}}') == ("y", False)
    # Made-up messages that are valid but awkward.
    assert notes.resource_of('{"protoPayload":{"resourceName":"a\\ud800b"}}') == ("a\ufffdb", False)
    assert notes.resource_of('{"n":' + "9" * 9000 + ',"protoPayload":{"resourceName":"x"}}') == ("x", False)
    assert notes.resource_of("[" * 200_000)[0] == "unknown"


def test_notification_resources_one_row_per_message(spark, medium):
    out = jobs.notification_resources(spark, medium)
    src = read_table(spark, medium, "notifications")
    assert out.count() == src.count()
    assert out.columns == ["message_id", "publish_time", "resource_name", "malformed"]


def test_outbox_round_trips_resource(spark, medium):
    out = jobs.notification_outbox(spark, medium).collect()
    assert out
    for r in out:
        q = urllib.parse.urlparse(r.callback_url).query
        params = urllib.parse.parse_qs(q, keep_blank_values=True)
        assert params["rn"] == [r.resource_name]
        assert params["id"] == [jobs.WEBHOOK_ID]


def _write_part(spark, table_path, schema, parts, k, folder):
    df = spark.read.schema(schema).parquet(table_path)
    part = df.where(F.pmod(F.col(schema.names[0]), F.lit(parts)) == k)
    part.coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))


def test_outbox_restart_loses_and_repeats_nothing(spark, medium):
    base = tempfile.mkdtemp(prefix="outbox-")
    src = os.path.join(medium, "notifications.parquet")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    for k in range(3):
        _write_part(spark, src, NOTIFICATIONS, 3, k, incoming)
        stream = notes.notification_outbox(
            spark.readStream.schema(NOTIFICATIONS).option("recursiveFileLookup", "true").parquet(incoming),
            jobs.WEBHOOK_URL, jobs.WEBHOOK_ID)
        drain(append_to_folder(stream, out, ck))
    got = spark.read.parquet(out)
    expected = notes.notification_outbox(spark.read.schema(NOTIFICATIONS).parquet(src), jobs.WEBHOOK_URL, jobs.WEBHOOK_ID)
    assert _same(got, expected)


def test_shard_refresh_requests(spark, medium):
    got = jobs.shard_refresh_requests(spark, medium)
    r = notes.notification_resources(read_table(spark, medium, "notifications"))
    r = r.where((F.col("resource_name") != "unknown") & F.col("resource_name").contains("tables/events_"))
    exp = r.groupBy(F.substring_index("resource_name", "tables/events_", -1).alias("table_suffix")).agg(
        F.min("publish_time").alias("first_announced"), F.count("*").alias("messages"),
        F.countDistinct("message_id").alias("distinct_messages"))
    assert _same(got.select(*exp.columns), exp)


def test_stream_normalize_vitals_equals_batch(spark, medium):
    assert _same(jobs.stream_normalize_vitals(spark, medium), jobs.normalize_vitals(spark, medium))


def test_stream_dedup_beacons(spark, medium):
    got = jobs.stream_dedup_beacons(spark, medium)
    src = read_table(spark, medium, "vital_beacons")
    assert got.count() == src.select("beacon_id").distinct().count()
    assert got.select("beacon_id").distinct().count() == got.count()


def test_stream_client_errors_equals_batch(spark, medium):
    assert _same(jobs.stream_client_errors(spark, medium), jobs.client_error_events(spark, medium))


def test_stream_error_counts(spark, medium):
    got = jobs.stream_error_counts_5min(spark, medium)
    ev = jobs.client_error_events(spark, medium)
    w = F.window("ts", "5 minutes")
    exp = ev.groupBy(w.alias("w"), "error_type").agg(
        F.count("*").alias("errors"), F.countDistinct("user_pseudo_id").alias("users")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_type", "errors", "users")
    assert _same(got, exp)


def test_realtime_active_users(spark, small):
    got = jobs.realtime_active_users(spark, small)
    ev = jobs.export(spark, small)
    w = F.window(F.timestamp_micros("event_timestamp"), "30 minutes", "1 minute")
    exp = ev.groupBy(w.alias("w")).agg(
        F.countDistinct("user_pseudo_id").alias("active_users"), F.count("*").alias("events")
    ).where("active_users > 0").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "active_users", "events")
    assert _same(got, exp)


def test_active_users_are_kept_by_minute(spark):
    at = ["10:00:05", "10:00:50", "10:20:00", "11:00:00"]
    events = frame(spark, [event("page_view", f"2024-01-01T{t}", user=u) for t in at for u in ("a", None)])
    minutes = export.active_minutes(events)
    assert minutes.count() == 3
    got = export.finish_active_users(minutes, export.rows_by_minute(events), 30, 10).collect()
    seen = sorted((f"{r.window_start:%H:%M}", r.active_users, r.events) for r in got)
    assert seen == [
        ("09:40", 1, 4), ("09:50", 1, 4), ("10:00", 1, 6), ("10:10", 1, 2), ("10:20", 1, 2),
        ("10:40", 1, 2), ("10:50", 1, 2), ("11:00", 1, 2),
    ]


def test_stream_vitals_p75_rank_error(spark, medium):
    got = jobs.stream_vitals_p75_hourly(spark, medium)
    b = read_table(spark, medium, "vital_beacons").dropDuplicates(["beacon_id"]).withColumn(
        "hour_start", F.date_trunc("hour", "ts"))
    j = b.join(got, ["hour_start", "name"]).groupBy("hour_start", "name").agg(
        F.first("reports").alias("n"), F.count("*").alias("m"),
        F.count_if(F.col("value") <= F.col("p75")).alias("le"),
        F.count_if(F.col("value") >= F.col("p75")).alias("ge"))
    assert j.where("n != m OR le < 0.74 * n OR ge < 0.24 * n").count() == 0
    assert got.count() == b.select("hour_start", "name").distinct().count()


def _waves(spark, table_path, schema, folder, waves=2):
    """Write the table into ``folder`` in ``waves`` parts split by row position, not by key."""
    df = spark.read.schema(schema).parquet(table_path).withColumn("_i", F.monotonically_increasing_id())
    for k in range(waves):
        part = df.where(F.pmod(F.col("_i"), F.lit(waves)) == k).drop("_i")
        yield lambda part=part, k=k: part.coalesce(1).write.parquet(os.path.join(folder, f"wave{k}"))


def test_dedup_state_survives_restart(spark, medium):
    from tagtrail.schema import VITAL_BEACONS
    from tagtrail.streaming.runner import use_rocksdb_state
    from tagtrail.streaming.telemetry import stream_dedup_beacons

    use_rocksdb_state(spark)
    base = tempfile.mkdtemp(prefix="dedup-")
    incoming, out, ck = (os.path.join(base, d) for d in ("in", "out", "ck"))
    os.makedirs(incoming)
    for arrive in _waves(spark, os.path.join(medium, "vital_beacons.parquet"), VITAL_BEACONS, incoming):
        arrive()
        stream = stream_dedup_beacons(
            spark.readStream.schema(VITAL_BEACONS).option("recursiveFileLookup", "true").parquet(incoming))
        drain(append_to_folder(stream, out, ck))
    got = spark.read.parquet(out)
    src = read_table(spark, medium, "vital_beacons")
    assert got.count() == src.select("beacon_id").distinct().count() == got.select("beacon_id").distinct().count()


def test_announcement_counts_survive_restart(spark, medium):
    from tagtrail.streaming.runner import changes_to_folder, newest_rows, use_rocksdb_state

    use_rocksdb_state(spark)
    base = tempfile.mkdtemp(prefix="announce-")
    incoming, out, ck = (os.path.join(base, d) for d in ("in", "out", "ck"))
    os.makedirs(incoming)
    src = os.path.join(medium, "notifications.parquet")
    for arrive in _waves(spark, src, NOTIFICATIONS, incoming, waves=3):
        arrive()
        stream = notes.shard_refresh_requests(
            spark.readStream.schema(NOTIFICATIONS).option("recursiveFileLookup", "true").parquet(incoming))
        drain(changes_to_folder(stream, out, ck, ["table_suffix"]))
    got = newest_rows(spark, out, ["table_suffix"], stream.schema)
    expected = notes.shard_refresh_requests(spark.read.schema(NOTIFICATIONS).parquet(src))
    assert _same(got, expected.select(*got.columns))


def test_only_changed_rows_are_written(spark, monkeypatch):
    from tagtrail.streaming import runner

    monkeypatch.setattr(runner, "BATCHES_BETWEEN_WHOLES", 2)
    base = tempfile.mkdtemp(prefix="changes-")
    incoming, out, ck = (os.path.join(base, d) for d in ("in", "out", "ck"))
    waves = [["a", "b", None], ["b"], ["c", "b"], [None]]
    seen = []
    for wave in waves:
        spark.createDataFrame([(k,) for k in wave], "k string").coalesce(1).write.mode("append").parquet(incoming)
        counts = spark.readStream.schema("k string").parquet(incoming).groupBy("k").count()
        drain(runner.changes_to_folder(counts, out, ck, ["k"]))
        seen += wave
        got = {r.k: r["count"] for r in runner.newest_rows(spark, out, ["k"], counts.schema).collect()}
        assert got == {k: seen.count(k) for k in seen}
    folders = sorted(os.listdir(out))
    assert [f[:5] for f in folders] == ["batch"] * 4 + ["whole"] * 2
    assert [spark.read.parquet(os.path.join(out, f)).count() for f in folders] == [3, 1, 2, 1, 3, 4]
    after_two = runner.newest_rows(spark, out, ["k"], counts.schema, last_batch=1)
    assert {r.k: r["count"] for r in after_two.collect()} == {"a": 1, "b": 2, None: 1}


@pytest.mark.parametrize("name", sorted(set(STREAM_SQL)))
def test_streams_match_sql(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), small, STREAM_SQL[name])


STREAM_JOBS = [
    "notification_resources", "notification_outbox", "shard_refresh_requests", "stream_normalize_vitals",
    "stream_dedup_beacons", "stream_client_errors", "stream_error_counts_5min", "stream_vitals_p75_hourly",
    "realtime_active_users",
]


@pytest.fixture(scope="module")
def empty_root(spark):
    from tagtrail.schema import TABLE_SCHEMAS

    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streams_on_empty_tables(spark, empty_root, name):
    assert getattr(jobs, name)(spark, empty_root).count() == 0
