"""Erasing customers from tables of made-up rows."""

import glob
import uuid

import pytest
from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.plans import erasure, tables

AT = "2024-01-0{}T10:00:00"


@pytest.fixture
def stored(spark):
    """An export and one telemetry table, in which c7 and d7 ask to be forgotten."""
    rows = [
        *[event("page_view", AT.format(1), user="own", user_id="c7")] * 2,
        event("page_view", AT.format(2), user="own"),
        event("page_view", AT.format(2), user="shared", user_id="d7"),
        event("page_view", AT.format(2), user="shared", user_id="e1"),
        event("page_view", AT.format(2), user="shared"),
        event("page_view", AT.format(3), user=None, user_id="c7"),
        *[event("page_view", AT.format(4), user=None)] * 2,
        event("page_view", AT.format(4), user="C7", user_id="C7"),
    ]
    beacons = [("own", "20240101"), ("own", "20240102"), ("shared", "20240102"), ("shared", "20240102"), (None, "20240103"), ("unseen", "20240103")]
    namespace = f"erasure_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, namespace)
    names = f"{namespace}.export_events", f"{namespace}.beacons"
    frame(spark, rows).write.partitionBy("table_suffix").saveAsTable(names[0])
    spark.createDataFrame(beacons, "user_pseudo_id string, day string").write.partitionBy("day").saveAsTable(names[1])
    return names


def _asked(spark):
    return spark.createDataFrame([("c7",), ("d7",), ("c7",), (None,)], "user_id string")


def _files(spark, name):
    place = next(r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r[0] == "Location")
    return spark.read.parquet(*glob.glob(place.removeprefix("file:") + "/*/*.parquet"))


def test_only_the_customers_rows_go(spark, stored):
    export, beacons = stored
    receipt = erasure.erase_visitors(spark, export, [beacons], _asked(spark))
    assert sorted(map(tuple, receipt.collect())) == [
        ("beacons", "20240101", 1, 1), ("beacons", "20240102", 3, 1), ("beacons", "20240103", 2, 0),
        ("export_events", "20240101", 2, 2), ("export_events", "20240102", 4, 2), ("export_events", "20240103", 1, 1), ("export_events", "20240104", 3, 0),
    ]
    left = spark.table(export).select("user_pseudo_id", "user_id").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [("shared", "e1"), ("shared", None), (None, None), (None, None), ("C7", "C7")]))
    # Nothing is left in files that the tables no longer list.
    assert _files(spark, export).where(F.col("user_id").isin("c7", "d7") | (F.col("user_pseudo_id") == "own")).isEmpty()
    assert _files(spark, beacons).where(F.col("user_pseudo_id") == "own").isEmpty()
    again = erasure.erase_visitors(spark, export, [beacons], _asked(spark))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_a_stopped_erasure_is_completed(spark, stored, monkeypatch):
    export, beacons = stored
    replace = tables.replace_partitions

    def stop_at_export(spark, name, *args, **kwargs):
        if name == export:
            raise RuntimeError("stopped")
        replace(spark, name, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "replace_partitions", stop_at_export)
        erasure.erase_visitors(spark, export, [beacons], _asked(spark))
    assert spark.table(export).count() == 10
    receipt = erasure.erase_visitors(spark, export, [beacons], _asked(spark)).where("rows_erased > 0")
    assert {r.table_name for r in receipt.collect()} == {"export_events"}
    assert spark.table(export).count() == 5


def test_kept_rows_stay_in_their_task(spark, stored, monkeypatch):
    export, beacons = stored
    replace, plans = tables.replace_partitions, []

    def look(spark, name, rows, *args, **kwargs):
        plans.append((rows._jdf.queryExecution().executedPlan().toString(), kwargs))
        replace(spark, name, rows, *args, **kwargs)

    monkeypatch.setattr(tables, "replace_partitions", look)
    # Without the hint, ids would be sent to all tasks only if they were very few.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase_visitors(spark, export, [beacons], _asked(spark))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [p.split("BroadcastExchange")[0] for p, _ in plans]
    assert len(joins) == 2 and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in joins)
    assert all(kwargs == {"in_place": True} for _, kwargs in plans)


def test_nobody_asked(spark, stored):
    receipt = erasure.erase_visitors(spark, *[stored[0], [stored[1]]], _asked(spark).limit(0))
    assert receipt.agg(F.sum("rows_before"), F.sum("rows_erased")).first()[:] == (16, 0)
