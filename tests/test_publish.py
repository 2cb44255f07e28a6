"""Publishing made-up reports together, falling back, and builds that stop."""

import uuid

import pytest
from pyspark.sql import functions as F
from rows import event, frame

from tagtrail.functions.web import micros_to_timestamp
from tagtrail.plans import publish

REPORTS = {
    "views": lambda events: events.select(micros_to_timestamp("event_timestamp").alias("event_timestamp"), "user_pseudo_id"),
    "users": lambda events: events.select(F.to_date("event_date", "yyyyMMdd").alias("session_date_pt"), "user_pseudo_id").distinct(),
}


def _events(spark, days):
    rows = [event("page_view", f"2024-01-{d:02d}T12:00:00", user=f"u{d}") for d in range(1, days + 1)]
    return frame(spark, [*rows, rows[0][:2] + (2**62,) + rows[0][3:]])  # one without a readable time


def _seen(spark, namespace):
    return spark.table(f"{namespace}.views").count(), spark.table(f"{namespace}.users").count()


def test_reports_go_live_together(spark):
    namespace = f"published_{uuid.uuid4().hex[:8]}"
    assert publish.publish(spark, _events(spark, 2), namespace, REPORTS) == 1
    opened = spark.table(f"{namespace}.views")
    assert publish.publish(spark, _events(spark, 4), namespace, REPORTS) == 2
    assert _seen(spark, namespace) == (5, 4)
    assert opened.count() == 3

    def stop(events):
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError):
        publish.publish(spark, _events(spark, 6), namespace, REPORTS | {"users": stop})
    assert _seen(spark, namespace) == (5, 4)
    assert {r.build for r in publish.stored_builds(spark, namespace, REPORTS).collect()} == {1, 2, 3}

    assert publish.publish(spark, _events(spark, 8), namespace, REPORTS) == 4
    assert _seen(spark, namespace) == (9, 8)
    kept = publish.stored_builds(spark, namespace, REPORTS).groupBy("build", "live").agg(F.sum("rows")).collect()
    assert sorted(map(tuple, kept)) == [(2, False, 9), (4, True, 17)]

    assert publish.fall_back(spark, namespace) == 2
    assert _seen(spark, namespace) == (5, 4)
    assert publish.fall_back(spark, namespace) == 4


def test_reports_are_built_from_compiled_code(spark):
    key, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(key)

    def views(events):
        seen.append(spark.conf.get(key))
        return REPORTS["views"](events)

    publish.publish(spark, _events(spark, 1), f"published_{uuid.uuid4().hex[:8]}", {"views": views})
    assert (seen, spark.conf.get(key)) == (["8000"], before)


def test_no_build_to_fall_back_to(spark):
    namespace = f"published_{uuid.uuid4().hex[:8]}"
    publish.publish(spark, _events(spark, 1), namespace, REPORTS)
    with pytest.raises(ValueError, match="no build"):
        publish.fall_back(spark, namespace)


def test_live_view_reads_only_its_own_build(spark):
    namespace = f"published_{uuid.uuid4().hex[:8]}"
    for days in (1, 2):
        publish.publish(spark, _events(spark, days), namespace, REPORTS)
    assert len(spark.table(f"{namespace}.views").inputFiles()) >= 1
    files = [r[0] for r in spark.table(f"{namespace}.views").select(F.input_file_name()).distinct().collect()]
    assert files and all("build=2" in f for f in files)
