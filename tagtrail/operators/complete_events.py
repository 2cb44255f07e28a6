"""Browser telemetry as complete export events.

A collector sends each measurement and each error together with the settings
of the page that it came from. Here both arrive in tables of their own, so they
are brought together again: every event gets all fields of its kind and the six
settings of its page load in one parameter bag. Reports written for the event
export run on the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import pivot_params
from tagtrail.functions.web import micros_to_timestamp
from tagtrail.operators import telemetry
from tagtrail.operators.jsonld import jsonld_errors
from tagtrail.operators.page_context import with_page_settings

#: Where an event was measured. Travels in the bag too, so that an event can be traced to its beacon.
ORIGIN = {"source": "string", "beacon_id": "int"}

PLACE = {"ga_session_id": "int", "page_location": "string"}

MEASUREMENT = {
    "value": "double",
    "metric_id": "string",
    "metric_value": "double",
    "metric_delta": "double",
    "metric_rating": "string",
    "debug_target": "string",
    "debug_event_type": "string",
    "debug_timing": "string",
    "event_time": "double",
}

FAILURE = {
    "error_type": "string",
    "error_object_type": "string",
    "error_message": "string",
    "error_filename": "string",
    "error_lineno": "int",
    "error_colno": "int",
    "error_error": "string",
    "error_data": "string",
    "description": "string",
    "fatal": "int",
}

SETTINGS = {
    "site_release": "string",
    "page_type": "string",
    "effective_connection_type": "string",
    "save_data": "string",
    "width": "int",
    "height": "int",
}

#: Columns of the events as a flat table.
COLUMNS = ["source", "beacon_id", "ts", "user_pseudo_id", *PLACE, "event_name", *MEASUREMENT, *FAILURE, *SETTINGS]

_TYPES = {"string": "string", "int": "long", "double": "double"}


def _rows(found: DataFrame, source: str, **given) -> DataFrame:
    """``found`` with the columns of all kinds of telemetry; NULL where its own kind has none."""
    own = {c: F.col(c) for c in found.columns} | {"source": F.lit(source)} | given
    kinds = ORIGIN | PLACE | MEASUREMENT | FAILURE
    return found.select(
        *("ts", own["user_pseudo_id"].cast("string").alias("user_pseudo_id"), own["event_name"].alias("event_name")),
        *(own.get(c, F.lit(None)).cast(_TYPES[kind]).alias(c) for c, kind in kinds.items()),
    )


def telemetry_log(
    vitals: DataFrame, errors: DataFrame, calls: DataFrame, requests: DataFrame, pages: DataFrame, loads: DataFrame
) -> DataFrame:
    """Web vitals, browser errors of every kind and broken structured data with their pages' settings.

    One row for each beacon or broken block, repeats included. Structured data
    is judged where pages are stored, so it has no user, session or page load.
    """
    exception = {"event_name": F.lit("exception"), "fatal": F.lit(0)}
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("ts"))
    nobody = {"user_pseudo_id": F.lit(None), "page_location": F.col("url")}
    log = (
        _rows(telemetry.normalize_vitals(vitals), "vital_beacons")
        .unionByName(_rows(telemetry.resource_errors(errors), "raw_errors", **exception))
        .unionByName(_rows(telemetry.script_errors(errors), "raw_errors", **exception))
        .unionByName(_rows(telemetry.console_errors(calls), "console_calls", **exception))
        .unionByName(_rows(telemetry.network_errors(requests), "net_requests", **exception))
        .unionByName(_rows(jsonld_errors(pages).join(fetched, "page_id"), "stored_pages", **exception, **nobody))
    )
    return with_page_settings(log, loads)


def to_events(log: DataFrame) -> DataFrame:
    """The log in the export's nested schema. Fields that are NULL get no entry in the bag."""
    rest = ORIGIN | MEASUREMENT | FAILURE | SETTINGS
    return telemetry.export_rows(log, F.col("event_name"), [(c, F.col(c), kind) for c, kind in rest.items()])


def from_events(events: DataFrame) -> DataFrame:
    """The flat ``COLUMNS`` of events that :func:`to_events` packed."""
    kinds = ORIGIN | PLACE | MEASUREMENT | FAILURE | SETTINGS
    ts = micros_to_timestamp("event_timestamp").alias("ts")
    packed = pivot_params({c: (c, kind) for c, kind in kinds.items()})
    return events.select(ts, "user_pseudo_id", "event_name", *packed).select(*COLUMNS)
