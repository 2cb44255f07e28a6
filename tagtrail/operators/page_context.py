"""Telemetry joined with the settings of the page it came from.

Pages attach their settings (site release, connection, viewport) once, when
they load. A telemetry row belongs to the latest load of the same user,
session and page at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.operators.jsonld import jsonld_errors
from tagtrail.operators.quantiles import exact_quantile
from tagtrail.operators.telemetry import export_rows, normalize_vitals

PAGE_KEYS = ["user_pseudo_id", "ga_session_id", "page_location"]
PAGE_SETTINGS = ["site_release", "page_type", "effective_connection_type", "save_data", "width", "height"]

LOG_COLUMNS = {
    "source": "string",
    "beacon_id": "long",
    "ts": "timestamp",
    "user_pseudo_id": "string",
    "ga_session_id": "long",
    "page_location": "string",
    "event_name": "string",
    "metric_id": "string",
    "metric_value": "double",
    "metric_rating": "string",
    "error_type": "string",
    "error_message": "string",
    "description": "string",
}


#: Rows of one page are put in order within stretches of this many microseconds, each in a place of its own.
STRETCH = 5 * 60 * 1_000_000


def with_page_settings(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the ``PAGE_SETTINGS`` of each row's page load; NULLs where there is none.

    A row takes the last load of its user, session and page at or before its
    time. Rows and loads are ordered within short stretches of time only, so
    that a page with most of the rows spreads over many tasks. The last load
    from before a stretch is found from one row for each stretch and joins the
    stretch's own loads. Rows that lack user, session or page match nothing and
    skip all this.
    """
    complete = F.lit(True)
    for key in PAGE_KEYS:
        complete &= F.col(key).isNotNull()
    stretch = F.floor(F.unix_micros("ts") / STRETCH).alias("_stretch")
    place = [*PAGE_KEYS, "_stretch"]
    load = F.struct("ts", "load_id", *PAGE_SETTINGS).alias("_load")
    own = loads.where(complete).select(*PAGE_KEYS, stretch, load)
    kind = own.schema["_load"].dataType
    no_load = F.lit(None).cast(kind)
    kept = rows.where(complete)

    last = own.groupBy(*place).agg(F.max("_load").alias("_load"), F.lit(False).alias("_rows"))
    asking = kept.select(*PAGE_KEYS, stretch).distinct().select("*", no_load.alias("_load"), F.lit(True).alias("_rows"))
    stretches = last.unionByName(asking).groupBy(*place).agg(F.max("_load").alias("_load"), F.max("_rows").alias("_rows"))
    earlier = Window.partitionBy(*PAGE_KEYS).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.withColumn("_load", F.max("_load").over(earlier)).where("_rows and _load is not null")

    timed = kept.select(*PAGE_KEYS, stretch, no_load.alias("_load"), F.col("ts").alias("_ts"), F.struct(*rows.columns).alias("_row"))
    no_row = F.lit(None).cast(timed.schema["_row"].dataType).alias("_row")
    known = own.unionByName(carried.drop("_rows")).select("*", F.col("_load.ts").alias("_ts"), no_row)
    so_far = Window.partitionBy(*place).orderBy("_ts", F.col("_load.load_id").asc_nulls_last())
    before = F.last("_load", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = timed.unionByName(known).withColumn("_found", before).where(F.col("_row").isNotNull())
    return found.select("_row.*", *(f"_found.{c}" for c in PAGE_SETTINGS)).unionByName(
        rows.where(~complete).select("*", *(no_load[c].alias(c) for c in PAGE_SETTINGS))
    )


def _log_rows(rows: DataFrame, **given) -> DataFrame:
    own = {c: F.col(c) for c in rows.columns} | given
    return rows.select(*(own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in LOG_COLUMNS.items()))


def telemetry_with_page_context(vitals: DataFrame, errors: DataFrame, pages: DataFrame, loads: DataFrame) -> DataFrame:
    """One log of web vitals, client errors and broken structured data with their pages' settings.

    ``errors`` are ``client_error_events``; ``pages`` are the stored pages that
    are searched for broken structured data.
    """
    broken = jsonld_errors(pages).join(pages.select("page_id", F.col("fetched_at").alias("ts")).dropDuplicates(["page_id"]), "page_id")
    exception = F.lit("exception")
    log = (
        _log_rows(normalize_vitals(vitals), source=F.lit("vital_beacons"))
        .unionByName(_log_rows(errors, event_name=exception))
        .unionByName(_log_rows(broken, source=F.lit("stored_pages"), page_location=F.col("url"), event_name=exception))
    )
    return with_page_settings(log, loads)


def as_export_events(log: DataFrame) -> DataFrame:
    """The log in the export's nested schema, page settings among the parameters."""
    kinds = {"metric_value": "double", "width": "int", "height": "int"}
    names = ["metric_id", "metric_value", "metric_rating", "error_type", "error_message", "description", *PAGE_SETTINGS]
    return export_rows(log, F.col("event_name"), [(n, F.col(n), kinds.get(n, "string")) for n in names])


def release_health(vitals: DataFrame, errors: DataFrame, loads: DataFrame) -> DataFrame:
    """Per site release: page loads, errors and web-vitals p75, with the change since the release before it."""
    once = ["source", "beacon_id"]
    reports = normalize_vitals(vitals).select(F.lit("vital_beacons").alias("source"), "beacon_id", "ts", *PAGE_KEYS, "event_name", "metric_id", "metric_value")
    failures = errors.select(*once, "ts", *PAGE_KEYS).dropDuplicates(once)
    known = F.col("site_release").isNotNull()
    measured = with_page_settings(reports.dropDuplicates(once), loads).where(known & F.col("event_name").isin("LCP", "CLS", "INP"))
    largest = measured.groupBy("site_release", "event_name", "metric_id").agg(F.max("metric_value").alias("value"))
    p75 = exact_quantile(largest, ["site_release", "event_name"], "value", 0.75, "p75")
    metrics = [F.max(F.when(F.col("event_name") == m, F.col("p75"))).alias(f"{m.lower()}_p75") for m in ("LCP", "CLS", "INP")]
    failed = with_page_settings(failures, loads).where(known).groupBy("site_release").agg(F.count(F.lit(1)).alias("errors"))
    releases = loads.where(known).groupBy("site_release").agg(F.min("ts").alias("first_load"), F.count(F.lit(1)).alias("page_loads"))
    # One row for each release from here on.
    out = releases.join(failed, "site_release", "left").join(p75.groupBy("site_release").agg(*metrics), "site_release", "left")
    before = Window.orderBy("first_load", "site_release")
    errors_ = F.coalesce("errors", F.lit(0))
    return out.select(
        "site_release",
        "first_load",
        "page_loads",
        errors_.alias("errors"),
        (errors_ * 1000 / F.col("page_loads")).alias("errors_per_1000_loads"),
        "lcp_p75",
        "cls_p75",
        "inp_p75",
        F.lag("site_release").over(before).alias("previous_release"),
        *((F.col(f"{m}_p75") - F.lag(f"{m}_p75").over(before)).alias(f"{m}_change") for m in ("lcp", "cls", "inp")),
    )
