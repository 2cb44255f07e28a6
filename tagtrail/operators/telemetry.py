"""Raw browser telemetry turned into analytics events.

The browser snippets that capture vitals, page context and errors also
classify what they capture. Capture stays in the browser; the
classification runs here as column expressions over raw beacon tables, so
it is one narrow, code-generated stage per table (no shuffle, no UDF), and
the same functions serve batch jobs and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.web import first_truthy, js_round, truthy
from tagtrail.schema import IDENTITY_COLUMNS

NOT_SET = "(not set)"


def _debug_fields() -> dict[str, Column]:
    """Debug fields of a vitals callback, as the collector derives them."""
    a = F.col("attribution")
    missing = a.isNull()
    target = first_truthy(
        "string", a["largestShiftTarget"], a["element"], a["eventTarget"], default=F.lit("")
    )
    event_time = first_truthy(
        "double", a["largestShiftTime"], a["lcpEntry"]["startTime"], a["eventTime"]
    )
    return {
        "debug_target": F.when(missing, F.lit(NOT_SET)).otherwise(target),
        "debug_event_type": F.when(missing, F.lit("")).otherwise(
            first_truthy("string", a["eventType"], default=F.lit(""))
        ),
        "debug_timing": F.when(missing, F.lit("")).otherwise(
            first_truthy("string", a["loadState"], default=F.lit(""))
        ),
        "event_time": F.when(missing, F.lit(None).cast("double")).otherwise(event_time.cast("double")),
    }


NORMALIZED_VITALS_COLUMNS = IDENTITY_COLUMNS + [
    "event_name",
    "value",
    "metric_id",
    "metric_value",
    "metric_delta",
    "metric_rating",
    "debug_target",
    "debug_event_type",
    "debug_timing",
    "event_time",
]


def normalize_vitals(beacons: DataFrame) -> DataFrame:
    """One analytics event per vitals callback, ``value`` set to the delta so it sums."""
    d = _debug_fields()
    return beacons.select(
        *IDENTITY_COLUMNS,
        F.col("name").alias("event_name"),
        F.col("delta").alias("value"),
        F.col("id").alias("metric_id"),
        F.col("value").alias("metric_value"),
        F.col("delta").alias("metric_delta"),
        F.col("rating").alias("metric_rating"),
        d["debug_target"].alias("debug_target"),
        d["debug_event_type"].alias("debug_event_type"),
        d["debug_timing"].alias("debug_timing"),
        d["event_time"].alias("event_time"),
    )


def round_vitals(beacons: DataFrame) -> DataFrame:
    """Tag-manager form: raw and rounded value and delta (CLS scaled by 1000 first)."""
    d = _debug_fields()
    scale = F.when(F.col("name") == "CLS", F.lit(1000.0)).otherwise(F.lit(1.0))
    return beacons.select(
        "beacon_id",
        "name",
        "id",
        "value",
        "delta",
        "rating",
        js_round(F.col("value") * scale).alias("valueRounded"),
        js_round(F.col("delta") * scale).alias("deltaRounded"),
        d["debug_target"].alias("debugTarget"),
        d["debug_event_type"].alias("debug_event_type"),
        d["debug_timing"].alias("debugTiming"),
        d["event_time"].alias("eventTime"),
    )


def client_context(beacons: DataFrame) -> DataFrame:
    """Connection type, save-data mode and viewport size per page load."""
    conn = F.coalesce("connection", "mozConnection", "webkitConnection")
    ect = conn["effectiveType"]

    def size(dim: str) -> Column:
        inner, doc, body = (F.col(f"{k}_{dim}") for k in ("inner", "document", "body"))
        return first_truthy("long", inner, doc, body, default=body)

    return beacons.select(
        *IDENTITY_COLUMNS,
        "page_type",
        F.when(truthy(ect, "string"), ect).otherwise(F.lit("unknown")).alias("effective_connection_type"),
        F.when(conn["saveData"] == F.lit(True), F.lit("true")).otherwise(F.lit("unknown")).alias("save_data"),
        size("width").alias("width"),
        size("height").alias("height"),
    )


def _is_resource_error() -> Column:
    node = F.col("target.nodeName")
    return F.col("target").isNotNull() & truthy(node, "string")


def resource_errors(raw: DataFrame) -> DataFrame:
    """Failed element loads (img, script, link, ...) as network error events."""
    node = F.col("target.nodeName")
    src = F.col("target.src")
    filename = F.when(truthy(src, "string"), src).otherwise(F.col("target.href"))
    message = F.concat(F.lit("Load "), node, F.lit(" tag error"))
    return raw.where(_is_resource_error()).select(
        *IDENTITY_COLUMNS,
        F.lit("network").alias("error_type"),
        message.alias("error_message"),
        node.alias("error_object_type"),
        filename.alias("error_filename"),
        F.concat(message, F.lit(" "), F.coalesce(filename, F.lit("undefined"))).alias("description"),
        F.lit(False).alias("fatal"),
    )


def error_description(filename: Column, lineno: Column, colno: Column, message: Column) -> Column:
    """'Javascript: {file}: L{line} C{col}: {message}', skipping parts that are not set."""
    has_line = truthy(lineno, "long")
    return F.concat(
        F.lit("Javascript"),
        F.when(truthy(filename, "string"), F.concat(F.lit(": "), filename)).otherwise(F.lit("")),
        F.when(has_line, F.concat(F.lit(": L"), lineno.cast("string"))).otherwise(F.lit("")),
        F.when(has_line & truthy(colno, "long"), F.concat(F.lit(" C"), colno.cast("string"))).otherwise(
            F.lit("")
        ),
        F.when(truthy(message, "string"), F.concat(F.lit(": "), message)).otherwise(F.lit("")),
    )


SCRIPT_ERROR_COLUMNS = IDENTITY_COLUMNS + [
    "error_type",
    "error_object_type",
    "error_message",
    "error_filename",
    "error_lineno",
    "error_colno",
    "error_error",
    "error_data",
    "description",
    "fatal",
]

HANDLER_ERROR = "The error processor had an error!"


def script_errors(raw: DataFrame) -> DataFrame:
    """Script error payloads as javascript error events with object type and description."""
    kind = F.col("payload_kind")
    oe = F.col("originalEvent")
    is_object = kind == "object"
    is_event = is_object & truthy(F.col("filename"), "string")
    is_intercepted = is_object & ~is_event & oe.isNotNull()
    is_plain = is_object & ~is_event & ~is_intercepted

    def filled(field: str, kind_: str) -> Column:
        own = F.col(field)
        return F.when(is_intercepted & ~truthy(own, kind_), oe[field]).otherwise(own)

    payload = F.to_json(
        F.struct("message", "filename", "lineno", "colno", "error", "originalEvent"),
        {"ignoreNullFields": "false"},
    )
    filename = F.when(is_object, filled("filename", "string"))
    lineno = F.when(is_object, filled("lineno", "long"))
    colno = F.when(is_object, filled("colno", "long"))
    message = (
        F.when(kind == "empty", F.lit("Unknown"))
        .when(kind == "string", F.col("message"))
        .when(kind == "unreadable", F.lit(HANDLER_ERROR))
        .when(is_plain, payload)
        .otherwise(filled("message", "string"))
    )
    object_type = (
        F.when(kind == "empty", F.lit("Unknown"))
        .when(kind == "string", F.lit("Message"))
        .when(kind == "unreadable", F.lit("Handler ERROR"))
        .when(is_event, F.lit("Event"))
        .when(is_intercepted, F.lit("Intercepted Event"))
        .when(is_object, F.lit("Object"))
        .otherwise(F.lit("Unknown"))
    )
    description = F.when(kind == "unreadable", F.lit(HANDLER_ERROR)).otherwise(
        error_description(filename, lineno, colno, message)
    )
    return (
        raw.where(~_is_resource_error())
        .select(
            *IDENTITY_COLUMNS,
            F.lit("javascript").alias("error_type"),
            object_type.alias("error_object_type"),
            message.alias("error_message"),
            filename.alias("error_filename"),
            lineno.alias("error_lineno"),
            colno.alias("error_colno"),
            F.when(is_object, filled("error", "string")).alias("error_error"),
            F.when(is_object, payload).alias("error_data"),
            description.alias("description"),
            F.lit(False).alias("fatal"),
        )
    )


def console_errors(calls: DataFrame) -> DataFrame:
    """console.error calls as console error events; the first argument is the message."""
    first = F.get(F.col("args"), 0)
    message = F.coalesce(first, F.lit("undefined"))
    return calls.select(
        *IDENTITY_COLUMNS,
        F.lit("console").alias("error_type"),
        message.alias("error_message"),
        F.concat(F.lit("Console: "), message).alias("description"),
        F.lit(False).alias("fatal"),
    )


def network_errors(requests: DataFrame) -> DataFrame:
    """Failed XHR and fetch requests as network error events."""
    api = F.lower(F.col("api"))
    status = F.col("status")
    status_text = status.cast("string")
    response_url = F.coalesce(F.col("response_url"), F.lit(""))
    xhr_failed = (api == "xhr") & (F.col("ready_state") == 4) & ((status == 0) | (status >= 400))
    rejected = (api == "fetch") & F.col("rejection").isNotNull()
    fetch_failed = (api == "fetch") & ~rejected & (status >= 400)
    message = F.when(rejected, F.col("rejection")).otherwise(status_text)
    filename = F.when(rejected, F.col("request_url")).otherwise(F.col("response_url"))
    description = (
        F.when(xhr_failed, F.concat(F.lit("XMLHttpRequest Response: "), status_text, F.lit(": "), response_url))
        .when(rejected, F.concat(F.lit("Fetch Error: "), F.col("rejection")))
        .otherwise(F.concat(F.lit("Fetch Response: "), status_text, F.lit(": "), response_url))
    )
    return requests.where(F.coalesce(xhr_failed | rejected | fetch_failed, F.lit(False))).select(
        *IDENTITY_COLUMNS,
        F.lit("network").alias("error_type"),
        message.alias("error_message"),
        filename.alias("error_filename"),
        description.alias("description"),
        F.lit(False).alias("fatal"),
    )


def failing_endpoints(requests: DataFrame) -> DataFrame:
    """Failing request endpoints (URL before '?') by error message, with affected users."""
    failures = network_errors(requests)
    url = F.substring_index(F.col("error_filename"), "?", 1)
    endpoint = F.when(F.coalesce(url, F.lit("")) == "", F.lit("(none)")).otherwise(url)
    return failures.groupBy(endpoint.alias("endpoint"), "error_message").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("user_pseudo_id").alias("users")
    )


CLIENT_ERROR_COLUMNS = [
    "source",
    "beacon_id",
    "ts",
    "error_day",
    "user_pseudo_id",
    "ga_session_id",
    "page_location",
    "error_type",
    "error_object_type",
    "error_message",
    "error_filename",
    "description",
    "fatal",
]


def _as_client_error(df: DataFrame, source: str) -> DataFrame:
    cols = []
    for c in CLIENT_ERROR_COLUMNS:
        if c == "source":
            cols.append(F.lit(source).alias("source"))
        elif c == "error_day":
            cols.append(F.to_date("ts").alias("error_day"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def client_error_events(raw: DataFrame, calls: DataFrame, requests: DataFrame) -> DataFrame:
    """One error log of resource, script, console and network failures (a union, no shuffle)."""
    return (
        _as_client_error(resource_errors(raw), "raw_errors")
        .unionByName(_as_client_error(script_errors(raw), "raw_errors"))
        .unionByName(_as_client_error(console_errors(calls), "console_calls"))
        .unionByName(_as_client_error(network_errors(requests), "net_requests"))
    )


# ---------------------------------------------------------------------------
# Packing events into the export schema
# ---------------------------------------------------------------------------

# The export's day is the calendar date at UTC+10.
EXPORT_ZONE = "Australia/Brisbane"
# Debug targets longer than this continue in a second parameter.
DEBUG_TARGET_LIMIT = 100


def _entry(key: str, value: Column, kind: str) -> Column:
    s = value.cast("string") if kind == "string" else F.lit(None).cast("string")
    i = value.cast("long") if kind == "int" else F.lit(None).cast("long")
    d = value.cast("double") if kind == "double" else F.lit(None).cast("double")
    return F.struct(
        F.lit(key).alias("key"),
        F.struct(s.alias("string_value"), i.alias("int_value"), d.alias("double_value")).alias("value"),
    )


def _bag(entries: list[tuple[str, Column, str]]) -> Column:
    """Bag of the entries whose value is set (unset parameters are not sent)."""
    arr = F.array(*[F.when(v.isNotNull(), _entry(k, v, t)) for k, v, t in entries])
    return F.filter(arr, lambda e: e.isNotNull())


def export_rows(df: DataFrame, name: Column, entries: list[tuple[str, Column, str]]) -> DataFrame:
    """``df`` in the export's nested schema; ``entries`` are further parameters, each with its slot."""
    from tagtrail.schema import EXPORT_SCHEMA

    day = F.date_format(F.from_utc_timestamp(F.col("ts"), EXPORT_ZONE), "yyyyMMdd")
    base = {
        "table_suffix": day,
        "event_date": day,
        "event_timestamp": F.unix_micros(F.col("ts")),
        "event_name": name,
        "user_pseudo_id": F.col("user_pseudo_id"),
        "event_params": _bag(
            [("ga_session_id", F.col("ga_session_id"), "int"), ("page_location", F.col("page_location"), "string")]
            + entries
        ),
        "user_properties": F.array(),
    }
    cols = []
    for field in EXPORT_SCHEMA.fields:
        expr = base.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def telemetry_to_export(
    vitals: DataFrame, context: DataFrame, raw: DataFrame, calls: DataFrame, requests: DataFrame
) -> DataFrame:
    """Normalised telemetry packed into the export's nested event schema.

    Vitals become metric events, page-load context becomes ``page_view``
    events carrying the connection and viewport parameters, and every
    error kind becomes an ``exception`` event. Parameters go into the slot
    of their type, as the collector sends them (line and column numbers are
    integers, ``fatal`` is the integer 0).
    """
    v = normalize_vitals(vitals)
    target = F.col("debug_target")
    vitals_rows = export_rows(
        v,
        F.col("event_name"),
        [
            ("metric_id", F.col("metric_id"), "string"),
            ("metric_value", F.col("metric_value"), "double"),
            ("metric_delta", F.col("metric_delta"), "double"),
            ("value", F.col("value"), "double"),
            ("metric_rating", F.col("metric_rating"), "string"),
            ("debug_target", F.substring(target, 1, DEBUG_TARGET_LIMIT), "string"),
            (
                "debug_target2",
                F.when(F.length(target) > DEBUG_TARGET_LIMIT, F.expr(f"substring(debug_target, {DEBUG_TARGET_LIMIT + 1})")),
                "string",
            ),
            ("debug_event_type", F.col("debug_event_type"), "string"),
            ("debug_timing", F.col("debug_timing"), "string"),
            ("event_time", F.col("event_time"), "double"),
        ],
    )
    c = client_context(context)
    context_rows = export_rows(
        c,
        F.lit("page_view"),
        [
            ("page_type", F.col("page_type"), "string"),
            ("effective_connection_type", F.col("effective_connection_type"), "string"),
            ("save_data", F.col("save_data"), "string"),
            ("width", F.col("width"), "int"),
            ("height", F.col("height"), "int"),
        ],
    )

    def error_rows(df: DataFrame) -> DataFrame:
        def opt(name: str, kind: str) -> tuple[str, Column, str]:
            return (name, F.col(name) if name in df.columns else F.lit(None), kind)

        return export_rows(
            df,
            F.lit("exception"),
            [
                opt("error_type", "string"),
                opt("error_object_type", "string"),
                opt("error_message", "string"),
                opt("error_filename", "string"),
                opt("error_lineno", "int"),
                opt("error_colno", "int"),
                opt("error_error", "string"),
                opt("error_data", "string"),
                opt("description", "string"),
                ("fatal", F.lit(0), "int"),
            ],
        )

    out = vitals_rows.unionByName(context_rows)
    for df in (resource_errors(raw), script_errors(raw), console_errors(calls), network_errors(requests)):
        out = out.unionByName(error_rows(df))
    return out


def _telemetry_sql() -> dict[str, str]:
    ident = ", ".join(IDENTITY_COLUMNS)

    def t(x: str) -> str:
        return f"({x} IS NOT NULL AND {x} <> '')"

    def td(x: str) -> str:
        return f"({x} IS NOT NULL AND {x} <> 0 AND NOT isnan({x}))"

    def tl(x: str) -> str:
        return f"({x} IS NOT NULL AND {x} <> 0)"

    a = "attribution"
    debug = f"""
  CASE WHEN {a} IS NULL THEN '(not set)'
       WHEN {t(a + '.largestShiftTarget')} THEN {a}.largestShiftTarget
       WHEN {t(a + '.element')} THEN {a}.element
       WHEN {t(a + '.eventTarget')} THEN {a}.eventTarget ELSE '' END AS {{target}},
  CASE WHEN {a} IS NOT NULL AND {t(a + '.eventType')} THEN {a}.eventType ELSE '' END AS debug_event_type,
  CASE WHEN {a} IS NOT NULL AND {t(a + '.loadState')} THEN {a}.loadState ELSE '' END AS {{timing}},
  CASE WHEN {a} IS NULL THEN NULL
       WHEN {td(a + '.largestShiftTime')} THEN {a}.largestShiftTime
       WHEN {td(a + '.lcpEntry.startTime')} THEN {a}.lcpEntry.startTime
       WHEN {td(a + '.eventTime')} THEN {a}.eventTime END AS {{etime}}"""
    resource_where = "(target IS NOT NULL AND target.nodeName IS NOT NULL AND target.nodeName <> '')"
    resource = f"""
SELECT {ident}, 'network' AS error_type, 'Load ' || target.nodeName || ' tag error' AS error_message,
  target.nodeName AS error_object_type,
  CASE WHEN {t('target.src')} THEN target.src ELSE target.href END AS error_filename,
  'Load ' || target.nodeName || ' tag error ' ||
    coalesce(CASE WHEN {t('target.src')} THEN target.src ELSE target.href END, 'undefined') AS description,
  false AS fatal
FROM raw_errors WHERE {resource_where}"""
    inter = "(payload_kind = 'object' AND NOT " + t("filename") + " AND originalEvent IS NOT NULL)"
    plain = "(payload_kind = 'object' AND NOT " + t("filename") + " AND originalEvent IS NULL)"

    def fill(f: str, truth) -> str:
        return f"CASE WHEN {inter} AND NOT {truth(f)} THEN originalEvent.{f} ELSE {f} END"

    payload = ("CAST(to_json(struct_pack(message := message, filename := filename, lineno := lineno, "
               "colno := colno, error := error, originalEvent := originalEvent)) AS VARCHAR)")
    script = f"""
WITH s AS (
  SELECT {ident}, payload_kind,
    CASE WHEN payload_kind = 'empty' THEN 'Unknown' WHEN payload_kind = 'string' THEN 'Message'
         WHEN payload_kind = 'unreadable' THEN 'Handler ERROR'
         WHEN payload_kind = 'object' AND {t('filename')} THEN 'Event'
         WHEN {inter} THEN 'Intercepted Event' WHEN payload_kind = 'object' THEN 'Object'
         ELSE 'Unknown' END AS error_object_type,
    CASE WHEN payload_kind = 'empty' THEN 'Unknown' WHEN payload_kind = 'string' THEN message
         WHEN payload_kind = 'unreadable' THEN 'The error processor had an error!'
         WHEN {plain} THEN {payload} ELSE {fill('message', t)} END AS error_message,
    CASE WHEN payload_kind = 'object' THEN {fill('filename', t)} END AS error_filename,
    CASE WHEN payload_kind = 'object' THEN {fill('lineno', tl)} END AS error_lineno,
    CASE WHEN payload_kind = 'object' THEN {fill('colno', tl)} END AS error_colno,
    CASE WHEN payload_kind = 'object' THEN {fill('error', t)} END AS error_error,
    CASE WHEN payload_kind = 'object' THEN {payload} END AS error_data
  FROM raw_errors WHERE NOT coalesce({resource_where}, false)
)
SELECT {ident}, 'javascript' AS error_type, error_object_type, error_message, error_filename,
  error_lineno, error_colno, error_error, error_data,
  CASE WHEN payload_kind = 'unreadable' THEN 'The error processor had an error!' ELSE
    'Javascript' || CASE WHEN {t('error_filename')} THEN ': ' || error_filename ELSE '' END
    || CASE WHEN {tl('error_lineno')} THEN ': L' || CAST(error_lineno AS VARCHAR) ELSE '' END
    || CASE WHEN {tl('error_lineno')} AND {tl('error_colno')} THEN ' C' || CAST(error_colno AS VARCHAR) ELSE '' END
    || CASE WHEN {t('error_message')} THEN ': ' || error_message ELSE '' END END AS description,
  false AS fatal
FROM s"""
    console = f"""
SELECT {ident}, 'console' AS error_type, coalesce(args[1], 'undefined') AS error_message,
  'Console: ' || coalesce(args[1], 'undefined') AS description, false AS fatal
FROM console_calls"""
    st = "CAST(status AS VARCHAR)"
    xhr = "(lower(api) = 'xhr' AND ready_state = 4 AND (status = 0 OR status >= 400))"
    rej = "(lower(api) = 'fetch' AND rejection IS NOT NULL)"
    network = f"""
SELECT {ident}, 'network' AS error_type,
  CASE WHEN {rej} THEN rejection ELSE {st} END AS error_message,
  CASE WHEN {rej} THEN request_url ELSE response_url END AS error_filename,
  CASE WHEN {xhr} THEN 'XMLHttpRequest Response: ' || {st} || ': ' || coalesce(response_url, '')
       WHEN {rej} THEN 'Fetch Error: ' || rejection
       ELSE 'Fetch Response: ' || {st} || ': ' || coalesce(response_url, '') END AS description,
  false AS fatal
FROM net_requests
WHERE coalesce({xhr} OR {rej} OR (lower(api) = 'fetch' AND NOT {rej} AND status >= 400), false)"""

    def client(sql: str, source: str, has_obj: bool, has_file: bool) -> str:
        obj = "error_object_type" if has_obj else "CAST(NULL AS VARCHAR)"
        fil = "error_filename" if has_file else "CAST(NULL AS VARCHAR)"
        return (f"SELECT '{source}' AS source, beacon_id, ts, CAST(ts AS DATE) AS error_day, user_pseudo_id, "
                f"ga_session_id, page_location, error_type, {obj} AS error_object_type, error_message, "
                f"{fil} AS error_filename, description, fatal FROM ({sql})")

    def size(dim: str) -> str:
        i, d, b = (f"{k}_{dim}" for k in ("inner", "document", "body"))
        return f"CASE WHEN {tl(i)} THEN {i} WHEN {tl(d)} THEN {d} ELSE {b} END"

    conn = "coalesce(connection, mozConnection, webkitConnection)"
    return {
        "normalize_vitals": f"""
SELECT {ident}, name AS event_name, delta AS value, id AS metric_id, value AS metric_value,
  delta AS metric_delta, rating AS metric_rating,
  {debug.format(target='debug_target', timing='debug_timing', etime='event_time')}
FROM vital_beacons""",
        "round_vitals": f"""
SELECT beacon_id, name, id, value, delta, rating,
  CAST(floor(CASE WHEN name = 'CLS' THEN value * 1000.0 ELSE value END + 0.5) AS BIGINT) AS valueRounded,
  CAST(floor(CASE WHEN name = 'CLS' THEN delta * 1000.0 ELSE delta END + 0.5) AS BIGINT) AS deltaRounded,
  {debug.format(target='debugTarget', timing='debugTiming', etime='eventTime')}
FROM vital_beacons""",
        "client_context": f"""
SELECT {ident}, page_type,
  CASE WHEN {t(conn + '.effectiveType')} THEN {conn}.effectiveType ELSE 'unknown' END AS effective_connection_type,
  CASE WHEN {conn}.saveData THEN 'true' ELSE 'unknown' END AS save_data,
  {size('width')} AS width, {size('height')} AS height
FROM client_beacons""",
        "resource_errors": resource,
        "script_errors": script,
        "console_errors": console,
        "network_errors": network,
        "failing_endpoints": f"""
WITH f AS ({network}), e AS (SELECT CASE WHEN coalesce(split_part(error_filename, '?', 1), '') = '' THEN '(none)'
  ELSE split_part(error_filename, '?', 1) END AS endpoint, error_message, user_pseudo_id FROM f)
SELECT endpoint, error_message, count(*) AS failures, count(DISTINCT user_pseudo_id) AS users FROM e GROUP BY 1, 2""",
        "client_error_events": " UNION ALL ".join(
            [
                client(resource, "raw_errors", True, True),
                client(script, "raw_errors", True, True),
                client(console, "console_calls", False, False),
                client(network, "net_requests", False, True),
            ]
        ),
    }


# What each telemetry job returns, restated in DuckDB SQL.
SQL = _telemetry_sql()
