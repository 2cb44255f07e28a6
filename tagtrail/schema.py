"""Declared schemas of the inputs and the report tables.

The export is read with its schema given, never inferred, so that the shard
suffix stays text (a discovered partition column would otherwise become an
integer and ``intraday_`` shards would break it).
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
BAG = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", VALUE)])
)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DEVICE = T.StructType(
    _strings(
        "category",
        "browser",
        "operating_system",
        "operating_system_version",
        "mobile_brand_name",
        "mobile_model_name",
        "mobile_marketing_name",
    )
    + [T.StructField("web_info", T.StructType(_strings("browser", "browser_version")))]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_suffix", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_params", BAG),
        T.StructField("user_properties", BAG),
        T.StructField("device", DEVICE),
        T.StructField("geo", T.StructType(_strings("continent", "country", "region"))),
        T.StructField("traffic_source", T.StructType(_strings("name", "medium", "source"))),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "user_ltv",
            T.StructType(
                [T.StructField("revenue", T.DoubleType()), T.StructField("currency", T.StringType())]
            ),
        ),
    ]
)

IDENTITY = [
    T.StructField("beacon_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("ga_session_id", T.LongType()),
    T.StructField("page_location", T.StringType()),
]
IDENTITY_COLUMNS = [f.name for f in IDENTITY]

VITAL_BEACONS = T.StructType(
    IDENTITY
    + _strings("name", "id", "rating")
    + [
        T.StructField("value", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField(
            "attribution",
            T.StructType(
                _strings("largestShiftTarget", "element", "eventTarget", "eventType", "loadState")
                + [
                    T.StructField("largestShiftTime", T.DoubleType()),
                    T.StructField("eventTime", T.DoubleType()),
                    T.StructField(
                        "lcpEntry", T.StructType([T.StructField("startTime", T.DoubleType())])
                    ),
                ]
            ),
        ),
    ]
)

_CONNECTION = T.StructType(
    [T.StructField("effectiveType", T.StringType()), T.StructField("saveData", T.BooleanType())]
)
CLIENT_BEACONS = T.StructType(
    IDENTITY
    + [
        T.StructField("connection", _CONNECTION),
        T.StructField("mozConnection", _CONNECTION),
        T.StructField("webkitConnection", _CONNECTION),
    ]
    + [
        T.StructField(f"{k}_{d}", T.LongType())
        for k in ("inner", "document", "body")
        for d in ("width", "height")
    ]
    + [T.StructField("page_type", T.StringType())]
)

_PAYLOAD = _strings("message", "filename", "error") + [
    T.StructField("lineno", T.LongType()),
    T.StructField("colno", T.LongType()),
]
RAW_ERRORS = T.StructType(
    IDENTITY
    + [
        T.StructField("payload_kind", T.StringType()),
        T.StructField("target", T.StructType(_strings("nodeName", "src", "href"))),
    ]
    + _PAYLOAD
    + [T.StructField("originalEvent", T.StructType(_PAYLOAD))]
)

CONSOLE_CALLS = T.StructType(IDENTITY + [T.StructField("args", T.ArrayType(T.StringType()))])

NET_REQUESTS = T.StructType(
    IDENTITY
    + [
        T.StructField("api", T.StringType()),
        T.StructField("ready_state", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
    ]
    + _strings("request_url", "response_url", "rejection")
)

NOTIFICATIONS = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

STORED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

PAGE_LOADS = T.StructType(
    [T.StructField("load_id", T.LongType())]
    + IDENTITY[1:]
    + _strings("site_release", "page_type", "effective_connection_type", "save_data")
    + [T.StructField("width", T.LongType()), T.StructField("height", T.LongType())]
)

TABLE_SCHEMAS = {
    "export_events": EXPORT_SCHEMA,
    "vital_beacons": VITAL_BEACONS,
    "client_beacons": CLIENT_BEACONS,
    "raw_errors": RAW_ERRORS,
    "console_calls": CONSOLE_CALLS,
    "net_requests": NET_REQUESTS,
    "notifications": NOTIFICATIONS,
    "stored_pages": STORED_PAGES,
    "page_loads": PAGE_LOADS,
}
