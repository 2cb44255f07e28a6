"""Export-completion notifications, read as a stream.

Each message is a JSON text announcing that an export table was written.
The resource name is extracted with a strict JSON parser (an Arrow-batched
pandas UDF around the standard library) because the outcome depends on
exact validity: surrounding white space is allowed, trailing text is not,
and repeated keys are valid JSON. A message that does not parse is marked
``malformed`` and never stops the stream.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "unknown"

_HALF_PAIRS = re.compile("[\\ud800-\\udfff]")

PARSED = T.StructType(
    [T.StructField("resource_name", T.StringType()), T.StructField("malformed", T.BooleanType())]
)


def _no_constants(name: str):
    raise ValueError(name)


def resource_of(text: str | None) -> tuple[str, bool]:
    """(resource name or 'unknown', whether the text is not valid JSON).

    Half a surrogate pair can be escaped in JSON but not written as UTF-8; it
    becomes U+FFFD. Whole numbers are read as doubles, so they may have any length.
    """
    if text is None:
        return UNKNOWN, True
    try:
        doc = json.loads(text, parse_constant=_no_constants, parse_int=float)
    except (ValueError, RecursionError):
        return UNKNOWN, True
    payload = doc.get("protoPayload") if isinstance(doc, dict) else None
    name = payload.get("resourceName") if isinstance(payload, dict) else None
    return (_HALF_PAIRS.sub("\ufffd", name), False) if isinstance(name, str) else (UNKNOWN, False)


@F.pandas_udf(PARSED)
def parse_notification(texts: pd.Series) -> pd.DataFrame:
    parsed = [resource_of(t) for t in texts]
    return pd.DataFrame(parsed, columns=["resource_name", "malformed"])


def notification_resources(messages: DataFrame) -> DataFrame:
    """One row per delivered message with the announced table's resource name."""
    p = parse_notification(F.col("text"))
    return messages.select("message_id", "publish_time", p["resource_name"].alias("resource_name"),
                           p["malformed"].alias("malformed"))


def callback_url(webhook: str, callback_id: str, resource: F.Column) -> F.Column:
    """``{webhook}?id={id}&rn={resource}`` with id and resource query-encoded."""
    return F.concat(
        F.lit(webhook),
        F.lit("?id="),
        F.url_encode(F.lit(callback_id)),
        F.lit("&rn="),
        F.url_encode(resource),
    )


def notification_outbox(messages: DataFrame, webhook: str, callback_id: str) -> DataFrame:
    """One webhook callback row per delivered message (an outbox, sent by another service)."""
    r = notification_resources(messages)
    return r.select(
        "message_id",
        "publish_time",
        "resource_name",
        callback_url(webhook, callback_id, F.col("resource_name")).alias("callback_url"),
    )


EVENTS_TABLE = "tables/events_"


def shard_refresh_requests(messages: DataFrame) -> DataFrame:
    """Per announced export table: first announcement, messages and distinct messages.

    Kept as streaming state: the per-table set of message ids is the only
    unbounded part, and it holds one id per delivery of that table's
    notices (a handful per day).
    """
    r = notification_resources(messages).where(
        (F.col("resource_name") != UNKNOWN) & F.col("resource_name").contains(EVENTS_TABLE)
    )
    suffix = F.substring_index(F.col("resource_name"), EVENTS_TABLE, -1)
    return r.groupBy(suffix.alias("table_suffix")).agg(
        F.min("publish_time").alias("first_announced"),
        F.count(F.lit(1)).alias("messages"),
        F.size(F.collect_set("message_id")).cast("long").alias("distinct_messages"),
    )
