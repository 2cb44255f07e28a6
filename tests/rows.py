"""Building small export rows by hand for tests.

All ids, pages and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tagtrail.schema import EXPORT_SCHEMA

DAY_MICROS = 86400 * 1_000_000


def micros(ts: str) -> int:
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def value(v):
    if v is None:
        return (None, None, None)
    if isinstance(v, bool):
        return (None, int(v), None)
    if isinstance(v, int):
        return (None, v, None)
    if isinstance(v, float):
        return (None, None, v)
    return (str(v), None, None)


def bag(params):
    """A bag from (key, value) pairs; repeated keys stay repeated."""
    return [(k, value(v)) for k, v in params]


def event(name, ts, user="u1", session=1000, params=(), suffix=None, device=None, ecommerce=None, user_id=None):
    t = micros(ts) if isinstance(ts, str) else ts
    day = dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).strftime("%Y%m%d")
    ps = ([("ga_session_id", session)] if session is not None else []) + list(params)
    return (
        suffix or day,
        day,
        t,
        name,
        user,
        user_id,
        bag(ps),
        [],
        device,
        None,
        None,
        ecommerce,
        None,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
