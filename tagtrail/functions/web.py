"""Scalar rules of web analytics and of the browser collectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest epoch microseconds of years 1 to 9999; outside them a
# timestamp is invalid and becomes NULL instead of wrapping around.
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999


def micros_to_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds as a timestamp, NULL when out of range."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.when(c.between(_MIN_MICROS, _MAX_MICROS), F.timestamp_micros(c))


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; fractional milliseconds round to the nearest.

    NULL when out of range.
    """
    whole = F.round(millis.cast("double")).cast("long")
    return micros_to_timestamp(F.when(whole.between(-(2**53), 2**53), whole * 1000))


def session_uid(user: Column | str, session: Column | str) -> Column:
    """``user.session``; NULL if either part is NULL."""
    u = F.col(user) if isinstance(user, str) else user
    s = F.col(session) if isinstance(session, str) else session
    return F.concat(u, F.lit("."), s.cast("string"))


def page_path(url: Column | str) -> Column:
    """Text before the first ``?``; scheme, host and case are kept."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "?", 1)


# Metrics reported in milliseconds that the summary shows in seconds.
SECOND_METRICS = ["LCP", "TTFB", "FCP"]


def metric_units(name: Column, value: Column) -> Column:
    """LCP, TTFB and FCP in seconds; FID and INP stay in ms, CLS unitless."""
    return F.when(name.isin(SECOND_METRICS), value / 1000).otherwise(value)


def metric_status(rating: Column) -> Column:
    """Readable status of a web-vitals rating; unknown ratings pass through."""
    return (
        F.when(rating == "good", "Good")
        .when(rating.isin("ni", "needs-improvement"), "Needs Improvement")
        .when(rating == "poor", "Poor")
        .otherwise(rating)
    )


def rating_class(rating: Column) -> Column:
    """good / needs_improvement / poor / other, ignoring case and edge spaces."""
    r = F.lower(F.trim(rating))
    return (
        F.when(r == "good", "good")
        .when(r.isin("ni", "needs-improvement"), "needs_improvement")
        .when(r == "poor", "poor")
        .otherwise("other")
    )


def join_debug_target(first: Column, second: Column) -> Column:
    """Rejoin a selector split over two parameters; a NULL second part adds nothing."""
    return F.concat(first, F.coalesce(second, F.lit("")))


def trunc_toward_zero(x: Column) -> Column:
    """Integer part of a double, as a double."""
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("double")


def js_round(x: Column) -> Column:
    """Nearest integer with halves rounded toward positive infinity (2.5 -> 3, -2.5 -> -2)."""
    return F.floor(x + F.lit(0.5)).cast("long")


def truthy(x: Column, kind: str) -> Column:
    """Whether a value counts as true in the browser: not NULL, '', 0 or NaN."""
    if kind == "string":
        return x.isNotNull() & (x != "")
    if kind == "double":
        return x.isNotNull() & (x != 0) & ~F.isnan(x)
    if kind == "long":
        return x.isNotNull() & (x != 0)
    raise ValueError(kind)


def first_truthy(kind: str, *values: Column, default: Column | None = None) -> Column:
    """The first truthy value, else ``default``."""
    out = default if default is not None else F.lit(None)
    for v in reversed(values):
        out = F.when(truthy(v, kind), v).otherwise(out)
    return out
