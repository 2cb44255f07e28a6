"""Column helpers: property-bag lookups and web-analytics scalar rules."""

from tagtrail.functions.params import (
    param,
    param_double,
    param_flag,
    param_int,
    param_number,
    param_string,
    param_text,
    user_property,
)
from tagtrail.functions.web import (
    first_truthy,
    join_debug_target,
    js_round,
    metric_status,
    metric_units,
    micros_to_timestamp,
    page_path,
    session_uid,
    trunc_toward_zero,
    truthy,
)

__all__ = [
    "param",
    "param_double",
    "param_flag",
    "param_int",
    "param_number",
    "param_string",
    "param_text",
    "user_property",
    "first_truthy",
    "join_debug_target",
    "js_round",
    "metric_status",
    "metric_units",
    "micros_to_timestamp",
    "page_path",
    "session_uid",
    "trunc_toward_zero",
    "truthy",
]
