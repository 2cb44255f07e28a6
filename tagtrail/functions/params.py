"""Lookups in the export's property bags.

A bag is ``array<struct<key, value struct<string_value, int_value,
double_value>>>``. A key may occur more than once; the first entry wins, and
an absent key gives NULL. The lookup uses ``array_position`` on the key
array, which stays inside whole-stage code generation (a ``filter`` lambda
would not) and never throws on a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param(key: str, bag: str = "event_params") -> Column:
    """The value struct of the first entry of ``key`` in ``bag``, else NULL."""
    arr = F.col(bag)
    pos = F.array_position(arr["key"], F.lit(key)).cast("int")
    return F.get(arr, pos - F.lit(1))["value"]


def param_string(key: str, bag: str = "event_params") -> Column:
    """String slot only."""
    return param(key, bag)["string_value"]


def param_int(key: str, bag: str = "event_params") -> Column:
    """Integer slot only."""
    return param(key, bag)["int_value"]


def param_double(key: str, bag: str = "event_params") -> Column:
    """Double slot only."""
    return param(key, bag)["double_value"]


def param_number(key: str, bag: str = "event_params") -> Column:
    """Double slot, else the integer slot as a double."""
    v = param(key, bag)
    return F.coalesce(v["double_value"], v["int_value"].cast("double"))


def text_as_number(text: Column) -> Column:
    """Text trimmed of spaces and read as a decimal number; NULL if it is not one."""
    return F.trim(text).try_cast("decimal(38,9)").cast("double")


def param_flag(key: str, bag: str = "event_params") -> Column:
    """Double, else integer, else the trimmed string read as a number, else NULL.

    Engagement flags arrive in any slot and sometimes as text such as
    ``" 1"``, ``""`` or ``"yes"``; unreadable text gives NULL instead of
    failing the job.
    """
    v = param(key, bag)
    return F.coalesce(
        v["double_value"], v["int_value"].cast("double"), text_as_number(v["string_value"])
    )


def param_text(key: str, bag: str = "event_params") -> Column:
    """String slot, else the integer slot as text (``page_type`` is sometimes int 404)."""
    v = param(key, bag)
    return F.coalesce(v["string_value"], v["int_value"].cast("string"))


def user_property(key: str) -> Column:
    """String slot of a user property."""
    return param_string(key, "user_properties")


# Slot readers by name, for specs of wanted parameters.
READERS = {
    "string": param_string,
    "int": param_int,
    "double": param_double,
    "number": param_number,
    "flag": param_flag,
    "text": param_text,
}


def pivot_params(spec: dict[str, tuple[str, str]], bag: str = "event_params") -> list[Column]:
    """One typed column per wanted parameter: ``{column: (key, reader)}``.

    ``reader`` is one of ``string``, ``int``, ``double``, ``number``,
    ``flag`` or ``text``. All lookups are expressions over the row's own bag,
    so the pivot is a single projection (no explode, join or shuffle).
    """
    return [READERS[reader](key, bag).alias(column) for column, (key, reader) in spec.items()]
