"""Text helpers that spell the bag lookups in DuckDB SQL.

The DuckDB statements beside each job restate what the job returns in plain
SQL over the same tables, so tests can compare the two engines.
"""

from __future__ import annotations


def dparam(key: str, slot: str | None = None, bag: str = "event_params") -> str:
    """First entry of ``key`` (DuckDB lists are 1-based; out of range gives NULL)."""
    base = f"list_filter({bag}, lambda x: x.key = '{key}')[1].value"
    return f"{base}.{slot}" if slot else base


def dstring(key: str, bag: str = "event_params") -> str:
    return dparam(key, "string_value", bag)


def dint(key: str) -> str:
    return dparam(key, "int_value")


def ddouble(key: str) -> str:
    return dparam(key, "double_value")


def dnumber(key: str) -> str:
    return f"coalesce({ddouble(key)}, CAST({dint(key)} AS DOUBLE))"


def dtext(key: str) -> str:
    return f"coalesce({dstring(key)}, CAST({dint(key)} AS VARCHAR))"


def dflag(key: str) -> str:
    return (
        f"coalesce({ddouble(key)}, CAST({dint(key)} AS DOUBLE), "
        f"CAST(TRY_CAST(trim({dstring(key)}) AS DECIMAL(38,9)) AS DOUBLE))"
    )


def dts(micros: str) -> str:
    """Epoch microseconds as a UTC timestamp."""
    return f"make_timestamp({micros})"


def dpath(url: str) -> str:
    """Text before the first '?'."""
    return f"split_part({url}, '?', 1)"


def dpacific_date(micros: str) -> str:
    return f"CAST(timezone('America/Los_Angeles', timezone('UTC', make_timestamp({micros}))) AS DATE)"
