"""DuckDB statements that restate what each job returns.

Each statement lives beside its job as a top-level constant; this module
only indexes them by job name, for tests that compare the two engines.
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    from tagtrail.operators import errors, quality, reports, sequences, sessions, telemetry, vitals

    out: dict[str, str] = {"user_sessions": sessions.USER_SESSIONS_SQL}
    from tagtrail.streaming import export as export_streams
    from tagtrail.streaming import telemetry as telemetry_streams

    for module in (errors, vitals, telemetry, quality, reports, sequences, telemetry_streams, export_streams):
        out.update(getattr(module, "SQL", {}))
    return out


def statement(name: str) -> str | None:
    return statements().get(name)
