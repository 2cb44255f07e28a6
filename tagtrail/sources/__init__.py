"""Readers for the event export and the raw telemetry tables."""

from tagtrail.sources.export import read_export, shard_range
from tagtrail.sources.telemetry import read_table, stream_table

__all__ = ["read_export", "shard_range", "read_table", "stream_table"]
