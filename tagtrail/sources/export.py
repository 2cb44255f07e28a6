"""The sharded event export.

The export is one logical table over daily shards (``YYYYMMDD``) and
same-day shards (``intraday_YYYYMMDD``). On disk it may be one Parquet
dataset with a ``table_suffix`` column or a folder partitioned by
``table_suffix=...``; either way the suffix is text and bounded scans compare
it as text, so a filter on it reaches the scan (row-group statistics or
partition pruning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.schema import EXPORT_SCHEMA


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """All shards of the export, intraday included, with the declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def suffix_of(day: dt.date | str) -> str:
    """``YYYYMMDD`` text of a date."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def shard_range(events: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Shards whose suffix lies between ``start`` and ``end`` as text, inclusive.

    A ``None`` start removes both bounds (a full scan, intraday shards
    included). A bounded scan excludes intraday shards because their suffix
    sorts after every digit.
    """
    if start is None:
        return events
    cond: Column = F.col("table_suffix") >= F.lit(suffix_of(start))
    if end is not None:
        cond = cond & (F.col("table_suffix") <= F.lit(suffix_of(end)))
    return events.where(cond)


def daily_shards(events: DataFrame) -> DataFrame:
    """Only the daily shards (suffix of eight digits)."""
    return events.where(F.col("table_suffix").rlike("^[0-9]{8}$"))
