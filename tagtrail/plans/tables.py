"""Writing report tables.

Two kinds of tables are written:

* **Rebuilt tables** (web vitals, errors, page views, sessions): built anew
  on every run, as day-partitioned Parquet catalog tables behind a view that
  shows the newest complete build. Rows are
  rebalanced by day before writing (the ``rebalance`` hint): adaptive
  execution sizes the write tasks from the measured shuffle, splitting a
  heavy day over several tasks and merging small days, so files come out
  near the advisory partition size without a sampling pass.
* **Maintained tables** (incremental sessions and errors): catalog tables in
  a namespace, partitioned by day, whose partitions are replaced, appended
  to or dropped with Spark SQL (``INSERT OVERWRITE`` in dynamic partition
  mode, ``INSERT INTO``, ``ALTER TABLE ... DROP PARTITION``). Table
  properties hold the schema version and a staging marker.

Parquet has no transactions; one writer per table is assumed. Partition
replacement is staged: the new partition contents are first written to a
staging table, which a later run replays if the overwrite did not finish.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Time of a build in its table's name, which sorts like the time.
BUILT_AT = "%Y%m%dt%H%M%S%fz"

#: Partitions that a task writes side by side where rows stay in the task that read them; it sorts the rest.
OPEN_PARTITIONS = 100


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def rows_in_place(spark: SparkSession):
    """Within it, partitioned writes neither shuffle nor sort, so wide rows are written once and nothing else.

    Every task adds a file to each partition that it has rows of. That suits
    copies of the export, which is stored mostly shard by shard.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))


#: Bytes of code beyond which the JVM only interprets a method.
LARGEST_COMPILED = 8000


def compiled_code(spark: SparkSession):
    """Within it, Spark splits generated code that the JVM would be left to interpret.

    Reports look up dozens of parameters of each event, which gives such code.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", str(LARGEST_COMPILED))


#: Keys that every task may hold to look rows up.
MOST_KEYS = 2_000_000


def for_lookup(keys: DataFrame) -> DataFrame:
    """``keys`` as the small side of a join: sent to all tasks while they are few, so that the other side isn't shuffled.

    ``keys`` are counted, so they should be stored.
    """
    return F.broadcast(keys) if keys.count() <= MOST_KEYS else keys


def replace_table(
    df: DataFrame,
    name: str,
    day: Column,
    day_name: str = "event_day",
    cluster_by: list[str] | None = None,
    in_place: bool = False,
) -> str:
    """Build ``df`` as a new table and let the view ``name`` show it; returns the new table's name.

    The view changes only when the build is complete, so a rebuild that fails
    leaves the old contents in place, and readers of an earlier build keep
    what they opened. Earlier builds stay until :func:`expire_builds` drops them.

    The table is partitioned by ``day``; ``cluster_by`` columns are co-located
    inside each day (sorted within the files), which keeps per-metric reads of
    a day to few row groups. ``in_place`` leaves rows where they are (see
    :func:`rows_in_place`) and is for wide rows that need no order.
    """
    keys = [day_name, *(cluster_by or [])]
    staged = df.withColumn(day_name, day) if day_name not in df.columns else df
    out = staged if in_place else staged.hint("rebalance", day_name).sortWithinPartitions(*keys)
    now = dt.datetime.now(dt.timezone.utc).strftime(BUILT_AT)
    build = f"{name}__{now}_{uuid.uuid4().hex[:8]}"
    with rows_in_place(df.sparkSession) if in_place else nullcontext():
        out.write.format("parquet").partitionBy(day_name).saveAsTable(build)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {build}")
    return build


def expire_builds(spark: SparkSession, name: str, age: dt.timedelta) -> list[str]:
    """Drop the builds of report ``name`` that are older than ``age``, never the shown one; returns their names.

    Builds that stopped halfway are dropped by the same rule, so ``age`` should
    be longer than a build takes and readers keep one open.
    """
    namespace, report = name.rsplit(".", 1)
    shown = next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r["col_name"] == "View Text")
    limit = (dt.datetime.now(dt.timezone.utc) - age).strftime(BUILT_AT)
    found = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {namespace} LIKE '{report}__*'").collect()]
    times = {t: t.removeprefix(f"{report}__").split("_")[0] for t in found}
    old = [f"{namespace}.{t}" for t, at in times.items() if at.endswith("z") and at < limit]
    old = [t for t in old if not shown.endswith(t)]
    for table in old:
        spark.sql(f"DROP TABLE {table}")
    return sorted(old)


# ---------------------------------------------------------------------------
# Maintained catalog tables
# ---------------------------------------------------------------------------


def report_namespace(spark: SparkSession, namespace: str = "tagtrail") -> str:
    """The namespace of the report tables, created in the warehouse when absent."""
    ensure_namespace(spark, namespace)
    return namespace


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (database) when absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = '{value}')")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_col: str,
    properties: dict[str, str] | None = None,
) -> bool:
    """Create an empty day-partitioned Parquet table when absent; True if created.

    The partition column is stored last, as Spark's file tables require.
    """
    if table_exists(spark, name):
        return False
    fields = [f for f in schema.fields if f.name != partition_col] + [schema[partition_col]]
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(T.StructType(fields))}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`){props}"
    )
    return True


VERSION_KEY = "table_version"


def versioned_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_col: str, version: str
) -> bool:
    """Make sure ``name`` exists with schema version ``version``; True if it was (re)created.

    The stored version is compared exactly (``'5.80'`` differs from
    ``'5.8'``). On a mismatch the table is dropped and recreated empty, which
    forces a full load and loses its history. Rows staged for the old table
    go with it.
    """
    if table_exists(spark, name):
        stored = table_properties(spark, name).get(VERSION_KEY)
        if stored == version:
            return False
        spark.sql(f"DROP TABLE IF EXISTS {_staging_name(name)}")
        spark.sql(f"DROP TABLE {name}")
    ensure_table(spark, name, schema, partition_col, {VERSION_KEY: version})
    return True


def append_rows(df: DataFrame, name: str, partition_col: str) -> None:
    """Append ``df`` to table ``name`` by column name, with few files for each partition."""
    target = df.sparkSession.table(name).columns
    df.select(*target).hint("rebalance", partition_col).write.insertInto(name)


LOADING_KEY = "first_load"


def _overwriting_partitions(spark: SparkSession):
    """Overwriting inserts replace only the partitions that they write."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def load_first(df: DataFrame, name: str, partition_col: str, cluster_by: list[str] | None = None) -> None:
    """Fill the empty table ``name`` with ``df``, in a way that an interrupted load can be told from a filled table.

    The table is marked until all rows are in; see :func:`forget_half_load`.
    Files that an interrupted load left behind are overwritten. Files are
    sorted by ``cluster_by``.
    """
    spark = df.sparkSession
    rows = df.select(*spark.table(name).columns).hint("rebalance", partition_col)
    if cluster_by:
        rows = rows.sortWithinPartitions(partition_col, *cluster_by)
    set_table_property(spark, name, LOADING_KEY, "running")
    with _overwriting_partitions(spark):
        rows.write.insertInto(name, overwrite=True)
    set_table_property(spark, name, LOADING_KEY, "done")


def forget_half_load(spark: SparkSession, name: str, partition_col: str) -> bool:
    """Empty table ``name`` if its first load stopped halfway, so that it is loaded again; True if it had."""
    if table_properties(spark, name).get(LOADING_KEY) != "running":
        return False
    drop_partitions(spark, name, partition_col, partition_values(spark, name))
    return True


def partition_values(spark: SparkSession, name: str) -> list[str]:
    """Partition values of a single-column partitioned table (catalog metadata only)."""
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def on_partitions(column: str, values: list[str | None]) -> Column:
    """Picks whole partitions; None is the one of rows without a value."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def drop_partitions(spark: SparkSession, name: str, partition_col: str, values: list[str]) -> None:
    """Drop whole partitions; other partitions are not rewritten."""
    if not values:
        return
    given = ("NULL" if v == NO_DAY else f"'{v}'" for v in values)
    specs = ", ".join(f"PARTITION (`{partition_col}` = {v})" for v in given)
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


STAGED_KEY = "staged_complete"

# How the catalog names the partition of rows whose partition column is NULL.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _staging_name(name: str) -> str:
    return f"{name}__staging"


def replace_partitions(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    partition_col: str,
    touched: list[str | None],
    cluster_by: list[str] | None = None,
    in_place: bool = False,
) -> None:
    """Rewrite partitions ``touched`` of ``name`` with ``rows``.

    ``rows`` must hold the complete new contents of every touched partition
    (survivors plus replacements). They are staged in a table first; the
    staged rows then overwrite their partitions in dynamic mode, and touched
    partitions that received no rows are dropped. None stands for the partition
    of rows without a day. A run that dies after
    staging leaves the staging table marked complete, and
    :func:`replay_staged` finishes it. Files are sorted by ``cluster_by``, unless
    ``in_place`` leaves rows where they are (see :func:`rows_in_place`).
    """
    staging = _staging_name(name)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    target_cols = spark.table(name).columns
    staged = rows.select(*target_cols)
    with rows_in_place(spark) if in_place else nullcontext():
        out = staged if in_place else staged.hint("rebalance", partition_col)
        out.write.format("parquet").partitionBy(partition_col).saveAsTable(staging)
    set_table_property(spark, staging, "touched", ",".join(NO_DAY if t is None else t for t in touched))
    set_table_property(spark, staging, "sorted_by", ",".join(cluster_by or []))
    set_table_property(spark, staging, "in_place", str(in_place).lower())
    set_table_property(spark, staging, STAGED_KEY, "true")
    replay_staged(spark, name, partition_col)


def replay_staged(spark: SparkSession, name: str, partition_col: str) -> bool:
    """Finish a staged partition replacement, if one is pending; True if one was."""
    staging = _staging_name(name)
    if not table_exists(spark, staging):
        return False
    props = table_properties(spark, staging)
    if props.get(STAGED_KEY) != "true":
        spark.sql(f"DROP TABLE {staging}")
        return False
    touched = [t for t in props.get("touched", "").split(",") if t]
    order = ", ".join(f"`{c}`" for c in [partition_col, *props.get("sorted_by", "").split(",")] if c)
    in_place = props.get("in_place") == "true"
    with _overwriting_partitions(spark), rows_in_place(spark) if in_place else nullcontext():
        sort = "" if in_place else f" SORT BY {order}"
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}`) SELECT * FROM {staging}{sort}")
    filled = set(partition_values(spark, staging))
    drop_partitions(spark, name, partition_col, [t for t in touched if t not in filled])
    spark.sql(f"DROP TABLE {staging}")
    return True


def expire_partitions(
    spark: SparkSession, name: str, partition_col: str, days: int | None, as_of
) -> list[str]:
    """Drop partitions dated before ``as_of - days``; ``days=None`` keeps everything.

    Returns the dropped partition values. Only the catalog's partition list
    is read; no data file is scanned or rewritten.
    """
    if days is None:
        return []
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    limit = (as_of - dt.timedelta(days=days)).isoformat()
    expired = [v for v in partition_values(spark, name) if v != NO_DAY and v < limit]
    drop_partitions(spark, name, partition_col, expired)
    return expired
