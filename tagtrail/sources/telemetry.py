"""Raw browser telemetry and other plain tables, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.schema import TABLE_SCHEMAS
from tagtrail.session import table_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of ``{name}.parquet`` tables, with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_root(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` read as a file stream with its declared schema."""
    return stream_path(spark, table_root(root, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``, which may be one Parquet file or a folder of them.

    The path is passed as a one-name glob, which the file source accepts for
    a single file as well as for a folder (it lists the folder's files).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def as_glob(path: str) -> str:
    """``path`` written as a glob that matches only itself."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
