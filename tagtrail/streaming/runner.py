"""Running streams to completion and writing their results.

Append-only results go to a Parquet file sink, whose commit log makes the
output exactly-once across restarts. Aggregates kept in state are emitted in
update mode through ``foreachBatch``: every batch writes only the rows that it
changed, to a folder named by its batch id, and readers take the newest row of
each key. Now and then all newest rows are written together, so readers never
open more than a few folders. A replayed batch rewrites only its own folders, so
replaying after a crash cannot double-count. Earlier folders are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Batches of changed rows between two folders that hold all newest rows.
BATCHES_BETWEEN_WHOLES = 20

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, large state)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def append_to_folder(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Exactly-once append of a stream to a Parquet folder."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def changes_to_folder(stream: DataFrame, path: str, checkpoint: str, keys: list[str]) -> DataStreamWriter:
    """An aggregate with one row for each value of ``keys``; every batch writes the rows that it changed.

    Read the result with :func:`newest_rows`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
        if (batch_id + 1) % BATCHES_BETWEEN_WHOLES == 0:
            whole = newest_rows(batch.sparkSession, path, keys, batch.schema, batch_id)
            whole.write.mode("overwrite").parquet(f"{path}/whole={batch_id:012d}")

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _complete_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Batch id and name of every folder below ``path`` that was written to its end."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    done = [n for n in names if "=" in n and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))]
    return sorted((int(n.split("=")[1]), n) for n in done)


def newest_rows(spark: SparkSession, path: str, keys: list[str], schema, last_batch: int | None = None) -> DataFrame:
    """What :func:`changes_to_folder` has written: the newest row for each value of ``keys``.

    There are no rows if the stream had no input yet. ``last_batch`` gives the
    result as it was after that batch.
    """
    folders = _complete_folders(spark, path)
    batches = [(i, n) for i, n in folders if n.startswith("batch=") and (last_batch is None or i <= last_batch)]
    # The last batch may be a replay, so what was put together with it doesn't count.
    wholes = [(i, n) for i, n in folders if n.startswith("whole=") and (last_batch is None or i < last_batch)][-1:]
    wanted = wholes + [b for b in batches if not wholes or b[0] > wholes[0][0]]
    if not wanted:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(f"{path}/{n}" for _, n in wanted))
    batch = F.regexp_extract("_metadata.file_path", r"=(\d{12,})/[^/]*$", 1).cast("long")
    rows = rows.select(F.struct(*schema.names).alias("row"), batch.alias("batch"))
    newest = rows.groupBy(*(F.col("row")[k] for k in keys)).agg(F.max_by("row", "batch").alias("row"))
    return newest.select("row.*")


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a file sink committed to ``path`` (none if the stream had no input)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
