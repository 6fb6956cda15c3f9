"""Running results of streaming aggregates, kept as a changelog table.

A streaming aggregate in ``update`` mode emits, after every micro-batch, the
new value of each key that changed. ``write_changes`` appends those rows to
a Parquet table, one folder per micro-batch (``batch_id=<n>``); a replayed
batch overwrites its own folder, so a restart never duplicates a change.
``current_rows`` reads the latest value of every key, optionally as of a
given batch. The aggregate's state lives in the query's checkpoint, so a
restart from the checkpoint resumes exactly where the last committed batch
ended. The cost of a micro-batch is proportional to the keys it changed, not
to all keys. ``compact_changes`` writes the current rows as a snapshot beside
the changelog, after which readers start from the snapshot and read only the
newer batches; a stream given its keys does so by itself every
``COMPACT_EVERY`` batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.sources.tables import table_path

# Micro-batches between two snapshots of a running stream.
COMPACT_EVERY = 100


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table read as a stream of new files, with the table's schema.

    ``base_dir`` may hold the table as ``<name>.parquet`` (one file or a
    folder of files); files are picked up in modification order.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        # A file source watches folders: watch the file's folder, for that name only.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path)
        )
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def stream_folder(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every Parquet file landing in ``folder``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_changes(
    aggregate: DataFrame,
    changes_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_keys: Sequence[str] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the aggregate in update mode, appending each batch's changes.

    With ``compact_keys``, the aggregate's keys, every ``compact_every``-th
    batch also writes a snapshot.
    """
    schema = aggregate.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")
        if compact_keys and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, changes_path, compact_keys, schema)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_changes(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _latest_snapshot(spark: SparkSession, changes_path: str, up_to_batch: int | None):
    """``(batch, rows)`` of the newest snapshot at or before ``up_to_batch``."""
    snaps = _read_changes(spark, f"{changes_path}_snapshots")
    if snaps is None:
        return None, None
    if up_to_batch is not None:
        snaps = snaps.where(F.col("upto") <= up_to_batch)
    newest = snaps.agg(F.max("upto")).first()[0]
    if newest is None:
        return None, None
    return newest, snaps.where(F.col("upto") == newest).drop("upto")


def current_rows(
    spark: SparkSession,
    changes_path: str,
    keys: Sequence[str],
    schema,
    up_to_batch: int | None = None,
) -> DataFrame:
    """The latest value of every key in the changelog (as of ``up_to_batch``).

    Starts from the newest compacted snapshot, if any, and reads only the
    batches after it, so the cost does not grow with the stream's age.
    """
    columns = [f.name for f in schema.fields]
    values = [c for c in columns if c not in keys]
    changes = _read_changes(spark, changes_path)
    if changes is None:
        return spark.createDataFrame([], schema)
    if up_to_batch is not None:
        changes = changes.where(F.col("batch_id") <= up_to_batch)
    since, snapshot = _latest_snapshot(spark, changes_path, up_to_batch)
    if snapshot is not None:
        changes = changes.where(F.col("batch_id") > since).unionByName(
            snapshot.withColumn("batch_id", F.lit(since).cast(changes.schema["batch_id"].dataType))
        )
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, changes_path: str, keys: Sequence[str], schema) -> int | None:
    """Writes the current rows as a snapshot next to the changelog; returns its batch.

    Readers then start from the snapshot. Nothing is deleted: the batch
    folders stay as the history of changes.
    """
    changes = _read_changes(spark, changes_path)
    if changes is None:
        return None
    upto = changes.agg(F.max("batch_id")).first()[0]
    rows = current_rows(spark, changes_path, keys, schema, upto)
    rows.write.mode("overwrite").parquet(f"{changes_path}_snapshots/upto={upto}")
    return upto


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
