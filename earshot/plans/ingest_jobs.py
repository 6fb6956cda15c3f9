"""Incremental loading of uploads into tables, exactly once.

Uploads arrive as rows of the binary-file listing. Both loaders run as
Structured Streaming queries whose micro-batches are written by
``foreachBatch``; every write goes to a folder named by the loader (derived
from its checkpoint folder) and the batch id, so a batch replayed after a
failure overwrites its own output, and the query's checkpoint makes a restart
resume after the last committed batch.

``ingest_exports`` lands every record of every usable file in a plays table
and records one status per file. A file's status is written after its
records and acts as the commit mark: readers keep only records whose file
has a status, and a loader started afresh over the same folder skips files
that already have one.

``upsert_latest_exports`` keeps one history table in which each listener's
rows are those of their newest usable upload (latest ``modification_time``,
ties to the larger path). A batch only appends: first the records of uploads
that are newer than what their listener had, then one log row for each such
listener. Readers take each listener's newest log row and the records it names,
so they never see half a batch, and the result does not depend on the order
or batching in which files arrive. ``compact_latest_history`` copies the current
records to a table without the replaced ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from earshot.plans.upload_jobs import ingest_plays
from earshot.sources import archives as A
from earshot.sources.tables import cut_lineage, output_path
from earshot.streaming.changelog import run_to_end, stream_table

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("track", T.StringType()),
        T.StructField("artist", T.StringType()),
    ]
)
PLAY_COLUMNS = [f.name for f in PLAYS_SCHEMA.fields]


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def loader_id(checkpoint_dir: str) -> str:
    """A stable name for the loader that owns a checkpoint folder."""
    return uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex[:16]


def batch_folder(kind: str, table_dir: str, loader: str, batch_id: int) -> str:
    return f"{table_dir}/{kind}/loader={loader}/batch_id={batch_id}"


def _other_batches(df: DataFrame | None, loader: str, batch_id: int) -> DataFrame | None:
    """Rows written by every batch except this loader's current and later ones."""
    if df is None:
        return None
    return df.where((F.col("loader") != loader) | (F.col("batch_id") < batch_id))


def loaded_statuses(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return _read_or_none(spark, f"{table_dir}/status")


def ingest_batch(
    spark: SparkSession, uploads: DataFrame, table_dir: str, loader: str, batch_id: int
) -> None:
    """Loads the uploads of one batch that no other batch has loaded."""
    done = _other_batches(loaded_statuses(spark, table_dir), loader, batch_id)
    fresh = uploads if done is None else uploads.join(done.select("path"), "path", "left_anti")
    members = cut_lineage(A.read_parsed_archives(fresh))
    records = ingest_plays(A.usable_records(members))
    records.write.mode("overwrite").parquet(batch_folder("plays", table_dir, loader, batch_id))
    status = A.export_status(members, fresh)
    status.write.mode("overwrite").parquet(batch_folder("status", table_dir, loader, batch_id))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records of committed files only (those with a status)."""
    plays = _read_or_none(spark, f"{table_dir}/plays")
    status = loaded_statuses(spark, table_dir)
    if plays is None or status is None:
        return spark.createDataFrame([], PLAYS_SCHEMA)
    keys = ["path", "loader", "batch_id"]
    committed = plays.join(status.select(*keys), keys, "left_semi")
    return committed.select(*PLAY_COLUMNS)


def ingest_exports(
    spark: SparkSession,
    uploads_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the exactly-once loader; ``availableNow`` unless a processing time is given."""
    loader = loader_id(checkpoint_dir)
    writer = uploads_stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(spark, df, table_dir, loader, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(processingTime=processing_time)
        if processing_time
        else writer.trigger(availableNow=True)
    )
    return writer.start()


def ingest_exports_to_table(spark, base_dir, run_dir=None):
    """Lands every record of every usable upload once; returns the plays table.

    A later call with the same ``run_dir`` loads only uploads that arrived since.
    """
    run = run_dir or output_path(spark, "ingest_exports_to_table", fresh=True)
    uploads = stream_table(spark, base_dir, "export_archives")
    run_to_end(ingest_exports(spark, uploads, f"{run}/table", f"{run}/checkpoint"))
    return read_ingested(spark, f"{run}/table")


def upsert_batch(
    spark: SparkSession, uploads: DataFrame, table_dir: str, loader: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Appends one batch of uploads to the latest-upload history table.

    Returns the batch's parsed members, and the path of each listener's upload that
    now counts where it changed.
    """
    members = cut_lineage(A.read_parsed_archives(uploads))
    A.export_status(members, uploads).write.mode("overwrite").parquet(
        batch_folder("status", table_dir, loader, batch_id)
    )
    records = ingest_plays(A.usable_records(members)).where(F.col("user_id").isNotNull())
    files = (
        records.select("user_id", "path").distinct()
        .join(uploads.select("path", "modification_time"), "path")
    )
    newest = files.groupBy("user_id").agg(F.max(F.struct("modification_time", "path")).alias("best"))
    log = _other_batches(_read_or_none(spark, f"{table_dir}/winners"), loader, batch_id)
    if log is not None:
        held = log.groupBy("user_id").agg(F.max("best").alias("held"))
        newest = newest.join(held, "user_id", "left").where("held is null or best > held")
    changed = cut_lineage(newest.select("user_id", "best"))
    chosen = changed.select("user_id", F.col("best.path").alias("path"))
    records.join(chosen, ["user_id", "path"], "left_semi").write.mode("overwrite").parquet(
        batch_folder("data", table_dir, loader, batch_id)
    )
    changed.write.mode("overwrite").parquet(batch_folder("winners", table_dir, loader, batch_id))
    return members, chosen


def read_latest_rows(spark: SparkSession, table_dir: str, kind: str) -> DataFrame | None:
    """What the folder ``kind`` holds for each listener's newest usable upload, if anything was written."""
    data = _read_or_none(spark, f"{table_dir}/{kind}")
    log = _read_or_none(spark, f"{table_dir}/winners")
    if data is None or log is None:
        return None
    newest = log.groupBy("user_id").agg(F.max(F.struct("best", "loader", "batch_id")).alias("newest"))
    keys = ["user_id", "path", "loader", "batch_id"]
    current = newest.select("user_id", "newest.best.path", "newest.loader", "newest.batch_id")
    return data.join(current, keys, "left_semi").drop("loader", "batch_id")


def read_latest_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each listener's records from their newest usable upload."""
    rows = read_latest_rows(spark, table_dir, "data")
    return spark.createDataFrame([], PLAYS_SCHEMA) if rows is None else rows.select(*PLAY_COLUMNS)


def compact_latest_history(spark: SparkSession, table_dir: str, new_table_dir: str) -> None:
    """Copies the current records and their log to a new table folder, without replaced ones.

    A loader with a checkpoint of its own then goes on in the new folder.
    """
    log = _read_or_none(spark, f"{table_dir}/winners")
    if log is None:
        return
    read_latest_history(spark, table_dir).write.parquet(batch_folder("data", new_table_dir, "compacted", 0))
    newest = log.groupBy("user_id").agg(F.max("best").alias("best"))
    newest.write.parquet(batch_folder("winners", new_table_dir, "compacted", 0))


def upsert_latest_exports(
    spark: SparkSession,
    uploads_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the merging loader; ``availableNow`` unless a processing time is given."""
    loader = loader_id(checkpoint_dir)
    writer = uploads_stream.writeStream.foreachBatch(
        lambda df, batch_id: upsert_batch(spark, df, table_dir, loader, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(processingTime=processing_time)
        if processing_time
        else writer.trigger(availableNow=True)
    )
    return writer.start()


def history_upsert_latest_export(spark, base_dir, run_dir=None):
    """Keeps each listener's newest usable upload as their history; returns the table.

    A later call with the same ``run_dir`` merges only uploads that arrived since.
    """
    run = run_dir or output_path(spark, "history_upsert_latest_export", fresh=True)
    uploads = stream_table(spark, base_dir, "export_archives")
    run_to_end(upsert_latest_exports(spark, uploads, f"{run}/table", f"{run}/checkpoint"))
    return read_latest_history(spark, f"{run}/table")
