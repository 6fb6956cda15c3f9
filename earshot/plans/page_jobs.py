"""One finished page per listener: report, monthly trend and heatmap of their newest upload.

Pages follow the latest-upload history table. A batch of uploads makes pages only
for listeners whose newest usable upload is in it; all others keep theirs. A page
counts while its upload does, so one without any kept play leaves the listener
without a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.operators import habits
from earshot.plans import reports
from earshot.plans.ingest_jobs import batch_folder, loader_id, read_latest_rows, upsert_batch
from earshot.plans.upload_jobs import UPLOAD_KEYS, upload_plays
from earshot.schemas import RANKED_LIST
from earshot.sources.sinks import write_json_documents
from earshot.sources.tables import output_path
from earshot.streaming.changelog import run_to_end, stream_table

_LISTS = ("top_10_artists", "top_10_songs", "most_skipped", "least_skipped")
TREND = "array<struct<date: date, minutes_played: double>>"
HEATMAP = "array<struct<day: string, hour: int, plays: bigint>>"
PAGE_SCHEMA = (
    "user_id bigint, path string, amount_of_tracks bigint, total_listening_hours double, avg_track_duration double, "
    + "".join(f"{name} {RANKED_LIST.simpleString()}, " for name in _LISTS)
    + f"trend {TREND}, heatmap {HEATMAP}"
)
PAGE_COLUMNS = ("user_id", "path", "amount_of_tracks", "total_listening_hours", "avg_track_duration", *_LISTS, "trend", "heatmap")


def listener_pages_of(plays: DataFrame) -> DataFrame:
    """A page per upload from its kept plays; trend and heatmap are empty where no play has a time."""
    trend = habits.listening_trend(plays, UPLOAD_KEYS).groupBy("path").agg(F.sort_array(F.collect_list(F.struct("date", "minutes_played"))).alias("trend"))
    place = F.array_position(F.array(*map(F.lit, habits.WEEKDAY_NAMES)), F.col("day"))
    cells = F.sort_array(F.collect_list(F.struct(place.alias("place"), "hour", "day", "plays")))
    grid = habits.complete_week_grid(plays, UPLOAD_KEYS).groupBy("path").agg(cells.alias("cells"))
    heatmap = F.transform("cells", lambda c: F.struct(c["day"].alias("day"), c["hour"].alias("hour"), c["plays"].alias("plays")))
    pages = reports.listening_report(plays, by=UPLOAD_KEYS).join(trend, "path", "left").join(grid.select("path", heatmap.alias("heatmap")), "path", "left")
    empty = F.array()
    return pages.withColumns({"trend": F.coalesce("trend", empty.cast(TREND)), "heatmap": F.coalesce("heatmap", empty.cast(HEATMAP))}).select(*PAGE_COLUMNS)


def renew_pages(spark: SparkSession, uploads: DataFrame, table_dir: str, loader: str, batch_id: int) -> None:
    """Takes one batch of uploads in and writes the pages that it changes, also as JSON documents."""
    members, changed = upsert_batch(spark, uploads, table_dir, loader, batch_id)
    path = batch_folder("pages", table_dir, loader, batch_id)
    listener_pages_of(upload_plays(members.join(changed, ["user_id", "path"], "left_semi"))).write.mode("overwrite").parquet(path)
    write_json_documents(spark.read.schema(PAGE_SCHEMA).parquet(path), batch_folder("documents", table_dir, loader, batch_id))


def keep_pages(spark: SparkSession, uploads_stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Starts a query that takes in what has arrived and then ends."""
    loader = loader_id(checkpoint_dir)
    writer = uploads_stream.writeStream.foreachBatch(lambda df, batch_id: renew_pages(spark, df, table_dir, loader, batch_id))
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def listener_pages(spark, base_dir, run_dir=None):
    """Each listener's finished page from their newest usable upload.

    A later call with the same ``run_dir`` renews only pages that new uploads change.
    """
    run = run_dir or output_path(spark, "listener_pages", fresh=True)
    run_to_end(keep_pages(spark, stream_table(spark, base_dir, "export_archives"), f"{run}/table", f"{run}/checkpoint"))
    pages = read_latest_rows(spark, f"{run}/table", "pages")
    return spark.createDataFrame([], PAGE_SCHEMA) if pages is None else pages.select(*PAGE_COLUMNS)
