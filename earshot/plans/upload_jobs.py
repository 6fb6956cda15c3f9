"""Named jobs over uploaded history archives (the ``export_archives`` listing).

The upload reports follow the history report's route for each file on its
own: unzip, parse, drop plays under 15 seconds, then report, trend or
heatmap keyed by ``(path, user_id)``. Jobs that need both the statuses and
the records unzip once: the member rows are materialised in the shared
checkpoint folder and both consumers read them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import play_time
from earshot.operators import habits
from earshot.operators import plays as P
from earshot.plans import reports
from earshot.plans.reports import REPORT_COLUMNS
from earshot.schemas import HISTORY_RECORD
from earshot.sources import archives as A
from earshot.sources import tables as T
from earshot.sources.sinks import write_table, write_table_and_documents

UPLOAD_KEYS = ("path", "user_id")
# Options of the filtered upload report, as the upload form would send them.
FORM_TIMEFRAME = "1_year"
FORM_AS_OF = "2026-07-01 00:00:00"
FORM_ARTIST = "the"


def archives_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_table(spark, base_dir, "export_archives")


def parsed_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.read_parsed_archives(archives_table(spark, base_dir))


def upload_plays(members_df: DataFrame) -> DataFrame:
    """Kept plays (at least 15 seconds) of usable files, keyed by path and listener."""
    return P.clean_plays(A.usable_records(members_df), keys=UPLOAD_KEYS)


def read_export_archives(spark, base_dir):
    """JSON members of every ZIP upload as text, with marker rows."""
    return A.read_export_archives(archives_table(spark, base_dir))


def parse_history_json(spark, base_dir):
    """One row per record of every valid JSON member of the ZIP uploads."""
    return A.parse_history_json(parsed_members(spark, base_dir))


def export_status(spark, base_dir):
    """One status per uploaded file: not_zip, malformed, no_json, empty_timeframe or ok."""
    arch = archives_table(spark, base_dir)
    return A.export_status(A.read_parsed_archives(arch), arch)


def union_histories(spark, base_dir):
    """The flat history plus every record parsed from the uploads, by column name."""
    flat = T.read_table(spark, base_dir, "play_history").withColumn(
        "path", F.lit(None).cast("string")
    )
    recs = A.explode_records(parsed_members(spark, base_dir))
    uploaded = recs.select("user_id", *A.record_columns("record", HISTORY_RECORD), "path")
    columns = ["user_id", *[f.name for f in HISTORY_RECORD.fields], "path"]
    return T.union_histories(flat, uploaded).select(*columns)


def _materialised_members(spark, base_dir):
    """Members unzipped and parsed once, without their texts."""
    return T.cut_lineage(parsed_members(spark, base_dir))


def _record_statuses(spark, base_dir: str, status: DataFrame, name: str) -> None:
    write_table(status, T.output_path(spark, f"{name}/status", source=base_dir))


def upload_listening_report(spark, base_dir):
    """Lifetime report per uploaded file; statuses and JSON documents are written."""
    arch = archives_table(spark, base_dir)
    mem = _materialised_members(spark, base_dir)
    _record_statuses(spark, base_dir, A.export_status(mem, arch), "upload_listening_report")
    report = reports.listening_report(upload_plays(mem), by=UPLOAD_KEYS)
    return write_table_and_documents(report, T.output_path(spark, "upload_listening_report", source=base_dir))


def upload_listening_trend(spark, base_dir):
    """Minutes per month for each uploaded file; statuses are written."""
    arch = archives_table(spark, base_dir)
    mem = _materialised_members(spark, base_dir)
    _record_statuses(spark, base_dir, A.export_status(mem, arch), "upload_listening_trend")
    return habits.listening_trend(upload_plays(mem), by=UPLOAD_KEYS)


def upload_day_hour_heatmap(spark, base_dir):
    """Full weekday-by-hour grid for each uploaded file; statuses are written."""
    arch = archives_table(spark, base_dir)
    mem = _materialised_members(spark, base_dir)
    _record_statuses(spark, base_dir, A.export_status(mem, arch), "upload_day_hour_heatmap")
    return habits.complete_week_grid(upload_plays(mem), by=UPLOAD_KEYS)


def filtered_upload_report(
    members_df: DataFrame,
    archives: DataFrame,
    timeframe: str,
    as_of: str,
    artist: str | None,
) -> DataFrame:
    """Status and, for ``ok`` files, the filtered report: one row per upload."""
    status = A.export_status(members_df, archives, timeframe, as_of, artist)
    report = reports.filtered_report(
        upload_plays(members_df), timeframe, as_of, artist, by=UPLOAD_KEYS
    )
    joined = status.join(report.drop("user_id"), on="path", how="left")
    ok = F.col("status") == "ok"
    cols = [F.when(ok, F.col(c)).alias(c) for c in REPORT_COLUMNS]
    return joined.select("path", "user_id", "status", *cols)


def upload_filtered_report(spark, base_dir):
    """Per upload, the form's 1-year, artist 'the' report, or why nothing remains."""
    arch = archives_table(spark, base_dir)
    mem = _materialised_members(spark, base_dir)
    out = filtered_upload_report(mem, arch, FORM_TIMEFRAME, FORM_AS_OF, FORM_ARTIST)
    return write_table_and_documents(
        out,
        T.output_path(spark, "upload_filtered_report", source=base_dir),
        documents=lambda table: table.where(F.col("status") == "ok"),
    )


def ingest_plays(records: DataFrame) -> DataFrame:
    """Typed plays table rows from usable-file records (every record, no filter)."""
    return records.select(
        "path",
        "user_id",
        "member",
        "position",
        F.col("ts").alias("ts_text"),
        play_time("ts").alias("ts"),
        F.col("ms_played").try_cast("long").alias("ms_played"),
        "track",
        "artist",
    )


def upload_listening_report_all_timeframes(spark, base_dir):
    """Per uploaded file, the report for lifetime, 1 year, 6 months and 30 days at once."""
    mem = _materialised_members(spark, base_dir)
    return reports.listening_report_all_timeframes(upload_plays(mem), FORM_AS_OF, by=UPLOAD_KEYS)
