"""Named jobs over the flat play history (the ``play_history`` table).

Each job takes a session and the folder holding the landed tables and returns
a DataFrame; nothing runs until an action. Every job starts from
``kept_plays``: rows of at least 15 seconds, with only the columns the job
needs, so the duration filter and the projection reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import month_start, play_time
from earshot.operators import audience, daily, habits, rankings, recommendations, summary
from earshot.operators import plays as P
from earshot.plans import reports
from earshot.sources.sinks import read_json_documents, write_json_documents, write_table
from earshot.sources.tables import output_path, read_table

# The instant the timeframe jobs measure back from.
REPORT_AS_OF = "2026-07-01 00:00:00"
# A skip in the report on short skips: plays under 30 seconds.
SHORT_SKIP_MS = 30_000
# Patterns of the artist-filter jobs.
ARTIST_PATTERN = "^the "
REPORT_ARTIST_PATTERN = "the"
ARTIST_TEXT = "$"


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "play_history")


def kept_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical plays of at least 15 seconds, keyed by listener."""
    return P.clean_plays(history(spark, base_dir))


def _play_rows(plays: DataFrame) -> DataFrame:
    return plays.select("user_id", "ts", "ms_played", "track", "artist")


def with_play_minutes(spark, base_dir):
    """Every history row with its duration (missing as 0) and minutes."""
    raw = history(spark, base_dir).select("user_id", "ts", "ms_played")
    return P.with_play_minutes(raw)


def parse_play_time(spark, base_dir):
    """Every history row with its time text and the wall-clock time read from it."""
    raw = history(spark, base_dir).select("user_id", F.col("ts").alias("ts_text"))
    return raw.withColumn("ts", play_time("ts_text"))


def with_calendar_parts(spark, base_dir):
    """Every history row with hour, weekday name and month of its time."""
    raw = history(spark, base_dir).select("user_id", play_time("ts").alias("ts"))
    return P.with_calendar_parts(raw)


def drop_short_plays(spark, base_dir):
    """Plays of at least 15 seconds, time text kept as given."""
    named = P.with_short_names(history(spark, base_dir))
    return P.drop_short_plays(named).select(
        "user_id",
        "ts",
        P.whole_duration().alias("ms_played"),
        "track",
        "artist",
    )


def filter_timeframe(spark, base_dir):
    """Kept plays of the last six months before the report instant."""
    return _play_rows(P.filter_timeframe(kept_plays(spark, base_dir), "6_months", REPORT_AS_OF))


def filter_artist(spark, base_dir):
    """Kept plays whose artist starts with 'the ' in any letter case."""
    return _play_rows(P.filter_artist(kept_plays(spark, base_dir), ARTIST_PATTERN))


def filter_artist_literal(spark, base_dir):
    """Kept plays whose artist contains a literal '$'."""
    return _play_rows(P.filter_artist(kept_plays(spark, base_dir), ARTIST_TEXT, regex=False))


def select_skips(spark, base_dir):
    """Kept plays shorter than 15 minutes."""
    return _play_rows(P.select_skips(kept_plays(spark, base_dir)))


def regular_track_skips(spark, base_dir):
    """Skips of titles the listener played at least three times."""
    return _play_rows(rankings.regular_track_skips(kept_plays(spark, base_dir)))


def listening_totals(spark, base_dir):
    """Titled plays, hours (and whole hours) and mean minutes per listener."""
    return summary.listening_totals(kept_plays(spark, base_dir))


def track_play_counts(spark, base_dir):
    """Kept plays per listener and title, titles keyed by name alone."""
    return rankings.track_play_counts(kept_plays(spark, base_dir))


def listening_trend(spark, base_dir):
    """Minutes per listener and calendar month with plays."""
    return habits.listening_trend(kept_plays(spark, base_dir))


def weekday_hour_counts(spark, base_dir):
    """Plays per listener in each observed weekday and hour."""
    return habits.weekday_hour_counts(kept_plays(spark, base_dir))


def complete_week_grid(spark, base_dir):
    """Plays per listener on the full Monday-Sunday by 0-23 grid, zeros included."""
    return habits.complete_week_grid(kept_plays(spark, base_dir))


def listening_heatmap(spark, base_dir):
    """Seven weekday rows per listener with play counts in h00-h23."""
    return habits.listening_heatmap(kept_plays(spark, base_dir))


def top_artists(spark, base_dir):
    """Each listener's ten most-played artists."""
    return rankings.top_artists(kept_plays(spark, base_dir))


def top_songs(spark, base_dir):
    """Each listener's ten most-played titles."""
    return rankings.top_songs(kept_plays(spark, base_dir))


def most_skipped(spark, base_dir):
    """Each listener's ten most-skipped regularly played titles."""
    return rankings.most_skipped(kept_plays(spark, base_dir))


def least_skipped(spark, base_dir):
    """Each listener's ten least-skipped regularly played titles that were skipped."""
    return rankings.least_skipped(kept_plays(spark, base_dir))


def skip_summary(spark, base_dir):
    """Plays and skips of every regularly played, skipped title: the basis of both skip lists."""
    return rankings.skip_summary(kept_plays(spark, base_dir))


def leaderboard_rank(spark, base_dir):
    """Every artist of each listener with a leaderboard position."""
    counts = rankings.label_counts(kept_plays(spark, base_dir), "artist")
    return rankings.leaderboard_rank(counts, "artist").select(
        "user_id", "artist", "plays", "position", "is_top3"
    )


def share_of_leader(spark, base_dir):
    """Every artist's plays as a percentage of the listener's top artist."""
    counts = rankings.label_counts(kept_plays(spark, base_dir), "artist")
    return rankings.share_of_leader(counts).select("user_id", "artist", "plays", "share")


def top_artist_leaderboard(spark, base_dir):
    """Top-10 artists as the page shows them: position, plays, top-3 flag, share of the leader."""
    return rankings.top_leaderboard(kept_plays(spark, base_dir), "artist")


def top_song_leaderboard(spark, base_dir):
    """Top-10 titles as the page shows them: position, plays, top-3 flag, share of the leader."""
    return rankings.top_leaderboard(kept_plays(spark, base_dir), "track")


def population_top_artists(spark, base_dir):
    """The ten most-played artists over all listeners together."""
    return rankings.top_artists(kept_plays(spark, base_dir), by=())


def population_top_songs(spark, base_dir):
    """The ten most-played titles over all listeners together."""
    return rankings.top_songs(kept_plays(spark, base_dir), by=())


def population_heatmap(spark, base_dir):
    """Plays over all listeners on the full weekday-by-hour grid."""
    return habits.complete_week_grid(kept_plays(spark, base_dir), by=())


def population_listening_trend(spark, base_dir):
    """Minutes per month over all listeners, with the number of listeners."""
    return habits.population_listening_trend(kept_plays(spark, base_dir))


def listening_report(spark, base_dir):
    """Lifetime report per listener: totals, top artists and songs, skip lists."""
    return reports.listening_report(kept_plays(spark, base_dir))


def listening_report_all_timeframes(spark, base_dir):
    """Reports for lifetime, 1 year, 6 months and 30 days in one job."""
    return reports.listening_report_all_timeframes(kept_plays(spark, base_dir), REPORT_AS_OF)


def listening_report_short_skips(spark, base_dir):
    """Lifetime report in which a skip is a play under 30 seconds, so skip lists differ from play lists."""
    return reports.listening_report(kept_plays(spark, base_dir), skip_below_ms=SHORT_SKIP_MS)


def artist_filtered_report(spark, base_dir):
    """Lifetime report restricted to artists matching 'the', any letter case."""
    return reports.filtered_report(kept_plays(spark, base_dir), artist=REPORT_ARTIST_PATTERN)


def clean_plays_table(plays: DataFrame) -> DataFrame:
    """The reusable plays table: typed columns plus the ``month`` it is stored by."""
    return plays.select(
        "user_id", "ts", "ms_played", "minutes_played", "track", "artist",
        month_start("ts").alias("month"),
    )


CLEAN_PLAYS_SCHEMA = (
    "user_id bigint, ts timestamp_ntz, ms_played bigint, minutes_played double, "
    "track string, artist string, month date"
)


def build_clean_plays_table(spark, base_dir):
    """Cleans the history once into Parquet partitioned by month; a rerun replaces it.

    Reports over a date range then read only the months they need.
    """
    path = output_path(spark, "clean_plays", source=base_dir)
    write_table(clean_plays_table(kept_plays(spark, base_dir)), path, partition_by=["month"])
    return spark.read.schema(CLEAN_PLAYS_SCHEMA).parquet(path)


def read_clean_plays(spark, table: str, since: str | None = None) -> DataFrame:
    """Reads the clean plays table, keeping plays at or after ``since`` if given.

    The month bound lets Spark skip whole month partitions; the time bound
    then keeps the exact rows, so a timeframe reads only its months.
    """
    plays = spark.read.schema(CLEAN_PLAYS_SCHEMA).parquet(table)
    if since is None:
        return plays
    start = F.lit(since).cast("timestamp_ntz")
    return plays.where((F.col("month") >= F.trunc(start.cast("date"), "month")) & (F.col("ts") >= start))


def timeframe_report_from_clean_plays(spark, base_dir):
    """Six-month report per listener, read from the stored clean plays and not from the raw history."""
    build_clean_plays_table(spark, base_dir)
    cutoff = P.timeframe_cutoff("6_months", REPORT_AS_OF)
    table = spark.read.schema(CLEAN_PLAYS_SCHEMA).parquet(output_path(spark, "clean_plays", source=base_dir))
    recent = table.where((F.col("month") >= F.trunc(cutoff.cast("date"), "month")) & (F.col("ts") >= cutoff))
    return reports.listening_report(recent, timeframe="6_months")


def write_reports(spark, base_dir):
    """Writes one JSON document per lifetime report (nulls kept) and returns them."""
    path = output_path(spark, "listening_reports", source=base_dir)
    write_json_documents(reports.listening_report(kept_plays(spark, base_dir)), path)
    docs = read_json_documents(spark, path)
    return docs.select(
        F.get_json_object("document", "$.user_id").cast("long").alias("user_id"), "document"
    )


def approx_population_top_artists(spark, base_dir):
    """Approximate ten most-played artists over everyone, from a frequent-items sketch."""
    plays = kept_plays(spark, base_dir)
    return rankings.approx_top_labels(plays, "artist")


def approx_population_top_songs(spark, base_dir):
    """Approximate ten most-played titles over everyone, from a frequent-items sketch."""
    plays = kept_plays(spark, base_dir)
    return rankings.approx_top_labels(plays, "track").withColumnRenamed("track", "title")


def daily_listening(spark, base_dir):
    """Each listener's log by day: minutes, minutes over the last 30 days, days in a row with plays."""
    return daily.daily_listening(kept_plays(spark, base_dir))


def listening_sessions(spark, base_dir):
    """Each listener's sittings: plays at most half an hour apart."""
    return daily.listening_sessions(kept_plays(spark, base_dir))


def monthly_highlights(spark, base_dir):
    """Each listener's plays, top artist and top genre per month, with the change from the month before."""
    return audience.monthly_highlights(kept_plays(spark, base_dir), read_table(spark, base_dir, "top_items"))


def track_heard_share(spark, base_dir):
    """How much of each catalog track its plays hear on average."""
    return audience.track_heard_share(history(spark, base_dir), read_table(spark, base_dir, "catalog_tracks"))


def artist_audience(spark, base_dir):
    """Each artist's yearly audience month by month, from stored monthly summaries."""
    path = output_path(spark, "artist_summaries", source=base_dir)
    write_table(audience.artist_summaries(kept_plays(spark, base_dir)), path)
    return audience.artist_audience(spark.read.parquet(path))


def new_artist_recommendations(spark, base_dir):
    """Up to ten artists that each listener never played but whose listeners share their taste."""
    return recommendations.new_artist_recommendations(read_table(spark, base_dir, "top_items"), history(spark, base_dir))
