"""Projections and filters over play records.

A raw play carries the export's field names (``master_metadata_track_name``
and ``master_metadata_album_artist_name``) or the short names ``track`` and
``artist``; ``clean_plays`` gives the canonical table every report reads:
``ts timestamp_ntz, ms_played bigint, minutes_played double, track, artist``
plus any key columns.

The duration filter compares the bare ``ms_played`` column whenever the bound
is positive, which is equivalent to comparing ``coalesce(ms_played, 0)`` and
lets Spark push the predicate into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import (
    contains_text,
    days_before,
    hour_of_day,
    matches_pattern,
    month_start,
    play_time,
    weekday_name,
)

# Default thresholds. A skip is a play shorter than 15 minutes: the history
# report compares a duration already converted to minutes against 15.
MIN_PLAY_MS = 15000
SKIP_BELOW_MS = 900000
MIN_PLAYS_FOR_SKIPS = 3

# Days covered by each timeframe; any other value means no time filter.
TIMEFRAME_DAYS = {"30_days": 30, "6_months": 180, "1_year": 365}

# Durations beyond this, 31 years, are faulty; a lower whole number keeps sums in range.
LONGEST_MS = 10**12

_LONG_NAMES = {
    "master_metadata_track_name": "track",
    "master_metadata_album_artist_name": "artist",
}


def duration_or_zero(col: str = "ms_played") -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def whole_duration(col: str = "ms_played") -> Column:
    """Whole milliseconds, missing as 0; any greater number counts as ``LONGEST_MS``."""
    return F.least(duration_or_zero(col), F.lit(LONGEST_MS)).cast("long")


def keep_duration(min_ms: int = MIN_PLAY_MS, col: str = "ms_played") -> Column:
    """Predicate for ``coalesce(ms_played, 0) >= min_ms`` that pushes down."""
    if min_ms > 0:
        return F.col(col) >= F.lit(min_ms)
    return duration_or_zero(col) >= F.lit(min_ms)


def with_short_names(raw: DataFrame) -> DataFrame:
    """Renames the export's metadata fields to ``track`` and ``artist``."""
    out = raw
    for long_name, short in _LONG_NAMES.items():
        if long_name in raw.columns and short not in raw.columns:
            out = out.withColumnRenamed(long_name, short)
    return out


def with_play_minutes(raw: DataFrame) -> DataFrame:
    """Missing duration becomes 0; adds ``minutes_played = ms_played / 60000``."""
    return raw.withColumn("ms_played", whole_duration()).withColumn(
        "minutes_played", F.col("ms_played") / 60000.0
    )


def parse_play_time(raw: DataFrame, src: str = "ts", dst: str = "ts") -> DataFrame:
    """Reads the time text of every play; unreadable text gives a null time."""
    return raw.withColumn(dst, play_time(src))


def with_calendar_parts(plays: DataFrame) -> DataFrame:
    """Adds hour of day (0-23), English weekday name and month start."""
    return (
        plays.withColumn("hour", hour_of_day("ts"))
        .withColumn("day", weekday_name("ts"))
        .withColumn("month", month_start("ts"))
    )


def drop_short_plays(df: DataFrame, min_ms: int = MIN_PLAY_MS) -> DataFrame:
    """Keeps plays of at least ``min_ms`` milliseconds; a missing duration is 0."""
    return df.where(keep_duration(min_ms))


def clean_plays(
    raw: DataFrame,
    keys: Sequence[str] = ("user_id",),
    min_ms: int = MIN_PLAY_MS,
) -> DataFrame:
    """Raw history to the canonical plays table: duration filter, typed columns.

    Only the columns the reports use are kept, so the scan reads only those.
    ``minutes_played`` keeps fractions of a millisecond, ``ms_played`` does not.
    """
    def source(short: str) -> str:
        for long_name, name in _LONG_NAMES.items():
            if name == short and short not in raw.columns and long_name in raw.columns:
                return long_name
        return short

    return raw.where(keep_duration(min_ms)).select(
        *keys,
        play_time("ts").alias("ts"),
        whole_duration().alias("ms_played"),
        F.col(source("track")).alias("track"),
        F.col(source("artist")).alias("artist"),
        (duration_or_zero() / 60000.0).alias("minutes_played"),
    )


def timeframe_cutoff(timeframe: str, as_of: str) -> Column | None:
    days = TIMEFRAME_DAYS.get(timeframe)
    return None if days is None else days_before(as_of, days)


def filter_timeframe(plays: DataFrame, timeframe: str, as_of: str) -> DataFrame:
    """Keeps plays with ``ts >= as_of - N days`` (no upper bound).

    ``30_days``, ``6_months`` and ``1_year`` give N = 30, 180 and 365; any other
    value keeps every play, null times included.
    """
    cutoff = timeframe_cutoff(timeframe, as_of)
    return plays if cutoff is None else plays.where(F.col("ts") >= cutoff)


def filter_artist(plays: DataFrame, pattern: str | None, regex: bool = True) -> DataFrame:
    """Keeps plays whose artist matches ``pattern`` anywhere, ignoring case.

    With ``regex=False`` the pattern is plain text. An empty pattern keeps all.
    """
    if not pattern:
        return plays
    cond = matches_pattern("artist", pattern) if regex else contains_text("artist", pattern)
    return plays.where(cond)


def select_skips(plays: DataFrame, skip_below_ms: int = SKIP_BELOW_MS) -> DataFrame:
    """Plays strictly shorter than ``skip_below_ms`` (15 minutes by default)."""
    return plays.where(F.col("ms_played") < F.lit(skip_below_ms))
