"""Streaming versions of the history aggregates and the playback monitors.

Each ``*_changes`` function turns a stream of raw rows into a streaming
aggregate to run in update mode; its state holds one row per key (listener,
listener and artist, or listener and heatmap cell), so it stays bounded by
the number of keys. No watermark is set: a record years older than the rest
still counts, and the state never expires. The ``*_result`` functions turn the
current aggregate rows into the published result, exactly as the batch
operators do. The playback monitors are ``max_by`` aggregates, so late and
repeated polls cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.operators import habits, playback, rankings, summary
from earshot.operators import plays as P

def totals_changes(raw: DataFrame) -> DataFrame:
    return summary.totals_aggregate(P.clean_plays(raw))


def totals_result(current: DataFrame) -> DataFrame:
    return summary.totals_from_aggregate(current)


def artist_count_changes(raw: DataFrame) -> DataFrame:
    return rankings.label_counts(P.clean_plays(raw), "artist")


def top_artists_result(current: DataFrame, k: int = rankings.DEFAULT_K) -> DataFrame:
    return rankings.ranked_labels(current, "artist", "plays", ("user_id",), k)


def heatmap_changes(raw: DataFrame) -> DataFrame:
    return habits.weekday_hour_counts(P.clean_plays(raw))


def monitor_changes(polls: DataFrame) -> DataFrame:
    """Latest poll status and latest successful snapshot per listener."""
    return playback.latest_playback(polls)


def board_changes(polls: DataFrame) -> DataFrame:
    """Latest poll status and the last poll showing an item, as a board row."""
    return playback.now_playing_board(polls)


def trend_changes(raw: DataFrame) -> DataFrame:
    """Running minutes per listener and calendar month; untimed plays are left out."""
    return habits.listening_trend(P.clean_plays(raw))
