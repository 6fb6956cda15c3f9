"""Named streaming jobs: running history aggregates and playback monitors.

Each job reads its table as a stream, runs the aggregate until the input
available now is consumed (``availableNow``) and returns the current result. State
and changelog lie in ``run_dir``, where a later call goes on, or in a fresh folder
under the shared output root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.streaming import running, stops
from earshot.streaming.changelog import current_rows, run_to_end, stream_table, write_changes
from earshot.sources.tables import output_path


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    changes: Callable[[DataFrame], DataFrame],
    run_dir: str,
    keys: Sequence[str],
) -> DataFrame:
    """Runs ``changes(source)`` to the end of the available input; returns current rows."""
    agg = changes(source)
    query = write_changes(agg, f"{run_dir}/changes", f"{run_dir}/checkpoint", compact_keys=keys)
    run_to_end(query)
    return current_rows(spark, f"{run_dir}/changes", keys, agg.schema)


def _run(spark, base_dir, run_dir, table, name, changes, keys):
    run_dir = run_dir or output_path(spark, name, fresh=True)
    return run_stream(spark, stream_table(spark, base_dir, table), changes, run_dir, keys)


def streaming_listening_totals(spark, base_dir, run_dir=None):
    """Running titled plays, hours and mean minutes per listener."""
    current = _run(
        spark, base_dir, run_dir, "play_history", "streaming_listening_totals",
        running.totals_changes, ["user_id"],
    )
    return running.totals_result(current)


def streaming_top_artists(spark, base_dir, run_dir=None):
    """Running top-10 artists per listener, from running per-artist counts."""
    current = _run(
        spark, base_dir, run_dir, "play_history", "streaming_top_artists",
        running.artist_count_changes, ["user_id", "artist"],
    )
    return running.top_artists_result(current)


def streaming_heatmap(spark, base_dir, run_dir=None):
    """Running weekday-by-hour play counts per listener; late records count."""
    return _run(
        spark, base_dir, run_dir, "play_history", "streaming_heatmap",
        running.heatmap_changes, ["user_id", "day", "hour"],
    )


def current_track_monitor(spark, base_dir, run_dir=None):
    """Per listener, the latest poll status and the latest successful snapshot."""
    return _run(
        spark, base_dir, run_dir, "playback_polls", "current_track_monitor",
        running.monitor_changes, ["user_id"],
    )


def streaming_now_playing(spark, base_dir, run_dir=None):
    """A live board of what each listener is playing, with progress."""
    return _run(
        spark, base_dir, run_dir, "playback_polls", "streaming_now_playing",
        running.board_changes, ["user_id"],
    )


def streaming_listening_trend(spark, base_dir, run_dir=None):
    """Running minutes per listener and calendar month."""
    return _run(
        spark, base_dir, run_dir, "play_history", "streaming_listening_trend",
        running.trend_changes, ["user_id", "date"],
    )


def streaming_playback_stops(spark, base_dir, run_dir=None):
    """Where listeners stopped playing for more than two minutes, late polls taken into account."""
    current = _run(
        spark, base_dir, run_dir, "playback_polls", "streaming_playback_stops",
        stops.playing_runs, stops.STOP_KEYS,
    )
    return stops.playback_stops(current)
