"""Physical plans: what reaches the scan, what runs in Python, what shuffles."""

from __future__ import annotations

import pytest

from earshot.plans import feed_jobs, history_jobs, upload_jobs
from tests.conftest import table_set

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

HISTORY = [
    "listening_totals", "track_play_counts", "listening_trend", "weekday_hour_counts",
    "complete_week_grid", "listening_heatmap", "top_artists", "top_songs", "most_skipped",
    "least_skipped", "skip_summary", "leaderboard_rank", "share_of_leader",
    "top_artist_leaderboard", "top_song_leaderboard", "population_top_artists",
    "population_top_songs", "population_heatmap", "population_listening_trend",
    "listening_report", "listening_report_all_timeframes", "artist_filtered_report",
    "regular_track_skips", "select_skips", "filter_timeframe", "filter_artist",
    "approx_population_top_artists",
]
FEEDS = [
    "genre_counts", "top_genres", "genre_profile_all_ranges", "top_item_names",
    "recent_tracks", "track_details", "lookup_tracks", "track_details_lookup",
    "now_playing", "playback_progress", "latest_playback", "now_playing_board",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return table_set("sf0.01")


@pytest.mark.parametrize("name", HISTORY)
def test_history_jobs_stay_in_the_jvm_and_push_the_duration_filter(spark, base, name):
    text = plan(getattr(history_jobs, name)(spark, base))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES)
    assert "GreaterThanOrEqual(ms_played,15000.0)" in text
    assert "platform" not in text and "conn_country" not in text


@pytest.mark.parametrize("name", FEEDS)
def test_feed_jobs_stay_in_the_jvm(spark, base, name):
    text = plan(getattr(feed_jobs, name)(spark, base))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES)


def test_report_scans_once_without_a_join(spark, base):
    text = plan(history_jobs.listening_report(spark, base))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "Expand" in text and "WindowGroupLimit" in text


def test_per_listener_top_k_is_trimmed_before_the_shuffle(spark, base):
    text = plan(history_jobs.top_artists(spark, base))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_grid_has_no_pair_join(spark, base):
    text = plan(history_jobs.complete_week_grid(spark, base))
    assert "Join" not in text


def test_only_the_unzip_runs_python(spark, base):
    text = plan(upload_jobs.export_status(spark, base))
    assert "MapInPandas" in text
    assert not any(node in text for node in ("ArrowEvalPython", "BatchEvalPython"))


@pytest.mark.parametrize("name", ["top_genres", "recent_tracks", "genre_profile_all_ranges"])
def test_bounded_feeds_shuffle_once(spark, base, name):
    text = plan(getattr(feed_jobs, name)(spark, base))
    assert text.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name, nested", [("now_playing", "item"), ("playback_progress", "item"), ("recent_tracks", "track")])
def test_feeds_shuffle_only_what_they_show(spark, base, name, nested):
    frame = getattr(feed_jobs, name)(spark, base)
    shuffled = [line for line in plan(frame).splitlines() if "Aggregate" in line]
    assert shuffled and not any(f"{nested}#" in line for line in shuffled)


def test_population_ranking_merges_sketches_in_parallel(spark, base):
    text = plan(history_jobs.approx_population_top_songs(spark, base))
    assert "partial_approx_top_k" in text
    assert "Exchange hashpartitioning" in text and "Exchange SinglePartition" not in text


def test_blank_searches_skip_the_join(spark, base):
    text = plan(feed_jobs.lookup_tracks(spark, base))
    assert "Union" in text and "no_query" in text


def test_overview_reads_each_feed_once(spark, base):
    from earshot.sources.tables import read_table

    feeds = [read_table(spark, base, name) for name in ("top_items", "recent_plays", "playback_polls")]
    text = plan(feed_jobs.overview(*feeds))
    assert text.count("FileScan parquet") == 3
