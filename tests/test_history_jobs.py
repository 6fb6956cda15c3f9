"""Play-history jobs against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from earshot.operators import audience, rankings
from earshot.plans import history_jobs as jobs
from earshot.plans import history_sql as sql
from tests.conftest import assert_same_rows, duck_views, table_set

CASES = {
    "with_play_minutes": sql.WITH_PLAY_MINUTES_SQL,
    "parse_play_time": sql.PARSE_PLAY_TIME_SQL,
    "with_calendar_parts": sql.WITH_CALENDAR_PARTS_SQL,
    "drop_short_plays": sql.DROP_SHORT_PLAYS_SQL,
    "filter_timeframe": sql.FILTER_TIMEFRAME_SQL,
    "filter_artist": sql.FILTER_ARTIST_SQL,
    "filter_artist_literal": sql.FILTER_ARTIST_LITERAL_SQL,
    "select_skips": sql.SELECT_SKIPS_SQL,
    "regular_track_skips": sql.REGULAR_TRACK_SKIPS_SQL,
    "listening_totals": sql.LISTENING_TOTALS_SQL,
    "track_play_counts": sql.TRACK_PLAY_COUNTS_SQL,
    "listening_trend": sql.LISTENING_TREND_SQL,
    "population_listening_trend": sql.POPULATION_LISTENING_TREND_SQL,
    "weekday_hour_counts": sql.WEEKDAY_HOUR_COUNTS_SQL,
    "complete_week_grid": sql.COMPLETE_WEEK_GRID_SQL,
    "population_heatmap": sql.POPULATION_HEATMAP_SQL,
    "listening_heatmap": sql.LISTENING_HEATMAP_SQL,
    "top_artists": sql.TOP_ARTISTS_SQL,
    "top_songs": sql.TOP_SONGS_SQL,
    "population_top_artists": sql.POPULATION_TOP_ARTISTS_SQL,
    "population_top_songs": sql.POPULATION_TOP_SONGS_SQL,
    "skip_summary": sql.SKIP_SUMMARY_SQL,
    "most_skipped": sql.MOST_SKIPPED_SQL,
    "least_skipped": sql.LEAST_SKIPPED_SQL,
    "leaderboard_rank": sql.LEADERBOARD_RANK_SQL,
    "share_of_leader": sql.SHARE_OF_LEADER_SQL,
    "top_artist_leaderboard": sql.TOP_ARTIST_LEADERBOARD_SQL,
    "top_song_leaderboard": sql.TOP_SONG_LEADERBOARD_SQL,
    "listening_report": sql.LISTENING_REPORT_SQL,
    "artist_filtered_report": sql.ARTIST_FILTERED_REPORT_SQL,
    "listening_report_all_timeframes": sql.LISTENING_REPORT_ALL_TIMEFRAMES_SQL,
    "build_clean_plays_table": sql.BUILD_CLEAN_PLAYS_TABLE_SQL,
    "daily_listening": sql.DAILY_LISTENING_SQL,
    "listening_sessions": sql.LISTENING_SESSIONS_SQL,
    "monthly_highlights": sql.MONTHLY_HIGHLIGHTS_SQL,
    "track_heard_share": sql.TRACK_HEARD_SHARE_SQL,
    "new_artist_recommendations": sql.NEW_ARTIST_RECOMMENDATIONS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    base = table_set(request.param)
    return base, duck_views(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, tables, name):
    base, con = tables
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, con, CASES[name])


def test_write_reports_round_trip(spark):
    """Each written document parses back to its report row, with nulls written."""
    import json

    base = table_set("odd")
    docs = {r.user_id: json.loads(r.document) for r in jobs.write_reports(spark, base).collect()}
    rows = jobs.listening_report(spark, base).collect()
    assert len(docs) == len(rows)
    for row in rows:
        doc = docs[row.user_id]
        assert "artist_filter" in doc and doc["artist_filter"] is None
        assert doc["amount_of_tracks"] == row.amount_of_tracks
        assert doc["total_listening_hours"] == row.total_listening_hours
        assert doc["top_10_artists"] == [e.asDict() for e in row.top_10_artists]
        assert doc["least_skipped"] == [e.asDict() for e in row.least_skipped]


def test_clean_table_rerun_replaces(spark):
    base = table_set("odd")
    first = jobs.build_clean_plays_table(spark, base).count()
    assert jobs.build_clean_plays_table(spark, base).count() == first


@pytest.mark.parametrize("label,job", [
    ("master_metadata_album_artist_name", "approx_population_top_artists"),
    ("master_metadata_track_name", "approx_population_top_songs"),
])
@pytest.mark.parametrize("tables_name", ["sf0.01", "odd", "sf0.1"])
def test_approx_top_within_stated_error(spark, label, job, tables_name):
    """Every clear top-10 member appears, no clear outsider does, counts within 1%."""
    base = table_set(tables_name)
    con = duck_views(base)
    exact = dict(con.execute(
        f"SELECT {label}, count(*) FROM play_history WHERE coalesce(ms_played, 0) >= 15000 "
        f"AND {label} IS NOT NULL GROUP BY 1").fetchall())
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[9] if len(counts) >= 10 else 0
    rows = getattr(jobs, job)(spark, base).collect()
    got = {r[1]: r.est_count for r in rows}
    assert len(rows) <= 10
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.est_count for r in rows] == sorted(got.values(), reverse=True)
    for name, c in exact.items():
        if c >= 1.02 * c10:
            assert name in got
        if c < 0.98 * c10:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * exact[name]


def test_clean_table_reads_only_the_months_it_needs(spark):
    from pyspark.sql import functions as F

    base = table_set("odd")
    jobs.build_clean_plays_table(spark, base)
    from earshot.sources.tables import output_path

    table = output_path(spark, "clean_plays", source=base)
    since = "2025-06-15 00:00:00"
    got = jobs.read_clean_plays(spark, table, since)
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in text
    expected = jobs.kept_plays(spark, base).where(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
    assert got.count() == expected.count()


def test_report_from_stored_plays_equals_report_from_history(spark):
    base = table_set("sf0.01")
    got = jobs.timeframe_report_from_clean_plays(spark, base)
    whole = jobs.listening_report_all_timeframes(spark, base).where("timeframe = '6_months'")
    columns = [c for c in got.columns if c not in ("timeframe", "artist_filter")]
    rows = lambda df: sorted((tuple(r) for r in df.select(columns).collect()), key=repr)
    assert rows(got) == rows(whole)


def test_short_skips_rank_apart_from_plays(spark, tmp_path):
    """Made-up plays: the title played most is never skipped within 30 seconds."""
    plays = [(1, "2024-01-01", 200_000, "Often", "A")] * 6 + [(1, "2024-01-01", ms, "Skipped", "A") for ms in (29_999, 20_000, 30_000)]
    names = "user_id long, ts string, ms_played long, master_metadata_track_name string, master_metadata_album_artist_name string"
    spark.createDataFrame(plays, names).write.parquet(str(tmp_path / "play_history.parquet"))
    row = jobs.listening_report_short_skips(spark, str(tmp_path)).first()
    assert [(x.label, x["count"]) for x in row.most_skipped] == [("Skipped", 2)]
    assert row.top_10_songs[0].label == "Often"


def test_stored_months_are_few_files_and_inputs_stay_apart(spark):
    small, odd = (jobs.build_clean_plays_table(spark, table_set(s)) for s in ("sf0.01", "odd"))
    assert small.count() == jobs.kept_plays(spark, table_set("sf0.01")).count()
    for table in (small, odd):
        assert len(table.inputFiles()) <= 2 * table.select("month").distinct().count()


def test_approximate_ranking_with_more_labels_than_the_sketch_tracks(spark):
    rare = spark.range(60_000).selectExpr("concat('rare ', id) AS artist")
    hits = spark.range(12).selectExpr("explode(array_repeat(concat('hit ', id), cast(3000 + 200 * id AS int))) AS artist")
    rows = rankings.approx_top_labels(rare.union(hits).repartition(6), "artist", items_tracked=512, groups=4).collect()
    assert [tuple(r) for r in rows] == [(i + 1, f"hit {11 - i}", 5200.0 - 200 * i) for i in range(10)]


def test_approximate_ranking_of_many_rare_labels(spark):
    """Made-up plays: ten artists with four plays each among very many with one."""
    rare = spark.range(300_000).selectExpr("concat('artist ', id) as artist")
    often = spark.range(40).selectExpr("concat('known ', id % 10) as artist")
    found = rankings.approx_top_labels(rare.union(often), "artist", items_tracked=1000).collect()
    assert [(r.artist, r.est_count) for r in found] == [(f"known {i}", 4.0) for i in range(10)]


def test_monthly_highlights_keep_listeners_in_small_parts(spark):
    """Parts merged by their compressed size take several times that in memory."""
    found = jobs.monthly_highlights(spark, table_set("sf0.001"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.rdd.getNumPartitions() == audience.LISTENER_PARTS * parts
