"""Feed jobs against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.plans import feed_jobs as jobs
from earshot.plans import feed_sql as sql
from earshot.sources.sinks import read_json_documents
from earshot.sources.tables import output_path
from tests.conftest import assert_same_rows, duck_views, table_set

CASES = {
    "genre_counts": sql.GENRE_COUNTS_SQL,
    "top_genres": sql.TOP_GENRES_SQL,
    "genre_profile_all_ranges": sql.GENRE_PROFILE_ALL_RANGES_SQL,
    "top_item_names": sql.TOP_ITEM_NAMES_SQL,
    "top_item_names_all_ranges": sql.TOP_ITEM_NAMES_ALL_RANGES_SQL,
    "recent_tracks": sql.RECENT_TRACKS_SQL,
    "track_details": sql.TRACK_DETAILS_SQL,
    "catalog_title_index": sql.CATALOG_TITLE_INDEX_SQL,
    "lookup_tracks": sql.LOOKUP_TRACKS_SQL,
    "track_details_lookup": sql.TRACK_DETAILS_LOOKUP_SQL,
    "now_playing": sql.NOW_PLAYING_SQL,
    "playback_progress": sql.PLAYBACK_PROGRESS_SQL,
    "latest_playback": sql.LATEST_PLAYBACK_SQL,
    "now_playing_board": sql.NOW_PLAYING_BOARD_SQL,
    "account_overview": sql.ACCOUNT_OVERVIEW_SQL,
    "population_genre_counts": sql.POPULATION_GENRE_COUNTS_SQL,
    "plays_from_polls": sql.PLAYS_FROM_POLLS_SQL,
    "recent_play_context": sql.RECENT_PLAY_CONTEXT_SQL,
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


@pytest.mark.parametrize("name", ["account_overview", "track_details_lookup"])
def test_written_documents_are_the_rows(spark, tables, name):
    base, con = tables
    getattr(jobs, name)(spark, base)
    path = output_path(spark, name, source=base)
    schema = spark.read.parquet(f"{path}/table").schema
    documents = read_json_documents(spark, f"{path}/documents")
    rows = documents.select(F.from_json("document", schema).alias("row")).select("row.*")
    assert_same_rows(rows, con, CASES[name])


@pytest.mark.parametrize("name", ["account_overview", "track_details_lookup", "catalog_title_index"])
def test_results_of_two_inputs_stay_apart(spark, name):
    results = [getattr(jobs, name)(spark, table_set(tables)) for tables in ("odd", "sf0.01")]
    for result, tables in zip(results, ("odd", "sf0.01")):
        assert_same_rows(result, duck_views(table_set(tables)), CASES[name])
