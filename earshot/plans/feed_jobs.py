"""Named jobs over the service feeds: top items, recent plays, polls, catalog.

``account_overview`` assembles each listener's overview from four pieces
(recent tracks, what is playing, top names, top genres). Each piece is first
reduced per listener, then all pieces are unioned and packed by one
``groupBy(user_id)``, which replaces three full outer joins with one shuffle
of already-small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators import feeds, playback, poll_plays, title_search
from earshot.schemas import GENRE_ENTRY
from earshot.sources.sinks import write_table, write_table_and_documents
from earshot.sources.tables import output_path, read_table

# The service time range the overview and the single-range jobs report.
OVERVIEW_TIME_RANGE = "medium_term"


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def genre_counts(spark, base_dir):
    """Per listener, how many medium-term top artists carry each genre."""
    counts = feeds.genre_counts(_t(spark, base_dir, "top_items"), OVERVIEW_TIME_RANGE)
    return counts.select("user_id", "genre", "count")


def top_genres(spark, base_dir):
    """Each listener's ten most common genres among their medium-term top artists."""
    return feeds.top_genres(_t(spark, base_dir, "top_items"), OVERVIEW_TIME_RANGE)


def genre_profile_all_ranges(spark, base_dir):
    """Top-10 genres for every service time range in one job."""
    ranked = feeds.top_genres(_t(spark, base_dir, "top_items"), None, by=("user_id", "time_range"))
    return ranked.select("user_id", "time_range", "rank", "genre", "count")


def top_item_names(spark, base_dir):
    """Names of each listener's medium-term top 50 tracks and artists, in the service's order."""
    return feeds.top_item_names(_t(spark, base_dir, "top_items"), OVERVIEW_TIME_RANGE)


def top_item_names_all_ranges(spark, base_dir):
    """Names of each listener's top tracks and artists for every time range."""
    return feeds.top_item_names(_t(spark, base_dir, "top_items"), None)


def recent_tracks(spark, base_dir):
    """Each listener's ten latest plays, labelled 'title by first artist'."""
    return feeds.recent_tracks(_t(spark, base_dir, "recent_plays"))


def track_details(spark, base_dir):
    """Every catalog track as a detail card."""
    return feeds.track_details(_t(spark, base_dir, "catalog_tracks"))


def lookup_tracks(spark, base_dir):
    """Each search resolved to at most one catalog track, with a status."""
    return feeds.lookup_tracks(
        _t(spark, base_dir, "track_searches"), _t(spark, base_dir, "catalog_tracks")
    )


def track_details_lookup(spark, base_dir):
    """Each search resolved to a detail card; the cards are written as JSON documents."""
    out = feeds.track_details_lookup(
        _t(spark, base_dir, "track_searches"), _t(spark, base_dir, "catalog_tracks")
    )
    return write_table_and_documents(out, output_path(spark, "track_details_lookup", source=base_dir))


def catalog_title_index(spark, base_dir):
    """The title index, written as a Parquet table and read back."""
    index = feeds.catalog_title_index(_t(spark, base_dir, "catalog_tracks"))
    path = output_path(spark, "catalog_title_index", source=base_dir)
    write_table(index, path)
    return spark.read.parquet(path).select("title_key", "track_id", "tracks")


def now_playing(spark, base_dir):
    """Title, joined artists and cover of every poll that shows an item."""
    return playback.now_playing(_t(spark, base_dir, "playback_polls"))


def playback_progress(spark, base_dir):
    """Estimated position, percent and m:ss label of every poll that shows an item."""
    return playback.playback_progress(_t(spark, base_dir, "playback_polls"))


def latest_playback(spark, base_dir):
    """Per listener, the latest poll status and the latest successful snapshot."""
    return playback.latest_playback(_t(spark, base_dir, "playback_polls"))


def now_playing_board(spark, base_dir):
    """Per listener, the latest status and what the last poll showing an item shows."""
    return playback.now_playing_board(_t(spark, base_dir, "playback_polls"))


def overview(
    top_items: DataFrame,
    recent_plays: DataFrame,
    polls: DataFrame,
    time_range: str = OVERVIEW_TIME_RANGE,
) -> DataFrame:
    """One overview row per listener present in any feed; each feed is read once."""
    playing = F.when((F.col("status") == "ok") & F.col("item").isNotNull(), F.col("item.name"))
    feeds_by_listener = [
        feeds.top_item_profile(top_items, time_range),
        feeds.recent_tracks(recent_plays).groupBy("user_id").agg(
            F.sort_array(F.collect_list(F.struct("position", "label")))["label"].alias("recent_tracks")
        ),
        polls.groupBy("user_id").agg(F.max_by(playing, playback.poll_order()).alias("now_playing")),
    ]
    rows = feeds_by_listener[0]
    for feed in feeds_by_listener[1:]:
        rows = rows.unionByName(feed, allowMissingColumns=True)

    def held(name, kind):
        return F.coalesce(F.first(name, ignorenulls=True), F.array().cast(f"array<{kind}>")).alias(name)

    return rows.groupBy("user_id").agg(
        held("recent_tracks", "string"),
        F.first("now_playing", ignorenulls=True).alias("now_playing"),
        held("top_tracks", "string"),
        held("top_artists", "string"),
        held("top_genres", GENRE_ENTRY.simpleString()),
    )


def account_overview(spark, base_dir):
    """One overview per listener from the feeds, also written as JSON documents."""
    out = overview(
        _t(spark, base_dir, "top_items"),
        _t(spark, base_dir, "recent_plays"),
        _t(spark, base_dir, "playback_polls"),
    )
    return write_table_and_documents(out, output_path(spark, "account_overview", source=base_dir))


def population_genre_counts(spark, base_dir):
    """Genres over every listener's medium-term top artists together, counting artists."""
    counts = feeds.genre_counts(_t(spark, base_dir, "top_items"), OVERVIEW_TIME_RANGE, by=())
    return counts.select("genre", "count")


def plays_from_polls(spark, base_dir):
    """History-style play records read from the playback polls."""
    return poll_plays.plays_from_polls(_t(spark, base_dir, "playback_polls"))


def recent_play_context(spark, base_dir):
    """What each listener's player last showed when their recent plays were recorded."""
    return poll_plays.recent_play_context(_t(spark, base_dir, "recent_plays"), _t(spark, base_dir, "playback_polls"))


def forgiving_track_lookup(spark, base_dir):
    """The track that each search comes nearest to, typing errors and artist names allowed."""
    return title_search.forgiving_track_lookup(_t(spark, base_dir, "track_searches"), _t(spark, base_dir, "catalog_tracks"))
