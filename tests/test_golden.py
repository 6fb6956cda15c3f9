"""A small hand-built history that touches every duration and time boundary.

All rows are made up for the test. Expected values were worked out by hand
from the documented rules.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.operators import feeds, habits, rankings, summary
from earshot.operators import plays as P
from earshot.plans import reports

AS_OF = "2024-03-31 00:00:00"
ROWS = [
    (1, "2024-03-01T00:00:00Z", 180000.0, "Alpha", "Nova"),
    (2, "2024-02-29T23:59:59Z", 120000.0, "Alpha", "Nova"),
    (3, "2024-03-04T08:10:00Z", 15000.0, "Alpha", "Other Band"),
    (4, "2024-03-04T08:20:00Z", 14999.0, "Alpha", "Nova"),
    (5, "2024-03-04T08:30:00Z", None, "Beta", "Nova"),
    (6, "2024-03-05T21:00:00Z", 900000.0, "Beta", "Nova"),
    (7, "2024-03-05T21:30:00Z", 899999.0, "Beta", "Nova"),
    (8, "2023-12-25T10:00:00Z", 60001.0, "Beta", "Supernova"),
    (9, "2023-06-15T12:00:00Z", 240000.0, "Gamma", "Ca$h Only"),
    (10, "2022-01-01T12:00:00Z", 240000.0, "Gamma", "Ca$h Only"),
    (11, "not-a-date", 300000.0, "Delta", "ÉLAN"),
    (12, "2024-03-09T07:00:00Z", 1800000.0, None, None),
    (13, "2024-03-01T00:00:00Z", 180000.0, "Alpha", "Nova"),
    (14, "2024-04-02T09:00:00Z", 45000.0, "Delta", "ÉLAN"),
    (15, None, None, None, None),
]
SCHEMA = (
    "row int, ts string, ms_played double, "
    "master_metadata_track_name string, master_metadata_album_artist_name string"
)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("user_id", F.lit(7).cast("long"))


@pytest.fixture(scope="module")
def kept(raw):
    return P.clean_plays(raw, keys=("user_id", "row"))


@pytest.mark.parametrize(
    "timeframe,plays,amount,hours,mean",
    [
        ("lifetime", 12, 11, 1.38, 6.92),
        ("1_year", 10, 9, 1.23, 7.40),
        ("6_months", 9, 8, 1.17, 7.78),
        ("30_days", 7, 6, 1.12, 9.57),
    ],
)
def test_totals_per_timeframe(kept, timeframe, plays, amount, hours, mean):
    rows = P.filter_timeframe(kept, timeframe, AS_OF)
    assert rows.count() == plays
    t = summary.listening_totals(rows).collect()[0]
    assert (t.amount_of_tracks, t.total_listening_hours, t.avg_track_duration) == (amount, hours, mean)
    assert t.whole_hours == 1


def labels(df):
    return [(r.label, r["count"]) for r in df.orderBy("rank").collect()]


def test_rankings(kept):
    assert labels(rankings.top_artists(kept)) == [
        ("Nova", 5), ("Ca$h Only", 2), ("ÉLAN", 2), ("Other Band", 1), ("Supernova", 1)]
    assert labels(rankings.top_songs(kept)) == [("Alpha", 4), ("Beta", 3), ("Delta", 2), ("Gamma", 2)]
    assert labels(rankings.most_skipped(kept)) == [("Alpha", 4), ("Beta", 2)]
    assert labels(rankings.least_skipped(kept)) == [("Beta", 2), ("Alpha", 4)]
    assert labels(rankings.least_skipped(kept, skip_below_ms=30000)) == [("Alpha", 1)]


def test_report_matches_operators(kept):
    r = reports.listening_report(kept).collect()[0]
    assert (r.timeframe, r.artist_filter, r.amount_of_tracks) == ("lifetime", None, 11)
    assert [(e.rank, e.label, e["count"]) for e in r.most_skipped] == [(1, "Alpha", 4), (2, "Beta", 2)]
    assert [e.label for e in r.top_10_artists][:2] == ["Nova", "Ca$h Only"]


def test_trend(kept):
    got = {str(r.date): r.minutes_played for r in habits.listening_trend(kept).collect()}
    assert got == pytest.approx({
        "2022-01-01": 4.0, "2023-06-01": 4.0, "2023-12-01": 60001 / 60000,
        "2024-02-01": 2.0, "2024-03-01": 3974999 / 60000, "2024-04-01": 0.75,
    })


def test_weekday_hour_and_grid(kept):
    cells = {(r.day, r.hour): r.plays for r in habits.weekday_hour_counts(kept).collect()}
    assert cells == {
        ("Monday", 8): 1, ("Monday", 10): 1, ("Tuesday", 9): 1, ("Tuesday", 21): 2,
        ("Thursday", 12): 1, ("Thursday", 23): 1, ("Friday", 0): 2, ("Saturday", 7): 1,
        ("Saturday", 12): 1,
    }
    grid = habits.complete_week_grid(kept).collect()
    assert len(grid) == 168 and sum(r.plays for r in grid) == 11
    assert all(r.plays == 0 for r in grid if r.day in ("Wednesday", "Sunday"))
    heat = habits.listening_heatmap(kept).orderBy("day_index").collect()
    assert [r.day for r in heat][0] == "Monday" and len(heat) == 7
    assert sum(sum(r[f"h{h:02d}"] for h in range(24)) for r in heat) == 11


def rows_of(df):
    return sorted(r.row for r in df.collect())


def test_artist_filters(kept):
    assert rows_of(P.filter_artist(kept, "nova")) == [1, 2, 6, 7, 8, 13]
    assert rows_of(P.filter_artist(kept, "élan")) == [11, 14]
    assert rows_of(P.filter_artist(kept, "ca$h")) == []
    assert rows_of(P.filter_artist(kept, "ca$h", regex=False)) == [9, 10]
    assert rows_of(P.filter_artist(kept, "")) == rows_of(kept)


def test_skips_and_regular_skips(kept):
    assert rows_of(P.select_skips(kept)) == [1, 2, 3, 7, 8, 9, 10, 11, 13, 14]
    assert rows_of(rankings.regular_track_skips(kept, by=("user_id",))) == [1, 2, 3, 7, 8, 13]


def test_time_text_shapes(spark):
    from earshot.functions import play_time

    cases = {
        "2024-03-01T10:00:00+02:00": "2024-03-01 10:00:00",
        "2024-03-01 10:00:00": "2024-03-01 10:00:00",
        " 2022-05-01T10:00:00Z": "2022-05-01 10:00:00",
        "2022-03-07T10:43:50.134Z": "2022-03-07 10:43:50.134000",
        "2024-03-01T10:00Z": "2024-03-01 10:00:00",
        "2024-03-01": "2024-03-01 00:00:00",
        "2024-13-45T00:00:00Z": None,
        "2023-02-30T10:00:00Z": None,
        "03/04/2024 10:00": None,
        "2024-03-01T24:00:00Z": None,
        "2024-03-01T10:00:5Z": None,
        "2024-03-01 10:00:5 ": None,
        "2024-03-01T10:00:5.Z": None,
        "2024": None,
        "2024-3-1": None,
        "2024-+3-01T10:00:00Z": None,
        "+024-01-01T10:00:00Z": None,
        "2024-01-01T1a:00:00Z": None,
        "2024-01-01T10:00:00": "2024-01-01 10:00:00",
        "2024-01-01T10:00:00Z ": "2024-01-01 10:00:00",
        "2024-01-01T10:00:00.5+05:30": "2024-01-01 10:00:00.500000",
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (str(r.t) if r.t else None) for r in df.select("s", play_time("s").alias("t")).collect()}
    assert got == cases


def test_genre_ties_first_seen(spark):
    items = spark.createDataFrame(
        [
            (1, "medium_term", "artist", 1, "a", ["pop", "rock"]),
            (1, "medium_term", "artist", 2, "b", ["jazz", "rock"]),
            (1, "medium_term", "artist", 3, "c", []),
            (1, "medium_term", "artist", 4, "d", ["ambient"]),
            (1, "medium_term", "artist", 4, "d", ["ambient"]),
        ],
        "user_id long, time_range string, kind string, rank int, name string, genres array<string>",
    )
    got = [(r.genre, r["count"]) for r in feeds.top_genres(items).orderBy("rank").collect()]
    assert got == [("rock", 2), ("pop", 1), ("jazz", 1), ("ambient", 1)]


def test_lookup_rules(spark):
    # Made-up catalog and searches; request 12 spells the accent decomposed
    # (e followed by U+0301), which must not match the composed title.
    catalog = spark.createDataFrame(
        [
            (3, "Café", [("Nova",)], ("Alb", "2020", [("u3",)]), {"web": "w3"}, None),
            (1, " café ", [], ("Alb", "2020-01", []), {}, "p1"),
            (2, "Other", [("X",)], ("B", "2021", [("u2",)]), {"web": "w2"}, "p2"),
        ],
        "track_id long, name string, artists array<struct<name:string>>, "
        "album struct<name:string, release_date:string, images:array<struct<url:string>>>, "
        "external_urls map<string,string>, preview_url string",
    )
    searches = spark.createDataFrame(
        [(10, "CAFÉ"), (11, "  café"), (12, "Café"), (13, ""), (14, "   "), (15, None),
         (16, "Other X"), (17, "other")],
        "request_id long, query string",
    )
    got = {r.request_id: (r.status, r.track_id) for r in feeds.lookup_tracks(searches, catalog).collect()}
    assert got == {
        10: ("ok", 1), 11: ("ok", 1), 12: ("not_found", None), 13: ("no_query", None),
        14: ("no_query", None), 15: ("no_query", None), 16: ("not_found", None), 17: ("ok", 2),
    }
    cards = {r.request_id: r for r in feeds.track_details_lookup(searches, catalog).collect()}
    assert (cards[10].artist, cards[10].image, cards[10].web_url) == (None, None, None)
    assert (cards[17].artist, cards[17].image, cards[17].web_url) == ("X", "u2", "w2")


def test_playback_rules(spark):
    from datetime import datetime as dt

    from earshot.operators import playback

    # Made-up polls of one listener: waits of 0, 2.5 s and a negative one,
    # durations missing, zero and short, and failed polls after the last success.
    item = lambda dur: ("Song", dur, [("A",), (None,), ("B",)], ("Alb", "2020", []), {}, None)
    t = dt(2026, 1, 1, 10, 0, 0)
    polls = spark.createDataFrame(
        [
            (1, 7, 1, t, dt(2026, 1, 1, 10, 0, 2, 500000), "ok", True, 1000, item(200000)),
            (2, 7, 2, dt(2026, 1, 1, 10, 0, 5), dt(2026, 1, 1, 10, 0, 4), "ok", False, None, item(0)),
            (3, 7, 3, dt(2026, 1, 1, 10, 0, 6), dt(2026, 1, 1, 10, 1, 6), "ok", True, 5000, item(30000)),
            (4, 7, 4, dt(2026, 1, 1, 10, 0, 7), dt(2026, 1, 1, 10, 0, 7), "ok", True, 65000, item(None)),
            (5, 7, 5, dt(2026, 1, 1, 10, 0, 8), dt(2026, 1, 1, 10, 0, 8), "error", False, None, None),
            (5, 7, 5, dt(2026, 1, 1, 10, 0, 8), dt(2026, 1, 1, 10, 0, 8), "error", False, None, None),
        ],
        "poll_id long, user_id long, poll_seq long, polled_at timestamp_ntz, arrived_at timestamp_ntz, "
        "status string, is_playing boolean, progress_ms long, item struct<name:string, duration_ms:long, "
        "artists:array<struct<name:string>>, album:struct<name:string, release_date:string, "
        "images:array<struct<url:string>>>, external_urls:map<string,string>, preview_url:string>",
    )
    got = {r.poll_id: (r.position_ms, round(r.percent, 4), r.label)
           for r in playback.playback_progress(polls).collect()}
    assert got == {1: (3000, 1.5, "0:03"), 2: (0, 50.0, "0:00"), 3: (30000, 100.0, "0:30"),
                   4: (65000, 50.0, "1:05")}
    shown = {r.poll_id: (r.artists, r.cover) for r in playback.now_playing(polls).collect()}
    assert shown[1] == ("A, B", "")
    board = playback.now_playing_board(polls).collect()[0]
    assert (board.latest_status, board.poll_id, board.label) == ("error", 4, "1:05")
    latest = playback.latest_playback(polls).collect()[0]
    assert (latest.latest_status, latest.progress_ms, latest.is_playing) == ("error", 65000, True)
