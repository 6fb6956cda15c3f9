"""Jobs that follow listeners over time, on random made-up rows and on the tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from earshot.operators import audience, daily, poll_plays
from earshot.operators import plays as P
from earshot.operators.title_search import forgiving_track_lookup
from earshot.plans import feed_jobs, feed_sql, history_jobs, history_sql, stream_jobs
from earshot.sources.tables import read_table
from earshot.streaming import stops
from tests.conftest import assert_same_rows, duck_views, table_set

START = datetime(2026, 3, 1, 9, 30)
TRACK = "struct<name: string, artists: array<struct<name: string>>>"
POLLS = f"poll_id long, user_id long, poll_seq long, polled_at timestamp_ntz, arrived_at timestamp_ntz, status string, is_playing boolean, progress_ms long, item {TRACK}"


def random_polls(seed: int, count: int = 600):
    """Polls some seconds to an hour apart, so that tracks and pauses cross hours and days."""
    draw = random.Random(seed)
    rows = []
    for user in range(4):
        at = START
        item = None
        for seq in range(count // 4):
            at += timedelta(seconds=draw.choice([0, 1, 60, 119, 120, 121, 900, 3600]))
            if draw.random() < 0.3:
                item = draw.choice([("A", [("x",)]), ("A", [("y",)]), ("B", []), None])
            status = draw.choices(["ok", "nothing_playing", "error"], [8, 1, 1])[0]
            ok = status == "ok"
            progress = draw.choice([None, 1000, 2000, 3000, 4000]) if ok else None
            rows.append((user * 1000 + seq, user, seq, at, at, status, ok and draw.random() < 0.7, progress, item if ok else None))
    rows += draw.sample(rows, 20)
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module", params=[1, 2, 3])
def polls(request, spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("polls"))
    spark.createDataFrame(random_polls(request.param), POLLS).repartition(3).write.parquet(f"{base}/playback_polls.parquet")
    draw = random.Random(request.param)
    plays = [(i, i % 5, START + timedelta(minutes=draw.randrange(-60, 3000)), ("T",)) for i in range(80)]
    rows = spark.createDataFrame(plays + plays[:5], "play_seq long, user_id long, played_at timestamp_ntz, track struct<name: string>")
    rows.write.parquet(f"{base}/recent_plays.parquet")
    return base


def test_plays_from_polls_across_hours(spark, polls):
    assert_same_rows(feed_jobs.plays_from_polls(spark, polls), duck_views(polls), feed_sql.PLAYS_FROM_POLLS_SQL)


def test_played_time_adds_up_to_the_playing_polls(spark):
    polls = read_table(spark, table_set("sf0.01"), "playback_polls")
    playing = polls.where("status = 'ok' and item is not null and is_playing").select("poll_id").distinct().count()
    assert poll_plays.plays_from_polls(polls).agg(F.sum("ms_played")).first()[0] == 1000 * playing


def test_play_context_across_hours(spark, polls):
    assert_same_rows(feed_jobs.recent_play_context(spark, polls), duck_views(polls), feed_sql.RECENT_PLAY_CONTEXT_SQL)


def test_stops_of_a_stream(spark, polls, tmp_path):
    got = stream_jobs.streaming_playback_stops(spark, polls, str(tmp_path))
    assert_same_rows(got, duck_views(polls), feed_sql.PLAYBACK_STOPS_SQL)


def test_late_polls_take_stops_back_after_a_restart(spark, tmp_path):
    base = f"{tmp_path}/tables"
    rows = random_polls(9)
    for part in range(3):
        spark.createDataFrame(rows[part::3], POLLS).coalesce(1).write.mode("append").parquet(f"{base}/playback_polls.parquet")
        # Each call goes on from the state that the one before left behind.
        got = stream_jobs.streaming_playback_stops(spark, base, f"{tmp_path}/run")
        assert_same_rows(got, duck_views(base), feed_sql.PLAYBACK_STOPS_SQL)


def test_joined_runs():
    runs = [(30, (35, 1, 1), "c"), (0, (10, 1, 1), "a"), (12, (20, 1, 1), "b")]
    assert stops.joined_runs(runs, 5) == [(0, (20, 1, 1), "b"), (30, (35, 1, 1), "c")]
    assert stops.joined_runs(runs, 10) == [(0, (35, 1, 1), "c")]


def test_sessions_cross_midnight_and_leave_faulty_plays_out(spark):
    # Made-up plays: two around midnight that overlap, one 30 minutes later, one 31 minutes after that.
    rows = [(1, "2026-03-01T23:58:00Z", 600000.0), (1, "2026-03-02T00:03:00Z", 600000.0), (1, "2026-03-02T00:43:00Z", 600000.0), (1, "2026-03-02T01:24:00Z", 600000.0)]
    rows += [(1, "2026-03-02T09:00:00Z", 86400001.0), (1, "bad", 600000.0), (2, "2026-03-02T09:00:00Z", float("nan"))]
    raw = spark.createDataFrame(rows, "user_id long, ts string, ms_played double").withColumns({"track": F.lit("t"), "artist": F.lit("a")})
    found = daily.listening_sessions(P.clean_plays(raw)).orderBy("started_at").collect()
    assert [(str(r.started_at), str(r.ended_at), r.plays, r.minutes_played) for r in found] == [
        ("2026-03-01 23:48:00", "2026-03-02 00:43:00", 3, 30.0),
        ("2026-03-02 01:14:00", "2026-03-02 01:24:00", 1, 10.0),
    ]


def test_durations_no_whole_number_holds(spark):
    rows = [(1, "2026-03-01T10:00:00Z", 1e300, "t", "a"), (1, "2026-03-01T11:00:00Z", 20000.75, "t", "a"), (2, "2026-03-01T11:00:00Z", 20000.0, "t", "a")]
    raw = spark.createDataFrame(rows, "user_id long, ts string, ms_played double, track string, artist string")
    kept = {(r.user_id, r.ms_played): r.minutes_played for r in P.clean_plays(raw).collect()}
    assert kept == {(1, P.LONGEST_MS): 1e300 / 60000, (1, 20000): 20000.75 / 60000, (2, 20000): 20000 / 60000}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_lookup(searches, tracks):
    texts = defaultdict(lambda: (9, 0))
    for track_id, name, artists in tracks:
        answers = [(name, 0)] + ([(f"{name} {artists[0]['name']}", 1)] if artists and artists[0]["name"] is not None else [])
        for text, kind in answers:
            key = text.strip(" ").lower()
            texts[key] = min(texts[key], (kind, track_id))
    by_length = defaultdict(list)
    for text in texts:
        by_length[len(text)].append(text)
    known, out = {}, set()
    for request, query in searches:
        query = (query or "").strip(" ").lower()
        if not query:
            out.add((request, "no_query", None, None))
            continue
        if query not in known:
            allowed = min(2, len(query) // 4)
            near = [query] if query in texts else [t for n in range(len(query) - allowed, len(query) + allowed + 1) for t in by_length[n]] if allowed else []
            found = min(((e, *texts[t]) for t in near if (e := edits(query, t)) <= allowed), default=None)
            known[query] = ("ok", found[2], found[0]) if found else ("not_found", None, None)
        out.add((request, *known[query]))
    return out


def test_forgiving_lookup_against_all_titles(spark):
    draw = random.Random(4)
    words = ["river", "Óða", "night", "the", "песня", "go", "a", "blue", "x", "東京"]
    tracks = [(i, " ".join(draw.choices(words, k=draw.choice([1, 2, 3]))), [(draw.choice(["Nova", "Zé", None]),)] if i % 4 else []) for i in range(200)]

    def mistyped(text):
        for _ in range(draw.choice([0, 1, 1, 2, 2, 3])):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "e", "é"]) + text[at + draw.choice([0, 1]) :]
        return text

    searches = [(i, mistyped(t[1] + (" nova" if i % 3 == 0 else ""))) for i, t in enumerate(tracks * 3)]
    searches += [(9001, None), (9002, "  "), (9003, " RIVER "), (9004, "nothing like this")]
    catalog = spark.createDataFrame(tracks, "track_id long, name string, artists array<struct<name: string>>")
    found = forgiving_track_lookup(spark.createDataFrame(searches, "request_id long, query string"), catalog)
    assert {tuple(r) for r in found.collect()} == plain_lookup(searches, [(i, n, [{"name": a[0][0]}] if a else []) for i, n, a in tracks])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forgiving_lookup_of_whole_table(spark, tables):
    base = table_set(tables)
    tracks = [tuple(r) for r in read_table(spark, base, "catalog_tracks").select("track_id", "name", "artists").collect()]
    searches = [tuple(r) for r in read_table(spark, base, "track_searches").select("request_id", "query").collect()]
    found = {tuple(r) for r in feed_jobs.forgiving_track_lookup(spark, base).collect()}
    assert found == plain_lookup(searches, tracks)
    plain = {r.request_id: r.track_id for r in feed_jobs.lookup_tracks(spark, base).collect() if r.status == "ok"}
    assert {(r[0], r[2], r[3]) for r in found if r[0] in plain} == {(i, t, 0) for i, t in plain.items()}


@pytest.mark.parametrize("months", [12, 3])
def test_audience_from_summaries_is_near_exact(spark, months):
    base = table_set("sf0.1")
    history_jobs.artist_audience(spark, base)
    summaries = audience.artist_summaries(history_jobs.kept_plays(spark, base))
    got = {(r.artist, r.date): r for r in audience.artist_audience(summaries, months).collect()}
    exact = duck_views(base).execute(f"""
        WITH {history_sql.KEPT_PLAYS_CTE},
        p AS (SELECT artist, CAST(date_trunc('month', ts) AS DATE) AS date, user_id, ms_played FROM kept
              WHERE ts IS NOT NULL AND artist IS NOT NULL),
        m AS (SELECT DISTINCT artist, date FROM p)
        SELECT m.artist, m.date, count(*), count(DISTINCT user_id), list(ms_played) FROM m JOIN p ON p.artist = m.artist
               AND p.date BETWEEN m.date - INTERVAL {months - 1} MONTH AND m.date GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for artist, date, plays, listeners, lengths in exact:
        row = got[artist, date]
        assert row.plays == plays and abs(row.listeners - listeners) <= 0.05 * listeners
        for value, below, above in ((row.median_ms, 0.48, 0.48), (row.p90_ms, 0.88, 0.08)):
            assert sum(x <= value for x in lengths) >= below * plays and sum(x >= value for x in lengths) >= above * plays
