"""DuckDB statements that state what the play-history jobs return.

Each constant reads the ``play_history`` view and computes, by a plain SQL
route, what the job of the same name in ``history_jobs`` computes; the tests
run both and compare. They are specifications, not the implementation.
"""

from __future__ import annotations

from earshot.functions.time import PLAY_TIME_PATTERN
from earshot.plans.history_jobs import ARTIST_PATTERN, REPORT_ARTIST_PATTERN, REPORT_AS_OF

_P = PLAY_TIME_PATTERN

# Wall-clock time read from text, as ``play_time`` reads it.
def parse_ts_sql(expr: str) -> str:
    s = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '{_P}') "
        f"AND coalesce(try_cast(substr(regexp_extract({s}, '{_P}', 2), 1, 2) AS INT), 0) < 24 "
        f"THEN try_cast(concat_ws(' ', regexp_extract({s}, '{_P}', 1), "
        f"nullif(regexp_extract({s}, '{_P}', 2), '')) AS TIMESTAMP) END"
    )


KEPT_PLAYS_CTE = f"""
kept AS (
  SELECT user_id,
         {parse_ts_sql('ts')} AS ts,
         CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played,
         master_metadata_track_name AS track,
         master_metadata_album_artist_name AS artist
  FROM play_history
  WHERE coalesce(ms_played, 0) >= 15000
)"""

WEEKDAY_SQL = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(ts)]"

WITH_PLAY_MINUTES_SQL = """
SELECT user_id, ts, CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played,
       CAST(coalesce(ms_played, 0) AS BIGINT) / 60000.0 AS minutes_played
FROM play_history"""

PARSE_PLAY_TIME_SQL = f"""
SELECT user_id, ts AS ts_text, {parse_ts_sql('ts')} AS ts FROM play_history"""

WITH_CALENDAR_PARTS_SQL = f"""
WITH t AS (SELECT user_id, {parse_ts_sql('ts')} AS ts FROM play_history)
SELECT user_id, ts, CAST(hour(ts) AS INT) AS hour, {WEEKDAY_SQL} AS day,
       CAST(date_trunc('month', ts) AS DATE) AS month
FROM t"""

DROP_SHORT_PLAYS_SQL = """
SELECT user_id, ts, CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played,
       master_metadata_track_name AS track, master_metadata_album_artist_name AS artist
FROM play_history WHERE coalesce(ms_played, 0) >= 15000"""

FILTER_TIMEFRAME_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, ts, ms_played, track, artist FROM kept
WHERE ts >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 180 DAY"""

FILTER_ARTIST_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, ts, ms_played, track, artist FROM kept
WHERE regexp_matches(artist, '{ARTIST_PATTERN}', 'i')"""

FILTER_ARTIST_LITERAL_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, ts, ms_played, track, artist FROM kept
WHERE contains(lower(artist), lower('$'))"""

SELECT_SKIPS_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, ts, ms_played, track, artist FROM kept WHERE ms_played < 900000"""

REGULAR_TRACK_SKIPS_SQL = f"""
WITH {KEPT_PLAYS_CTE},
regular AS (SELECT user_id, track FROM kept WHERE track IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 3)
SELECT k.user_id, k.ts, k.ms_played, k.track, k.artist
FROM kept k JOIN regular r ON k.user_id = r.user_id AND k.track = r.track
WHERE k.ms_played < 900000"""

LISTENING_TOTALS_SQL = f"""
WITH {KEPT_PLAYS_CTE},
a AS (SELECT user_id, count(track) AS amount_of_tracks,
             CAST(sum(ms_played) AS BIGINT) AS s, count(*) AS n
      FROM kept GROUP BY user_id)
SELECT user_id, CAST(amount_of_tracks AS BIGINT) AS amount_of_tracks,
       ((s + 18000) // 36000) / 100.0 AS total_listening_hours,
       CAST(floor(((s + 18000) // 36000) / 100.0) AS BIGINT) AS whole_hours,
       ((s + 300 * n) // (600 * n)) / 100.0 AS avg_track_duration
FROM a"""

TRACK_PLAY_COUNTS_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, track, count(*) AS plays FROM kept WHERE track IS NOT NULL GROUP BY ALL"""

LISTENING_TREND_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS date,
       sum(ms_played) / 60000.0 AS minutes_played
FROM kept WHERE ts IS NOT NULL GROUP BY ALL"""

POPULATION_LISTENING_TREND_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT CAST(date_trunc('month', ts) AS DATE) AS date,
       sum(ms_played) / 60000.0 AS minutes_played,
       count(DISTINCT user_id) AS listeners
FROM kept WHERE ts IS NOT NULL GROUP BY ALL"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, {WEEKDAY_SQL} AS day, CAST(hour(ts) AS INT) AS hour, count(*) AS plays
FROM kept WHERE ts IS NOT NULL GROUP BY ALL"""

_GRID_CTE = f"""
days AS (SELECT * FROM (VALUES (0,'Monday'),(1,'Tuesday'),(2,'Wednesday'),(3,'Thursday'),
         (4,'Friday'),(5,'Saturday'),(6,'Sunday')) v(day_index, day)),
hours AS (SELECT CAST(range AS INT) AS hour FROM range(24)),
cells AS (SELECT user_id, isodow(ts) - 1 AS day_index, hour(ts) AS hour, count(*) AS plays
          FROM kept WHERE ts IS NOT NULL GROUP BY ALL)"""

COMPLETE_WEEK_GRID_SQL = f"""
WITH {KEPT_PLAYS_CTE}, {_GRID_CTE},
users AS (SELECT DISTINCT user_id FROM cells)
SELECT u.user_id, d.day, h.hour, CAST(coalesce(c.plays, 0) AS BIGINT) AS plays
FROM users u CROSS JOIN days d CROSS JOIN hours h
LEFT JOIN cells c ON c.user_id = u.user_id AND c.day_index = d.day_index AND c.hour = h.hour"""

POPULATION_HEATMAP_SQL = f"""
WITH {KEPT_PLAYS_CTE}, {_GRID_CTE},
pop AS (SELECT day_index, hour, sum(plays) AS plays FROM cells GROUP BY ALL)
SELECT d.day, h.hour, CAST(coalesce(p.plays, 0) AS BIGINT) AS plays
FROM days d CROSS JOIN hours h
LEFT JOIN pop p ON p.day_index = d.day_index AND p.hour = h.hour"""

LISTENING_HEATMAP_SQL = f"""
WITH {KEPT_PLAYS_CTE}, {_GRID_CTE},
users AS (SELECT DISTINCT user_id FROM cells)
SELECT u.user_id, d.day, CAST(d.day_index AS INT) AS day_index,
       {", ".join(f"CAST(coalesce(sum(c.plays) FILTER (WHERE c.hour = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM users u CROSS JOIN days d
LEFT JOIN cells c ON c.user_id = u.user_id AND c.day_index = d.day_index
GROUP BY u.user_id, d.day, d.day_index"""


def _ranked_sql(label: str, where: str, by: str = "user_id", k: int = 10) -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel_by = f"{by}, " if by else ""
    return f"""
WITH {KEPT_PLAYS_CTE},
c AS (SELECT {sel_by}{label} AS label, count(*) AS n FROM kept WHERE {where} GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({part}ORDER BY n DESC, label) AS rank FROM c)
SELECT {sel_by}CAST(rank AS INT) AS rank, label, CAST(n AS BIGINT) AS count
FROM r WHERE rank <= {k}"""


TOP_ARTISTS_SQL = _ranked_sql("artist", "artist IS NOT NULL")
TOP_SONGS_SQL = _ranked_sql("track", "track IS NOT NULL")
POPULATION_TOP_ARTISTS_SQL = _ranked_sql("artist", "artist IS NOT NULL", by="")
POPULATION_TOP_SONGS_SQL = _ranked_sql("track", "track IS NOT NULL", by="")

_SKIP_CTE = f"""
{KEPT_PLAYS_CTE},
s AS (SELECT user_id, track, count(*) AS plays, count(*) FILTER (WHERE ms_played < 900000) AS skips
      FROM kept WHERE track IS NOT NULL GROUP BY ALL)"""

SKIP_SUMMARY_SQL = f"""
WITH {_SKIP_CTE}
SELECT user_id, track, CAST(plays AS BIGINT) AS plays, CAST(skips AS BIGINT) AS skips
FROM s WHERE plays >= 3 AND skips > 0"""


def _skip_rank_sql(direction: str) -> str:
    return f"""
WITH {_SKIP_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY skips {direction}, track) AS rank
      FROM s WHERE plays >= 3 AND skips > 0)
SELECT user_id, CAST(rank AS INT) AS rank, track AS label, CAST(skips AS BIGINT) AS count
FROM r WHERE rank <= 10"""


MOST_SKIPPED_SQL = _skip_rank_sql("DESC")
LEAST_SKIPPED_SQL = _skip_rank_sql("ASC")

LEADERBOARD_RANK_SQL = f"""
WITH {KEPT_PLAYS_CTE},
c AS (SELECT user_id, artist, count(*) AS plays FROM kept WHERE artist IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist) AS position FROM c)
SELECT user_id, artist, CAST(plays AS BIGINT) AS plays, CAST(position AS INT) AS position,
       position <= 3 AS is_top3
FROM r"""

SHARE_OF_LEADER_SQL = f"""
WITH {KEPT_PLAYS_CTE},
c AS (SELECT user_id, artist, count(*) AS plays FROM kept WHERE artist IS NOT NULL GROUP BY ALL)
SELECT user_id, artist, CAST(plays AS BIGINT) AS plays,
       coalesce(plays * 100.0 / nullif(max(plays) OVER (PARTITION BY user_id), 0), 0.0) AS share
FROM c"""


def _leaderboard_sql(label: str) -> str:
    return f"""
WITH {KEPT_PLAYS_CTE},
c AS (SELECT user_id, {label}, count(*) AS plays FROM kept WHERE {label} IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, {label}) AS rank,
             max(plays) OVER (PARTITION BY user_id) AS top FROM c)
SELECT user_id, CAST(rank AS INT) AS rank, {label}, CAST(plays AS BIGINT) AS plays,
       rank <= 3 AS is_top3, plays / top * 100.0 AS share
FROM r WHERE rank <= 10"""


TOP_ARTIST_LEADERBOARD_SQL = _leaderboard_sql("artist")
TOP_SONG_LEADERBOARD_SQL = _leaderboard_sql("track")


def report_sql(plays_cte: str, keys: list[str], labels_sql: str) -> str:
    """The listening report over a CTE named ``p`` with the keys, ms_played, track, artist."""
    key = ", ".join(keys)
    return f"""
WITH {plays_cte},
tot AS (SELECT {key}, count(track) AS amount_of_tracks, CAST(sum(ms_played) AS BIGINT) AS s,
               count(*) AS n FROM p GROUP BY ALL),
ac AS (SELECT {key}, artist AS label, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY ALL),
tc AS (SELECT {key}, track AS label, count(*) AS n,
              count(*) FILTER (WHERE ms_played < 900000) AS skips
       FROM p WHERE track IS NOT NULL GROUP BY ALL),
ent AS (
  SELECT {key}, 'top_10_artists' AS list, label, n AS cnt, -n AS sk FROM ac
  UNION ALL SELECT {key}, 'top_10_songs', label, n, -n FROM tc
  UNION ALL SELECT {key}, 'most_skipped', label, skips, -skips FROM tc WHERE n >= 3 AND skips > 0
  UNION ALL SELECT {key}, 'least_skipped', label, skips, skips FROM tc WHERE n >= 3 AND skips > 0),
rk AS (SELECT *, row_number() OVER (PARTITION BY {key}, list ORDER BY sk, label) AS rank FROM ent),
lists AS (
  SELECT {key},
    {", ".join(f"coalesce(list(struct_pack(rank := CAST(rank AS INT), label := label, count := CAST(cnt AS BIGINT)) ORDER BY rank) FILTER (WHERE list = '{n}'), []) AS {n}" for n in ("top_10_artists", "top_10_songs", "most_skipped", "least_skipped"))}
  FROM rk WHERE rank <= 10 GROUP BY ALL)
SELECT {", ".join("tot." + c for c in keys)}, {labels_sql},
       CAST(tot.amount_of_tracks AS BIGINT) AS amount_of_tracks,
       ((tot.s + 18000) // 36000) / 100.0 AS total_listening_hours,
       ((tot.s + 300 * tot.n) // (600 * tot.n)) / 100.0 AS avg_track_duration,
       {", ".join(f"coalesce(lists.{n}, []) AS {n}" for n in ("top_10_artists", "top_10_songs", "most_skipped", "least_skipped"))}
FROM tot LEFT JOIN lists ON {" AND ".join(f"tot.{c} IS NOT DISTINCT FROM lists.{c}" for c in keys)}"""


LISTENING_REPORT_SQL = report_sql(
    f"{KEPT_PLAYS_CTE}, p AS (SELECT * FROM kept)", ["user_id"], "'lifetime' AS timeframe, CAST(NULL AS VARCHAR) AS artist_filter"
)

ARTIST_FILTERED_REPORT_SQL = report_sql(
    f"{KEPT_PLAYS_CTE}, p AS (SELECT * FROM kept WHERE regexp_matches(artist, '{REPORT_ARTIST_PATTERN}', 'i'))",
    ["user_id"],
    f"'lifetime' AS timeframe, '{REPORT_ARTIST_PATTERN}' AS artist_filter",
)

LISTENING_REPORT_ALL_TIMEFRAMES_SQL = report_sql(
    f"""{KEPT_PLAYS_CTE},
p AS (
  SELECT 'lifetime' AS timeframe, * FROM kept
  UNION ALL SELECT '1_year', * FROM kept WHERE ts >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 365 DAY
  UNION ALL SELECT '6_months', * FROM kept WHERE ts >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 180 DAY
  UNION ALL SELECT '30_days', * FROM kept WHERE ts >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 30 DAY)""",
    ["user_id", "timeframe"],
    "CAST(NULL AS VARCHAR) AS artist_filter",
)

BUILD_CLEAN_PLAYS_TABLE_SQL = f"""
WITH {KEPT_PLAYS_CTE}
SELECT user_id, ts, ms_played, ms_played / 60000.0 AS minutes_played, track, artist,
       CAST(date_trunc('month', ts) AS DATE) AS month
FROM kept"""

DAILY_LISTENING_SQL = f"""
WITH {KEPT_PLAYS_CTE},
d AS (SELECT user_id, CAST(ts AS DATE) AS date, sum(ms_played) / 60000.0 AS minutes_played
      FROM kept WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INT) AS streak FROM d)
SELECT user_id, date, minutes_played,
       sum(minutes_played) OVER (PARTITION BY user_id ORDER BY date
           RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS minutes_30_days,
       CAST(row_number() OVER (PARTITION BY user_id, streak ORDER BY date) AS INT) AS streak_days
FROM r"""

LISTENING_SESSIONS_SQL = f"""
WITH {KEPT_PLAYS_CTE},
s AS (SELECT user_id, ts - to_milliseconds(ms_played) AS started_at, ts AS ended_at, ms_played
      FROM kept WHERE ts IS NOT NULL AND ms_played <= 86400000),
r AS (SELECT *, max(ended_at) OVER (PARTITION BY user_id ORDER BY started_at, ended_at
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s),
n AS (SELECT *, sum(CASE WHEN started_at <= reached + INTERVAL 30 MINUTES THEN 0 ELSE 1 END)
          OVER (PARTITION BY user_id ORDER BY started_at, ended_at ROWS UNBOUNDED PRECEDING) AS session FROM r)
SELECT user_id, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS plays,
       sum(ms_played) / 60000.0 AS minutes_played
FROM n GROUP BY user_id, session"""

MONTHLY_HIGHLIGHTS_SQL = f"""
WITH {KEPT_PLAYS_CTE},
p AS (SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS date, artist FROM kept WHERE ts IS NOT NULL),
ag AS (SELECT DISTINCT name AS artist, genre FROM (SELECT name, unnest(genres) AS genre FROM top_items WHERE kind = 'artist')
       WHERE genre IS NOT NULL),
c AS (SELECT user_id, date, 'plays' AS kind, '' AS label, count(*) AS n FROM p GROUP BY ALL
      UNION ALL SELECT user_id, date, 'artist', artist, count(*) FROM p WHERE artist IS NOT NULL GROUP BY ALL
      UNION ALL SELECT user_id, date, 'genre', genre, count(*) FROM p JOIN ag USING (artist) GROUP BY ALL),
w AS (SELECT c.*, 100.0 * (c.n - b.n) / b.n AS change,
             row_number() OVER (PARTITION BY c.user_id, c.date, c.kind ORDER BY c.n DESC, c.label) AS place
      FROM c LEFT JOIN c b ON b.user_id = c.user_id AND b.kind = c.kind AND b.label = c.label
                          AND b.date = c.date - INTERVAL 1 MONTH),
t AS (SELECT * FROM w WHERE place = 1)
SELECT t.user_id, t.date, t.n AS plays, t.change AS plays_change,
       a.label AS top_artist, a.n AS top_artist_plays, a.change AS top_artist_change,
       g.label AS top_genre, g.n AS top_genre_plays, g.change AS top_genre_change
FROM t LEFT JOIN t a ON a.user_id = t.user_id AND a.date = t.date AND a.kind = 'artist'
       LEFT JOIN t g ON g.user_id = t.user_id AND g.date = t.date AND g.kind = 'genre'
WHERE t.kind = 'plays'"""

TRACK_HEARD_SHARE_SQL = """
SELECT c.track_id, c.name, c.artists[1].name AS artist, count(*) AS plays, count(DISTINCT h.user_id) AS listeners,
       avg(least(h.ms_played / c.duration_ms, 1.0)) AS heard_share
FROM play_history h JOIN catalog_tracks c USING (track_uri)
WHERE h.ms_played >= 15000 AND c.duration_ms > 0 GROUP BY ALL"""

NEW_ARTIST_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT DISTINCT user_id, name FROM top_items
           WHERE time_range = 'medium_term' AND kind = 'artist' AND rank BETWEEN 1 AND 50),
s AS (SELECT name, count(*) AS lists FROM l GROUP BY ALL),
b AS (SELECT x.name AS artist, y.name AS neighbour, count(*) AS both_lists
      FROM l x JOIN l y ON x.user_id = y.user_id AND x.name <> y.name GROUP BY ALL),
n AS (SELECT artist, neighbour, row_number() OVER (PARTITION BY artist
          ORDER BY both_lists / (a.lists + c.lists - both_lists) DESC, neighbour) AS place
      FROM b JOIN s a ON a.name = artist JOIN s c ON c.name = neighbour),
k AS (SELECT l.user_id, n.neighbour AS artist, count(*) AS score FROM l JOIN n ON n.artist = l.name
      WHERE n.place <= 10 GROUP BY ALL),
f AS (SELECT k.* FROM k ANTI JOIN l ON l.user_id = k.user_id AND l.name = k.artist),
g AS (SELECT f.* FROM f ANTI JOIN play_history h
      ON h.user_id = f.user_id AND h.master_metadata_album_artist_name = f.artist),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist) AS INT) AS rank FROM g)
SELECT user_id, rank, artist, score FROM r WHERE rank <= 10"""
