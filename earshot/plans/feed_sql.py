"""DuckDB statements that state what the feed jobs return.

Each constant reads the feed views (``top_items``, ``recent_plays``,
``playback_polls``, ``catalog_tracks``, ``track_searches``) and computes, by a
plain SQL route, what the job of the same name in ``feed_jobs`` computes.
"""

from __future__ import annotations

_ARTIST_GENRES = """
t AS (SELECT DISTINCT * FROM top_items),
a AS (SELECT user_id, time_range, rank, genres FROM t
      WHERE kind = 'artist' AND rank BETWEEN 1 AND 50 {where}),
g AS (SELECT user_id, time_range, rank, unnest(genres) AS genre,
             generate_subscripts(genres, 1) AS pos FROM a)"""

GENRE_COUNTS_SQL = f"""
WITH {_ARTIST_GENRES.format(where="AND time_range = 'medium_term'")}
SELECT user_id, genre, count(*) AS count FROM g WHERE genre IS NOT NULL GROUP BY ALL"""


def _top_genres_sql(where: str, keys: str) -> str:
    return f"""
WITH {_ARTIST_GENRES.format(where=where)},
c AS (SELECT {keys}, genre, count(*) AS count, min({{'r': rank, 'p': pos}}) AS first_seen
      FROM g WHERE genre IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY count DESC, first_seen) AS rank FROM c)
SELECT {keys}, CAST(rank AS INT) AS rank, genre, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 10"""


TOP_GENRES_SQL = _top_genres_sql("AND time_range = 'medium_term'", "user_id")
GENRE_PROFILE_ALL_RANGES_SQL = _top_genres_sql("", "user_id, time_range")

TOP_ITEM_NAMES_SQL = """
SELECT DISTINCT user_id, kind, rank, name FROM top_items
WHERE time_range = 'medium_term' AND rank BETWEEN 1 AND 50"""

TOP_ITEM_NAMES_ALL_RANGES_SQL = """
SELECT DISTINCT user_id, time_range, kind, rank, name FROM top_items WHERE rank BETWEEN 1 AND 50"""

RECENT_TRACKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, play_seq, played_at,
                  track.name || ' by ' || track.artists[1].name AS label FROM recent_plays),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, play_seq DESC) AS position
      FROM d)
SELECT user_id, CAST(position AS INT) AS position, play_seq, label FROM r WHERE position <= 10"""

_DETAILS = """name, artists[1].name AS artist, album.name AS album, album.release_date AS release_date,
       album.images[1].url AS image, external_urls['web'] AS web_url, preview_url"""

TRACK_DETAILS_SQL = f"SELECT track_id, {_DETAILS} FROM catalog_tracks"

CATALOG_TITLE_INDEX_SQL = """
SELECT lower(trim(name, ' ')) AS title_key, min(track_id) AS track_id, count(*) AS tracks
FROM catalog_tracks GROUP BY 1"""

_LOOKUP = f"""
idx AS ({CATALOG_TITLE_INDEX_SQL}),
q AS (SELECT request_id, nullif(trim(query, ' '), '') AS q FROM track_searches),
m AS (SELECT q.request_id,
             CASE WHEN q.q IS NULL THEN 'no_query' WHEN idx.track_id IS NULL THEN 'not_found'
                  ELSE 'ok' END AS status,
             idx.track_id
      FROM q LEFT JOIN idx ON lower(q.q) = idx.title_key)"""

LOOKUP_TRACKS_SQL = f"WITH {_LOOKUP} SELECT request_id, status, track_id FROM m"

TRACK_DETAILS_LOOKUP_SQL = f"""
WITH {_LOOKUP}, det AS (SELECT track_id, {_DETAILS} FROM catalog_tracks)
SELECT m.request_id, m.status, m.track_id, det.name, det.artist, det.album, det.release_date,
       det.image, det.web_url, det.preview_url
FROM m LEFT JOIN det ON det.track_id = m.track_id"""

_POLLS = """
p AS (SELECT DISTINCT ON (poll_id) * FROM playback_polls)"""

_NOW_COLS = """item.name AS title,
       coalesce(array_to_string(list_transform(item.artists, lambda a: a.name), ', '), '') AS artists,
       coalesce(item.album.images[1].url, '') AS cover"""

_PROGRESS = """
pr AS (
  SELECT *, CASE WHEN item.duration_ms IS NULL OR item.duration_ms = 0 THEN pp
                 WHEN e > 0 THEN least(pp + e, item.duration_ms) ELSE pp END AS position_ms
  FROM (SELECT *, coalesce(progress_ms, 0) AS pp,
               greatest((epoch_us(arrived_at) - epoch_us(polled_at)) // 1000000, 0) * 1000 AS e
        FROM p) x)"""

_PROGRESS_COLS = """CAST(position_ms AS BIGINT) AS position_ms,
       CASE WHEN item.duration_ms IS NULL OR item.duration_ms = 0 THEN 50.0
            ELSE position_ms / item.duration_ms * 100.0 END AS percent,
       CAST(position_ms // 60000 AS VARCHAR) || ':' || lpad(CAST((position_ms // 1000) % 60 AS VARCHAR), 2, '0') AS label"""

NOW_PLAYING_SQL = f"""
WITH {_POLLS}
SELECT poll_id, user_id, polled_at, {_NOW_COLS} FROM p WHERE item IS NOT NULL"""

PLAYBACK_PROGRESS_SQL = f"""
WITH {_POLLS}, {_PROGRESS}
SELECT poll_id, user_id, {_PROGRESS_COLS} FROM pr WHERE item IS NOT NULL"""

_LAST = """
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
         ORDER BY polled_at DESC, poll_seq DESC, poll_id DESC) AS n FROM p) WHERE n = 1)"""

LATEST_PLAYBACK_SQL = f"""
WITH {_POLLS}, {_LAST},
ok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
       ORDER BY polled_at DESC, poll_seq DESC, poll_id DESC) AS n FROM p WHERE status = 'ok') WHERE n = 1)
SELECT last.user_id, last.polled_at AS latest_polled_at, last.status AS latest_status,
       ok.polled_at AS ok_polled_at, ok.item.name AS track_name, ok.progress_ms, ok.is_playing
FROM last LEFT JOIN ok USING (user_id)"""

NOW_PLAYING_BOARD_SQL = f"""
WITH {_POLLS}, {_LAST}, {_PROGRESS},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY polled_at DESC, poll_seq DESC, poll_id DESC) AS n FROM pr
      WHERE status = 'ok' AND item IS NOT NULL) WHERE n = 1),
sc AS (SELECT user_id, poll_id, {_NOW_COLS}, {_PROGRESS_COLS} FROM s)
SELECT last.user_id, last.status AS latest_status, sc.poll_id, sc.title, sc.artists, sc.cover,
       sc.position_ms, sc.percent, sc.label
FROM last LEFT JOIN sc USING (user_id)"""

ACCOUNT_OVERVIEW_SQL = f"""
WITH users AS (SELECT user_id FROM top_items UNION SELECT user_id FROM recent_plays
               UNION SELECT user_id FROM playback_polls),
rt AS (SELECT user_id, list(label ORDER BY position) AS recent_tracks FROM ({RECENT_TRACKS_SQL}) GROUP BY ALL),
{_POLLS}, {_LAST},
nm AS (SELECT user_id,
              list(name ORDER BY rank) FILTER (WHERE kind = 'track') AS top_tracks,
              list(name ORDER BY rank) FILTER (WHERE kind = 'artist') AS top_artists
       FROM ({TOP_ITEM_NAMES_SQL}) GROUP BY ALL),
tg AS (SELECT user_id, list({{'genre': genre, 'count': count}} ORDER BY rank) AS top_genres
       FROM ({TOP_GENRES_SQL}) GROUP BY ALL)
SELECT u.user_id, coalesce(rt.recent_tracks, []) AS recent_tracks,
       CASE WHEN last.status = 'ok' THEN last.item.name END AS now_playing,
       coalesce(nm.top_tracks, []) AS top_tracks, coalesce(nm.top_artists, []) AS top_artists,
       coalesce(tg.top_genres, []) AS top_genres
FROM users u LEFT JOIN rt USING (user_id) LEFT JOIN last USING (user_id)
LEFT JOIN nm USING (user_id) LEFT JOIN tg USING (user_id)"""

POPULATION_GENRE_COUNTS_SQL = f"""
WITH {_ARTIST_GENRES.format(where="AND time_range = 'medium_term'")}
SELECT genre, count(*) AS count FROM g WHERE genre IS NOT NULL GROUP BY ALL"""

PLAYS_FROM_POLLS_SQL = """
WITH d AS (SELECT DISTINCT ON (poll_id) * FROM playback_polls WHERE status <> 'error'),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY polled_at, poll_seq, poll_id) AS n,
             CASE WHEN status = 'ok' AND item IS NOT NULL
                  THEN {'track': item.name, 'artist': item.artists[1].name} END AS title FROM d),
c AS (SELECT *, sum(changed) OVER (PARTITION BY user_id ORDER BY n) AS titles FROM (
          SELECT *, CASE WHEN title IS NOT DISTINCT FROM lag(title) OVER (PARTITION BY user_id ORDER BY n)
                          AND n > 1 THEN 0 ELSE 1 END AS changed FROM o)),
p AS (SELECT *, last_value(progress_ms IGNORE NULLS) OVER (PARTITION BY user_id, titles ORDER BY n
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position FROM c WHERE title IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN progress_ms < position THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_id, titles ORDER BY n) AS replay FROM p)
SELECT arg_min(poll_id, n) AS first_poll_id, user_id, min(polled_at) AS started_at, max(polled_at) AS ts,
       CAST(1000 * count(*) FILTER (WHERE is_playing) AS BIGINT) AS ms_played,
       any_value(title.track) AS track, any_value(title.artist) AS artist
FROM r GROUP BY user_id, titles, replay"""

RECENT_PLAY_CONTEXT_SQL = """
WITH r AS (SELECT DISTINCT ON (play_seq) play_seq, user_id, played_at, track.name AS title FROM recent_plays),
p AS (SELECT * FROM playback_polls
      QUALIFY row_number() OVER (PARTITION BY user_id, polled_at ORDER BY poll_seq DESC, poll_id DESC) = 1)
SELECT r.play_seq, r.user_id, r.played_at, r.title, p.poll_id, p.polled_at, p.status, p.item.name AS shown_title
FROM r ASOF LEFT JOIN p ON r.user_id = p.user_id AND r.played_at >= p.polled_at"""

PLAYBACK_STOPS_SQL = """
WITH d AS (SELECT DISTINCT ON (poll_id) * FROM playback_polls),
n AS (SELECT poll_id, user_id, polled_at AS stopped_at, item.name AS track,
             coalesce(lead(polled_at) OVER (PARTITION BY user_id ORDER BY polled_at, poll_seq, poll_id),
                      (SELECT max(polled_at) FROM d)) AS following
      FROM d WHERE status = 'ok' AND is_playing)
SELECT poll_id, user_id, stopped_at, track FROM n WHERE following > stopped_at + INTERVAL 120 SECONDS"""
