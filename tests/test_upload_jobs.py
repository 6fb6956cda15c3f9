"""Upload jobs against a plain-Python reading of the same archives.

The plain-Python reading below unzips with ``zipfile`` and parses with ``json``
on the test machine, one archive at a time, and applies the documented rules;
the Spark jobs must agree with it on the landed archives and on a set of
archives built here.
"""

from __future__ import annotations

import io
import json
import math
import os
import pathlib
import re
import tempfile
import zipfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import types as T

from earshot.plans import ingest_jobs, page_jobs, upload_jobs
from earshot.plans.history_sql import parse_ts_sql, report_sql
from earshot.sources import archives as A
from earshot.sources.sinks import read_json_documents
from earshot.sources.tables import output_path
from tests.conftest import assert_same_rows, spark_rows, table_set

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _stem_id(path):
    name = path.rsplit("/", 1)[-1]
    stem = re.sub(r"(.)\.[^.]*$", r"\1", name)
    return int(stem) if re.fullmatch(r"[+-]?\d+", stem) else None


def python_reading(rows):
    """(statuses, records) for listing rows ``(path, modification_time, content)``."""
    statuses, records = {}, []
    for path, _mtime, content in rows:
        uid = _stem_id(path)
        if not path.endswith(".zip"):
            statuses[path] = (uid, "not_zip")
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            statuses[path] = (uid, "malformed")
            continue
        found = [(n, b) for n, b in members if n.endswith(".json")]
        if not found:
            statuses[path] = (uid, "no_json")
            continue
        bad, recs = False, []
        for name, data in found:
            try:
                doc = json.loads(data.decode("utf-8"))
            except Exception:
                bad = True
                continue
            items = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
            for pos, rec in enumerate(items):
                rec = rec if isinstance(rec, dict) else {}

                def text(k):
                    v = rec.get(k)
                    return v if isinstance(v, str) else None

                ms = rec.get("ms_played")
                ms = float(ms) if isinstance(ms, (int, float)) and not isinstance(ms, bool) else None
                recs.append((path, uid, name, pos, text("ts"), ms,
                             text("master_metadata_track_name"),
                             text("master_metadata_album_artist_name")))
        if bad:
            statuses[path] = (uid, "malformed")
            continue
        kept = any((r[5] or 0) >= 15000 for r in recs)
        statuses[path] = (uid, "ok" if kept else "empty_timeframe")
        records.extend(recs)
    return statuses, records


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def built_archives():
    """Archives covering every status and record shape; all content is made up for the test."""
    golden = [
        {"ts": "2024-03-01T00:00:00Z", "ms_played": 180000, "master_metadata_track_name": "Alpha",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2024-02-29T23:59:59Z", "ms_played": 120000, "master_metadata_track_name": "Alpha",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2024-03-04T08:10:00Z", "ms_played": 15000, "master_metadata_track_name": "Alpha",
         "master_metadata_album_artist_name": "Other Band"},
        {"ts": "2024-03-04T08:20:00Z", "ms_played": 14999, "master_metadata_track_name": "Alpha",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2024-03-04T08:30:00Z", "ms_played": None, "master_metadata_track_name": "Beta",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2024-03-05T21:00:00Z", "ms_played": 900000, "master_metadata_track_name": "Beta",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2024-03-05T21:30:00Z", "ms_played": 899999.0, "master_metadata_track_name": "Beta",
         "master_metadata_album_artist_name": "Nova"},
        {"ts": "2023-12-25T10:00:00Z", "ms_played": 60001, "master_metadata_track_name": "Beta",
         "master_metadata_album_artist_name": "Supernova"},
        {"ts": "2023-06-15T12:00:00Z", "ms_played": 240000, "master_metadata_track_name": "Gamma",
         "master_metadata_album_artist_name": "Ca$h Only"},
        {"ts": "not-a-date", "ms_played": 300000, "master_metadata_track_name": "Delta",
         "master_metadata_album_artist_name": "ÉLAN"},
        {"ts": "2024-03-09T07:00:00Z", "ms_played": 1800000, "master_metadata_track_name": None,
         "master_metadata_album_artist_name": None},
        {"ms_played": "45000", "master_metadata_track_name": "Delta"},
        {"ts": 20240101, "ms_played": True},
        7,
    ]
    t = datetime(2026, 1, 1)
    full = _zip([
        ("a.json", json.dumps(golden)),
        ("nested/deeper/b.json", json.dumps(golden[:2])),
        ("c.json", json.dumps({"note": "x"})),
        ("empty.json", "[]"),
        ("ReadMe.pdf", b"%PDF made up"),
        ("A.JSON", "[]"),
    ])
    return [
        ("up/1/101.zip", t, full),
        ("up/1/102.tar", t, b"not an archive"),
        ("up/1/103.ZIP", t, full),
        ("up/1/104.zip", t, full[: len(full) // 2]),
        ("up/1/105.zip", t, _zip([("x.json", b"\xff\xfe[]")])),
        ("up/1/106.zip", t, _zip([("x.json", '[{"ts": "2024-01-01"')])),
        ("up/1/107.zip", t, _zip([("notes.pdf", b"made up"), ("A.JSON", "[]")])),
        ("up/1/108.zip", t, _zip([("x.json", json.dumps(golden[3:5]))])),
        ("up/1/109.zip", t, _zip([("x.json", "[]"), ("y.json", json.dumps(golden[:1]))])),
        ("up/1/abc.zip", t, _zip([("x.json", json.dumps(golden[:3]))])),
    ]


def listing_df(spark, rows):
    return spark.createDataFrame(
        [(p, m, len(c), bytearray(c)) for p, m, c in rows], LISTING
    )


def landed_rows(name):
    con = duckdb.connect()
    path = os.path.join(table_set(name), "export_archives.parquet")
    return [(p, m, bytes(c)) for p, m, c in con.execute(
        f"SELECT path, modification_time, content FROM read_parquet('{path}')").fetchall()]


@pytest.fixture(scope="module", params=["built", "sf0.01", "odd"])
def archives(request, spark):
    rows = built_archives() if request.param == "built" else landed_rows(request.param)
    return listing_df(spark, rows), rows


def _norm(v):
    return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v


def test_export_status(archives):
    df, rows = archives
    statuses, _ = python_reading(rows)
    got = {r.path: (r.user_id, r.status) for r in A.export_status(A.read_export_archives(df), df).collect()}
    assert got == statuses


def test_parse_history_json_valid_members(archives):
    df, rows = archives
    statuses, records = python_reading(rows)
    got = A.parse_history_json(A.read_export_archives(df))
    usable = {p for p, (_, s) in statuses.items() if s in ("ok", "empty_timeframe")}
    got_usable = sorted(
        (tuple(_norm(v) for v in r) for r in got.collect() if r.path in usable), key=repr
    )
    assert got_usable == sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def _records_view(records):
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE recs (path VARCHAR, user_id BIGINT, member VARCHAR, position INT, "
        "ts VARCHAR, ms_played DOUBLE, track VARCHAR, artist VARCHAR)"
    )
    if records:
        con.executemany("INSERT INTO recs VALUES (?, ?, ?, ?, ?, ?, ?, ?)", records)
    return con


UPLOAD_PLAYS = f"""
p AS (SELECT path, user_id, {parse_ts_sql('ts')} AS ts,
             CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played, track, artist
      FROM recs WHERE coalesce(ms_played, 0) >= 15000)"""


def test_upload_listening_report(spark, archives):
    df, rows = archives
    _, records = python_reading(rows)
    sql = report_sql(UPLOAD_PLAYS, ["path", "user_id"],
                     "'lifetime' AS timeframe, CAST(NULL AS VARCHAR) AS artist_filter")
    from earshot.plans import reports
    got = reports.listening_report(upload_jobs.upload_plays(A.read_export_archives(df)), by=("path", "user_id"))
    assert_same_rows(got, _records_view(records), sql)


@pytest.mark.parametrize("name", ["upload_listening_report", "upload_listening_trend", "upload_day_hour_heatmap"])
def test_upload_jobs_write_a_status_for_every_file(spark, tmp_path, name):
    rows = built_archives()
    listing_df(spark, rows).write.parquet(str(tmp_path / "export_archives.parquet"))
    result = getattr(upload_jobs, name)(spark, str(tmp_path))
    statuses, _ = python_reading(rows)
    status = spark.read.parquet(output_path(spark, f"{name}/status", source=str(tmp_path)))
    written = {r.path: (r.user_id, r.status) for r in status.collect()}
    assert written == statuses
    paths = {r.path for r in result.select("path").distinct().collect()}
    assert paths == {p for p, (_, status) in statuses.items() if status == "ok"}
    if name == "upload_listening_report":
        path = output_path(spark, name, source=str(tmp_path))
        documents = [json.loads(r.document) for r in read_json_documents(spark, f"{path}/documents").collect()]
        assert {d["path"] for d in documents} == paths and len(documents) == len(paths)
        assert all(set(d) == set(result.columns) for d in documents)


def test_ingest_rerun_and_restart_load_once(spark):
    rows = built_archives()
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    first, second = rows[:5], rows[5:]
    listing_df(spark, first).write.parquet(landing)

    def load(checkpoint):
        src = spark.readStream.schema(LISTING).parquet(landing)
        ingest_jobs.run_to_end(ingest_jobs.ingest_exports(spark, src, table, checkpoint))
        return ingest_jobs.read_ingested(spark, table)

    load(os.path.join(work, "ck1"))
    listing_df(spark, second).write.mode("append").parquet(landing)
    once = load(os.path.join(work, "ck1"))
    # A second loader over the same table, with a fresh checkpoint, loads nothing again.
    again = load(os.path.join(work, "ck2"))
    _, records = python_reading(rows)
    expected = sorted(((r[0], r[2], r[3]) for r in records))
    assert sorted((r.path, r.member, r.position) for r in once.collect()) == expected
    assert sorted((r.path, r.member, r.position) for r in again.collect()) == expected


def test_upsert_keeps_newest_usable_upload_in_any_order(spark):
    t1, t2, t3 = datetime(2026, 1, 1), datetime(2026, 2, 1), datetime(2026, 3, 1)
    made_up = [  # Made-up uploads of two listeners.
        ("a/7.zip", t1, _zip([("x.json", json.dumps([{"ts": "2024-01-01", "ms_played": 1}]))])),
        ("b/7.zip", t2, _zip([("x.json", json.dumps([{"ts": "2024-02-01"}, {"ms_played": 2}]))])),
        ("c/7.zip", t3, _zip([("x.json", "[]")])),
        ("d/7.zip", t3, b"broken"),
        ("a/8.zip", t2, _zip([("x.json", json.dumps({"ts": "2024-03-01"}))])),
        ("b/8.zip", t2, _zip([("x.json", json.dumps([{"ts": "2024-04-01"}]))])),
    ]
    expected = {("b/7.zip", 0), ("b/7.zip", 1), ("b/8.zip", 0)}
    for order in (made_up, list(reversed(made_up))):
        work = tempfile.mkdtemp(prefix="upsert-")
        landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
        for i, row in enumerate(order):
            listing_df(spark, [row]).write.mode("append").parquet(landing)
            if i % 2:
                src = spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1).parquet(landing)
                ingest_jobs.run_to_end(
                    ingest_jobs.upsert_latest_exports(spark, src, table, os.path.join(work, "ck"))
                )
        got = ingest_jobs.read_latest_history(spark, table)
        assert {(r.path, r.position) for r in got.collect()} == expected
        # Re-running the same files changes nothing.
        src = spark.readStream.schema(LISTING).parquet(landing)
        ingest_jobs.run_to_end(
            ingest_jobs.upsert_latest_exports(spark, src, table, os.path.join(work, "ck-again"))
        )
        _, rows = spark_rows(ingest_jobs.read_latest_history(spark, table))
        assert {(r[0], r[3]) for r in rows} == expected
        assert len(rows) == len(expected)


def test_a_batch_leaves_earlier_files_alone(spark):
    # Made-up uploads: the second replaces the first listener's history.
    made_up = [("a/7.zip", datetime(2026, 1, 1), _zip([("x.json", "[{}, {}]")])), ("b/7.zip", datetime(2026, 2, 1), _zip([("x.json", "{}")]))]
    table = tempfile.mkdtemp(prefix="upsert-")

    def files():
        return {p: p.stat().st_mtime_ns for p in pathlib.Path(table).rglob("*.parquet")}

    ingest_jobs.upsert_batch(spark, listing_df(spark, made_up[:1]), table, "x", 0)
    before = files()
    ingest_jobs.upsert_batch(spark, listing_df(spark, made_up[1:]), table, "x", 1)
    assert before.items() <= files().items()
    compacted = tempfile.mkdtemp(prefix="upsert-")
    ingest_jobs.compact_latest_history(spark, table, compacted)
    ingest_jobs.upsert_batch(spark, listing_df(spark, made_up), compacted, "y", 0)
    for folder in (table, compacted):
        assert [r.path for r in ingest_jobs.read_latest_history(spark, folder).collect()] == ["b/7.zip"]


@pytest.mark.parametrize("job", ["ingest_exports_to_table", "history_upsert_latest_export"])
def test_loader_jobs_go_on_in_their_folder(spark, job, tmp_path):
    rows = built_archives()
    tables = tmp_path / "tables"
    landing = str(tables / "export_archives.parquet")
    run = getattr(ingest_jobs, job)
    listing_df(spark, rows[:5]).write.parquet(landing)
    run(spark, str(tables), str(tmp_path / "run"))
    listing_df(spark, rows[5:]).write.mode("append").parquet(landing)
    run(spark, str(tables), str(tmp_path / "run"))
    again = spark_rows(run(spark, str(tables), str(tmp_path / "run")))
    at_once = spark_rows(run(spark, str(tables)))
    assert sorted(again[1], key=repr) == sorted(at_once[1], key=repr) != []
    batches = spark.read.parquet(str(tmp_path / "run" / "table" / "status"))
    assert batches.count() == len(rows)


def python_member_records(rows, fields):
    """Records of every valid member of every readable ZIP, with the given typed fields."""
    out = []
    for path, _mtime, content in rows:
        if not path.endswith(".zip"):
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            continue
        for name, data in members:
            if not name.endswith(".json"):
                continue
            try:
                doc = json.loads(data.decode("utf-8"))
            except Exception:
                continue
            items = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
            for rec in items:
                rec = rec if isinstance(rec, dict) else {}
                row = [_stem_id(path)]
                for fname, kind in fields:
                    v = rec.get(fname)
                    if kind == "string":
                        v = v if isinstance(v, str) else None
                    elif kind == "boolean":
                        v = v if isinstance(v, bool) else None
                    else:
                        v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                    row.append(v)
                out.append(tuple(row) + (path,))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_union_histories(spark, tables):
    from earshot.schemas import HISTORY_RECORD

    base = table_set(tables)
    fields = [(f.name, f.dataType.simpleString()) for f in HISTORY_RECORD.fields]
    got = upload_jobs.union_histories(spark, base)
    flat = spark.read.parquet(os.path.join(base, "play_history.parquet"))
    assert got.where("path IS NULL").count() == flat.count()
    uploaded = sorted((tuple(_norm(v) for v in r) for r in got.where("path IS NOT NULL").collect()), key=repr)
    expected = python_member_records(landed_rows(tables), fields)
    assert uploaded == sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)


def test_upload_filtered_report(spark, archives):
    df, rows = archives
    statuses, records = python_reading(rows)
    con = _records_view(records)
    con.execute("CREATE TABLE st (path VARCHAR, user_id BIGINT, status VARCHAR)")
    con.executemany("INSERT INTO st VALUES (?, ?, ?)", [(p, u, s) for p, (u, s) in statuses.items()])
    cutoff = f"TIMESTAMP '{upload_jobs.FORM_AS_OF}' - INTERVAL 365 DAY"
    pattern = upload_jobs.FORM_ARTIST
    in_frame = f"""
t AS (SELECT path, user_id, {parse_ts_sql('ts')} AS ts,
             CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played, track, artist
      FROM recs WHERE coalesce(ms_played, 0) >= 15000),
inframe AS (SELECT * FROM t WHERE ts >= {cutoff})"""
    plays = f"{in_frame},\np AS (SELECT * FROM inframe WHERE regexp_matches(artist, '{pattern}', 'i'))"
    report = report_sql(plays, ["path", "user_id"],
                        f"'{upload_jobs.FORM_TIMEFRAME}' AS timeframe, '{pattern}' AS artist_filter")
    sql = f"""
WITH {in_frame},
r AS ({report}),
fs AS (SELECT st.path, st.user_id,
              CASE WHEN st.status NOT IN ('ok', 'empty_timeframe') THEN st.status
                   WHEN NOT EXISTS (SELECT 1 FROM inframe i WHERE i.path = st.path) THEN 'empty_timeframe'
                   WHEN NOT EXISTS (SELECT 1 FROM inframe i WHERE i.path = st.path
                                    AND regexp_matches(i.artist, '{pattern}', 'i')) THEN 'no_artist_match'
                   ELSE 'ok' END AS status
       FROM st)
SELECT fs.path, fs.user_id, fs.status, r.timeframe, r.artist_filter, r.amount_of_tracks,
       r.total_listening_hours, r.avg_track_duration, r.top_10_artists, r.top_10_songs,
       r.most_skipped, r.least_skipped
FROM fs LEFT JOIN r ON fs.path = r.path"""
    got = upload_jobs.filtered_upload_report(
        A.read_export_archives(df), df, upload_jobs.FORM_TIMEFRAME, upload_jobs.FORM_AS_OF, pattern
    )
    assert_same_rows(got, con, sql)


def test_upload_trend_and_grid(spark, archives):
    from earshot.operators import habits

    df, rows = archives
    _, records = python_reading(rows)
    con = _records_view(records)
    timed = f"""
t AS (SELECT path, user_id, {parse_ts_sql('ts')} AS ts, CAST(coalesce(ms_played, 0) AS BIGINT) AS ms
      FROM recs WHERE coalesce(ms_played, 0) >= 15000),
k AS (SELECT * FROM t WHERE ts IS NOT NULL)"""
    trend = f"""WITH {timed}
SELECT path, user_id, CAST(date_trunc('month', ts) AS DATE) AS date, sum(ms) / 60000.0 AS minutes_played
FROM k GROUP BY ALL"""
    grid = f"""WITH {timed},
files AS (SELECT DISTINCT path, user_id FROM k),
days AS (SELECT * FROM (VALUES (1,'Monday'),(2,'Tuesday'),(3,'Wednesday'),(4,'Thursday'),
         (5,'Friday'),(6,'Saturday'),(7,'Sunday')) v(d, day)),
hours AS (SELECT CAST(range AS INT) AS hour FROM range(24)),
c AS (SELECT path, isodow(ts) AS d, hour(ts) AS hour, count(*) AS plays FROM k GROUP BY ALL)
SELECT f.path, f.user_id, days.day, hours.hour, CAST(coalesce(c.plays, 0) AS BIGINT) AS plays
FROM files f CROSS JOIN days CROSS JOIN hours
LEFT JOIN c ON c.path = f.path AND c.d = days.d AND c.hour = hours.hour"""
    plays = upload_jobs.upload_plays(A.read_export_archives(df))
    assert_same_rows(habits.listening_trend(plays, by=("path", "user_id")), con, trend)
    assert_same_rows(habits.complete_week_grid(plays, by=("path", "user_id")), con, grid)


def test_upload_report_all_timeframes(spark, archives):
    df, rows = archives
    _, records = python_reading(rows)
    as_of = upload_jobs.FORM_AS_OF
    plays = f"""
t AS (SELECT path, user_id, {parse_ts_sql('ts')} AS ts,
             CAST(coalesce(ms_played, 0) AS BIGINT) AS ms_played, track, artist
      FROM recs WHERE coalesce(ms_played, 0) >= 15000),
p AS (
  SELECT 'lifetime' AS timeframe, * FROM t
  UNION ALL SELECT '1_year', * FROM t WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 365 DAY
  UNION ALL SELECT '6_months', * FROM t WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY
  UNION ALL SELECT '30_days', * FROM t WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY)"""
    sql = report_sql(plays, ["path", "user_id", "timeframe"], "CAST(NULL AS VARCHAR) AS artist_filter")
    from earshot.plans import reports

    got = reports.listening_report_all_timeframes(
        upload_jobs.upload_plays(A.read_export_archives(df)), as_of, by=("path", "user_id")
    )
    assert_same_rows(got, _records_view(records), sql)


def test_read_export_archives_members_and_markers(archives):
    df, rows = archives
    expected = []
    for path, _mtime, content in rows:
        if not path.endswith(".zip"):
            continue
        uid = _stem_id(path)
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            expected.append((path, uid, None, None, "bad_zip"))
            continue
        found = [(n, b) for n, b in members if n.endswith(".json")]
        if not found:
            expected.append((path, uid, None, None, "no_json_member"))
        for name, data in found:
            try:
                expected.append((path, uid, name, data.decode("utf-8"), None))
            except UnicodeDecodeError:
                expected.append((path, uid, name, None, "not_utf8"))
    got = [tuple(r) for r in A.read_export_archives(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def expected_pages(spark, base):
    """Pages put together from the whole upload jobs and the latest-upload table."""
    latest = {(r.user_id, r.path) for r in ingest_jobs.history_upsert_latest_export(spark, base).select("user_id", "path").distinct().collect()}
    rows = {}
    for r in upload_jobs.upload_listening_report(spark, base).drop("timeframe", "artist_filter").collect():
        if (r.user_id, r.path) in latest:
            rows[r.path] = (r.user_id, r.path, *r[2:], [], [])
    for r in upload_jobs.upload_listening_trend(spark, base).orderBy("date").collect():
        if r.path in rows:
            rows[r.path][-2].append((r.date, r.minutes_played))
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    for r in sorted(upload_jobs.upload_day_hour_heatmap(spark, base).collect(), key=lambda r: (days.index(r.day), r.hour)):
        if r.path in rows:
            rows[r.path][-1].append((r.day, r.hour, r.plays))
    return sorted(map(repr, map(plain, rows.values())))


def plain(value):
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    return round(value, 6) if isinstance(value, float) else value


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_listener_pages(spark, tables):
    base = table_set(tables)
    assert sorted(repr(plain(r)) for r in page_jobs.listener_pages(spark, base).collect()) == expected_pages(spark, base)


def test_new_uploads_renew_only_their_listeners_pages(spark, tmp_path):
    def upload(path, hour, ms):
        record = {"ts": "2024-03-01T08:00:00Z", "ms_played": ms, "master_metadata_track_name": "T", "master_metadata_album_artist_name": "A"}
        content = _zip([("a.json", json.dumps([record]))])
        return (path, datetime(2024, 5, 1, hour), len(content), content)

    def pages(*uploads):
        spark.createDataFrame(list(uploads), LISTING).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/export_archives.parquet")
        found = page_jobs.listener_pages(spark, f"{tmp_path}/in", f"{tmp_path}/run").collect()
        written = spark.read.parquet(f"{tmp_path}/run/table/pages").groupBy("batch_id").count().collect()
        return {r.user_id: r.path for r in found}, sum(r["count"] for r in written)

    assert pages(upload("d/1.zip", 1, 60000), upload("d/2.zip", 1, 60000)) == ({1: "d/1.zip", 2: "d/2.zip"}, 2)
    assert pages(upload("e/1.zip", 2, 60000), upload("c/2.zip", 0, 60000)) == ({1: "e/1.zip", 2: "d/2.zip"}, 3)
    # A newer upload without a kept play takes the listener's page away.
    assert pages(upload("f/2.zip", 3, 100)) == ({1: "e/1.zip"}, 3)


def test_a_huge_duration_leaves_other_files_alone(spark, tmp_path):
    """Made-up uploads: one record's duration fits in no whole number."""
    def listing(path, durations):
        records = [{"ts": "2024-03-01T08:00:00Z", "ms_played": d, "master_metadata_track_name": "T", "master_metadata_album_artist_name": "A the"} for d in durations]
        content = _zip([("a.json", json.dumps(records))])
        return (path, datetime(2024, 5, 1), len(content), content)

    rows = [listing("d/1.zip", [1e300, 20000]), listing("d/2.zip", [20000, 20000.75])]
    spark.createDataFrame(rows, LISTING).write.parquet(f"{tmp_path}/export_archives.parquet")
    for job in (upload_jobs.upload_listening_report, upload_jobs.upload_filtered_report, upload_jobs.upload_listening_report_all_timeframes):
        assert {r.path for r in job(spark, str(tmp_path)).collect()} == {"d/1.zip", "d/2.zip"}
    trend = {r.path: r.minutes_played for r in upload_jobs.upload_listening_trend(spark, str(tmp_path)).collect()}
    assert trend == pytest.approx({"d/1.zip": 1e300 / 60000, "d/2.zip": 40000.75 / 60000}, rel=1e-12)
