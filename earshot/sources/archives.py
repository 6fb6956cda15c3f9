"""Uploaded history archives: unzip, parse and validate, on the executors.

An upload is a ZIP of JSON files, each holding an array of play records or a
single record. The archives arrive as rows of a binary-file listing
(``path, modification_time, length, content``), as
``spark.read.format("binaryFile")`` produces them.

- ``read_export_archives`` unzips each archive inside one Python task
  (``mapInPandas``; a ZIP cannot be split) and yields one row per ``.json``
  member, or one marker row for an archive that gives none. Members are
  read in memory, one archive at a time, never extracted to disk.
- ``read_parsed_archives`` also parses the members in that task, so that their
  texts never leave it.
- ``parse_history_json`` parses each member strictly, as one JSON document, and
  types each field of its records with the variant functions.
- ``export_status`` gives every upload one status, the first that applies.
"""

from __future__ import annotations

import io
import json
import math
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import play_time, stem_id
from earshot.operators.plays import MIN_PLAY_MS
from earshot.schemas import ARCHIVE_MEMBER, HISTORY_RECORD, PARSED_MEMBER

# Marker and error values of ``read_export_archives``.
BAD_ZIP = "bad_zip"
NO_JSON_MEMBER = "no_json_member"
NOT_UTF8 = "not_utf8"

_CHUNK = 1 << 20
# Most tasks that list and read the folders of an unpacked tree.
MAX_LISTING_TASKS = 1000
ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)


def is_zip_path(path: str | Column = "path") -> Column:
    col = F.col(path) if isinstance(path, str) else path
    return col.endswith(".zip")


def _drain(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    # Reading to the end checks the member's CRC without keeping its bytes.
    with z.open(info) as f:
        while f.read(_CHUNK):
            pass


def archive_members(content: bytes) -> list[tuple[str | None, str | None, str | None]]:
    """``(member, body, error)`` for every ``.json`` member of one archive.

    Every member is read once, so a damaged member anywhere marks the whole
    archive unreadable, as unpacking it would.
    """
    found = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                if info.filename.endswith(".json"):
                    found.append((info.filename, z.read(info)))
                else:
                    _drain(z, info)
    except ZIP_ERRORS:
        return [(None, None, BAD_ZIP)]
    if not found:
        return [(None, None, NO_JSON_MEMBER)]
    out = []
    for name, data in found:
        try:
            out.append((name, data.decode("utf-8"), None))
        except UnicodeDecodeError:
            out.append((name, None, NOT_UTF8))
    return out


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = archive_members(bytes(content) if content is not None else b"")
            yield pd.DataFrame(
                {
                    "path": [path] * len(rows),
                    "member": [r[0] for r in rows],
                    "body": [r[1] for r in rows],
                    "error": [r[2] for r in rows],
                }
            )


def read_export_archives(archives: DataFrame) -> DataFrame:
    """JSON members of every ``.zip`` upload: ``(path, user_id, member, body, error)``.

    ``error`` is ``not_utf8`` for a member that is not UTF-8; an archive with no
    ``.json`` member gives one ``no_json_member`` row and an unreadable one a
    ``bad_zip`` row. Paths not ending in ``.zip`` (case-sensitive) take no part.
    """
    zips = archives.where(is_zip_path("path")).select("path", "content")
    # Ship the unzip helper with the task, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    members = zips.mapInPandas(_unzip_batches, schema=ARCHIVE_MEMBER)
    return members.select(
        "path", stem_id("path").alias("user_id"), "member", "body", "error"
    )


def _unzip_and_parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _unzip_batches(batches):
        pdf["elements"] = pd.Series([json_records(body) for body in pdf.pop("body")], dtype=object)
        pdf["valid"] = pdf["error"].isna() & pdf["elements"].notna()
        yield pdf


def read_parsed_archives(archives: DataFrame) -> DataFrame:
    """The members of ``read_export_archives``, parsed as by ``parse_members``, without their texts."""
    zips = archives.where(is_zip_path("path")).select("path", "content")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    members = zips.mapInPandas(_unzip_and_parse, schema=PARSED_MEMBER)
    return members.select("path", stem_id("path").alias("user_id"), "member", "error", "elements", "valid")


_RECORD_FIELDS = tuple(f.name for f in HISTORY_RECORD.fields)


def _record_text(record) -> str:
    """A record as JSON text with its history fields only; other values become null.

    Keeping few fields bounds what later steps carry, whatever else a record holds.
    """
    if not isinstance(record, dict):
        return "null"
    kept = {k: record[k] for k in _RECORD_FIELDS if isinstance(record.get(k), (str, int, float))}
    finite = {k: v for k, v in kept.items() if not isinstance(v, float) or math.isfinite(v)}
    return json.dumps(finite)


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def json_records(body: str | None) -> list[str] | None:
    """Top-level records of a JSON text, each as text; null if the text is not one valid document.

    An array gives its elements, an object itself, any other value no records.
    Where a record repeats a key, the last value counts.
    """
    if body is None:
        return None
    try:
        document = json.loads(body, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    records = document if isinstance(document, list) else [document] if isinstance(document, dict) else []
    return [_record_text(r) for r in records]


def _json_elements(body: Column) -> Column:
    @F.arrow_udf("array<string>")
    def split(bodies: pa.Array) -> pa.Array:
        return pa.array([json_records(b.as_py()) for b in bodies], pa.list_(pa.string()))

    return split(body)


def parse_members(members: DataFrame) -> DataFrame:
    """Adds ``elements`` (records as JSON text) and ``valid`` to member rows.

    ``valid`` is false for marker rows and for members that are not valid
    UTF-8 JSON. Rows that have both columns already are returned as they are,
    so members that several steps read can be parsed once and materialised.
    """
    if "elements" in members.columns:
        return members
    return members.withColumn(
        "elements", F.when(F.col("body").isNotNull(), _json_elements(F.col("body")))
    ).withColumn("valid", F.col("error").isNull() & F.col("elements").isNotNull())


def usable_files(parsed: DataFrame) -> DataFrame:
    """Paths of readable ZIPs whose ``.json`` members all parse (one row each).

    A tiny per-file aggregate; joined back with a left-semi join, which AQE
    turns into a broadcast when the list of files is small, so member bodies
    need not move.
    """
    bad = (F.col("member").isNotNull() & ~F.col("valid")) | F.col("error").eqNullSafe(BAD_ZIP)
    return (
        parsed.groupBy("path")
        .agg(F.max(bad).alias("bad"))
        .where(~F.col("bad"))
        .select("path")
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record: ``position`` (0-based) and ``record`` as a variant."""
    recs = parsed.where(F.col("valid")).select(
        *[c for c in parsed.columns if c not in ("body", "elements")],
        F.posexplode("elements").alias("position", "element"),
    )
    return recs.withColumn("record", F.try_parse_json("element")).drop("element")


def field(record: str, name: str, kind: str) -> Column:
    """A record field when its JSON type fits ``kind``, else null."""
    path = f"$.{name}"
    rec = F.col(record)
    t = F.schema_of_variant(F.try_variant_get(rec, path, "variant"))
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(rec, path, "string"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(rec, path, "boolean"))
    if kind == "double":
        return F.when(
            t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"),
            F.try_variant_get(rec, path, "double"),
        )
    raise ValueError(kind)


def record_columns(record: str = "record", schema=HISTORY_RECORD) -> list[Column]:
    """One typed column per field of ``schema``, read from the variant record."""
    return [field(record, f.name, f.dataType.simpleString()).alias(f.name) for f in schema.fields]


def _typed_records(recs: DataFrame) -> DataFrame:
    return recs.select(
        "path",
        "user_id",
        "member",
        F.col("position").cast("int").alias("position"),
        field("record", "ts", "string").alias("ts"),
        field("record", "ms_played", "double").alias("ms_played"),
        field("record", "master_metadata_track_name", "string").alias("track"),
        field("record", "master_metadata_album_artist_name", "string").alias("artist"),
    )


def parse_history_json(members: DataFrame) -> DataFrame:
    """Records of every valid member: ``(path, user_id, member, position, ts, ms_played, track, artist)``.

    ``ts`` is the time text (strings only), ``ms_played`` a JSON number as a
    double; a field of another JSON type reads as null. An invalid member
    gives no rows and does not affect the others.
    """
    return _typed_records(explode_records(parse_members(members)))


def usable_records(members: DataFrame) -> DataFrame:
    """Records of usable files only, typed as ``parse_history_json`` types them.

    ``members`` is read twice (per-file flags, then records), so pass
    materialised members when the unzip should run once.
    """
    parsed = parse_members(members)
    usable = parsed.join(usable_files(parsed), "path", "left_semi")
    return _typed_records(explode_records(usable))


def export_status(
    members: DataFrame,
    archives: DataFrame,
    timeframe: str = "lifetime",
    as_of: str | None = None,
    artist: str | None = None,
    min_ms: int = MIN_PLAY_MS,
) -> DataFrame:
    """One status per upload: ``(path, user_id, status)``, the first that holds.

    ``members`` is ``read_export_archives(archives)``. Statuses, in order:
    ``not_zip``, ``malformed``, ``no_json``, ``empty_timeframe`` (no record of
    at least ``min_ms`` inside the timeframe), ``no_artist_match`` (none of
    those has an artist matching ``artist``, a case-insensitive regex), ``ok``.
    No join is needed: uploads that are not ZIPs come from the listing, and
    every ZIP yields at least one member row.
    """
    from earshot.functions import matches_pattern
    from earshot.operators.plays import timeframe_cutoff

    cutoff = timeframe_cutoff(timeframe, as_of or "")
    keep = None if cutoff is None else record_time() >= cutoff
    artist_match = matches_pattern(record_artist(), artist) if artist else None
    parsed = parse_members(members)
    recs = parsed.select(
        "path",
        "user_id",
        "member",
        "error",
        "valid",
        F.posexplode_outer(F.when(F.col("valid"), F.col("elements"))).alias("position", "element"),
    ).withColumn("record", F.when(F.col("position").isNotNull(), F.try_parse_json("element")))
    d = F.coalesce(field("record", "ms_played", "double"), F.lit(0.0))
    kept = F.col("position").isNotNull() & (d >= F.lit(min_ms))
    if keep is not None:
        kept = kept & F.coalesce(keep, F.lit(False))
    matched = kept if artist_match is None else kept & F.coalesce(artist_match, F.lit(False))
    per_file = recs.groupBy("path", "user_id").agg(
        F.max(F.col("error").eqNullSafe(BAD_ZIP)).alias("bad_zip"),
        F.max(F.col("error").eqNullSafe(NO_JSON_MEMBER)).alias("no_json"),
        F.max(F.col("member").isNotNull() & ~F.col("valid")).alias("bad_member"),
        F.max(kept).alias("has_kept"),
        F.max(matched).alias("has_match"),
    )
    zip_status = per_file.select(
        "path",
        "user_id",
        F.when(F.col("bad_zip") | F.col("bad_member"), "malformed")
        .when(F.col("no_json"), "no_json")
        .when(~F.col("has_kept"), "empty_timeframe")
        .when(~F.col("has_match"), "no_artist_match")
        .otherwise("ok")
        .alias("status"),
    )
    other = archives.where(~is_zip_path("path")).select(
        "path", stem_id("path").alias("user_id"), F.lit("not_zip").alias("status")
    )
    return other.unionByName(zip_status)


def record_time(record: str = "record") -> Column:
    """Wall-clock time of a variant record's ``ts`` text."""
    return play_time(field(record, "ts", "string"))


def record_artist(record: str = "record") -> Column:
    return field(record, "master_metadata_album_artist_name", "string")


def open_tree(root: str):
    """The file system that holds ``root``, and the path in it."""
    from pyarrow import fs

    local = re.sub(r"^file:/+", "/", root)
    if local.startswith("/"):
        return fs.LocalFileSystem(), local.rstrip("/")
    system, path = fs.FileSystem.from_uri(root)
    return system, path.rstrip("/")


def _entries(root: str, folder: str) -> list[str]:
    """What lies right below a folder of the tree, or the file itself, as paths below ``root``."""
    from pyarrow import fs

    system, base = open_tree(root)
    path = f"{base}/{folder}".rstrip("/")
    if system.get_file_info(path).is_file:
        return [folder]
    return [f.path[len(base) + 1 :] for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True))]


def export_folders(spark, root: str, depth: int = 1) -> DataFrame:
    """``(export)``: the folders ``depth`` levels below ``root``, and files that lie higher."""

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for folder in pdf["export"]:
                yield pd.DataFrame({"export": pd.Series(_entries(root, folder), dtype=object)})

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    found = spark.createDataFrame([(x,) for x in _entries(root, "")], "export string")
    for _ in range(depth - 1):
        found = found.mapInPandas(below, "export string")
    return found


def _json_files(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, base = open_tree(root)
        for pdf in batches:
            for export in pdf["export"]:
                top = system.get_file_info(f"{base}/{export}")
                selector = fs.FileSelector(top.path, allow_not_found=True, recursive=True)
                for info in [top] if top.is_file else system.get_file_info(selector):
                    if info.is_file and info.path.endswith(".json"):
                        with system.open_input_stream(info.path) as f:
                            yield pd.DataFrame({"export": [export], "path": [info.path[len(base) + 1 :]], "content": [f.read()]})

    return run


def read_export_dir(spark, root: str, exports: DataFrame | None = None) -> DataFrame:
    """Records of every ``.json`` file under an unpacked tree of exports.

    ``exports(export)`` names the folders, at any depth below ``root``, that hold
    one export each; by default those right below it. A folder's own name is the
    listener id. Returns ``(file, user_id, position, ts, ms_played, track,
    artist)`` where ``file`` is the path below ``root``; files that are not valid
    UTF-8 JSON give no rows. Executors list and open the files themselves, since
    Spark's own listing skips names that start with ``_`` or ``.``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folders = export_folders(spark, root) if exports is None else exports.select("export").distinct()
    tasks = max(1, min(MAX_LISTING_TASKS, folders.count()))
    files = folders.repartition(tasks, "export").mapInPandas(_json_files(root), "export string, path string, content binary")
    text = F.col("content").cast("string")
    members = files.select(
        "path",
        stem_id("export").alias("user_id"),
        F.when(F.is_valid_utf8(text), text).alias("body"),
        F.when(~F.is_valid_utf8(text), F.lit(NOT_UTF8)).alias("error"),
    ).withColumn("member", F.col("path"))
    recs = explode_records(parse_members(members))
    return _typed_records(recs).select(
        F.col("path").alias("file"), "user_id", "position", "ts", "ms_played", "track", "artist"
    )
