"""Schemas of the inputs and outputs the operators agree on."""

from __future__ import annotations

from pyspark.sql import types as T

# One entry of a ranked list inside a report.
RANKED_ENTRY = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
RANKED_LIST = T.ArrayType(RANKED_ENTRY)

GENRE_ENTRY = T.StructType(
    [T.StructField("genre", T.StringType()), T.StructField("count", T.LongType())]
)

# Full column list of a flat history record, as exported by the service.
HISTORY_RECORD = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ms_played", T.DoubleType()),
        T.StructField("conn_country", T.StringType()),
        T.StructField("master_metadata_track_name", T.StringType()),
        T.StructField("master_metadata_album_artist_name", T.StringType()),
        T.StructField("master_metadata_album_album_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("episode_name", T.StringType()),
        T.StructField("reason_start", T.StringType()),
        T.StructField("reason_end", T.StringType()),
        T.StructField("shuffle", T.BooleanType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("offline", T.BooleanType()),
    ]
)

# Members listed out of an uploaded archive.
ARCHIVE_MEMBER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# The same, parsed: records as JSON text, null unless the member is one valid document.
PARSED_MEMBER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elements", T.ArrayType(T.StringType())),
        T.StructField("valid", T.BooleanType()),
    ]
)
