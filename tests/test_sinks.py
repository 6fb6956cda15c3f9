"""Writers: JSON documents keep nulls, Parquet tables round-trip, partitions split by value."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from earshot.sources.sinks import json_documents, write_reports, write_table


@pytest.fixture
def rows(spark):
    # Made-up rows with nulls in every column but the key.
    return spark.createDataFrame(
        [(1, "a", None, [1, 2]), (2, None, 2.5, None), (3, "c", 0.0, [])],
        "id bigint, label string, value double, items array<int>",
    )


def test_json_documents_keep_null_fields(rows):
    docs = {r.id: json.loads(r.document) for r in json_documents(rows, keys=["id"]).collect()}
    assert docs[1] == {"id": 1, "label": "a", "value": None, "items": [1, 2]}
    assert docs[2] == {"id": 2, "label": None, "value": 2.5, "items": None}


def test_parquet_reports_round_trip(spark, rows):
    out = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    write_reports(rows, out, fmt="parquet")
    back = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert back == sorted(tuple(r) for r in rows.collect())
    with pytest.raises(ValueError):
        write_reports(rows, out, fmt="csv")


def test_partitioned_table_rerun_replaces(spark, rows):
    out = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "p")
    write_table(rows, out, partition_by=["label"])
    write_table(rows, out, partition_by=["label"])
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    assert {d for d in os.listdir(out) if d.startswith("label=")} == {
        "label=a", "label=c", "label=__HIVE_DEFAULT_PARTITION__"}
