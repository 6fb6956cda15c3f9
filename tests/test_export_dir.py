"""Reading an unpacked tree of exports; the files are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

from earshot.sources.archives import export_folders, read_export_dir


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data if isinstance(data, bytes) else data.encode("utf-8"))


def test_tree_records(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    _write(f"{root}/up/7/a.json", json.dumps([
        {"ts": "2024-01-01T10:00:00Z", "ms_played": 20000, "master_metadata_track_name": "T",
         "master_metadata_album_artist_name": "A"},
        {"ms_played": "20000"},
    ]))
    _write(f"{root}/up/7/sub/b.json", json.dumps({"ts": "2024-02-01", "ms_played": 1.5}))
    _write(f"{root}/up/7/_more/.c.json", '{"ts": "x", "ts": "2024-03-01"}')
    _write(f"{root}/up/8/two.json", '[{"ts": "a"}][{"ts": "b"}]')
    _write(f"{root}/up/8/quotes.json", "[{'ts': 'a'}]")
    _write(f"{root}/up/8/bad.json", '[{"ts": ')
    _write(f"{root}/up/8/x.JSON", "[]")
    _write(f"{root}/up/9/latin.json", b'[{"ts": "caf\xe9"}]')
    rows = sorted(tuple(r) for r in read_export_dir(spark, root, export_folders(spark, root, depth=2)).collect())
    assert rows == [
        ("up/7/_more/.c.json", 7, 0, "2024-03-01", None, None, None),
        ("up/7/a.json", 7, 0, "2024-01-01T10:00:00Z", 20000.0, "T", "A"),
        ("up/7/a.json", 7, 1, None, None, None, None),
        ("up/7/sub/b.json", 7, 0, "2024-02-01", 1.5, None, None),
    ]


def test_exports_at_several_depths(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    _write(f"{root}/7/a.json", "{}")
    _write(f"{root}/2026/01/8/9/b.json", "{}")
    exports = spark.createDataFrame([("7",), ("2026/01/8",), ("missing/5",)], "export string")
    rows = read_export_dir(spark, root, exports).select("file", "user_id").collect()
    assert sorted(map(tuple, rows)) == [("2026/01/8/9/b.json", 8), ("7/a.json", 7)]
