"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import json
import os
import tempfile

from earshot.__main__ import jobs, main
from earshot.plans import history_jobs
from tests.conftest import table_set


def test_every_job_is_reachable():
    names = set(jobs())
    assert {"listening_report", "account_overview", "export_status", "streaming_heatmap"} <= names


def test_writes_json_documents(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["top_artists", table_set("odd"), out, "--format", "json"])
    lines = [
        json.loads(line)
        for name in os.listdir(out) if name.endswith(".txt")
        for line in open(os.path.join(out, name))
    ]
    expected = history_jobs.top_artists(spark, table_set("odd")).count()
    assert len(lines) == expected
    assert set(lines[0]) == {"user_id", "rank", "label", "count"}
