"""One listener with a third of all plays, and one title they play over and over.

The table is built from the odd tables by repeating one listener's plays;
the results must still equal the DuckDB statements.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from earshot.plans import history_jobs as jobs
from earshot.plans import history_sql as sql
from tests.conftest import assert_same_rows, duck_views, table_set


@pytest.fixture(scope="module")
def skewed(spark):
    raw = spark.read.parquet(os.path.join(table_set("odd"), "play_history.parquet"))
    heavy_id = raw.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()["user_id"]
    heavy = raw.where(F.col("user_id") == heavy_id)
    # Repeat the heavy listener's plays until they hold about a third of all rows,
    # and give many of the copies one title.
    times = max(1, raw.count() // (2 * max(1, heavy.count())))
    copies = heavy.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
    copies = copies.withColumn(
        "master_metadata_track_name",
        F.when(F.col("copy") % 2 == 0, F.lit("Hot Title")).otherwise(F.col("master_metadata_track_name")),
    ).drop("copy")
    base = tempfile.mkdtemp(prefix="skew-")
    raw.unionByName(copies).write.parquet(os.path.join(base, "play_history.parquet"))
    return base


@pytest.mark.parametrize("name,statement", [
    ("listening_report", sql.LISTENING_REPORT_SQL),
    ("regular_track_skips", sql.REGULAR_TRACK_SKIPS_SQL),
    ("complete_week_grid", sql.COMPLETE_WEEK_GRID_SQL),
    ("leaderboard_rank", sql.LEADERBOARD_RANK_SQL),
    ("listening_report_all_timeframes", sql.LISTENING_REPORT_ALL_TIMEFRAMES_SQL),
])
def test_heavy_listener(spark, skewed, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, skewed), duck_views(skewed), statement)
