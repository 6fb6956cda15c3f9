"""Streaming jobs equal their batch versions, across micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from earshot.plans import feed_jobs, history_jobs, stream_jobs
from earshot.streaming import running
from earshot.streaming.changelog import current_rows, stream_folder, write_changes, run_to_end
from earshot.operators import playback, rankings, summary, habits
from earshot.operators import plays as P
from tests.conftest import spark_rows, table_set

PAIRS = {
    "streaming_listening_totals": history_jobs.listening_totals,
    "streaming_top_artists": history_jobs.top_artists,
    "streaming_heatmap": history_jobs.weekday_hour_counts,
    "streaming_listening_trend": history_jobs.listening_trend,
    "current_track_monitor": feed_jobs.latest_playback,
    "streaming_now_playing": feed_jobs.now_playing_board,
}


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, name, tables):
    base = table_set(tables)
    same(getattr(stream_jobs, name)(spark, base), PAIRS[name](spark, base))


def _split(df, parts):
    salted = df.withColumn("_part", F.abs(F.xxhash64(F.to_json(F.struct(*df.columns)))) % parts)
    return [salted.where(F.col("_part") == i).drop("_part") for i in range(parts)]


CASES = {
    "totals": ("play_history", running.totals_changes, ["user_id"],
               running.totals_result, lambda raw: summary.listening_totals(P.clean_plays(raw))),
    "artists": ("play_history", running.artist_count_changes, ["user_id", "artist"],
                running.top_artists_result, lambda raw: rankings.top_artists(P.clean_plays(raw))),
    "heatmap": ("play_history", running.heatmap_changes, ["user_id", "day", "hour"],
                lambda cur: cur, lambda raw: habits.weekday_hour_counts(P.clean_plays(raw))),
    "trend": ("play_history", running.trend_changes, ["user_id", "date"],
              lambda cur: cur, lambda raw: habits.listening_trend(P.clean_plays(raw))),
    "monitor": ("playback_polls", running.monitor_changes, ["user_id"],
                lambda cur: cur, playback.latest_playback),
    "board": ("playback_polls", running.board_changes, ["user_id"],
              lambda cur: cur, playback.now_playing_board),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_micro_batches_and_restart(spark, case):
    table, changes, keys, publish, batch_op = CASES[case]
    raw = spark.read.parquet(os.path.join(table_set("odd"), f"{table}.parquet"))
    first, second, third = _split(raw, 3)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, run_dir = os.path.join(work, "landing"), os.path.join(work, "run")
    first.write.parquet(landing)

    def batch(df):
        return batch_op(df)

    def run_once():
        src = stream_folder(spark, landing, raw.schema, max_files_per_trigger=1)
        run_to_end(write_changes(changes(src), f"{run_dir}/changes", f"{run_dir}/checkpoint"))
        return current_rows(spark, f"{run_dir}/changes", keys, changes(src).schema)

    same(publish(run_once()), batch(first))
    # New files arrive; the restarted query resumes from its checkpoint.
    second.write.mode("append").parquet(landing)
    third.write.mode("append").parquet(landing)
    same(publish(run_once()), batch(first.unionByName(second).unionByName(third)))
    # A rerun with nothing new changes nothing.
    same(publish(run_once()), batch(raw))


def test_intermediate_results_follow_each_micro_batch(spark):
    import time

    raw = spark.read.parquet(os.path.join(table_set("odd"), "play_history.parquet"))
    parts = _split(raw, 3)
    work = tempfile.mkdtemp(prefix="stream-steps-")
    landing, run_dir = os.path.join(work, "landing"), os.path.join(work, "run")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    src = stream_folder(spark, landing, raw.schema, max_files_per_trigger=1)
    agg = running.totals_changes(src)
    run_to_end(write_changes(agg, f"{run_dir}/changes", f"{run_dir}/checkpoint"))
    seen = parts[0]
    for batch_id in range(3):
        if batch_id:
            seen = seen.unionByName(parts[batch_id])
        current = current_rows(spark, f"{run_dir}/changes", ["user_id"], agg.schema, batch_id)
        same(running.totals_result(current), summary.listening_totals(P.clean_plays(seen)))


def test_compacted_snapshot_gives_the_same_rows(spark):
    from earshot.streaming.changelog import compact_changes

    raw = spark.read.parquet(os.path.join(table_set("odd"), "play_history.parquet"))
    parts = _split(raw, 3)
    work = tempfile.mkdtemp(prefix="stream-compact-")
    landing, run_dir = os.path.join(work, "landing"), os.path.join(work, "run")
    changes_path = f"{run_dir}/changes"

    def run():
        src = stream_folder(spark, landing, raw.schema, max_files_per_trigger=1)
        agg = running.totals_changes(src)
        run_to_end(write_changes(agg, changes_path, f"{run_dir}/checkpoint"))
        return agg.schema

    parts[0].write.parquet(landing)
    schema = run()
    assert compact_changes(spark, changes_path, ["user_id"], schema) is not None
    parts[1].write.mode("append").parquet(landing)
    parts[2].write.mode("append").parquet(landing)
    run()
    current = current_rows(spark, changes_path, ["user_id"], schema)
    same(running.totals_result(current), summary.listening_totals(P.clean_plays(raw)))
    compact_changes(spark, changes_path, ["user_id"], schema)
    current = current_rows(spark, changes_path, ["user_id"], schema)
    same(running.totals_result(current), summary.listening_totals(P.clean_plays(raw)))


def test_stream_writes_snapshots_by_itself(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(table_set("odd"), "play_history.parquet"))
    landing, changes_path = str(tmp_path / "landing"), str(tmp_path / "changes")
    for part in _split(raw, 3):
        part.write.mode("append").parquet(landing)
    agg = running.totals_changes(stream_folder(spark, landing, raw.schema, max_files_per_trigger=1))
    run_to_end(write_changes(agg, changes_path, str(tmp_path / "checkpoint"), compact_keys=["user_id"], compact_every=2))
    assert "upto=1" in os.listdir(changes_path + "_snapshots")
    current = current_rows(spark, changes_path, ["user_id"], agg.schema)
    same(running.totals_result(current), summary.listening_totals(P.clean_plays(raw)))
